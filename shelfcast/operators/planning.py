"""Order quantities and target stock levels for future weeks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.defaults import FORECAST_WINDOW, HORIZON
from shelfcast.functions.arrays import mean_before, evaluate_once, sum_before
from shelfcast.functions.calendar import WEEKS_PER_YEAR, add_weeks
from shelfcast.functions.numeric import non_negative, all_not_null, total
from shelfcast.functions.stock import net_requirement, round_to_pack
from shelfcast.operators.catalogs import (
    deduplicate_sheet,
    enrich_store,
    with_product_parameters,
)
from shelfcast.operators.frames import lookup, lookup_aggregate
from shelfcast.operators.grids import (
    attach_weekly,
    repeat_per_week,
    expand_policies,
    future_grid,
)
from shelfcast.operators.ledger import backtest_kpis, fifo_ledger
from shelfcast.schemas import PAIR_KEY
from shelfcast.scratch import checkpoint
from shelfcast.settings import DEFAULT_SETTINGS, Settings

LEVEL_WEEKS = 13


def weekly_rate(window: int = FORECAST_WINDOW) -> Column:
    """Return a series' mean units over the last ``window`` weeks. Weeks before the series starts count as 0."""
    return mean_before(F.col("units"), F.size("units"), window)


def next_forecast(
    series: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``forecast``, the baseline forecast for the week after the series ends."""
    return series.withColumn(
        "forecast", evaluate_once(weekly_rate(settings.window) + settings.safety_units)
    )


def monday_orders(
    pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS, *extra_cols: str
) -> DataFrame:
    """Compute next Monday's orders from series joined with their parameters, passing ``extra_cols`` through."""
    net_units = net_requirement(F.col("forecast"), F.col("opening_units"))
    return next_forecast(pairs, settings).select(
        *PAIR_KEY,
        add_weeks("last_week", 1).alias("week"),
        "forecast",
        F.col("opening_units").alias("on_hand"),
        "pack_size",
        net_units.alias("net_units"),
        round_to_pack(net_units, F.col("pack_size")).alias("order_units"),
        *extra_cols,
    )


def projected_market_orders(
    pairs: DataFrame, stores: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project orders per market, product and week, assuming every pair keeps its current sales rate."""
    grid = (
        future_grid(
            next_forecast(enrich_store(pairs, stores), settings), settings.horizon
        )
        .withColumn("forecasts", repeat_per_week(F.col("forecast")))
        .withColumn(
            "demands",
            repeat_per_week(non_negative(F.col("forecast") - settings.safety_units)),
        )
    )
    return (
        fifo_ledger(grid, "region", "market")
        .groupBy("region", "market", "sku_id", "week")
        .agg(
            F.count("*").alias("stores"),
            F.count_if(F.col("order_units") > 0).alias("ordering_stores"),
            *[
                F.sum(name).alias(name)
                for name in ("order_units", "waste_units", "closing_units")
            ],
        )
    )


def opening_stock_at_risk(
    inventory: DataFrame,
    series: DataFrame,
    skus: DataFrame,
    window: int = FORECAST_WINDOW,
) -> DataFrame:
    """Estimate how much of each pair's opening stock will expire unsold at the current sales rate."""
    stock = F.col("opening_units")
    rate = F.col("weekly_rate")
    in_stock_df = deduplicate_sheet(inventory, *PAIR_KEY).filter(
        all_not_null(*PAIR_KEY) & (stock > 0)
    )
    with_rate_df = lookup(
        in_stock_df,
        series.select(*PAIR_KEY, weekly_rate(window).alias("weekly_rate")),
        *PAIR_KEY,
    )
    at_risk = non_negative(stock - rate * F.col("life_weeks"))
    return with_product_parameters(
        with_rate_df.withColumn("weekly_rate", non_negative(rate)), skus
    ).select(
        *PAIR_KEY,
        stock,
        rate,
        "life_weeks",
        F.try_divide(stock, rate).alias("cover_weeks"),
        at_risk.alias("at_risk_units"),
        (at_risk * F.col("cost")).alias("at_risk_cost"),
    )


def stock_cover(
    weekly: DataFrame, stock: DataFrame, window: int = FORECAST_WINDOW
) -> DataFrame:
    """Add each pair's ``opening_units``, its rolling sales rate over ``window`` weeks, and the weeks of cover.

    Join keys must be non-null, and ``stock`` must have one row per pair. Identically bucketed tables are not shuffled.
    """
    rolling_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy(F.unix_date("week"))
        .rangeBetween(7 - 7 * window, 0)
    )
    joined_df = weekly.join(stock, list(PAIR_KEY), "left")
    with_rate_df = joined_df.withColumn(
        "weekly_rate", F.sum("weekly_units").over(rolling_window) / window
    )
    return with_rate_df.withColumn(
        "cover_weeks",
        F.try_divide(non_negative("opening_units"), non_negative("weekly_rate")),
    )


def recent_units() -> Column:
    """Return a series' total units over its last ``LEVEL_WEEKS`` weeks."""
    return sum_before(F.col("units"), F.size("units"), LEVEL_WEEKS).cast("bigint")


def seasonal_aggregates(horizon: int) -> list[Column]:
    """Build aggregates of prior-year sales for the recent weeks (``base_units``) and each future week (``seasons``)."""
    units = F.col("units")
    prior_year_index = F.size("units") - WEEKS_PER_YEAR
    prior_year_totals = [
        total(F.get(units, prior_year_index + step)) for step in range(horizon)
    ]
    return [
        total(sum_before(units, prior_year_index, LEVEL_WEEKS).cast("bigint")).alias(
            "base_units"
        ),
        F.array(*prior_year_totals).cast("array<bigint>").alias("seasons"),
    ]


def seasonal_target(season_units: Column) -> Column:
    """Compute one week's ``forecast`` and ``target_units`` from a row's ``recent_units`` and ``base_units``."""
    has_seasonal_history = (season_units > 0) & (F.col("base_units") > 0)
    # Use integer arithmetic, because rounding up would amplify any floating-point error.
    numerator = F.col("recent_units").cast("decimal(38, 0)") * F.when(
        has_seasonal_history, season_units
    ).otherwise(1)
    denominator = F.when(has_seasonal_history, F.col("base_units")).otherwise(
        LEVEL_WEEKS
    )
    return F.struct(
        season_units.alias("season_units"),
        (numerator.cast("double") / denominator).alias("forecast"),
        F.call_function("div", numerator + denominator - 1, denominator).alias(
            "target_units"
        ),
    )


def seasonal_targets(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add the future ``weeks``, their ``targets`` and the inputs to those targets to each series.

    A target is the pair's ``recent_units``, scaled by the ratio of the product's chain-wide sales in the
    same week last year (``season_units``) to its sales in the recent weeks last year (``base_units``).
    """
    series = checkpoint(series.drop("recorded"), "series")
    seasonality_df = series.groupBy("sku_id").agg(*seasonal_aggregates(horizon))
    grid = lookup_aggregate(future_grid(series, horizon), seasonality_df, "sku_id")
    grid = grid.withColumn("recent_units", evaluate_once(non_negative(recent_units())))
    return grid.withColumn(
        "targets", evaluate_once(F.transform("seasons", seasonal_target))
    ).drop("seasons")


def explode_targets(targets_df: DataFrame) -> DataFrame:
    """Explode the output of ``seasonal_targets`` into one row per pair and week."""
    exploded_df = targets_df.select(
        "*", F.posexplode("targets").alias("step", "target")
    )
    return exploded_df.select(
        *PAIR_KEY,
        F.get("weeks", "step").alias("week"),
        "recent_units",
        "base_units",
        "target.*",
    )


def pivot_targets(
    targets_df: DataFrame, stores: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Pivot each pair's ``targets`` into one column per week, with the store's region and market and the first week."""
    week_cols = [
        F.col("targets")[step]["target_units"].alias(f"week_{step + 1:02d}")
        for step in range(horizon)
    ]
    enriched_df = enrich_store(targets_df, stores)
    return enriched_df.select(
        *PAIR_KEY, "region", "market", F.get("weeks", 0).alias("first_week"), *week_cols
    )


def forward_test(
    grid: DataFrame,
    actuals: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    **targets: Column,
) -> DataFrame:
    """Compute per-product KPIs for the 'baseline' policy and each named array of targets against actual sales.

    ``grid`` holds series with their parameters and future ``weeks``; ``actuals`` is a weekly table.
    """
    demand_df = attach_weekly(
        next_forecast(grid, settings), actuals, demands="weekly_units"
    )
    policies = expand_policies(
        demand_df, baseline=F.array_repeat("forecast", F.size("weeks")), **targets
    )
    return backtest_kpis(fifo_ledger(policies, "policy"), "policy", "sku_id")
