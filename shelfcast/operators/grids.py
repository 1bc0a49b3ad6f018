"""Input grids for the ledger: the weeks to replay for each pair, with their forecasts and demand.

Historical grids also retain the capped ``units`` used for forecasting, and ``positions``, the index
of each replayed week in that array, so that alternative forecasts can be substituted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import FORECAST_WINDOW, HORIZON, SAFETY_UNITS
from shelfcast.functions.arrays import (
    last_indexes,
    mean_before,
    moving_forecast,
    evaluate_once,
    value_at,
)
from shelfcast.functions.calendar import add_weeks, week_monday, weeks_from
from shelfcast.functions.numeric import non_negative, all_not_null, total
from shelfcast.operators.catalogs import with_product_parameters
from shelfcast.operators.frames import lookup
from shelfcast.operators.outliers import quantile_caps
from shelfcast.operators.series import dense_series, explode_histories, latest_week
from shelfcast.operators.weekly import sorted_weeks_subquery
from shelfcast.schemas import PAIR_KEY, PAIR_DAY_KEY
from shelfcast.settings import DEFAULT_SETTINGS, Settings


def _with_demands_and_forecasts(
    pairs: DataFrame, demand_col: str, forecast_fn: Callable[[Column], Column]
) -> DataFrame:
    demands = F.transform("positions", lambda index: value_at(demand_col, index))
    return pairs.withColumn(
        "forecasts", evaluate_once(F.transform("positions", forecast_fn))
    ).withColumn("demands", evaluate_once(demands))


def demand_grid(
    histories: DataFrame,
    weeks: DataFrame,
    window: int = FORECAST_WINDOW,
    safety_units: float = SAFETY_UNITS,
) -> DataFrame:
    """Build the baseline grid for every history over ``weeks``, the output of ``weekly.last_weeks``.

    A week in which the pair has no row gets zero demand and a forecast of just the safety units.
    That forecast leaks the absence of sales, and the caps are computed on data that includes the
    replayed weeks, so this is not an out-of-sample test. Use ``leak_free_grid`` for that.
    """
    positions = F.transform(
        "horizon", lambda week: F.array_position("weeks", week).cast("int") - 1
    )
    indexed_df = (
        histories.withColumn("horizon", sorted_weeks_subquery(weeks))
        .withColumn("positions", evaluate_once(positions))
        .withColumn("weeks", F.col("horizon"))
    )
    grid = _with_demands_and_forecasts(
        indexed_df,
        "units",
        lambda index: moving_forecast(F.col("units"), index, window, safety_units),
    )
    return grid.drop("horizon")


def first_replay_week(histories: DataFrame, horizon: int = HORIZON) -> Column:
    """Return the first of the last ``horizon`` calendar weeks."""
    return add_weeks(latest_week(histories), 1 - horizon)


def rows_before_replay(histories: DataFrame, horizon: int) -> DataFrame:
    """Return the weekly rows with non-null store and SKU ids that precede the last ``horizon`` calendar weeks."""
    return explode_histories(histories).filter(
        all_not_null(*PAIR_KEY)
        & (F.col("week") < first_replay_week(histories, horizon))
    )


def leak_free_grid(
    histories: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build an out-of-sample grid over the last calendar weeks, where each forecast uses only earlier weeks.

    Expects uncapped histories. Pairs and caps are derived from the weeks before the replay, and
    demand is not capped.
    """
    horizon = settings.horizon
    caps = quantile_caps(rows_before_replay(histories, horizon), settings.cap_quantile)
    series = dense_series(histories, caps).filter(F.size("units") > horizon)
    weeks = weeks_from(add_weeks("last_week", 1 - horizon), horizon)
    indexed_df = series.withColumn("weeks", evaluate_once(weeks)).withColumn(
        "positions", last_indexes("units", horizon)
    )
    grid = _with_demands_and_forecasts(
        indexed_df,
        "recorded",
        lambda index: mean_before(F.col("units"), index, settings.window)
        + settings.safety_units,
    )
    return grid.drop("recorded", "first_week", "last_week")


def future_grid(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Add ``weeks``: the ``horizon`` Mondays after the last series week."""
    return series.withColumn(
        "weeks", evaluate_once(weeks_from(add_weeks("last_week", 1), horizon))
    )


def repeat_per_week(value: Column) -> Column:
    """Return an array that repeats ``value`` once per grid week, for use in ``withColumn``."""
    return evaluate_once(F.array_repeat(value, F.size("weeks")))


def attach_weekly(
    grid: DataFrame, weekly: DataFrame, **column_mapping: str
) -> DataFrame:
    """Join columns of ``weekly`` as arrays aligned with the grid's weeks, given as ``array_name="source_column"``.

    ``weekly`` must have one row per pair and non-null week. Missing weeks are filled with 0. This can
    also be used to replay an external forecast: ``attach_weekly(grid, predictions, forecasts="prediction")``.
    """
    entries = F.collect_list(F.struct("week", F.struct(*column_mapping.values())))
    # Partial aggregation does not shrink ``collect_list`` data, so repartition first to avoid building lists twice.
    weekly_by_pair = weekly.repartition(*PAIR_KEY).groupBy(*PAIR_KEY)
    grid = lookup(
        grid,
        weekly_by_pair.agg(F.map_from_entries(entries).alias("by_week")),
        *PAIR_KEY
    )
    aligned_values = F.transform(
        "weeks", lambda week: F.try_element_at("by_week", week)
    )
    for array_col, source_col in column_mapping.items():
        grid = grid.withColumn(
            array_col,
            evaluate_once(
                F.transform(
                    aligned_values[source_col],
                    lambda value: F.zeroifnull(value.cast("double")),
                )
            ),
        )
    return grid.drop("by_week")


def split_demand_by_expiry(daily: DataFrame, skus: DataFrame) -> DataFrame:
    """Split each pair's weekly demand into ``early_units`` and ``late_units`` at the product's expiry weekday.

    Lots arrive only on Mondays, so a product's lots always expire on the same weekday, and demand
    before and after expiry can each be fulfilled in a single step. Days with net returns have zero demand.
    """
    daily_demand = (
        daily.filter(all_not_null(*PAIR_DAY_KEY))
        .groupBy(*PAIR_DAY_KEY)
        .agg(non_negative(F.sum("units")).alias("units"))
    )
    is_before_expiry = F.weekday("sale_date") <= (F.col("shelf_life_days") - 1) % 7
    return (
        with_product_parameters(daily_demand, skus)
        .groupBy(*PAIR_KEY, week_monday("sale_date").alias("week"))
        .agg(
            total(F.when(is_before_expiry, F.col("units"))).alias("early_units"),
            total(F.when(~is_before_expiry, F.col("units"))).alias("late_units"),
        )
    )


def offset_forecasts(grid: DataFrame, units: Column) -> DataFrame:
    """Add ``units`` to every forecast."""
    return grid.withColumn(
        "forecasts",
        evaluate_once(F.transform("forecasts", lambda forecast: forecast + units)),
    )


def expand_scenarios(
    grid: DataFrame, scenario_col: str, scenarios: dict[str | int, dict[str, Column]]
) -> DataFrame:
    """Replicate the grid once per scenario, storing the scenario key in the new column ``scenario_col``.

    Each scenario maps grid columns to override values; all other columns are unchanged.
    """
    override_cols = sorted(
        {column for overrides in scenarios.values() for column in overrides}
    )
    variants = [
        F.struct(
            F.lit(key).alias(scenario_col),
            *[
                overrides.get(column, F.col(column)).alias(column)
                for column in override_cols
            ]
        )
        for key, overrides in scenarios.items()
    ]
    return grid.select(
        *[column for column in grid.columns if column not in override_cols],
        F.inline(F.array(*variants))
    )


def expand_policies(grid: DataFrame, **forecasts: Column) -> DataFrame:
    """Replicate the grid once per named ``policy``, each with its own array of forecasts."""
    policies = {
        policy: {"forecasts": values.cast("array<double>")}
        for policy, values in forecasts.items()
    }
    return expand_scenarios(grid, "policy", policies)
