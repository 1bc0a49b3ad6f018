"""Order and target stock planning for the weeks following the sales history."""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import WEEKS_PER_YEAR
from shelfcast.functions.numeric import all_not_null
from shelfcast.operators import (
    budget,
    offers,
    planning,
    pooled_budget,
    rationing,
    risk,
    transfers,
    tuning,
)
from shelfcast.operators.catalogs import deduplicate_sheet
from shelfcast.operators.frames import literal_dataframe
from shelfcast.plans.derived import Chain, load_stored_settings
from shelfcast.schemas import PAIR_KEY, PAIR_WEEK_KEY
from shelfcast.settings import DEFAULT_SETTINGS, Settings
from shelfcast.sources.bucketed import open_bucketed_table
from shelfcast.sources.tables import Outputs, Table, get_schema_ddl


def _build_monday_orders(chain: Chain) -> DataFrame:
    return planning.monday_orders(
        chain.with_parameters(chain.recent_series), chain.settings
    )


def _compute_stock_at_risk(chain: Chain) -> DataFrame:
    return planning.opening_stock_at_risk(
        chain.inventory, chain.recent_series, chain.skus, chain.settings.window
    )


def _overwrite_weekly_partitions(
    orders: DataFrame, outputs: Outputs, name: str
) -> DataFrame:
    table = Table(
        outputs.spark,
        outputs.path(name),
        get_schema_ddl(orders),
        F.col("week"),
        gather=False,
    )
    return table.replace_periods(orders).read()


def monday_order_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Store next Monday's order for every pair, in whole packs, and return the table of orders.

    The table is kept by week: a rerun replaces that week's orders and leaves other weeks alone.
    """
    return _overwrite_weekly_partitions(
        _build_monday_orders(Chain(spark, data_dir, settings)),
        Outputs(spark, output_dir),
        "monday_orders",
    )


def _get_recent_demand(chain: Chain) -> DataFrame:
    return chain.with_parameters(
        chain.series_ends(max(budget.DEMAND_WEEKS, chain.settings.window))
    )


def _build_store_offers(chain: Chain) -> DataFrame:
    return budget.group_offers_by_store(_get_recent_demand(chain), chain.settings)


def budget_order_plan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    budget_pct: int = budget.BUDGET_PCT,
    budgets: DataFrame | None = None,
) -> DataFrame:
    """Return next Monday's orders, maximizing expected profit within each store's purchasing budget.

    Each budget is ``budget_pct`` percent of the planned cost, unless ``budgets`` has a ``store_budget`` for the store.
    """
    return budget.optimize_budget_orders(
        _build_store_offers(Chain(spark, data_dir, settings)), budget_pct, budgets
    )


def budget_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare chain-wide spend and profit with a proportional cut, at budgets from 0 to 100 percent of the plan."""
    return budget.budget_sensitivity(
        _build_store_offers(Chain(spark, data_dir, settings))
    )


def pooled_budget_plan(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    budget_pct: int = budget.BUDGET_PCT,
    chain_budget: float | None = None,
) -> DataFrame:
    """Return next Monday's orders under one chain-wide budget, allocated to stores by highest expected return.

    The budget is ``budget_pct`` percent of the planned cost, unless ``chain_budget`` specifies an amount.
    """
    recent_demand = _get_recent_demand(Chain(spark, data_dir, settings))
    return pooled_budget.allocate_pooled_budget(
        budget.pair_offers(recent_demand, settings), budget_pct, chain_budget
    )


def budget_forward_test(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    budget_pct: int = budget.BUDGET_PCT,
) -> DataFrame:
    """An even cut, store budgets and a pooled budget against the full plan, on the sales that the feed reported."""
    chain = Chain(spark, data_dir, settings)
    return pooled_budget.forward_test(
        _build_store_offers(chain), chain.feed_weekly, budget_pct
    )


def short_supply_allocation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    supply_pct: int = rationing.SUPPLY_PCT,
    supplies: DataFrame | None = None,
) -> DataFrame:
    """Return next Monday's orders under a supply shortage, allocating each SKU's packs to stores by marginal profit.

    Supply is ``supply_pct`` percent of the planned packs, unless ``supplies`` has ``supply_units`` for the SKU.
    """
    recent_demand = _get_recent_demand(Chain(spark, data_dir, settings))
    return rationing.allocate_supply(
        budget.pair_offers(recent_demand, settings), supply_pct, supplies
    )


def tuned_order_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cap_permilles: Sequence[int] = (950, 995, 1000),
    windows: Sequence[int] = (2, 4, 8, 16),
    horizon: int = 8,
) -> DataFrame:
    """Grid search the cap and window for the highest out-of-sample profit, and use them to plan Monday's orders.

    Cap quantiles are given in thousandths. Ties are broken by the shorter window, then the lower cap. Writes each
    candidate's totals to ``setting_trials``, the best settings to ``chain_settings``, and orders partitioned by week.
    """
    chain = Chain(spark, data_dir, Settings(horizon=horizon))
    outputs = Outputs(spark, output_dir)
    trials = tuning.grid_search_settings(
        chain.with_parameters(chain.histories), cap_permilles, windows, chain.settings
    )
    best = (
        outputs.store("setting_trials", trials)
        .orderBy(F.desc("profit"), "window_weeks", "cap_permille")
        .first()
    )
    best_settings = replace(
        DEFAULT_SETTINGS,
        cap_quantile=best.cap_permille / 1000,
        window=best.window_weeks,
    )
    outputs.store(
        "chain_settings",
        literal_dataframe(spark, [asdict(best_settings)]).drop("as_of"),
    )

    metadata = {
        "cap_permille": best.cap_permille,
        "window_weeks": best.window_weeks,
        "backtest_profit": best.profit,
    }
    orders = _build_monday_orders(chain.under(load_stored_settings(outputs))).select(
        *PAIR_WEEK_KEY,
        *[F.lit(value).alias(name) for name, value in metadata.items()],
        *("forecast", "on_hand", "pack_size", "order_units"),
    )
    return _overwrite_weekly_partitions(orders, outputs, "tuned_orders")


def opening_stock_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate how much of each store-SKU pair's stock will expire unsold at the trailing four-week sales rate."""
    return _compute_stock_at_risk(Chain(spark, data_dir, settings))


def bucketed_stock_cover(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    buckets: int | None = None,
) -> DataFrame:
    """Write weekly sales and stock bucketed by store and SKU, and return weeks of cover at each week's sales rate.

    Rows with a null store, SKU or date are dropped. Bucketing avoids a shuffle here and in downstream operations
    keyed by store and SKU; read the tables through ``sources.bucketed.open_bucketed_table``.
    """
    chain = Chain(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    tables = {
        "weekly_by_pair": chain.weekly.filter(all_not_null(*PAIR_WEEK_KEY)),
        "stock_by_pair": deduplicate_sheet(chain.inventory, *PAIR_KEY).filter(
            all_not_null(*PAIR_KEY)
        ),
    }
    weekly, stock = (
        open_bucketed_table(outputs, name, buckets).overwrite(df).read()
        for name, df in tables.items()
    )
    return planning.stock_cover(weekly, stock, settings.window)


def store_transfer_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Plan transfers of stock at risk of expiry to stores in the same market that would otherwise order it."""
    chain = Chain(spark, data_dir, settings)
    return transfers.transfer_plan(
        _compute_stock_at_risk(chain), _build_monday_orders(chain), chain.stores
    )


def forward_profit_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Simulate each SKU's expected profit and waste over the next 12 weeks, with upside and downside scenarios."""
    chain = Chain(spark, data_dir, settings)
    return risk.simulate_profit_risk(
        chain.with_parameters(
            chain.series_ends(max(risk.SOURCE_WEEKS, settings.window))
        ),
        settings,
    )


def offer_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each SKU's sales uplift in offer weeks relative to the surrounding non-offer weeks."""
    chain = Chain(spark, data_dir)
    return offers.offer_uplift(
        offers.attach_offers(chain.series, chain.stores, chain.offers)
    )


def projected_market_orders(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project the next 12 weeks of orders per market and SKU under the baseline policy, for use by suppliers."""
    chain = Chain(spark, data_dir, settings)
    return planning.projected_market_orders(
        chain.with_parameters(chain.series), chain.stores, settings
    )


def target_stock_plan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write target stock per store-SKU pair for the next 12 Mondays, from recent sales and last year's seasonality.

    Each written row includes the inputs and parameters needed to reproduce its target.
    """
    parameters = {
        "cap_quantile": F.lit(settings.cap_quantile),
        "level_weeks": F.lit(planning.LEVEL_WEEKS),
        "season_lag_weeks": F.lit(WEEKS_PER_YEAR),
    }
    plan = planning.explode_targets(
        planning.seasonal_targets(
            Chain(spark, data_dir, settings).series, settings.horizon
        )
    )
    return (
        Outputs(spark, output_dir)
        .store("target_stock", plan.withColumns(parameters))
        .drop(*parameters)
    )


def target_stock_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export target stock as CSV for planners, pivoted to one column per week, and return the data read back."""
    chain = Chain(spark, data_dir, settings)
    targets = planning.seasonal_targets(chain.series, settings.horizon)
    sheet = planning.pivot_targets(targets, chain.stores, settings.horizon)
    return Outputs(spark, output_dir).store_sheet("target_stock_sheet", sheet)


def forward_test(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the target stock plan with the baseline policy, using subsequent sales from the feed."""
    chain = Chain(spark, data_dir, settings)
    targets = chain.with_parameters(
        planning.seasonal_targets(chain.series, settings.horizon)
    )
    return planning.forward_test(
        targets, chain.feed_weekly, settings, plan=F.col("targets.target_units")
    )
