"""Backtests of the ordering policy over the last 12 weeks, and analyses of their results.

These jobs compute the backtest stage's ledger directly from the inputs and write no output tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.operators import (
    bootstrap,
    diagnosis,
    grids,
    hindsight,
    ledger,
    scenarios,
    service_level,
)
from shelfcast.operators.series import explode_histories
from shelfcast.operators.weekly import distinct_pairs, filter_horizon
from shelfcast.plans.derived import Chain
from shelfcast.schemas import PAIR_KEY
from shelfcast.settings import DEFAULT_SETTINGS, Settings


def pair_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pack size, shelf life, price, cost and opening stock that backtests use for each pair."""
    chain = Chain(spark, data_dir)
    return chain.with_parameters(distinct_pairs(chain.daily)).select(
        *PAIR_KEY,
        "sku_listed",
        "stock_listed",
        "pack_size",
        "life_weeks",
        "price",
        "cost",
        "opening_units"
    )


def replay_week_sales(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the backtest's input demand: capped weekly sales for the last 12 weeks that have data."""
    chain = Chain(spark, data_dir, settings)
    return filter_horizon(explode_histories(chain.clean_histories), chain.replay_weeks)


def backtest_kpis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single row with the baseline policy's demand, sales, waste, profit and fill rate."""
    return ledger.backtest_kpis(
        ledger.fifo_ledger(Chain(spark, data_dir, settings).baseline_grid)
    )


def backtest_kpis_by_market(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll up the baseline policy's KPIs to market, region and chain level."""
    chain = Chain(spark, data_dir, settings)
    return diagnosis.kpis_by_market(
        ledger.fifo_ledger(chain.baseline_grid), chain.stores
    )


def fifo_lot_trace(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Trace each lot (opening stock or order) under the baseline policy to its sold, wasted and remaining units."""
    return ledger.trace_lots(Chain(spark, data_dir, settings).baseline_grid)


def loss_making_pairs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the pairs that lose money under the baseline policy, as candidates for delisting."""
    return diagnosis.loss_making_pairs(
        ledger.fifo_ledger(Chain(spark, data_dir, settings).baseline_grid)
    )


def stockout_runs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each run of consecutive stockout weeks under the baseline policy, with its lost margin."""
    return diagnosis.stockout_runs(Chain(spark, data_dir, settings).baseline_grid)


def hindsight_best_profit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each pair's maximum profit with perfect knowledge of demand, an upper bound for any forecast."""
    return hindsight.hindsight_best_profit(
        Chain(spark, data_dir, settings).baseline_grid
    )


def safety_stock_for_fill_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the safety stock each product needs for a 95 percent fill rate, and its cost."""
    settings = replace(settings, safety_units=DEFAULT_SETTINGS.safety_units)
    return service_level.safety_stock_for_fill_rate(
        Chain(spark, data_dir, settings).baseline_grid
    )


def policy_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute backtest KPIs for forecast windows of 2, 4 and 8 weeks with 0 to 2 safety units."""
    return scenarios.policy_sensitivity(Chain(spark, data_dir, settings).baseline_grid)


def cap_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute backtest KPIs with outliers capped at the 95th, 99th or 99.5th percentile, or left uncapped."""
    chain = Chain(spark, data_dir, settings)
    return scenarios.cap_sensitivity(
        chain.with_parameters(chain.histories), chain.replay_weeks, settings=settings
    )


def pack_and_life_what_if(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each product's profit gain from single units, half packs or an extra week of shelf life."""
    return scenarios.pack_and_life_what_if(
        Chain(spark, data_dir, settings).baseline_grid
    )


def leak_free_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the out-of-sample baseline ledger: forecasts and caps use only past data, and demand is uncapped."""
    return ledger.fifo_ledger(Chain(spark, data_dir, settings).leak_free_grid)


def daily_expiry_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the out-of-sample ledger with shelf life in days, to show the effect of rounding it up to weeks."""
    chain = Chain(spark, data_dir, settings)
    daily_df = chain.daily.filter(
        F.col("sale_date") >= grids.first_replay_week(chain.histories, settings.horizon)
    )
    demand_df = grids.split_demand_by_expiry(daily_df, chain.skus)
    return ledger.fifo_ledger(
        grids.attach_weekly(
            chain.leak_free_grid,
            demand_df,
            demands="early_units",
            late_demands="late_units",
        )
    )


def policy_comparison(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare, per product, the baseline with a newsvendor policy that stocks more where margin outweighs waste."""
    return scenarios.compare_policies(Chain(spark, data_dir, settings).leak_free_grid)


def profit_gain_interval(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row with the ``policy_comparison`` gain over all stores and its 95 percent bootstrap interval."""
    grid_df = Chain(spark, data_dir, settings).leak_free_grid
    return bootstrap.bootstrap_gain_interval(
        scenarios.compare_policies(grid_df, by="store_id")
    )


def profit_levers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank candidate changes to each product's pack size, shelf life and ordering by out-of-sample profit gain."""
    return scenarios.profit_levers(
        Chain(spark, data_dir, settings).leak_free_grid,
        safety_units=settings.safety_units,
    )
