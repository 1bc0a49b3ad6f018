"""Supply failure (stockout) analysis based on shelf audits."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import outages
from shelfcast.operators.itemsets import find_closed_itemsets
from shelfcast.sources.inputs import Inputs


def supply_failure_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per stockout: store, SKU, start date, duration and whether its end was observed."""
    inputs = Inputs(spark, data_dir)
    return outages.supply_failures(inputs.audits, inputs.daily)


def supply_failure_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves of stockout duration, per product and overall, accounting for right-censoring."""
    curves_df = outages.survival_curves(
        supply_failure_spells(spark, data_dir), "sku_id"
    )
    return curves_df.withColumnRenamed("share", "still_empty_share")


def open_failure_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each open stockout's refill probability within one and four weeks, and its expected days out of stock."""
    return outages.refill_outlook(supply_failure_spells(spark, data_dir))


def refill_outlook_errors(
    spark: SparkSession, data_dir: str, held_out_days: int = outages.HELD_OUT_DAYS
) -> DataFrame:
    """Evaluate refill probabilities on the stockouts in a holdout period, by default the last six months."""
    inputs = Inputs(spark, data_dir)
    return outages.evaluate_refill_outlook(inputs.audits, inputs.daily, held_out_days)


def joint_stockout_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of products that are frequently out of stock in the same store and week, suggesting a common cause."""
    return find_closed_itemsets(
        outages.out_of_stock_weeks(Inputs(spark, data_dir).audits)
    )
