"""Approximate profiles from mergeable sketches, whose size does not grow with a product's row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.defaults import CAP_QUANTILE
from shelfcast.functions.calendar import week_monday
from shelfcast.functions.numeric import all_not_null, total
from shelfcast.operators.outliers import product_statistics
from shelfcast.operators.quantiles import quantile, sum_above_quantile
from shelfcast.schemas import PAIR_DAY_KEY

# 2**14 HyperLogLog buckets give a standard error of 0.8 percent, so a 5 percent error is six standard errors.
HLL_LG_CONFIG_K = 14

# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def _approx_distinct(column: Column | str) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, HLL_LG_CONFIG_K))


def approx_sales_profile(daily: DataFrame) -> DataFrame:
    """Compute each product's row count, approximate distinct stores and store-days, and quantiles of daily units."""
    store_day_hash = F.when(
        all_not_null("store_id", "sale_date"), F.xxhash64("store_id", "sale_date")
    )
    percentiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    profiles = daily.groupBy("sku_id").agg(
        F.count("*").alias("sales_rows"),
        _approx_distinct("store_id").alias("stores"),
        _approx_distinct(store_day_hash).alias("store_days"),
        F.percentile_approx(
            "units", list(percentiles.values()), PERCENTILE_ACCURACY
        ).alias("quantiles"),
    )
    percentile_columns = {
        name: F.get("quantiles", index) for index, name in enumerate(percentiles)
    }
    return profiles.withColumns(percentile_columns).drop("quantiles")


def approx_caps(weekly: DataFrame, cap_quantile: float = CAP_QUANTILE) -> DataFrame:
    """Compute each product's cap, its weekly row count and the number of rows above the cap.

    Whole units have such low cardinality that their histogram is smaller than a quantile sketch. It is
    also mergeable, has no rank error, and provides the row counts.
    """
    return product_statistics(
        weekly,
        weekly_rows=total("frequency"),
        cap=quantile(cap_quantile),
        rows_above=sum_above_quantile(cap_quantile),
    )


def approx_store_reach(
    daily: DataFrame, window_weeks: Sequence[int] = (1, 4, 12)
) -> DataFrame:
    """Estimate, per product and week, the distinct stores with sales in each trailing window of ``window_weeks``."""
    weekly_sketches = (
        daily.filter(all_not_null(*PAIR_DAY_KEY) & (F.col("units") > 0))
        .groupBy("sku_id", week_monday("sale_date").alias("week"))
        .agg(
            F.count("*").alias("sales_rows"),
            F.hll_sketch_agg("store_id", HLL_LG_CONFIG_K).alias("stores"),
        )
    )
    week_window = Window.partitionBy("sku_id").orderBy(F.unix_date("week"))
    store_counts = {
        f"stores_{num_weeks}w": F.hll_sketch_estimate(
            F.hll_union_agg("stores").over(
                week_window.rangeBetween(7 * (1 - num_weeks), 0)
            )
        )
        for num_weeks in window_weeks
    }
    return weekly_sketches.withColumns(store_counts).drop("stores")
