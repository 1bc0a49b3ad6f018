"""Exact and approximate profiling of the input data, and revenue analysis."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import catalogs, profiling, revenue, sketches, weekly
from shelfcast.plans.derived import Chain
from shelfcast.settings import DEFAULT_SETTINGS, Settings


def profile_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile sales counts, date range, nulls and unit distribution, reference table sizes, and stock/sales overlap."""
    chain = Chain(spark, data_dir)
    return profiling.profile(chain.daily, chain.sheets)


def weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units by store, SKU and week, labelling each week by its Monday."""
    return Chain(spark, data_dir).weekly


def weekly_sales_prior_sunday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate units by store, SKU and week, labelling each week by the preceding Sunday to match legacy tables."""
    return weekly.weekly_sales(Chain(spark, data_dir).daily, label="prior_sunday")


def weekly_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten weekly rows, ordered by store, SKU and week."""
    return weekly.preview(Chain(spark, data_dir).weekly)


def weekly_units_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the extent of the weekly table and the distribution of its units before capping."""
    return profiling.weekly_summary(Chain(spark, data_dir).weekly)


def stock_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store-SKU pairs in the opening inventory that have no sales records."""
    chain = Chain(spark, data_dir)
    return profiling.stock_without_sales(chain.inventory, chain.daily)


def top_margin_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five SKU catalog rows with the highest gross margin."""
    return catalogs.top_margin_skus(Chain(spark, data_dir).skus)


def catalog_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each shelf life and pack size in the SKU catalog."""
    return profiling.value_counts(
        Chain(spark, data_dir).skus, "shelf_life_days", "pack_size"
    )


def region_market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up weekly units, revenue and gross margin to market, region and chain level."""
    chain = Chain(spark, data_dir)
    return revenue.region_market_rollup(chain.daily, chain.skus, chain.stores)


def pair_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank store-SKU pairs by revenue: class A covers the first 80 percent of revenue, B the next 15, C the rest."""
    chain = Chain(spark, data_dir)
    return revenue.pair_abc_classes(chain.daily, chain.skus)


def approx_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each SKU's distinct stores, distinct store-days and daily unit quantiles in a single pass."""
    return sketches.approx_sales_profile(Chain(spark, data_dir).daily)


def approx_sku_caps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each SKU's outlier cap and the number of weekly rows above it from a single mergeable sketch."""
    return sketches.approx_caps(Chain(spark, data_dir).weekly, settings.cap_quantile)


def approx_store_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct stores selling each SKU, per week and over the trailing 4 and 12 weeks."""
    return sketches.approx_store_reach(Chain(spark, data_dir).daily)
