"""Data quality checks for outliers, gaps, duplicates and invalid values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_not_null, total
from shelfcast.operators import coverage, outliers, spelling, validation
from shelfcast.operators.frames import cross_join_summaries
from shelfcast.plans.derived import Chain
from shelfcast.reporting import log_summaries
from shelfcast.schemas import PAIR_WEEK_KEY
from shelfcast.scratch import checkpoint
from shelfcast.settings import DEFAULT_SETTINGS, Settings
from shelfcast.sources.tables import Outputs


def sku_outlier_caps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each SKU's cap on weekly units (the 99.5th percentile by default) and the units removed by capping."""
    return outliers.summarize_cap_effects(
        Chain(spark, data_dir).weekly, settings.cap_quantile
    )


def outlier_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single row with the count and percentage of weekly rows above their SKU's cap."""
    return outliers.outlier_report(Chain(spark, data_dir).weekly, settings.cap_quantile)


def iqr_outlier_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly rows outside their SKU's IQR fences, ignoring rows with a null key column."""
    return outliers.iqr_outliers(
        checkpoint(
            Chain(spark, data_dir).weekly.filter(all_not_null(*PAIR_WEEK_KEY)), "weekly"
        )
    )


def pair_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage of all weeks in which each store-SKU pair has sales rows."""
    return coverage.pair_coverage(Chain(spark, data_dir).weekly)


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the distribution of weekly coverage, and the pairs too sparse to forecast."""
    return coverage.coverage_report(pair_coverage(spark, data_dir))


def missing_week_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap of consecutive missing weeks in a store-SKU pair's history, including ongoing gaps."""
    return coverage.missing_week_gaps(Chain(spark, data_dir).histories)


def silent_store_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each gap of consecutive days in which a store reported no data, which does not imply zero demand."""
    return coverage.store_reporting_gaps(Chain(spark, data_dir).daily)


def validate_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one row per store, SKU and day after dropping exact duplicates, and quarantine incomplete rows."""
    daily = Chain(spark, data_dir).daily
    outputs = Outputs(spark, output_dir)
    incomplete = outputs.store(
        "incomplete_sales", validation.incomplete_rows(daily, *daily.columns)
    )
    validated = outputs.store("validated_sales", validation.validated_days(daily))
    counts = cross_join_summaries(
        validated.agg(
            F.count("*").alias("kept"), total(F.col("source_rows") - 1).alias("merged")
        ),
        incomplete.agg(F.count("*").alias("quarantined")),
    )
    log_summaries(
        outputs,
        sales_rows=counts.withColumn(
            "read", F.col("kept") + F.col("merged") + F.col("quarantined")
        ),
    )
    return validated


def duplicate_day_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate store-SKU-day keys, classified by whether their units are identical or conflicting."""
    return validation.duplicate_days(Chain(spark, data_dir).daily)


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows failing each rule on keys, units, prices, packs and locations, and the sales rows affected."""
    chain = Chain(spark, data_dir)
    return validation.run_consistency_checks(
        chain.daily, chain.skus, chain.stores, chain.inventory
    )


def uncatalogued_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stores and SKUs that have sales but are missing from their catalog."""
    chain = Chain(spark, data_dir)
    return validation.uncatalogued_sales(chain.daily, chain.skus, chain.stores)


def market_name_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for misspelled market names, which split report groups and break the store-to-offer join."""
    chain = Chain(spark, data_dir)
    return spelling.suggest_market_name_corrections(chain.stores, chain.offers)
