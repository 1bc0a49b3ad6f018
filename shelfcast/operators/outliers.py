"""Outlier detection and capping for weekly sales, based on each product's distribution across stores and weeks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import CAP_QUANTILE
from shelfcast.functions.numeric import percent, all_not_null, total
from shelfcast.operators.frames import lookup_aggregate
from shelfcast.operators.quantiles import (
    histogram,
    quantile,
    summarize_histogram,
    sum_above_quantile,
)


def product_statistics(weekly: DataFrame, **statistics: Column) -> DataFrame:
    """Compute statistics from the ``quantiles`` module over each product's weekly units, skipping null ids."""
    return summarize_histogram(
        histogram(weekly.filter(all_not_null("sku_id")), "weekly_units", ["sku_id"]),
        ["sku_id"],
        **statistics
    )


def quantile_caps(weekly: DataFrame, cap_quantile: float = CAP_QUANTILE) -> DataFrame:
    """Compute each product's ``cap``: a quantile of its weekly units over all stores and weeks."""
    return product_statistics(weekly, cap=quantile(cap_quantile))


def summarize_cap_effects(
    weekly: DataFrame, cap_quantile: float = CAP_QUANTILE
) -> DataFrame:
    """Return each product's cap, with the number of rows capped and units removed."""
    cap = quantile(cap_quantile)
    rows_above = sum_above_quantile(cap_quantile)
    return product_statistics(
        weekly,
        weekly_rows=total("frequency"),
        cap=cap,
        rows_above=rows_above,
        units_removed=sum_above_quantile(cap_quantile, F.col("value"))
        - cap * rows_above,
    )


def attach_caps(rows: DataFrame, caps: DataFrame) -> DataFrame:
    """Add the product's ``cap``, which is null for a product without one."""
    return lookup_aggregate(rows, caps.select("sku_id", "cap"), "sku_id")


def capped(units: Column) -> Column:
    """Clip ``units`` to the row's ``cap``. Nulls stay null, and a null cap leaves the value unchanged."""
    cap = F.col("cap")
    return F.when(units > cap, cap).otherwise(units).cast("double")


def winsorize(weekly: DataFrame, caps: DataFrame | None = None) -> DataFrame:
    """Clip ``weekly_units`` to the product's cap, by default from ``quantile_caps``. No rows are dropped."""
    caps = quantile_caps(weekly) if caps is None else caps
    return (
        attach_caps(weekly, caps)
        .withColumn("weekly_units", capped(F.col("weekly_units")))
        .drop("cap")
    )


def outlier_report_from_histogram(
    units_histogram: DataFrame, cap_quantile: float
) -> DataFrame:
    """Compute ``outlier_report`` from a histogram of the weekly units per product."""
    products = summarize_histogram(
        units_histogram,
        ["sku_id"],
        rows=total("frequency"),
        above=sum_above_quantile(cap_quantile),
    )
    row_count = total("rows")
    outlier_count = total(F.when(all_not_null("sku_id"), F.col("above")))
    return products.agg(
        row_count.alias("weekly_rows"),
        outlier_count.alias("outlier_rows"),
        percent(outlier_count, row_count).alias("outlier_pct"),
    )


def outlier_report(weekly: DataFrame, cap_quantile: float = CAP_QUANTILE) -> DataFrame:
    """Return a single row with the count and percentage of weekly rows above their product's cap."""
    return outlier_report_from_histogram(
        histogram(weekly, "weekly_units", ["sku_id"]), cap_quantile
    )


def iqr_outliers(weekly: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return the rows more than ``iqr_multiplier`` interquartile ranges outside their product's quartiles."""
    q1, q3 = quantile(0.25), quantile(0.75)
    margin = (q3 - q1) * iqr_multiplier
    fences = product_statistics(weekly, low_fence=q1 - margin, high_fence=q3 + margin)
    units = F.col("weekly_units")
    side = F.when(units < F.col("low_fence"), "low").when(
        units > F.col("high_fence"), "high"
    )
    return (
        lookup_aggregate(weekly, fences, "sku_id")
        .withColumn("side", side)
        .filter(all_not_null("side"))
    )
