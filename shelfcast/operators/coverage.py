"""Coverage metrics and gap detection for the sales history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.functions.calendar import add_weeks, weeks_between
from shelfcast.functions.numeric import percent, all_not_null, total
from shelfcast.operators.quantiles import describe_histogram, histogram
from shelfcast.operators.series import latest_week
from shelfcast.schemas import PAIR_KEY


def pair_coverage(weekly: DataFrame, total_weeks: Column | None = None) -> DataFrame:
    """Compute the percentage of the table's distinct weeks in which each pair has a row; null counts as a week.

    Pass the distinct week count as ``total_weeks`` to avoid a second scan of the table.
    """
    if total_weeks is None:
        total_weeks = weekly.select("week").distinct().agg(F.count("*")).scalar()
    return (
        weekly.groupBy(*PAIR_KEY)
        .agg(F.count("*").alias("weeks_present"))
        .withColumn("total_weeks", total_weeks)
        .withColumn("coverage_pct", percent(F.col("weeks_present"), "total_weeks"))
    )


def coverage_report(
    coverage: DataFrame, low_pct: float = defaults.LOW_COVERAGE_PCT
) -> DataFrame:
    """Summarize ``pair_coverage`` in one row, including the number of pairs strictly below ``low_pct``."""
    low_pairs = total(F.when(F.col("value") < low_pct, F.col("frequency")))
    column_mapping = {
        "count": "pairs",
        "mean": "mean_pct",
        "std": "std_pct",
        "min": "min_pct",
        "max": "max_pct",
    }
    summary = describe_histogram(
        histogram(coverage, "coverage_pct"), low_pairs=low_pairs
    )
    return summary.drop("null_count").withColumnsRenamed(column_mapping)


def missing_week_gaps(histories: DataFrame) -> DataFrame:
    """Return each range of consecutive missing weeks between a pair's first week and the table's last week."""
    valid_df = histories.filter(all_not_null(*PAIR_KEY)).withColumn(
        "last_week", latest_week(histories)
    )
    next_week = F.get("weeks", F.col("index") + 1)
    gaps = valid_df.select("*", F.posexplode("weeks").alias("index", "week")).select(
        *PAIR_KEY,
        add_weeks("week", 1).alias("gap_start"),
        F.coalesce(add_weeks(next_week, -1), "last_week").alias("gap_end"),
        F.isnull(next_week).alias("still_open"),
    )
    gap_weeks = (weeks_between("gap_start", "gap_end") + 1).alias("gap_weeks")
    return gaps.select(
        *PAIR_KEY, "gap_start", "gap_end", gap_weeks, "still_open"
    ).filter(F.col("gap_weeks") > 0)


def store_reporting_gaps(daily: DataFrame) -> DataFrame:
    """Return each range of consecutive days with no rows from a store, between two days on which it reported."""
    report_dates = (
        daily.filter(all_not_null("store_id", "sale_date"))
        .select("store_id", "sale_date")
        .distinct()
    )
    next_report_date = F.lead("sale_date").over(
        Window.partitionBy("store_id").orderBy("sale_date")
    )
    return report_dates.select(
        "store_id",
        F.date_add("sale_date", 1).alias("first_day"),
        F.date_sub(next_report_date, 1).alias("last_day"),
        (F.datediff(next_report_date, "sale_date") - 1).alias("silent_days"),
    ).filter(F.col("silent_days") > 0)
