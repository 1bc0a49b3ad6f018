"""Data profiling for the raw sales, the weekly table and the input sheets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.functions.numeric import count_distinct_with_null, total
from shelfcast.operators import quantiles
from shelfcast.operators.frames import cross_join_summaries, union_by_name
from shelfcast.operators.weekly import distinct_pairs
from shelfcast.schemas import PAIR_KEY
from shelfcast.scratch import checkpoint


def sales_tallies(daily: DataFrame) -> DataFrame:
    """Pre-aggregate sales by pair and ``units`` value, keeping everything the profile needs in far fewer rows."""
    return daily.groupBy(*PAIR_KEY, "units").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("sale_date")).alias("undated_rows"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )


def sales_overview(sales_counts: DataFrame) -> DataFrame:
    """Summarize ``sales_tallies`` in one row: row count, distinct stores, products and pairs, and date range."""
    date_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    coverage_aggs = [total("rows").alias("rows"), *date_aggs]
    distinct_counts = [
        count_distinct_with_null("store_id").alias("stores"),
        count_distinct_with_null("sku_id").alias("skus"),
    ]
    return (
        sales_counts.groupBy(*PAIR_KEY)
        .agg(*coverage_aggs)
        .agg(*distinct_counts, F.count("*").alias("pairs"), *coverage_aggs)
    )


def null_counts(sales_counts: DataFrame) -> DataFrame:
    """Summarize ``sales_tallies`` in one row with the null count of each sales column, as ``null_<column>``."""
    null_exprs = {
        name: F.when(F.isnull(name), F.col("rows")) for name in (*PAIR_KEY, "units")
    } | {"sale_date": "undated_rows"}
    return sales_counts.agg(
        *[total(expr).alias(f"null_{name}") for name, expr in null_exprs.items()]
    )


def units_stats(sales_counts: DataFrame) -> DataFrame:
    """Summarize ``sales_tallies`` in one row with exact distribution statistics for non-null daily units."""
    return quantiles.summarize_histogram(
        sales_counts.groupBy(F.col("units").alias("value")).agg(
            F.sum("rows").alias("frequency")
        ),
        mean=quantiles.mean(),
        median=quantiles.median(),
        std=quantiles.standard_deviation(),
        min=F.min("value"),
        max=F.max("value"),
        p95=quantiles.quantile(0.95),
        p99=quantiles.quantile(0.99),
    )


def weekly_overview(weekly: DataFrame) -> DataFrame:
    """Return one row with the row count, first and last week, and distinct counts of weeks, stores and products."""
    return weekly.agg(
        F.count("*").alias("row_count"),
        F.min("week").alias("first_week"),
        F.max("week").alias("last_week"),
        count_distinct_with_null("week").alias("weeks"),
        count_distinct_with_null("store_id").alias("stores"),
        count_distinct_with_null("sku_id").alias("skus"),
    )


def weekly_summary(weekly: DataFrame) -> DataFrame:
    """Combine ``weekly_overview`` with distribution statistics for the weekly units."""
    summary_df = cross_join_summaries(
        weekly_overview(weekly), quantiles.describe_column(weekly, "weekly_units")
    )
    coverage_cols = [
        "row_count",
        "null_count",
        "first_week",
        "last_week",
        "weeks",
        "stores",
        "skus",
    ]
    renamed_df = summary_df.withColumnsRenamed(
        {name: f"{name}_units" for name in ("mean", "std", "min", "max")}
    )
    return renamed_df.select(
        *coverage_cols,
        "mean_units",
        "std_units",
        "min_units",
        "p25",
        "p50",
        "p75",
        "max_units",
    )


def value_counts(df: DataFrame, *columns: str) -> DataFrame:
    """Count the rows per distinct value of each column. The columns must share a data type."""
    unpivoted_df = df.unpivot([], list(columns), "attribute", "attribute_value")
    return unpivoted_df.groupBy("attribute", "attribute_value").agg(
        F.count("*").alias("row_count")
    )


def stock_without_sales(inventory: DataFrame, daily: DataFrame) -> DataFrame:
    """Return the distinct inventory pairs that have no sales rows. Null join keys never match."""
    return distinct_pairs(inventory).join(
        distinct_pairs(daily), list(PAIR_KEY), "left_anti"
    )


def summarize_pair_counts(
    daily: DataFrame,
    inventory: DataFrame,
    possible_pairs: int = defaults.POSSIBLE_PAIRS,
) -> DataFrame:
    """Return one row with the counts of inventory pairs, inventory pairs without sales, and all possible pairs."""
    return cross_join_summaries(
        distinct_pairs(inventory).agg(F.count("*").alias("pairs")),
        stock_without_sales(inventory, daily).agg(
            F.count("*").alias("pairs_without_sales")
        ),
    ).withColumn("possible_pairs", F.lit(possible_pairs).cast("bigint"))


def table_shape(sheet: DataFrame) -> DataFrame:
    """Return one row with a sheet's row count and column count, excluding ``sheet_row``."""
    return sheet.agg(
        F.count("*").alias("rows"),
        F.lit(len(sheet.drop("sheet_row").columns)).alias("columns"),
    )


def _unpivot_metrics(section: str, summary: DataFrame) -> DataFrame:
    metric_structs = [
        F.struct(
            F.lit(name).alias("metric"),
            (F.lit(None) if dtype == "date" else F.col(name))
            .cast("double")
            .alias("number_value"),
            (F.col(name) if dtype == "date" else F.lit(None))
            .cast("date")
            .alias("date_value"),
        )
        for name, dtype in summary.dtypes
    ]
    return summary.select(
        F.lit(section).alias("section"), F.inline(F.array(*metric_structs))
    )


def profile(
    daily: DataFrame,
    sheets: dict[str, DataFrame],
    possible_pairs: int = defaults.POSSIBLE_PAIRS,
) -> DataFrame:
    """Profile the raw inputs, returning one row per ``section`` and ``metric``. The sales are scanned only once."""
    sales_counts = checkpoint(sales_tallies(daily), "sales-tallies")
    summaries = [
        ("daily_sales", sales_overview(sales_counts)),
        ("daily_sales", null_counts(sales_counts)),
        ("units", units_stats(sales_counts)),
        *[(name, table_shape(sheet)) for name, sheet in sheets.items()],
        (
            "opening_inventory",
            summarize_pair_counts(
                sales_counts, sheets["opening_inventory"], possible_pairs
            ),
        ),
    ]
    return union_by_name(
        _unpivot_metrics(section, summary) for section, summary in summaries
    )
