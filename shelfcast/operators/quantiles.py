"""Exact quantiles computed from histograms.

Rows are first reduced to a histogram with one row per group and distinct value. This benefits from
map-side partial aggregation regardless of group size, and only the histogram is sorted. The approach
suits units and other discrete values: integers whose absolute values sum to S have at most about
2 * sqrt(S) distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total


def histogram(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``frequency`` of each ``value`` of a column per group, including null."""
    return df.groupBy(*by, F.col(column).alias("value")).agg(
        F.count("*").alias("frequency")
    )


def summarize_histogram(
    counted: DataFrame, by: Sequence[str] = (), **statistics: Column
) -> DataFrame:
    """Aggregate a histogram to one row per group, with statistics from this module aliased to their keyword names."""
    group_window = Window.partitionBy(*by)
    non_null_frequency = F.when(F.isnotnull("value"), F.col("frequency"))
    cumulative_df = counted.withColumns(
        {
            "rows_through": F.sum(non_null_frequency).over(
                group_window.orderBy("value")
            ),
            "group_rows": F.sum(non_null_frequency).over(group_window),
            "group_sum": F.sum(F.col("value").cast("double") * non_null_frequency).over(
                group_window
            ),
        }
    )
    return cumulative_df.groupBy(*by).agg(
        *[statistic.alias(name) for name, statistic in statistics.items()]
    )


def _quantile_position(fraction: float) -> Column:
    if not 0 <= fraction <= 1:
        raise ValueError(f"A quantile lies between 0 and 1, not at {fraction}.")
    return F.floor((F.col("group_rows") - 1) * fraction + 0.5)


def _value_at(position: Column) -> Column:
    return F.min(F.when(F.col("rows_through") > position, F.col("value")))


def quantile(fraction: float) -> Column:
    """Return the observed value at the quantile's position, rounded half up, without interpolation."""
    return _value_at(_quantile_position(fraction))


def sum_above_quantile(fraction: float, amount: Column | int = 1) -> Column:
    """Sum ``amount`` over the rows strictly above a quantile. By default, count those rows."""
    is_above = F.col("rows_through") - F.col("frequency") > _quantile_position(fraction)
    return total(F.when(is_above, F.col("frequency") * amount))


def median() -> Column:
    """Return the middle value, or the mean of the two middle values for an even count."""
    return (
        _value_at(F.floor((F.col("group_rows") - 1) / 2)).cast("double") + quantile(0.5)
    ) / 2


def non_null_count() -> Column:
    """Count the rows with a non-null value."""
    return F.zeroifnull(F.max("group_rows"))


def null_count() -> Column:
    return total("frequency") - non_null_count()


def mean() -> Column:
    return F.max(F.col("group_sum") / F.col("group_rows"))


def standard_deviation() -> Column:
    """Return the sample standard deviation, or null for fewer than two values."""
    deviation = F.col("value") - F.col("group_sum") / F.col("group_rows")
    return F.sqrt(
        F.try_divide(
            F.sum(deviation * deviation * F.col("frequency")), non_null_count() - 1
        )
    )


def describe_histogram(counted: DataFrame, **extra_statistics: Column) -> DataFrame:
    """Return one row with a histogram's count, null count, mean, standard deviation, min, max and quartiles."""
    return summarize_histogram(
        counted,
        count=non_null_count(),
        null_count=null_count(),
        mean=mean(),
        std=standard_deviation(),
        min=F.min("value"),
        p25=quantile(0.25),
        p50=quantile(0.5),
        p75=quantile(0.75),
        max=F.max("value"),
        **extra_statistics,
    )


def describe_column(df: DataFrame, column: str) -> DataFrame:
    return describe_histogram(histogram(df, column))
