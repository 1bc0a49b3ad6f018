"""Generic DataFrame utilities shared by the other operators."""

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.numeric import all_not_null
from shelfcast.scratch import checkpoint


def _skew_safe_join(
    df: DataFrame, right_df: DataFrame, key_cols: Sequence[str], how: str
) -> DataFrame:
    """Run a null-safe join that tolerates skewed keys in ``df``.

    No broadcast hint is set: Spark broadcasts ``right_df`` when its size is below the session's
    threshold. Otherwise, the null-safe condition forces a dedicated shuffle on both sides, which
    adaptive query execution (AQE) requires in order to split a skewed partition.
    """
    aliases = {name: f"joined_{name}" for name in key_cols}
    join_conditions = [F.equal_null(name, alias) for name, alias in aliases.items()]
    return df.join(right_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def lookup(
    df: DataFrame, lookup_df: DataFrame, *key_cols: str, match_nulls: bool = False
) -> DataFrame:
    """Left-join the columns of ``lookup_df``, which must have at most one row per key."""
    return _skew_safe_join(
        df,
        lookup_df if match_nulls else lookup_df.filter(all_not_null(*key_cols)),
        key_cols,
        "left",
    )


def lookup_aggregate(df: DataFrame, summary_df: DataFrame, *key_cols: str) -> DataFrame:
    """Eagerly checkpoint an aggregate of a large dataset, such as one row per product, and join it with ``lookup``.

    Spark cannot estimate in advance that the aggregate is small, and would start shuffling ``df``
    on a low-cardinality key. Once materialized, it has a known size and is broadcast if small enough.
    """
    return lookup(df, checkpoint(summary_df, "summary"), *key_cols)


def anti_join(df: DataFrame, right_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows whose key is not in ``right_df``, which should have at most one row per key."""
    return _skew_safe_join(df, right_df.select(*key_cols), key_cols, "left_anti")


def semi_join(df: DataFrame, right_df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the rows whose key is in ``right_df``, which should have few rows per key."""
    return _skew_safe_join(df, right_df.select(*key_cols), key_cols, "left_semi")


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the full row with the greatest ``order_cols``; nulls sort lowest.

    Uses an aggregate rather than a window so that duplicates of a hot key are combined before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *value_cols)).alias("latest")
    )
    return latest_df.select(
        *[name if name in key_cols else f"latest.{name}" for name in df.columns]
    )


def compute_partition_count(df: DataFrame, n_rows: int, rows_per_task: int) -> int:
    """Return the number of partitions needed for ``rows_per_task`` rows each.

    If that would leave cores idle, use smaller partitions, down to about 1/20 of that size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(n_rows / rows_per_task), min(cores, 20 * n_rows // rows_per_task + 1)
    )


def repartition_by_row_count(
    df: DataFrame, rows_per_task: int, *key_cols: str
) -> DataFrame:
    """Repartition small but compute-intensive rows by row count, with at least one partition per core."""
    num_partitions = max(
        math.ceil(df.count() / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return df.repartition(num_partitions, *key_cols)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row DataFrames with different columns into one row."""
    combined_df = union_by_name(summaries)
    return combined_df.agg(*[F.max(name).alias(name) for name in combined_df.columns])


def expand_variants(df: DataFrame, variants: Sequence[dict]) -> DataFrame:
    """Replicate each row once per variant, adding the variant's entries as columns."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return df.select("*", F.inline(F.array(*structs)))


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.range(0).select().to(StructType.fromDDL(schema)).filter(F.lit(False))


def literal_dataframe(spark: SparkSession, rows: Sequence[dict]) -> DataFrame:
    """Create a small DataFrame from literal rows without using a Python worker."""
    return expand_variants(spark.range(1, numPartitions=1).select(), rows)


def aggregate_variants(
    df: DataFrame, variants: Sequence[dict], *aggregates: Column
) -> DataFrame:
    """Aggregate per variant, returning a row even for variants with no input rows.

    Each variant is padded with one row whose other columns are all null, so the aggregates must ignore nulls.
    """
    return (
        union_by_name([df, literal_dataframe(df.sparkSession, variants)])
        .groupBy(*variants[0])
        .agg(*aggregates)
    )
