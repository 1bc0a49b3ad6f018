"""Distributed ranks and running totals that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.frames import lookup
from shelfcast.scratch import checkpoint


def top_n_rows(
    df: DataFrame, order_by: Sequence[Column | str], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows sorted by ``order_by``, with a 1-based rank prepended as ``rank_col``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amounts: dict[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add a running total for each of ``amounts``, sorted by ``order_by`` within each ``by`` group.

    ``order_by`` must have no ties. Sum ``lit(1)`` to get a rank.

    The rows are range-partitioned into roughly equal sizes, so a large group spans many partitions.
    Each partition computes local running totals and adds the total of the preceding partitions as an offset.
    """
    partitioned_df = df.repartitionByRange(*by, *order_by).withColumns(
        {"block": F.spark_partition_id(), **amounts}
    )
    # Range boundaries are sampled, so checkpoint to ensure both passes read the same partitions.
    checkpointed_df = checkpoint(partitioned_df, "ranked-blocks")

    offset_window = (
        Window.partitionBy(*by)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = checkpointed_df.groupBy(*by, "block").agg(
        F.struct(
            *[
                F.zeroifnull(F.sum(F.sum(name)).over(offset_window)).alias(name)
                for name in amounts
            ]
        ).alias("start")
    )
    running_window = (
        Window.partitionBy(*by, "block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col(f"start.{name}") + F.sum(name).over(running_window)
        for name in amounts
    }
    return (
        lookup(checkpointed_df, offsets_df, *by, "block", match_nulls=True)
        .withColumns(running_totals)
        .drop("block", "start")
    )
