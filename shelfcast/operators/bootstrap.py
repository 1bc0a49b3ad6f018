"""Bootstrap confidence interval for a profit gain, computed by resampling stores."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import total
from shelfcast.operators.frames import cross_join_summaries
from shelfcast.operators.quantiles import histogram, quantile, summarize_histogram
from shelfcast.scratch import checkpoint


def _sample_block_draw_counts(
    gain_cents: DataFrame, replicates: int, seed: int
) -> DataFrame:
    """Sample the number of ``draws`` that each replicate takes from each ``block``."""
    sizes = dict(sorted(gain_cents.groupBy("block").count().collect())) or {0: 1}
    n_stores = sum(sizes.values())
    draws = np.random.default_rng(seed).multinomial(
        n_stores, np.array(list(sizes.values())) / n_stores, replicates
    )
    return gain_cents.sparkSession.createDataFrame(
        pa.table({"block": list(sizes), "draws": list(draws.T.astype(np.int32))})
    )


def bootstrap_gain_interval(
    gains: DataFrame,
    confidence: float = 0.95,
    replicates: int = 2000,
    block_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return a single row with the total ``profit_gain`` across stores and its bootstrap confidence interval.

    Stores are hashed into blocks of about ``block_size``. A multinomial sample sets how many stores
    each replicate takes from each block, and each block then resamples locally. This is equivalent to
    the standard bootstrap at any size, but individual draws are never shuffled. Draws are either
    seeded or hashed from their position, so reruns and task retries are deterministic.
    """
    gain_cents = checkpoint(
        gains.select("store_id", F.rint(F.col("profit_gain") * 100).alias("cents")),
        "store-gains",
    )
    block_count = max(1, math.ceil(gain_cents.count() / block_size))
    n_partitions = min(
        block_count, 4 * gain_cents.sparkSession.sparkContext.defaultParallelism
    )
    gain_cents = gain_cents.withColumn(
        "block", F.pmod(F.xxhash64("store_id"), F.lit(block_count))
    )
    blocks = (
        gain_cents.repartition(n_partitions, "block")
        .groupBy("block")
        .agg(F.sort_array(F.collect_list("cents")).alias("members"))
        .join(_sample_block_draw_counts(gain_cents, replicates, seed), "block")
    )
    sample_index = F.pmod(
        F.xxhash64(F.lit(seed), "block", "replicate", "draw"), F.size("members")
    ).cast("int")
    totals = (
        blocks.select(
            "block", "members", F.posexplode("draws").alias("replicate", "count")
        )
        .filter(F.col("count") > 0)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), F.col("count"))))
        .groupBy("replicate")
        .agg((F.sum(F.get("members", sample_index)) / 100).alias("gain"))
    )
    tail = (1 - confidence) / 2
    observed = gain_cents.agg(
        F.count("*").alias("stores"),
        F.count_if(F.col("cents") > 0).alias("better_stores"),
        (total("cents") / 100).alias("total_gain"),
    )
    return cross_join_summaries(
        observed,
        summarize_histogram(
            histogram(totals, "gain"),
            gain_low=quantile(tail),
            gain_high=quantile(1 - tail),
        ),
    )
