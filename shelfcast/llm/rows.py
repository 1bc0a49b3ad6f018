"""DataFrame helpers shared by the text operators."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.text import null_to_empty
from shelfcast.scratch import checkpoint

# Default limit on the number of labelled documents used to fit a model.
MAX_LABELLED = 20_000

# Maximum number of ``row_key`` values (16 bytes each) to broadcast.
MAX_BROADCAST_KEYS = 500_000

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Session config for text jobs: executors delete a query's shuffle files as soon as it finishes.
SESSION_SETTINGS = {_SHUFFLE_CLEANUP_KEY: "true"}


def spare_name(stem: str) -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"{stem}_{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Checkpoint ``rows`` and have executors delete the upstream shuffle files.

    Those files are never read again, and a multi-step job would otherwise accumulate them. If the session
    explicitly sets the option in ``SESSION_SETTINGS``, to either value, that setting is respected. Otherwise
    it is enabled on the session for the duration of the write, since Spark has no per-query equivalent.
    """
    conf = rows.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_KEY, None) is not None:
        return checkpoint(rows, purpose)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        return checkpoint(rows, purpose)
    finally:
        conf.unset(_SHUFFLE_CLEANUP_KEY)


def row_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes rows with the same id but different text."""
    return F.struct(
        F.xxhash64(id_col).alias("id_hash"), F.xxhash64(text_col).alias("text_hash")
    )


def hint_sort_merge(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, which can spill to disk, for a join side that grows with the corpus."""
    return df.hint("merge")


def prepare_filter_keys(keys: DataFrame) -> DataFrame:
    """Prepare checkpointed ``row_key`` values for filtering texts with a semi or anti join.

    Counts the keys and broadcasts them if they fit, so no text is shuffled. Otherwise hints a sort-merge join.
    """
    return (
        F.broadcast(keys)
        if keys.count() <= MAX_BROADCAST_KEYS
        else hint_sort_merge(keys)
    )


def sample_labelled_docs(
    docs: DataFrame, flags: DataFrame, limit: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``doc_id, flags, text`` for at most ``limit`` labelled documents, sampled by a hash of the id.

    ``flags`` has the id column and Boolean label columns, which are returned as one array. Conflicting labels
    for an id resolve to true, and an id with several texts uses the lexicographic maximum. Null ids never match.
    """
    flag_array = F.array(
        *[
            F.max(flags[name].cast("boolean"))
            for name in flags.columns
            if name != id_col
        ]
    )
    labels = flags.groupBy(F.col(id_col).alias("doc_id")).agg(flag_array.alias("flags"))
    texts = docs.select(
        F.col(id_col).alias("doc_id"), null_to_empty(text_col).alias("text")
    )
    usable_labels = labels.filter(F.size(F.array_compact("flags")) > 0).join(
        texts.select("doc_id"), "doc_id", "left_semi"
    )
    usable_labels = stored(usable_labels, "usable-labels")
    # Pre-filter by hash bucket, or every task would return its own top ``limit`` rows.
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(max(usable_labels.count(), 1)))
    sampled_labels = (
        usable_labels.filter(bucket < 1.1 * limit + 1000)
        .orderBy(bucket, "doc_id")
        .limit(limit)
    )
    sample = texts.join(F.broadcast(sampled_labels), "doc_id")
    return sample.groupBy("doc_id", "flags").agg(F.max("text").alias("text"))
