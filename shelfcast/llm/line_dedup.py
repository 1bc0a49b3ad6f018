"""Deduplicate lines across documents to remove boilerplate such as menus, notices and licence text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once
from shelfcast.llm.rows import hint_sort_merge, stored
from shelfcast.llm.text import ascii_lower, lines, null_to_empty, strip
from shelfcast.operators.frames import lookup

MIN_LINE_CHARS = 10
MIN_DOCUMENTS = 2

# Use two 64-bit hashes: a single hash would produce thousands of collisions on a trillion lines.
_LINE_KEY = ("line_hash", "line_check")
_ROW_KEY = ("doc_id", "text_hash")


def _hash_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    exploded = texts.select(
        *_ROW_KEY, F.posexplode(lines("text")).alias("position", "line")
    )
    long_lines = exploded.withColumn("line", strip(F.col("line"))).filter(
        F.length("line") >= min_chars
    )
    return long_lines.withColumn("key", ascii_lower(F.col("line"))).select(
        *_ROW_KEY,
        "position",
        F.xxhash64("key").alias("line_hash"),
        F.xxhash64(F.lit(1), "key").alias("line_check")
    )


def _positions_to_drop(line_hashes: DataFrame, min_documents: int) -> DataFrame:
    line_stats = line_hashes.groupBy(*_LINE_KEY).agg(
        F.count_distinct(F.struct("doc_id")).alias("n_documents"),
        F.min("doc_id").alias("owner"),
    )
    common_lines = stored(
        line_stats.filter(F.col("n_documents") >= min_documents), "common-lines"
    )
    duplicates = line_hashes.join(
        hint_sort_merge(common_lines), list(_LINE_KEY)
    ).filter(~F.equal_null("doc_id", "owner"))
    return duplicates.groupBy(*_ROW_KEY).agg(F.collect_set("position").alias("dropped"))


def drop_repeated_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    min_chars: int = MIN_LINE_CHARS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Remove lines duplicated across documents, returning ``doc_id, text, n_lines, dropped_lines`` per row.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line with at least
    ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only in the
    document with the smallest id, where all its occurrences are kept. ``text`` is the remaining text
    and ``dropped_lines`` holds the zero-based positions of the removed lines.

    A null or empty text counts as one empty line. Rows with the same id count as one document, but all
    are returned. Rows with a null id count as one document that sorts last. Texts and lines are never
    truncated for comparison. Empty input returns an empty DataFrame. Other columns are not read.

    Only hashes are counted, with map-side partial aggregation, and adaptive query execution handles join
    skew from very common lines. The texts are shuffled once, by id, to join with their dropped positions.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"), null_to_empty(text_col).alias("text")
    )
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    line_hashes = stored(_hash_lines(texts, min_chars), "line-hashes")
    dropped_positions = stored(
        _positions_to_drop(line_hashes, min_documents), "dropped-lines"
    )

    marked = lookup(
        texts, hint_sort_merge(dropped_positions), *_ROW_KEY, match_nulls=True
    ).select(
        "doc_id",
        evaluate_once(lines("text")).alias("lines"),
        F.sort_array(F.coalesce("dropped", F.array())).alias("dropped"),
    )
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    return marked.select(
        "doc_id",
        F.array_join(
            F.transform(kept_positions, lambda position: F.get("lines", position)), "\n"
        ).alias("text"),
        F.size("lines").cast("bigint").alias("n_lines"),
        F.col("dropped").alias("dropped_lines"),
    )
