"""Token counts, computed once per text and tokenizer and cached in a table."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import split_batches
from shelfcast.llm.rows import hint_sort_merge, stored
from shelfcast.llm.tokenizer import TokenizerFile, sanitize_text
from shelfcast.operators.frames import lookup
from shelfcast.sources.tables import Table

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens bigint"


def _count_text_tokens(texts_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.encoder()
        for batch in split_batches(batches):
            n_tokens = pc.list_value_length(encode(batch["text"])).cast(pa.int64())
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": n_tokens})

    return texts_df.select("digest", "text").mapInArrow(
        count_partition, "digest binary, n_tokens bigint"
    )


def count_tokens(
    docs_df: DataFrame,
    tokenizer: TokenizerFile,
    cache_dir: str,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, using the cache table in ``cache_dir``.

    The cache key is the SHA-256 of the normalized text and the tokenizer version, so an edited text
    or a new vocabulary is a cache miss. Normalization is limited to ``sanitize_text``, since anything
    more would change the count. Misses are deduplicated, encoded once and appended to the cache; an
    interrupted run appends nothing. If there are no misses, no text is shuffled.

    Null text is treated as empty and has no tokens, and long text is not truncated. Duplicate rows and
    null ids are preserved, empty input gives empty output, and other columns are not read.
    """
    cache = Table(docs_df.sparkSession, str(cache_dir), CACHE_SCHEMA)
    matches_tokenizer = F.col("tokenizer") == tokenizer.version
    texts_df = docs_df.select(
        F.col(id_col).alias("doc_id"), sanitize_text(text_col).alias("text")
    )
    # "holder" (a hash of the id) salts the join key so that duplicates of one text spread across tasks.
    texts_df = texts_df.withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "holder": F.xxhash64("doc_id")}
    )
    keys_df = stored(
        texts_df.withColumn("n_bytes", F.octet_length("text").cast("bigint")).drop(
            "text"
        ),
        "text-digests",
    )

    distinct_keys_df = keys_df.groupBy("digest").agg(F.min("holder").alias("holder"))
    misses_df = stored(
        distinct_keys_df.join(
            cache.read().filter(matches_tokenizer), "digest", "left_anti"
        ),
        "uncounted-texts",
    )
    if not misses_df.isEmpty():
        uncached_df = texts_df.join(
            hint_sort_merge(misses_df), misses_df.columns, "left_semi"
        ).dropDuplicates(misses_df.columns)
        cache.append(
            _count_text_tokens(uncached_df, tokenizer).withColumn(
                "tokenizer", F.lit(tokenizer.version)
            )
        )

    # Deduplicate, since concurrent runs may have appended a count for the same text.
    counts_df = (
        cache.read().filter(matches_tokenizer).select("digest", "n_tokens").distinct()
    )
    return lookup(keys_df, counts_df, "digest").select("doc_id", "n_bytes", "n_tokens")
