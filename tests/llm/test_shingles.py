"""Test shared-shingle counting across many shards. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from shelfcast.llm import jaccard_join
from shelfcast.llm.shingles import set_summary, count_shared_shingles
from tests.compare import values


def words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(count))


@pytest.mark.parametrize("bits", [32, 64])
def test_reports_only_shared_shingles_and_counts_duplicates_once(spark, bits):
    overlapping_text = f"{words('a', 10)} {words('b', 90)}"
    texts = [
        words("a", 100),
        overlapping_text,
        overlapping_text,
        words("c", 100),
        words("c", 100),
        words("d", 100),
        "",
    ]
    docs_df = spark.range(len(texts), numPartitions=len(texts)).withColumn(
        "text", F.lit(texts)[F.col("id")]
    )
    tags_df = docs_df.select(
        "id", F.shiftright(set_summary("text", 5).tag, 64 - bits).alias("tag")
    )
    shared_counts_df = count_shared_shingles(docs_df, 5, 576, bits, shard_shingles=40)
    assert values(tags_df.join(shared_counts_df, "tag"), "id", "n_shared") == [
        (0, 6),
        (1, 6),
        (2, 6),
    ]


def test_truncated_tag_collisions_do_not_lose_matches(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "tag_bits", lambda n_sets: 8)
    rows = [(i, words(f"w{i // 2}-", 40 + i % 2)) for i in range(600)]
    groups_df = jaccard_join.find_near_duplicate_groups(
        spark.createDataFrame(rows, "doc_id bigint, text string")
    )
    assert values(groups_df, "doc_id", "component_id") == [
        (i, i - i % 2) for i in range(600)
    ]
