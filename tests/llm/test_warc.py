"""Tests for the WARC format, the WARC data source and the page archive. All pages and URLs are synthetic."""

import gzip
import hashlib
import io

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import datasource
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.llm import jobs
from shelfcast.llm.page_archive import archive_pages, list_archived_pages
from shelfcast.llm.warc_format import (
    CORRUPTION_ERRORS,
    MalformedWarcError,
    format_record,
    gzip_member,
    open_range,
    read_records,
)
from shelfcast.llm.warc_source import WarcReader, read_warc, write_warc
from tests.compare import records, values
from tests.llm.samples import (
    sort_rows,
    make_random_text,
    table,
    add_conflicting_columns,
    write_table,
)

PAGE_TYPES = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
RECORD_TYPES = {
    "record_type": pa.string(),
    "target_uri": pa.string(),
    "payload": pa.binary(),
}

# Handwritten to mimic another tool's output: an older WARC version, a folded header line and mixed-case header names.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: one\r\n two\r\nContent-Length: 4\r\n\r\ninfo\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://example.com/\r\n"
    b"Content-Type: application/http;msgtype=response\r\nCONTENT-LENGTH: 48\r\n\r\n"
    b"HTTP/1.1 404 Gone\r\nA: 1\r\nA: 2\r\n\r\n\r\n\r\nWARC/1.0\r\n\xff\r\n\r\n",
]
COMPRESSION_MODES = {
    "plain": b"".join,
    "gzipped whole": lambda parts: gzip.compress(b"".join(parts)),
    "gzipped by record": lambda parts: b"".join(map(gzip.compress, parts)),
    "sized members": lambda parts: b"".join(gzip_member(part, 6) for part in parts),
}


def parse_warc(data: bytes, predicate=lambda record: True) -> list[dict]:
    return list(read_records(io.BytesIO(data), predicate, with_payload=True))


def parse_warc_ranges(
    data: bytes, range_bytes: int, predicate=lambda record: True
) -> list[list[dict]]:
    file, size = io.BytesIO(data), len(data)
    streams = (
        open_range(file, size, start, min(start + range_bytes, size))
        for start in range(0, size, range_bytes)
    )
    return [
        list(read_records(stream, predicate, with_payload=True)) for stream in streams
    ]


@pytest.mark.parametrize("packing", COMPRESSION_MODES)
def test_reads_third_party_files_and_rejects_truncated_files(packing):
    data = COMPRESSION_MODES[packing](THIRD_PARTY_RECORDS)
    info, response = parse_warc(data)
    assert (info["record_type"], info["headers"], info["payload"]) == (
        "warcinfo",
        {"x-note": "one two"},
        b"info",
    )
    assert (response["http_status"], response["http_headers"]) == (404, {"a": "1, 2"})
    assert response["payload"] == b"\r\n\r\nWARC/1.0\r\n\xff"
    assert parse_warc(data, lambda record: record["record_type"] == "response") == [
        response
    ]
    for is_selected in (True, False):
        with pytest.raises((MalformedWarcError, EOFError)):
            parse_warc(data[:-12], lambda record, is_selected=is_selected: is_selected)


@pytest.mark.parametrize("packing", COMPRESSION_MODES)
def test_byte_ranges_of_any_size_read_each_record_exactly_once(packing):
    payloads = [
        b"",
        b"\r\n\r\n",
        b"\x1f\x8b\x08" * 9,
        gzip.compress(make_random_text(1, 200).encode()),
        b"WARC/1.1\r\n",
    ]
    parts = [
        *THIRD_PARTY_RECORDS,
        *[format_record({"payload": payload}) for payload in payloads],
        *THIRD_PARTY_RECORDS,
    ]
    data = COMPRESSION_MODES[packing](parts)
    for range_bytes in (1, 2, 7, 64, 500, len(data) - 1, len(data)):
        assert sum(parse_warc_ranges(data, range_bytes), []) == parse_warc(data)
    assert max(map(len, parse_warc_ranges(data, 7))) == (
        len(parts) if packing == "gzipped whole" else 1
    )


@pytest.mark.parametrize(
    "pack",
    [bytes, lambda part: gzip.compress(part, 0), lambda part: gzip_member(part, 0)],
)
def test_range_starting_inside_nested_warc_raises(pack):
    nested_warc = b"".join(map(pack, THIRD_PARTY_RECORDS))
    data = pack(format_record({"record_type": "resource", "payload": nested_warc}))
    assert [record["payload"] for record in parse_warc_ranges(data, len(data))[0]] == [
        nested_warc
    ]
    for is_selected in (True, False):
        with pytest.raises(CORRUPTION_ERRORS):
            parse_warc_ranges(
                data, 100, lambda record, is_selected=is_selected: is_selected
            )


def test_rejects_file_truncated_at_record_boundary():
    size = len(b"".join(THIRD_PARTY_RECORDS))
    with pytest.raises(MalformedWarcError, match="shorter"):
        list(
            read_records(
                open_range(io.BytesIO(THIRD_PARTY_RECORDS[0]), size, 0, size),
                lambda record: True,
                True,
            )
        )


def test_large_file_is_split_across_tasks_and_filtered_on_unselected_columns(
    spark, tmp_path
):
    rows = [
        {"record_id": f"{i:03d}", "http_status": (200, 404)[i % 2], "payload": b"x" * i}
        for i in range(300)
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(
        COMPRESSION_MODES["gzipped by record"](map(format_record, rows))
    )
    condition = (F.col("http_status") == 200) & (F.length("payload") >= 10)
    result_df = read_warc(
        spark,
        tmp_path,
        condition,
        ["record_id"],
        partition_bytes=8000,
        split_bytes=4000,
    )
    actual = values(result_df.withColumn("task", F.spark_partition_id()))
    assert [record_id for record_id, _ in actual] == [
        row["record_id"] for row in rows[10::2]
    ]
    assert len({partition_id for _, partition_id in actual}) > 3


def test_filtered_out_payload_is_not_decompressed():
    members = [
        gzip_member(
            format_record(
                {
                    "record_type": record_type,
                    "payload": make_random_text(0, 50_000).encode(),
                }
            ),
            6,
        )
        for record_type in ("resource", "response")
    ]
    # The first payload is deliberately corrupted.
    corrupted = members[0][:20_000] + b"\xff" * 100 + members[0][20_100:] + members[1]
    assert [
        record["record_type"]
        for record in parse_warc(
            corrupted, lambda record: record["record_type"] != "resource"
        )
    ] == ["response"]


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path, capsys):
    uris = ["http://a.example/x", "http://b.example/y.html", None]
    rows = [
        (record_type, uri, b"x" * size)
        for record_type in ("request", "response", None)
        for size, uri in enumerate(uris)
    ]
    input_df = table(spark, RECORD_TYPES, rows).selectExpr(
        "*", "bigint(length(payload)) AS payload_bytes"
    )
    write_warc(input_df.coalesce(2), tmp_path, file_bytes=200, gzip_level=0)
    conditions = [
        "record_type IN ('response', NULL) AND target_uri LIKE 'http://a%'",
        "record_type != 'request' AND NOT target_uri LIKE '%.html'",
        "NOT record_type <=> 'request' AND payload_bytes >= 1 AND length(payload) < 2",
        "record_type IS NULL AND target_uri LIKE '%example%'",
    ]
    for condition in conditions:
        result_df = read_warc(spark, tmp_path, condition, input_df.columns)
        assert values(result_df) == values(input_df.filter(condition)) != []
    result_df.explain()
    plan = capsys.readouterr().out
    assert (
        "BatchScan warc" in plan and "Filter (" not in plan
    ), "the scan alone must apply conditions on headers"

    unfiltered_df = read_warc(spark, tmp_path, columns=["record_type"])
    union_df = unfiltered_df.filter("record_type = 'request'").union(
        unfiltered_df.filter("record_type = 'response'")
    )
    assert (union_df.count(), unfiltered_df.count()) == (6, 9)


def test_partitioning_packs_files_by_size_and_prunes_unlisted_and_nonmatching_files(
    spark, tmp_path
):
    def get_partition_sizes(*filters: datasource.Filter, **options) -> list[int]:
        reader = WarcReader(
            {"path": tmp_path.as_uri(), **options},
            StructType.fromDDL("record_type string"),
        )
        assert not reader.pushFilters(list(filters))
        return [len(partition.value) for partition in reader.partitions()]

    rows = [
        (record_type, None, b"x" * 1000)
        for record_type in ["response"] * 4 + ["metadata"] * 2
    ]
    write_warc(
        table(spark, RECORD_TYPES, rows).coalesce(1),
        tmp_path / "ours",
        file_bytes=1,
        gzip_level=0,
    )
    (tmp_path / "ours" / "part-of-a-lost-task.warc").write_bytes(THIRD_PARTY_RECORDS[0])
    assert (
        get_partition_sizes(),
        get_partition_sizes(partitionBytes=2100),
        get_partition_sizes(minPartitions=7),
    ) == ([6], [2, 2, 2], [1] * 6)
    assert get_partition_sizes(datasource.EqualTo(("record_type",), "metadata")) == [2]
    (tmp_path / "theirs.warc").write_bytes(THIRD_PARTY_RECORDS[0])
    assert get_partition_sizes(datasource.EqualTo(("record_type",), "metadata")) == [3]


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("stands for a lost executor")

    input_df = spark.range(30_000, numPartitions=1).selectExpr(
        "string(id) AS record_id"
    )
    write_warc(
        input_df.mapInArrow(fail_first_attempt, input_df.schema),
        tmp_path,
        file_bytes=100_000,
        gzip_level=0,
    )
    assert values(read_warc(spark, tmp_path, columns=["record_id"])) == values(input_df)


def test_pages_round_trip_with_revisits(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_html = "\r\n\r\nWARC/1.1\r\n" + make_random_text(0, 300_000)
    pages = [
        (1, "http://example.com/é", large_html),
        (9, None, large_html),
        (9, None, large_html),
        (None, "", large_html),
    ]
    pages += [
        (3, "u\r\nWARC-Type: forged", small_html),
        (4, "u", small_html),
        (5, "u", None),
        (6, "u", ""),
        (7, "u", long_html),
    ]
    archive_pages(add_conflicting_columns(table(spark, PAGE_TYPES, pages)), tmp_path)

    expected = []
    for page_id, url, html in pages:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 9)
            if html == large_html and page_id != 9
            else ("response", None)
        )
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                len(payload),
                digest,
                *type_and_ref,
                url and url.replace("\r\n", "%0D%0A"),
            )
        )
    assert values(list_archived_pages(spark, tmp_path)) == sort_rows(expected)

    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("*.warc.gz")
    )
    assert decompressed.count(large_html.encode()) == 2
    for revisit in records(read_warc(spark, tmp_path, "record_type = 'revisit'")):
        assert (
            revisit["payload"] == b""
            and dict(revisit["http_headers"])["content-length"] == "1000"
        )
        assert dict(revisit["headers"])["warc-profile"].endswith(
            "identical-payload-digest"
        )


def test_rerun_is_idempotent_and_new_pages_are_deduplicated_against_archive(
    spark, tmp_path
):
    def run_job(pages: list[tuple]) -> list[tuple]:
        archived_df = jobs.page_archive(
            spark, write_table(tmp_path, "pages", PAGE_TYPES, pages), tmp_path / "out"
        )
        return values(
            archived_df, "page_id", "record_type", "refers_to", "payload_bytes"
        )

    large_html = "x" * 1000
    pages = [
        (2, "u", large_html),
        (5, "u", large_html),
        (7, None, None),
        (7, None, None),
    ]
    expected = [
        (2, "revisit", 5, 1000),
        (5, "response", None, 1000),
        *[(7, "response", None, 0)] * 2,
    ]
    assert run_job(pages) == expected
    files = set(tmp_path.glob("out/pages/*.gz"))
    assert run_job(pages) == expected and set(tmp_path.glob("out/pages/*.gz")) == files
    updated_rows = run_job([(1, "u", large_html), (2, "u", large_html), (8, "u", "")])
    assert updated_rows == [
        (1, "revisit", 5, 1000),
        *expected,
        (8, "response", None, 0),
    ]


def test_empty_table(spark, tmp_path):
    archive_pages(table(spark, PAGE_TYPES, []), tmp_path)
    assert list_archived_pages(spark, tmp_path).isEmpty()
