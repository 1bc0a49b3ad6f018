"""Archive web pages as WARC records, deduplicating large payloads."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.rows import stored
from shelfcast.llm.text import null_to_empty
from shelfcast.llm.warc_source import read_warc, write_warc
from shelfcast.operators.frames import lookup, union_by_name, anti_join
from shelfcast.sources import files

# A revisit record has more headers than a response, so deduplicating smaller payloads saves little.
MIN_REVISIT_BYTES = 1000

# The standard WARC profile for revisit records with an unchanged payload.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_PAGE_ID_HEADER = "WARC-Page-ID"


def _record_id(*key_cols: str) -> Column:
    """Build a deterministic, name-based UUID, so task retries and revisit references get the same id."""
    md5_hex = F.md5(F.to_json(F.struct(*key_cols)))
    return F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _as_map(fields: dict[str, Column]) -> Column:
    values = [F.make_valid_utf8(value.cast("string")) for value in fields.values()]
    return F.map_from_arrays(F.lit(list(fields)), F.array(*values))


def _page_id() -> Column:
    return (
        F.try_element_at("headers", F.lit(_PAGE_ID_HEADER.lower()))
        .cast("bigint")
        .alias("page_id")
    )


def _read_archive_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the header metadata of the records in ``folder`` without decoding payloads."""
    metadata_cols = ["record_id", "record_type", "date"]
    records = read_warc(
        spark,
        folder,
        columns=[*metadata_cols, "target_uri", "payload_digest", "headers"],
    )
    digest = F.substring_index("payload_digest", ":", -1).alias("digest")
    return stored(
        records.select(
            *metadata_cols, _page_id(), F.col("target_uri").alias("url"), digest
        ),
        "archived-records",
    )


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Append one WARC record per ``page_id, url, html`` row to ``folder``, dated ``captured_at`` or now.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id
    is written as a response and the others as revisits that refer to it. Smaller pages are always responses.

    Reruns are idempotent: pages already archived with the same id, url and payload are skipped. A new
    page may refer to a response from an earlier run, and a changed page is written as a new capture.

    Null html becomes an empty payload, long html is not truncated, and a null url or id omits that header.
    Null ids sort lowest. Rows that tie for the largest id are all responses. Empty input writes no
    files. Other columns are not read.

    Duplicates are detected by digest. Payloads are shuffled only if the table of duplicate digests is
    too large to broadcast, in which case adaptive query execution splits skewed partitions.
    """
    payloads = pages.select(
        F.col("page_id").cast("bigint"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    )
    payloads = payloads.withColumn("digest", F.sha1("payload"))
    payloads = payloads.withColumn("record_id", _record_id("page_id", "url", "digest"))
    date = F.lit(
        (captured_at or datetime.now()).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = payloads.withColumn("date", date)
    existing_responses = []
    if files.exists(pages.sparkSession, str(folder)):
        archived = _read_archive_headers(pages.sparkSession, folder)
        payloads = anti_join(payloads, archived, "record_id")
        existing_responses.append(archived.filter(F.col("record_type") == "response"))

    is_large = F.octet_length("payload") >= min_revisit_bytes
    original = F.max(F.struct("page_id", "record_id", "url", "date")).alias("original")
    digest_counts = (
        union_by_name([payloads.filter(is_large), *existing_responses])
        .groupBy("digest")
        .agg(original, F.count("*").alias("copies"))
    )
    originals = stored(
        digest_counts.filter(F.col("copies") > 1).drop("copies"), "repeated-payloads"
    )

    is_revisit = (
        is_large
        & F.col("original").isNotNull()
        & ~F.equal_null("page_id", "original.page_id")
    )
    headers = {
        _PAGE_ID_HEADER: F.col("page_id"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
        "WARC-Refers-To-Date": F.when(is_revisit, F.col("original.date")),
    }
    http_headers = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    columns = {
        "record_type": F.when(is_revisit, "revisit").otherwise("response"),
        "target_uri": F.make_valid_utf8("url"),
        "refers_to": F.when(is_revisit, F.col("original.record_id")),
        "payload_digest": F.concat(F.lit("sha1:"), "digest"),
        "http_status": F.lit(200),
        "headers": _as_map(headers),
        "http_headers": _as_map(http_headers),
        "payload": F.when(~is_revisit, F.col("payload")),
    }
    write_warc(lookup(payloads, originals, "digest").withColumns(columns), folder)


def list_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` per ``archive_pages`` record.

    Sizes and SHA-1 digests are computed from the stored payloads rather than read from headers, so the
    result can be used to audit the archive. A revisit takes the size and digest of its response, with
    that response's page id in ``refers_to``. All three are null if the response is missing.
    """
    metadata_cols = ["record_type", "record_id", "refers_to", "target_uri", "headers"]
    page_cols = [_page_id(), F.col("target_uri").alias("url"), "record_type"]
    responses = read_warc(
        spark, folder, "record_type = 'response'", [*metadata_cols, "payload"]
    ).select(
        *page_cols,
        "record_id",
        F.octet_length("payload").cast("bigint").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    responses = stored(responses, "archived-responses")
    revisits = read_warc(spark, folder, "record_type = 'revisit'", metadata_cols)
    revisits = revisits.select(*page_cols, F.col("refers_to").alias("record_id"))

    targets = responses.select(
        "record_id",
        "payload_bytes",
        "payload_digest",
        F.col("page_id").alias("refers_to"),
    )
    records = responses.unionByName(
        lookup(revisits, targets.distinct(), "record_id"), allowMissingColumns=True
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )
