"""Parse and validate sales exports, where each file has its own header and any line may be malformed.

Spark's CSV reader applies one header to all files and parses numbers leniently, so these files are
processed as a DataFrame of lines: ``file_name``, ``line_no`` and ``line``. No step requires a whole
file in one task.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from shelfcast.functions.numeric import all_not_null, total
from shelfcast.operators.frames import lookup, lookup_aggregate
from shelfcast.schemas import DAILY_SALES, TableSpec
from shelfcast.scratch import checkpoint

_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

ACCEPTED_SCHEMA = f"file_name string, line_no bigint, {DAILY_SALES.schema}"
REJECTED_SCHEMA = "file_name string, line_no bigint, line string, reject_reason string"


def scan_export_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read the lines of all files under a folder, as a batch or a stream, for ``add_line_numbers``."""
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("line"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Number the lines of each file from 1, even when a large file was read in multiple splits."""
    indexed_df = checkpoint(
        lines_df.withColumn("position", F.monotonically_increasing_id()), "export-lines"
    )
    running_count = F.sum(F.count("*")).over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets_df = indexed_df.groupBy("file_name", "split").agg(
        (running_count - F.max("position")).alias("shift")
    )
    joined_df = lookup_aggregate(indexed_df, offsets_df, "file_name", "split")
    return joined_df.select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line"
    )


def _split_fields(line: Column) -> Column:
    return F.split(
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line),
        r"\|",
    )


def _parse_field(raw_value: Column, data_type: str) -> Column:
    """Strictly parse a field as ``data_type``, returning null if it is empty or invalid."""
    if data_type == "string":
        return F.nullif(raw_value, F.lit(""))
    return F.when(
        raw_value.rlike(_DATE_PATTERN if data_type == "date" else _INTEGER_PATTERN),
        raw_value.try_cast(data_type),
    )


def parse_file_headers(lines_df: DataFrame, spec: TableSpec = DAILY_SALES) -> DataFrame:
    """Return each file's header line number, field count, required field positions and header validity."""
    header_names = _split_fields(F.regexp_replace("header", "\\A\ufeff", ""))
    required_names = F.lit(spec.column_headers)
    first_lines_df = lines_df.groupBy("file_name").agg(
        F.min("line_no").alias("header_no"), F.min_by("line", "line_no").alias("header")
    )
    return first_lines_df.select(
        "file_name",
        "header_no",
        F.size(header_names).alias("field_count"),
        F.transform(
            required_names,
            lambda name: F.array_position(header_names, name).cast("int") - 1,
        ).alias("positions"),
        F.forall(
            required_names,
            lambda name: F.size(F.array_remove(header_names, name))
            == F.size(header_names) - 1,
        ).alias("header_ok"),
    )


def validate_lines(
    lines_df: DataFrame, headers_df: DataFrame, spec: TableSpec = DAILY_SALES
) -> DataFrame:
    """Return one row per non-empty data line, with its typed values or its raw ``line`` and ``reject_reason``.

    The reason is the first failed check among 'bad_header', 'field_count' and 'bad_value'. An empty
    field is valid and parsed as null. Files missing from ``headers_df`` are dropped. Materialize the
    headers first so that Spark knows their size and can broadcast them instead of shuffling the lines.
    """
    non_empty_df = lines_df.filter(~F.col("line").isin("", "\r"))
    data_df = lookup(non_empty_df, headers_df, "file_name").filter(
        F.col("line_no") > F.col("header_no")
    )
    parsed_columns, has_bad_value = {}, F.lit(False)
    for index, (column, data_type) in enumerate(spec.types.items()):
        raw_value = F.get("fields", F.get("positions", index))
        parsed_columns[column] = _parse_field(raw_value, data_type)
        has_bad_value |= (raw_value != "") & F.isnull(column)
    reason = (
        F.when(~F.col("header_ok"), "bad_header")
        .when(F.size("fields") != F.col("field_count"), "field_count")
        .when(has_bad_value, "bad_value")
    )
    validated_df = (
        data_df.withColumn("fields", _split_fields(F.col("line")))
        .withColumns(parsed_columns)
        .withColumn("reject_reason", reason)
    )
    is_rejected = all_not_null("reject_reason")
    return validated_df.select(
        "file_name",
        "line_no",
        *[
            F.when(~is_rejected, F.col(column)).alias(column)
            for column in parsed_columns
        ],
        F.when(is_rejected, F.col("line")).alias("line"),
        "reject_reason",
    )


def select_accepted_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.isnull("reject_reason")).drop("line", "reject_reason")


def select_rejected_lines(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(all_not_null("reject_reason")).drop(*DAILY_SALES.types)


def summarize_file_status(validated_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Return one status row per file, with ``loaded`` true only if its header and all its lines are valid."""
    file_stats_df = validated_df.groupBy("file_name").agg(
        F.count("*").alias("data_lines"),
        F.count("reject_reason").alias("bad_lines"),
        F.min(F.when(all_not_null("reject_reason"), F.col("line_no"))).alias(
            "first_bad_line"
        ),
        total("units").alias("units"),
    )
    status_df = lookup(
        headers_df.select("file_name", "header_ok"), file_stats_df, "file_name"
    )
    is_loaded = F.col("header_ok") & (F.col("bad_lines") == 0)
    return (
        status_df.fillna(0, ["data_lines", "bad_lines", "units"])
        .withColumns(
            {
                "loaded": is_loaded,
                "loaded_units": F.when(is_loaded, F.col("units")).otherwise(0),
            }
        )
        .drop("units")
    )
