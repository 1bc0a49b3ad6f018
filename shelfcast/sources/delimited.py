"""Readers for delimited files with source-system headers: the sales file and spreadsheet exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from shelfcast.schemas import DAILY_SALES, TableSpec

SALES_CSV_OPTIONS = {"header": True, "sep": "|", "dateFormat": "yyyy-MM-dd"}

# RFC 4180 CSV, as read and written by spreadsheet applications.
SHEET_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# With the default ``nullValue``, a quoted empty string would be read as null, just like an empty field.
SHEET_READ_OPTIONS = {**SHEET_CSV_OPTIONS, "nullValue": "\uffff"}


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks so that Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(
    actual_columns: list[str], required_columns: list[str], source_name: str
) -> None:
    missing_columns = [name for name in required_columns if name not in actual_columns]
    if missing_columns:
        raise ValueError(
            f"{source_name} lacks the columns {missing_columns}; it has {actual_columns}."
        )


def normalize_columns(
    df: DataFrame, mapping: dict[str, str], source_name: str = "The table"
) -> DataFrame:
    """Rename source headers to column names. Unlike a plain rename, this fails on a missing header."""
    require_columns(df.columns, list(mapping), source_name)
    return df.withColumnsRenamed(mapping)


def _read_csv_strict(
    spark: SparkSession, path: str, spec: TableSpec, options: dict
) -> DataFrame:
    # Spark applies a CSV schema by position, so build the schema in header order.
    schema = StructType()
    for header in spark.read.options(**options).csv(path).columns:
        schema.add(
            header,
            DataType.fromDDL(
                spec.types.get(spec.headers.get(header, header), "string")
            ),
        )
    reader = spark.read.options(
        **options,
        mode="FAILFAST",
        enforceSchema=False,
        enableDateTimeParsingFallback=False,
    )
    return normalize_columns(reader.csv(path, schema), spec.headers, path)


def read_sales(
    spark: SparkSession, path: str, spec: TableSpec = DAILY_SALES
) -> DataFrame:
    """Read pipe-delimited sales, resolving columns by name.

    A missing column raises immediately. A malformed value, or a file whose header differs from the first
    file's, fails the Spark job that reads it. See ``exports`` for a reader that quarantines malformed lines.
    """
    return _read_csv_strict(spark, path, spec, SALES_CSV_OPTIONS).select(*spec.types)


def read_sheet(
    spark: SparkSession, path: str, spec: TableSpec, separator: str = ","
) -> DataFrame:
    """Read a spreadsheet CSV export, validated like ``read_sales``. Extra columns are appended as strings.

    Values may span lines, so each file is read by a single task; the spreadsheet row limit bounds its size.
    Multi-file inputs require a ``sheet_row`` column. For a single file without one, rows are numbered in file order.
    """
    sheet_df = _read_csv_strict(
        spark, path, spec, {**SHEET_READ_OPTIONS, "sep": separator}
    )
    if "sheet_row" not in sheet_df.columns:
        if len(sheet_df.inputFiles()) > 1:
            raise ValueError(
                f"{path} has several files and no sheet_row column to order their rows."
            )
        sheet_df = sheet_df.withColumn("sheet_row", F.monotonically_increasing_id() + 2)
    return sheet_df.select(
        *spec.types,
        *[
            sheet_df[quote_identifier(name)]
            for name in sheet_df.columns
            if name not in spec.types
        ],
    )
