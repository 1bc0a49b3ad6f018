"""Readers for the tables in an input folder."""

import hashlib
import json
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfcast import schemas
from shelfcast.operators.frames import lookup_aggregate, empty_dataframe
from shelfcast.operators.terms import latest_terms
from shelfcast.schemas import DEFAULT_SOURCE_FORMAT, TableSpec, SourceFormat
from shelfcast.sources import files
from shelfcast.sources.delimited import read_sales, read_sheet, require_columns
from shelfcast.sources.exports import add_line_numbers, scan_export_files
from shelfcast.sources.tables import Outputs

RAW_SUFFIXES = {
    "daily_sales": ".txt",
    "sales_text": "",
    **{spec.name: ".csv" for spec in schemas.SHEET_SPECS},
}

# Optional config file that defines an input folder's ``SourceFormat``.
FORMAT_FILE = "source_format.json"


class Inputs:
    """Typed, lazy access to the input tables in one folder.

    Each table is read from ``<name>.parquet``, falling back to its raw format: ``daily_sales.txt``,
    ``<sheet>.csv``, or the export files in ``sales_text/``. Each may be a file or a folder of files.
    ``sales_file`` overrides the path of the raw sales data. ``source`` specifies custom headers or ID
    types; by default it is loaded from the folder's ``FORMAT_FILE``, if present.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sales_file: str | None = None,
        source: SourceFormat | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.sales_file = sales_file
        self.source = source or self._stated_format()

    def _stated_format(self) -> SourceFormat:
        path = f"{self.folder}/{FORMAT_FILE}"
        if not files.exists(self.spark, path):
            return DEFAULT_SOURCE_FORMAT
        try:
            return SourceFormat(**json.loads(files.read_text(self.spark, path)))
        except (AttributeError, TypeError, ValueError) as error:
            raise ValueError(
                f"{path} does not state a source format: {error}"
            ) from error

    def _path(self, spec: TableSpec, suffix: str = ".parquet") -> str:
        return f"{self.folder}/{spec.name}{suffix}"

    def _raw_path(self, spec: TableSpec) -> str:
        return self._path(spec, RAW_SUFFIXES.get(spec.name, ".parquet"))

    def has(self, spec: TableSpec) -> bool:
        return files.exists(self.spark, self._path(spec)) or files.exists(
            self.spark, self._raw_path(spec)
        )

    def _is_elsewhere(self, spec: TableSpec) -> bool:
        return spec.name == schemas.DAILY_SALES.name and bool(self.sales_file)

    def version(self, spec: TableSpec) -> str:
        """Return a hash that changes when a table file is added, removed or modified, or the source format changes."""
        table_path = (
            self._path(spec)
            if files.exists(self.spark, self._path(spec))
            else self._raw_path(spec)
        )
        file_metadata = sorted(
            files.list_file_metadata(
                self.spark,
                str(self.sales_file) if self._is_elsewhere(spec) else table_path,
            )
        )
        return hashlib.sha256(repr((file_metadata, self.source)).encode()).hexdigest()[
            :16
        ]

    def read(self, spec: TableSpec, further_columns: bool = False) -> DataFrame:
        """Read a table's declared columns, plus a sheet's extra columns if ``further_columns`` is set."""
        adapted_spec = self.source.adapt(spec)
        path = self._path(spec)
        if self._is_elsewhere(spec):
            return read_sales(self.spark, self.sales_file, adapted_spec)
        if files.exists(self.spark, path):
            file_fields = (
                self.spark.read.parquet(path).schema if further_columns else []
            )
            extra_fields = [
                field for field in file_fields if field.name.lower() not in spec.types
            ]
            return self.spark.read.schema(
                StructType([*StructType.fromDDL(adapted_spec.schema), *extra_fields])
            ).parquet(path)
        if not self.has(spec):
            raise FileNotFoundError(
                f"{self.folder} holds no {spec.name} table, neither as Parquet nor in raw form."
            )
        if spec.name == schemas.DAILY_SALES.name:
            return read_sales(self.spark, self._raw_path(spec), adapted_spec)
        if spec is schemas.SALES_TEXT:
            return add_line_numbers(
                scan_export_files(self.spark.read, self._raw_path(spec))
            )
        sheet_df = read_sheet(
            self.spark, self._raw_path(spec), adapted_spec, self.source.sheet_separator
        )
        return sheet_df if further_columns else sheet_df.select(*spec.types)

    def read_if_present(
        self, spec: TableSpec, further_columns: bool = False
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame if the table is missing."""
        if self.has(spec):
            return self.read(spec, further_columns)
        return empty_dataframe(self.spark, self.source.adapt(spec).schema)

    def check_columns(self, *specs: TableSpec) -> None:
        """Raise if a Parquet table is missing a declared column, which would otherwise be read as nulls."""
        for spec in specs:
            path = self._path(spec)
            if files.exists(self.spark, path):
                require_columns(
                    self.spark.read.parquet(path).columns, list(spec.types), path
                )

    @cached_property
    def sales(self) -> DataFrame:
        """The daily sales, including pricing columns if the source provides them."""
        return self.read(self.source.sales)

    @cached_property
    def daily(self) -> DataFrame:
        return self.sales.drop(*schemas.PRICING_COLUMNS)

    @cached_property
    def skus(self) -> DataFrame:
        """The SKU catalog. If the sales include pricing, each SKU gets its latest pricing across all stores."""
        catalog_df = self.read(self.source.products)
        if not self.source.priced_sales:
            return catalog_df
        enriched_df = lookup_aggregate(
            catalog_df, latest_terms(self.sales, "sku_id"), "sku_id"
        )
        return enriched_df.to(
            StructType.fromDDL(self.source.adapt(schemas.SKU_CATALOG).schema)
        )

    @cached_property
    def stores(self) -> DataFrame:
        return self.read(schemas.STORE_CATALOG)

    @cached_property
    def inventory(self) -> DataFrame:
        return self.read(schemas.OPENING_INVENTORY)

    @cached_property
    def export_lines(self) -> DataFrame:
        return self.read(schemas.SALES_TEXT)

    @cached_property
    def feed(self) -> DataFrame:
        return self.read(schemas.SALES_FEED)

    @cached_property
    def counts(self) -> DataFrame:
        return self.read(schemas.STOCK_COUNTS)

    @cached_property
    def audits(self) -> DataFrame:
        return self.read(schemas.SHELF_AUDITS)

    @cached_property
    def offers(self) -> DataFrame:
        return self.read(schemas.OFFER_CALENDAR)

    @property
    def sheets(self) -> dict[str, DataFrame]:
        return {
            "sku_catalog": self.skus,
            "store_catalog": self.stores,
            "opening_inventory": self.inventory,
        }


def open_inputs_and_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[Inputs, Outputs]:
    """Return a job's ``Inputs`` and ``Outputs``, configured with the same ID types."""
    inputs = Inputs(spark, data_dir)
    return inputs, Outputs(spark, output_dir, inputs.source)
