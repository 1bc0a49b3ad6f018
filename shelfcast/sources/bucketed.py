"""Tables bucketed by store-SKU pair, so that downstream per-pair operations avoid a shuffle.

Window functions and aggregations per pair, and joins on the pair key between tables with the same bucket count,
read these tables without shuffling. Bucketing on both columns prevents a single large store or product
from skewing a bucket.

Spark only gets bucketing information from a catalog. No metastore is required: each write records its bucket
count in the schema metadata, and each session registers the directory in its own catalog on first read.
"""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from shelfcast.operators.frames import empty_dataframe
from shelfcast.schemas import PAIR_KEY
from shelfcast.sources import files
from shelfcast.sources.tables import Outputs, Table, get_schema_ddl


def _get_catalog_table_name(path: str) -> str:
    return f"shelfcast_{hashlib.md5(path.encode()).hexdigest()}"


@dataclass
class BucketedTable(Table):
    """An overwrite-only table stored as one plain Parquet file per bucket."""

    buckets: int = 1

    def _write(self, df: DataFrame, mode: str, label: str | None) -> Table:
        if mode != "overwrite":
            raise ValueError(
                f"{self.path} is kept in buckets, and can only be overwritten."
            )
        annotated_df = df.withMetadata(PAIR_KEY[0], {"buckets": self.buckets})
        # Match Spark's own bucket assignment so that each task writes a single file.
        bucket_id = F.pmod(F.hash(*PAIR_KEY), F.lit(self.buckets))
        if (
            not super()
            ._write(annotated_df.repartitionById(self.buckets, bucket_id), mode, label)
            .folders()
        ):
            # Empty buckets produce no files, so write an unbucketed file to preserve an empty table's schema.
            Table(self.spark, self.path).overwrite(
                empty_dataframe(self.spark, get_schema_ddl(df))
            )
        return self

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer = writer.bucketBy(self.buckets, *PAIR_KEY).sortBy(*PAIR_KEY)
        table_name = _get_catalog_table_name(path)
        location = files.qualify_path(self.spark, path)
        # The catalog may have a stale entry for a deleted directory at this path. Dropping it deletes no files.
        self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
        writer.saveAsTable(table_name, "parquet", path=location, compression="zstd")

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        (path,) = paths
        if not self.spark.catalog.tableExists(
            table_name := _get_catalog_table_name(path)
        ):
            parquet_df = reader.parquet(path)
            bucket_columns = ", ".join(PAIR_KEY)
            if not (
                num_buckets := parquet_df.schema[PAIR_KEY[0]].metadata.get("buckets")
            ):
                return parquet_df
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table_name} ({parquet_df.schema.toDDL()}) USING parquet CLUSTERED BY ({bucket_columns})"
                f" SORTED BY ({bucket_columns}) INTO {num_buckets} BUCKETS LOCATION :folder",
                {"folder": files.qualify_path(self.spark, path)},
            )
        return self.spark.table(table_name)


def open_bucketed_table(
    outputs: Outputs, name: str, num_buckets: int | None = None
) -> BucketedTable:
    """Open a bucketed table in the output directory. Writes use ``num_buckets``, by default the shuffle partition count."""
    num_buckets = num_buckets or int(
        outputs.spark.conf.get("spark.sql.shuffle.partitions")
    )
    return BucketedTable(outputs.spark, outputs.path(name), buckets=num_buckets)
