"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.plans.derived_sql import SERIES_CTES
from shelfcast.schemas import TABLE_SPECS
from shelfcast.sources.tables import Outputs


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for spec in TABLE_SPECS:
            connection.read_parquet(f"{data_dir}/{spec.name}.parquet").create_view(
                spec.name
            )
        return pa.table(connection.sql(sql))


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return _strip_timezones(table).sort_by(
        [(field.name, "ascending") for field in sort_fields]
    )


def assert_same_table(actual: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual_table = _normalize_for_comparison(actual.toArrow())
    expected_table = _normalize_for_comparison(
        expected if isinstance(expected, pa.Table) else expected.toArrow()
    )
    assert (
        actual_table.schema == expected_table.schema
    ), f"{actual_table.schema}\n!=\n{expected_table.schema}"
    assert (
        actual_table.num_rows == expected_table.num_rows
    ), f"{actual_table.num_rows} rows instead of {expected_table.num_rows}"
    for field in actual_table.schema:
        left = actual_table[field.name]
        right = expected_table[field.name]
        np.testing.assert_array_equal(
            left.is_null(), right.is_null(), err_msg=f"nulls of {field.name}"
        )
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                left.drop_null(),
                right.drop_null(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            np.testing.assert_array_equal(
                left.drop_null(), right.drop_null(), err_msg=field.name
            )


def assert_job_equals_sql(
    spark: SparkSession, job: Callable, sql: str, data_dirs: list[str]
) -> None:
    """Assert that a job matches its reference SQL on each dataset. Small jobs leave most cores idle, so they run concurrently."""

    def check_dataset(data_dir: str) -> None:
        try:
            assert_same_table(job(spark, data_dir), run_sql(sql, data_dir))
        except Exception as error:
            error.add_note(f"on {data_dir}")
            raise

    with ThreadPoolExecutor() as pool:
        list(pool.map(check_dataset, data_dirs))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the columns as a sorted list of tuples, or of scalars when a single column is requested."""
    rows = [tuple(row.values()) for row in records(df.select(*columns or df.columns))]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def by_week(df: DataFrame, column: str) -> list:
    """Collect a column from a single pair's rows, ordered by week."""
    return [value for _, value in values(df, "week", column)]


def load_series_by_pair(data_dir: str) -> dict[tuple[int, int], np.ndarray]:
    """Return each pair's gap-filled series of weekly units, computed in DuckDB."""
    sql = f"WITH {SERIES_CTES} SELECT store_id, sku_id, list(units ORDER BY week) AS units FROM series GROUP BY ALL"
    return {
        (row["store_id"], row["sku_id"]): np.array(row["units"])
        for row in run_sql(sql, data_dir).to_pylist()
    }


def index_by_pair(df: DataFrame) -> dict[tuple[int, int], dict]:
    rows = records(df)
    rows_by_pair = {(row["store_id"], row["sku_id"]): row for row in rows}
    assert len(rows_by_pair) == len(rows), "a pair has several rows"
    return rows_by_pair


def read_stored_reports(spark: SparkSession, output_dir: str, title: str) -> list[dict]:
    """Return the report rows that jobs wrote to ``output_dir`` under ``title``."""
    reports_df = Outputs(spark, output_dir).table("reports").read()
    return [
        json.loads(payload)
        for report_title, payload in values(reports_df, "title", "figures")
        if report_title == title
    ]
