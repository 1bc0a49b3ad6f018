import csv
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from shelfcast.schemas import SKU_CATALOG, STORE_CATALOG
from shelfcast.scratch import checkpoint, new_scratch_path, scratch_scope
from shelfcast.sources.delimited import read_sales, read_sheet
from shelfcast.sources.exports import add_line_numbers, scan_export_files
from shelfcast.sources.keyed import KeyedTable
from shelfcast.sources.tables import MissingTableError, SpreadsheetTable, Table
from tests.compare import values
from tests.failures import SimulatedCrash, crash_during_write
from tests.tables import PLACE_NAMES


def write_text_file(folder: Path, text: str, name: str = "input.txt") -> str:
    (folder / name).write_text(text, encoding="utf-8", newline="")
    return str(folder / name)


def test_read_sales_resolves_columns_by_name(spark, tmp_path):
    path = write_text_file(
        tmp_path, "Uni|Caja|Fecha|Sku|Loc\n2|x|2017-01-01|10|1\n||||\n"
    )
    assert values(read_sales(spark, path)) == [
        (None, None, None, None),
        (1, 10, date(2017, 1, 1), 2),
    ]


def test_read_sales_rejects_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match=r"lacks the columns \['Uni'\]"):
        read_sales(
            spark,
            write_text_file(tmp_path, "Loc|Sku|Fecha|Piezas\n1|10|2017-01-01|2\n"),
        )


# Synthetic lines, deliberately malformed.
@pytest.mark.parametrize(
    "line",
    [
        "1|10|2017-01-01|s/d",
        "1|10|2017-02-30|1",
        "1|10|2017|1",
        "1|10|2017-01-01",
        "1|10|2017-01-01|1.5",
    ],
)
def test_read_sales_fails_on_malformed_record(spark, tmp_path, line):
    with pytest.raises(Exception, match="MALFORMED"):
        read_sales(
            spark, write_text_file(tmp_path, f"Loc|Sku|Fecha|Uni\n{line}\n")
        ).collect()


def test_read_sheet_assigns_missing_row_numbers_in_file_order(spark, tmp_path):
    text = "\ufeffSku,Precio,Costo,TiempoVida,TamañoSurtido\r\n10,2.5,1,7,6\r\n10,3,1,,6\r\n"
    assert values(read_sheet(spark, write_text_file(tmp_path, text), SKU_CATALOG)) == [
        (2, 10, 2.5, 1, 7, 6),
        (3, 10, 3, 1, None, 6),
    ]


def test_read_sheet_rejects_missing_column(spark, tmp_path):
    with pytest.raises(ValueError, match="PLAZA"):
        read_sheet(
            spark, write_text_file(tmp_path, "LOC,REGION\n1,North\n"), STORE_CATALOG
        )


def test_line_numbers_continue_across_file_splits(spark, tmp_path, configured):
    configured(
        {
            "spark.sql.files.maxPartitionBytes": "1000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    write_text_file(
        tmp_path, "".join(f"{line_no}\r\n" for line_no in range(1, 2001)), "large.txt"
    )
    write_text_file(tmp_path, "1\r\n2\r", "small.txt")
    lines_df = scan_export_files(spark.read, str(tmp_path))
    assert lines_df.select("split").distinct().count() > 5
    assert values(add_line_numbers(lines_df), "line_no", "line") == [
        (line_no, f"{line_no}\r") for line_no in [1, 1, 2, *range(2, 2001)]
    ]


def test_spreadsheet_table_respects_max_lines_and_round_trips_names(spark, tmp_path):
    df = spark.createDataFrame(
        pa.table({"number": range(len(PLACE_NAMES)), "name": PLACE_NAMES})
    ).coalesce(1)
    sheet = SpreadsheetTable(
        spark, str(tmp_path / "sheet"), "number bigint, name string", max_lines=4
    ).overwrite(df)
    assert values(sheet.read()) == list(enumerate(PLACE_NAMES))
    for path in tmp_path.glob("sheet/*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            lines = list(csv.reader(file))
        assert lines[0] == ["number", "name"] and len(lines) <= 4


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(
        spark,
        str(tmp_path / "table"),
        "id bigint",
        period=F.nullifzero(F.floor(F.col("id") / 10)),
    )


def test_replace_periods_overwrites_only_written_partitions(spark, table):
    table.overwrite(spark.range(0, 30, 5)).replace_periods(spark.range(11, 13)).append(
        spark.range(1, 30, 20)
    )
    assert values(table.read(), "id") == [0, 1, 5, 11, 12, 20, 21, 25]
    assert values(table.read(["undated", "1"]), "id") == [0, 1, 5, 11, 12]
    assert table.obsolete_paths() == [f"{table.path}/00000001.overwrite/period=1"]
    with pytest.raises(ValueError, match="kept by period"):
        Table(spark, table.path).compact()


def test_write_labels_persist_after_deleting_obsolete_files(spark, tmp_path):
    table = (
        Table(spark, str(tmp_path))
        .append(spark.range(3), "first")
        .append(spark.range(2), "second")
        .compact()
    )
    for path in table.obsolete_paths():
        Path(path).unlink()
    assert (
        Table(spark, str(tmp_path)).append(spark.range(3), "first").read().count() == 5
    )


def test_labelled_writes_are_idempotent(spark, table):
    for label in ("batch-1", "batch-1", "batch-11"):
        table.append(spark.range(1), label)
    assert table.read().count() == 2
    assert table.compact().append(spark.range(1), "batch-1").read().count() == 2
    assert len(table.folders()) == 1


def test_table_ignores_uncommitted_write(spark, table):
    table.overwrite(spark.range(3))
    with crash_during_write("table"), pytest.raises(SimulatedCrash):
        table.overwrite(spark.range(7), "second")
    assert table.read().count() == 3
    assert table.overwrite(spark.range(7), "second").read().count() == 7


def test_missing_table_reads_as_empty_with_schema_and_raises_without(spark, table):
    assert table.read().isEmpty()
    with pytest.raises(MissingTableError):
        Table(spark, table.path).read()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    checkpoint(spark.range(1), "outer")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert checkpoint(spark.range(3), "inner").count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "test")


def test_keyed_table_reads_latest_row_per_key_and_compacts_partitions_at_max_writes(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id bigint, units bigint",
        F.col("id") % 2,
        key=("id",),
        max_writes=3,
    )
    table.overwrite(
        spark.sql("VALUES (1, 0), (2, 0), (3, 0), (NULL, 0) AS rows(id, units)")
    )
    for units, n_folders in [(1, 5), (None, 7), (None, 7), (3, 3)]:
        table.upsert(
            spark.sql("VALUES (1), (NULL) AS rows(id)").withColumn(
                "units", F.lit(units).cast("int")
            )
        )
        assert values(Table(spark, table.path).read()) == [
            (None, units),
            (1, units),
            (2, 0),
            (3, 0),
        ]
        assert len(table.folders()) == n_folders


def test_obsolete_paths_can_include_whole_batch_directories_except_the_latest(
    spark, tmp_path
):
    table = (
        Table(spark, str(tmp_path))
        .append(spark.range(3), "batch-0")
        .append(spark.range(2), "batch-1")
        .compact()
    )
    first_batch_dir, *last_batch_files = table.obsolete_paths(keep_labels=False)
    assert first_batch_dir == f"{tmp_path}/00000001.append.batch-0"
    assert last_batch_files and all(
        path.startswith(f"{tmp_path}/00000002.append.batch-1/part-")
        for path in last_batch_files
    )
