"""Tests for the Monday cycle, the as-of date cutoff, and priced sales input. All input files are synthetic."""

import json
import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from shelfcast.cli import main
from shelfcast.operators.weekly import weekly_sales
from shelfcast.plans.cycle import MondayCycle
from shelfcast.plans.forecasting import dense_weekly_series
from shelfcast.plans.planning import monday_order_plan
from shelfcast.plans.stages import StagedRun
from shelfcast.schemas import DAILY_SALES
from shelfcast.settings import Settings
from shelfcast.sources.inputs import FORMAT_FILE, Inputs
from shelfcast.sources.tables import Outputs
from tests.compare import by_week, values
from tests.failures import SimulatedCrash, get_file_mtimes, crash_during_write
from tests.tables import make_df, monday, weekly_rows, write_tables

MISTYPED_YEAR_ROW = (1, 10, date(2091, 1, 1), 1)
PRICED_HEADER = "Loc|Sku|Fecha|Uni|Precio|Costo|TamañoSurtido"


def write_sales(
    folder: Path, rows: list[tuple], header: str = "Loc|Sku|Fecha|Uni"
) -> None:
    lines = [
        "|".join("" if value is None else str(value) for value in row) for row in rows
    ]
    (folder / "daily_sales.txt").write_text(
        "\n".join([header, *lines]), encoding="utf-8"
    )


@pytest.fixture
def raw(tmp_path) -> Path:
    (input_dir := tmp_path / "in").mkdir()
    write_sales(input_dir, weekly_rows([4, 8]))
    (input_dir / "sku_catalog.csv").write_text(
        "Sku,Precio,Costo,TiempoVida,TamañoSurtido\n10,10,6,7,1\n", "utf-8"
    )
    (input_dir / "opening_inventory.csv").write_text("Loc,Sku,Inventario\n1,10,2\n")
    return input_dir


def test_cycle_rebuilds_only_stale_stages(spark, raw, tmp_path):
    def run_cycle(**settings) -> tuple[MondayCycle, list[str]]:
        cycle = MondayCycle(
            Inputs(spark, raw), Outputs(spark, tmp_path / "out"), Settings(**settings)
        )
        return cycle, [
            stage for stage, action in cycle.run_all().items() if action == "built"
        ]

    run_cycle(as_of=monday(2))
    write_sales(
        raw,
        [
            *weekly_rows([4, 8, 8, 8]),
            MISTYPED_YEAR_ROW,
            MISTYPED_YEAR_ROW,
            (1, 10, None, 5),
        ],
    )
    cycle, built_stages = run_cycle(as_of=monday(2))
    assert built_stages == ["prepare", "clean", "backtest", "orders"]
    assert values(cycle.quarantined(), "sale_date") == [
        monday(3),
        MISTYPED_YEAR_ROW[2],
        MISTYPED_YEAR_ROW[2],
    ]
    assert by_week(cycle.read("prepare"), "weekly_units") == [5, 4, 8, 8]

    with crash_during_write("future_sales"), pytest.raises(SimulatedCrash):
        run_cycle(as_of=monday(3))
    assert run_cycle(as_of=monday(3))[1] == ["clean", "backtest", "orders"]
    (raw / "opening_inventory.csv").write_text("Loc,Sku,Inventario\n1,10,0\n")
    mtimes_before = get_file_mtimes(tmp_path / "out")
    assert run_cycle(as_of=monday(3))[1] == ["backtest", "orders"]
    cycle, built_stages = run_cycle(as_of=monday(3))
    assert (
        built_stages == []
        and mtimes_before.items() <= get_file_mtimes(tmp_path / "out").items()
    )

    orders_df = cycle.tables["orders"].read()
    assert values(orders_df, "week", "order_units") == [
        (monday(2), 2),
        (monday(3), 4),
        (monday(4), 8),
    ]
    run_metrics = values(
        cycle.runs.read().filter("stage = 'orders'"),
        "run_no",
        "total_units",
        "quarantined_rows",
    )
    assert run_metrics == [(1, 2, 0), (2, 4, 3), (3, 6, 2), (4, 8, 2), (5, 8, 2)]
    builds = values(
        cycle.reports["prepare"].read(), "prepare_build", "as_of", "prepare_inputs"
    )
    sales_versions = [
        json.loads(input_versions)["daily_sales"] for *_, input_versions in builds
    ]
    assert [build[1] for build in builds] == [
        monday(2),
        monday(2),
        monday(3),
    ] and sales_versions[0] != sales_versions[1] == sales_versions[2]


def test_sales_are_scanned_once_and_not_rescanned_when_as_of_advances(
    spark, raw, tmp_path, monkeypatch, capsys
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, path, **options):
        writer._df.explain()
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    edge_case_rows = [
        (None, 10, monday(2), None),
        (1, None, monday(3), -2),
        (1, 10, None, 5),
        (1, 10, date(2020, 1, 14), 3),
    ]
    sales = [
        *weekly_rows([4, 8, 8, 8]),
        *edge_case_rows * 2,
        *[MISTYPED_YEAR_ROW] * 10_001,
    ]
    write_sales(raw, sales)
    runs = [
        (monday(1), "monday", 1),
        (monday(2), "monday", 0),
        (monday(0), "monday", 1),
    ]
    for as_of, week_label, expected_scans in [
        *runs,
        (monday(2), "prior_sunday", 1),
        (None, "prior_sunday", 0),
    ]:
        pipeline = StagedRun(
            Inputs(spark, raw),
            Outputs(spark, tmp_path / "out"),
            Settings(week_label, as_of=as_of),
        )
        assert pipeline.prepare() == "built"
        assert (
            len(re.findall(r"FileScan csv [^]]*Fecha", capsys.readouterr().out))
            == expected_scans
        )
        future_rows = {row for row in sales if as_of and row[2] and row[2] > as_of}
        expected_df = weekly_sales(
            make_df(
                spark, DAILY_SALES, [row for row in sales if row not in future_rows]
            ),
            week_label,
        )
        assert values(pipeline.read("prepare"), *expected_df.columns) == values(
            expected_df
        )
        assert values(pipeline.quarantined()) == values(
            make_df(spark, DAILY_SALES, [row for row in sales if row in future_rows])
        )


def test_staged_pipeline_warns_when_sales_file_changes(spark, raw, tmp_path, caplog):
    def prepare() -> str:
        return StagedRun(Inputs(spark, raw), Outputs(spark, tmp_path / "out")).prepare()

    assert (prepare(), prepare()) == (
        "built",
        "skipped",
    ) and "have changed" not in caplog.text
    write_sales(raw, weekly_rows([4, 9]))
    assert prepare() == "skipped" and "input files have changed" in caplog.text


def test_as_of_excludes_future_dated_rows_from_job_input(spark, tmp_path):
    folder = write_tables(
        tmp_path, daily_sales=[*weekly_rows([4, 8]), MISTYPED_YEAR_ROW]
    )
    assert dense_weekly_series(spark, folder).count() > 3000
    assert (
        main(
            [
                "job",
                "monday_order_plan",
                "--input",
                folder,
                "--output",
                folder,
                "--as-of",
                "2020-06-30",
            ]
        )
        == 0
    )
    assert values(
        Outputs(spark, folder).table("monday_orders").read(), "week", "forecast"
    ) == [(monday(2), 4)]


def test_priced_sales_forward_fill_price_cost_and_pack_size(spark, raw, tmp_path):
    sunday = date(2020, 1, 19)
    sales = [
        (1, 10, None, 0, 99, 99, 99),
        (1, 10, monday(0), 1, None, None, None),
        *[
            (1, 10, monday(1), 0, 50, 2, 9),
            (1, 10, sunday, 1, 7, "NaN", 3),
            (1, 10, sunday, 0, 8, "Inf", None),
        ],
        (2, 10, monday(2), 1, 1, 1, 1),
        (1, 10, monday(3), 1, None, 3, 0),
        (1, 10, monday(4), 1, None, None, 5),
    ]
    write_sales(raw, sales, PRICED_HEADER)
    (raw / "sku_catalog.csv").write_text("Sku,TiempoVida\n10,7\n")
    (raw / "opening_inventory.csv").write_text("Loc,Sku,Inventario\n")
    outputs = Outputs(spark, tmp_path / "out")
    cli_args = [
        "--input",
        str(raw),
        "--output",
        outputs.folder,
        "--priced-sales",
        "--week-label",
        "prior_sunday",
    ]
    assert main(["cycle", *cli_args]) == 0

    ledger_df = outputs.table("ledger").read().filter("store_id = 1")
    assert [
        row[1:]
        for row in values(
            ledger_df, "week", "price", "cost", "pack_size", "order_units", "profit"
        )
    ] == [
        (0, 0, 1, 1, 0),
        (8, 2, 3, 3, 6 - 2 * 2),
        (8, 2, 3, 3, -3 * 2),
        (8, 3, 1, 1, 5),
        (8, 3, 5, 5, 5 - 4 * 3),
    ]
    orders_df = outputs.table("monday_orders").read()
    assert values(orders_df, "store_id", "week", "order_units") == [
        (1, monday(5), 5),
        (2, monday(5), 2),
    ]
    (raw / FORMAT_FILE).write_text('{"priced_sales": true}')
    assert values(monday_order_plan(spark, raw), "pack_size") == [5, 5]


@pytest.mark.parametrize(
    ("header", "terms"),
    [("Loc|Sku|Fecha|Uni|Precio", (2,)), (PRICED_HEADER, (2, "dear", 1))],
)
def test_priced_sales_fail_on_missing_column_or_malformed_value(
    spark, raw, tmp_path, header, terms
):
    write_sales(raw, [(1, 10, monday(0), 1, *terms)], header)
    assert (
        main(
            [
                "run",
                "--input",
                str(raw),
                "--output",
                str(tmp_path / "out"),
                "--priced-sales",
            ]
        )
        == 1
    )
    assert not list(tmp_path.glob("out/*/*/_SUCCESS"))
