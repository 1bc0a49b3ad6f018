"""End-to-end CLI tests of the three pipeline stages, from raw files to the ledger table."""

import json
import logging
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfcast.cli import STREAM_JOBS, get_batch_jobs, main
from shelfcast.plans.stages import StagedRun, prepare_weekly_with_stock
from shelfcast.plans.stages_sql import BASELINE_BACKTEST
from shelfcast.sources.inputs import FORMAT_FILE, Inputs
from shelfcast.sources.tables import MissingTableError, Outputs
from tests.compare import assert_same_table, by_week, run_sql, values
from tests.failures import SimulatedCrash, get_file_mtimes, crash_during_write
from tests.tables import monday, weekly_rows, write_tables


@pytest.fixture
def folders(spark, tmp_path) -> list[str]:
    """Write raw input files and return CLI arguments for their directory and an empty output directory."""
    (input_dir := tmp_path / "in").mkdir()
    sales = ["|".join(map(str, row)) for row in weekly_rows([2, 4, 6, 8, 10, 3])]
    (input_dir / "daily_sales.txt").write_text("\n".join(["Loc|Sku|Fecha|Uni", *sales]))
    (input_dir / "sku_catalog.csv").write_text(
        "Sku,Precio,Costo,TiempoVida,TamañoSurtido\n10,10,6,7,1\n", encoding="utf-8"
    )
    (input_dir / "store_catalog.csv").write_text("LOC,REGION,PLAZA\n1,North,Harbour\n")
    (input_dir / "opening_inventory.csv").write_text("Loc,Sku,Inventario\n1,10,2\n")
    return ["--input", str(input_dir), "--output", str(tmp_path / "out")]


def test_run_builds_ledger_and_reports_from_raw_files(spark, folders, tmp_path, caplog):
    caplog.set_level(logging.INFO, "shelfcast")
    assert main(["run", *folders]) == 0
    assert by_week(
        Outputs(spark, tmp_path / "out").table("ledger").read(), "profit"
    ) == [8, 4, 4, 4, 24, -18]
    reports = {
        title: json.loads(text)
        for title, text in (line.split(": ", 1) for line in caplog.messages)
        if text[0] == "{"
    }
    assert reports["weekly sales"] == {
        "rows": 6,
        "weeks": 6,
        "first_week": str(monday(0)),
        "last_week": str(monday(5)),
    }
    assert (
        reports["units before capping"]["p75"],
        reports["outliers"]["outlier_pct"],
    ) == (8, 0)
    assert (reports["weekly coverage"]["low_pairs"], reports["rows"]) == (
        0,
        {"before": 6, "after": 6},
    )
    assert reports["backtest"]["profit"] == reports["totals"]["profit"] == 26


def test_stages_run_individually_and_pick_up_rebuilt_upstream_table(
    spark, folders, tmp_path
):
    ledger = Outputs(spark, tmp_path / "out").table("ledger")
    assert [
        main([stage, *folders, "--horizon", "2"])
        for stage in ("prepare", "clean", "backtest")
    ] == [0, 0, 0]
    assert by_week(ledger.read(), "demand_units") == [10, 3]
    assert main(["clean", *folders, "--force", "--cap-quantile", "0.5"]) == 0
    assert (
        main(
            [
                "backtest",
                *folders,
                "--horizon",
                "2",
                "--window",
                "2",
                "--safety-units",
                "0",
            ]
        )
        == 0
    )
    assert by_week(ledger.read(), "demand_units") == [6, 3]
    assert by_week(ledger.read(), "forecast") == [6, 6]


@pytest.mark.parametrize(
    ("stage", "needed"), [("clean", "prepare"), ("backtest", "clean")]
)
def test_stage_with_missing_input_reports_required_upstream_stage(
    folders, caplog, stage, needed
):
    assert main([stage, *folders]) == 1
    assert f"Run the {needed} stage first" in caplog.text


def test_failed_stage_aborts_run(spark, folders, tmp_path):
    # Synthetic file, deliberately malformed.
    (tmp_path / "bad.txt").write_text("Loc|Sku|Fecha|Uni\n1|10|2020-01-06|many\n")
    assert main(["run", *folders, "--sales-file", str(tmp_path / "bad.txt")]) == 1
    assert not list(tmp_path.glob("out/*/*/_SUCCESS"))


def test_missing_input_table_is_named_in_error(spark, tmp_path, caplog):
    assert main(["job", "weekly_sales", "--input", str(tmp_path)]) == 1
    assert "holds no daily_sales table" in caplog.text


def test_parquet_input_with_missing_column_is_rejected(spark, tmp_path, caplog):
    path = f"{write_tables(tmp_path)}/daily_sales.parquet"
    pq.write_table(pq.read_table(path).drop_columns("units"), path)
    assert main(["job", "weekly_sales", "--input", str(tmp_path)]) == 1
    assert "lacks the columns ['units']" in caplog.text


def test_jobs_can_be_listed_and_run_by_name(spark, folders, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "job monday_order_plan: Store next Monday's order" in capsys.readouterr().out
    assert (
        main(
            [
                "job",
                "baseline_forecast",
                *folders,
                "--results",
                str(tmp_path / "out" / "reports"),
            ]
        )
        == 0
    )
    assert by_week(
        Outputs(spark, tmp_path / "out").table("reports/baseline_forecast").read(),
        "forecast",
    ) == [1, 1, 1, 1, 6, 8]


def test_every_job_is_documented_in_jobs_md():
    catalog = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^- \*\*(\w+)", catalog, re.MULTILINE)) == sorted(
        [*get_batch_jobs(), *STREAM_JOBS]
    )


def test_crashed_run_resumes_at_incomplete_stage(spark, awkward_dir, tmp_path):
    def make_pipeline() -> StagedRun:
        return StagedRun(Inputs(spark, awkward_dir), Outputs(spark, tmp_path))

    with crash_during_write("clean_sales"), pytest.raises(SimulatedCrash):
        make_pipeline().run_all()
    assert list(tmp_path.glob("clean_sales/*/*.parquet"))
    with pytest.raises(MissingTableError):
        make_pipeline().backtest()

    prepare_mtimes = get_file_mtimes(tmp_path / "weekly_sales")
    assert make_pipeline().run_all() == {
        "prepare": "skipped",
        "clean": "built",
        "backtest": "built",
    }
    assert get_file_mtimes(tmp_path / "weekly_sales") == prepare_mtimes
    assert_same_table(
        make_pipeline().read("backtest"), run_sql(BASELINE_BACKTEST, awkward_dir)
    )

    final_mtimes = get_file_mtimes(tmp_path)
    assert set(make_pipeline().run_all().values()) == {"skipped"}
    assert get_file_mtimes(tmp_path) == final_mtimes


def test_weekly_table_is_sorted_zstd_parquet(spark, awkward_dir, tmp_path, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    StagedRun(Inputs(spark, awkward_dir), Outputs(spark, tmp_path)).prepare()
    files = sorted(tmp_path.glob("weekly_sales/*/*.parquet"))
    assert len(files) > 1
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}
    keys = pq.read_table(files, columns=["store_id", "sku_id", "week"])
    assert keys == keys.sort_by(
        [(name, "ascending") for name in keys.column_names], null_placement="at_start"
    )


def test_changed_settings_rebuild_only_dependent_stages_and_keep_report_history(
    spark, folders, tmp_path, capsys
):
    for options in (
        [],
        ["--window", "2", "--horizon", "1"],
        ["--cap-quantile", "0.5"],
        ["--cap-quantile", "0.5"],
    ):
        assert main(["run", *folders, *options]) == 0
    pipeline = StagedRun(
        Inputs(spark, tmp_path / "in"), Outputs(spark, tmp_path / "out")
    )
    assert [len(table.writes()) for table in pipeline.tables.values()] == [1, 2, 3]
    columns = (
        "run_no",
        "cap_quantile",
        "window_weeks",
        "outlier_rows",
        "ledger_rows",
        "demand_units",
    )
    assert values(pipeline.history(), *columns) == [
        (1, 0.995, 4, 0, 6, 33),
        (2, 0.995, 2, 0, 1, 3),
        (3, 0.5, 4, 2, 6, 27),
    ]
    assert main(["history", *folders]) == 0
    assert "fill_rate_pct" in capsys.readouterr().out


def test_report_lost_in_crash_is_regenerated_on_resume(spark, folders, tmp_path):
    with crash_during_write("clean_reports"), pytest.raises(SimulatedCrash):
        main(["run", *folders])
    pipeline = StagedRun(
        Inputs(spark, tmp_path / "in"), Outputs(spark, tmp_path / "out")
    )
    assert pipeline.run_all() == {
        "prepare": "skipped",
        "clean": "skipped",
        "backtest": "built",
    }
    assert values(pipeline.history(), "weekly_rows", "pairs") == [(6, 1)]


def test_jobs_accept_explicit_and_tuned_settings_from_cli(spark, folders, tmp_path):
    orders = Outputs(spark, tmp_path / "out").table("monday_orders")
    assert (
        main(
            [
                "job",
                "monday_order_plan",
                *folders,
                "--window",
                "3",
                "--cap-quantile",
                "0.5",
            ]
        )
        == 0
    )
    assert values(orders.read(), "forecast") == [1 + (6 + 6 + 3) / 3]
    assert main(["job", "monday_order_plan", *folders, "--tuned"]) == 1
    # The history is too short for a tuning trial, so the tie-break selects the shortest window.
    assert main(["job", "tuned_order_plan", *folders]) == 0
    assert (
        main(["job", "monday_order_plan", *folders, "--tuned", "--safety-units", "0"])
        == 0
    )
    assert values(orders.read(), "forecast") == [(10 + 3) / 2]


def test_run_supports_custom_headers_string_ids_and_extra_columns(spark, tmp_path):
    files = {
        "daily_sales.txt": "Qty|Day|Item|Shop\n3|2020-01-06|007|T-1\n4|2020-01-06|7|T-1\n",
        "sku_catalog.csv": "Sku;Precio;Costo;TiempoVida;TamañoSurtido;note;Week\n007;10;6;7;1;fresh;w\n",
        "store_catalog.csv": "LOC;REGION;PLAZA;note;sq. m\nT-1;North;Harbour;corner;80\n",
        "opening_inventory.csv": "Loc;Sku;Inventario\nT-1;007;2\n",
        "map.json": '{"daily_sales": {"Shop": "store_id", "Item": "sku_id", "Day": "sale_date", "Qty": "units"}}',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    outputs = Outputs(spark, tmp_path / "out")
    command = [
        "run",
        "--input",
        str(tmp_path),
        "--output",
        outputs.folder,
        "--sheet-separator",
        ";",
    ]
    header_map_args = ["--header-map", str(tmp_path / "map.json")]
    id_type_args = ["--id-type", "string"]
    assert [
        main([*command, *options])
        for options in (id_type_args, header_map_args, header_map_args + id_type_args)
    ] == [1, 1, 0]
    assert values(
        outputs.table("clean_sales").read(),
        "sku_id",
        "note",
        "sku_Week",
        "store_note",
        "sq_ m",
    ) == [
        ("007", "fresh", "w", "corner", "80"),
        ("7", None, None, "corner", "80"),
    ]
    ledger_df = outputs.table("ledger").read()
    assert values(ledger_df, "store_id", "sku_id", "profit") == [
        ("T-1", "007", 8),
        ("T-1", "7", 0),
    ]


def test_jobs_use_format_file_from_input_directory(spark, tmp_path):
    sales = [
        f"{units}|{day}|{item}|T-1"
        for *_, day, units in weekly_rows([2, 4, 6, 8])
        for item in ("007", "7")
    ]
    headers = {
        "daily_sales": {
            "Shop": "store_id",
            "Item": "sku_id",
            "Day": "sale_date",
            "Qty": "units",
        }
    }
    files = {
        "daily_sales.txt": "\n".join(["Qty|Day|Item|Shop", *sales]),
        "sku_catalog.csv": "Sku;Precio;Costo;TiempoVida;TamañoSurtido\n007;10;6;7;5\n",
        "store_catalog.csv": "LOC;REGION;PLAZA\nT-1;North;Harbour\n",
        "opening_inventory.csv": "Loc;Sku;Inventario\nT-1;007;2\n",
        FORMAT_FILE: json.dumps(
            {"headers": headers, "id_type": "string", "sheet_separator": ";"}
        ),
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text, encoding="utf-8")
    outputs = Outputs(spark, tmp_path / "out")
    path_args = ["--input", str(tmp_path), "--output", outputs.folder]
    assert main(["job", "monday_order_plan", *path_args]) == 0
    orders_df = outputs.table("monday_orders").read()
    assert values(orders_df, "store_id", "sku_id", "forecast", "order_units") == [
        ("T-1", "007", 6, 5),
        ("T-1", "7", 6, 6),
    ]
    assert [
        main(["prepare", *path_args, *options])
        for options in (["--id-type", "bigint"], [])
    ] == [1, 0]


@pytest.mark.parametrize(
    "stated",
    ["", "[]", '{"ids": "string"}', '{"id_type": "date"}', '{"headers": ["Shop"]}'],
)
def test_invalid_format_file_is_named_in_error(folders, tmp_path, caplog, stated):
    (tmp_path / "in" / FORMAT_FILE).write_text(stated)
    assert main(["job", "weekly_sales", *folders]) == 1
    assert f"{FORMAT_FILE} does not state a source format" in caplog.text


def test_stages_run_without_store_catalog(spark, folders, tmp_path):
    (tmp_path / "in" / "store_catalog.csv").unlink()
    assert main(["run", *folders]) == 0
    assert set(
        values(
            Outputs(spark, tmp_path / "out").table("clean_sales").read(),
            "price",
            "region",
        )
    ) == {(10, None)}


def test_weekly_with_stock_overwrites_previous_output(spark, tmp_path):
    for name, units in [("earlier", [1, 2, 3]), ("later", [7])]:
        prepare_weekly_with_stock(
            spark,
            write_tables(tmp_path / name, daily_sales=weekly_rows(units)),
            tmp_path,
        )
    assert by_week(
        Outputs(spark, tmp_path).table("weekly_with_stock").read(), "weekly_units"
    ) == [7]
