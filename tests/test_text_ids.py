"""Test loads, merges, streams and models on a retail chain with custom headers and string IDs."""

import json
from dataclasses import asdict

import pyarrow.parquet as pq
import pytest

from shelfcast.plans import forecasting, learning, maintenance, planning
from shelfcast.plans.derived import Chain
from shelfcast.schemas import DAILY_SALES, TABLE_SPECS, SALES_TEXT, SourceFormat
from shelfcast.sources.inputs import FORMAT_FILE
from shelfcast.sources.tables import Outputs
from shelfcast.streaming.counts import CountOrders, CountSellThrough
from shelfcast.streaming.feed import CapAlerts, FeedHealth, FeedUpsert
from shelfcast.streaming.ledger import LiveLedger
from tests.compare import values
from tests.tables import make_arrow_table, make_utc_timestamp, monday, weekly_rows

TEXT_ID_FORMAT = SourceFormat(
    {"daily_sales": {"Item": "sku_id", "Shop": "store_id", "Day": "sale_date"}},
    "string",
)

# Synthetic export. One line has no store ID, and the last is deliberately malformed.
EXPORT_LINES = [
    "units|Shop|Item|Day",
    f"3|T-1|007|{monday(-1)}",
    f"2||7|{monday(-1)}",
    f"many|T-1|7|{monday(-1)}",
]

# SKU IDs "007" and "7" would collide if cast to numbers.
TABLES = {
    "daily_sales": weekly_rows([4, 4], "T-1", "007") + weekly_rows([8, 8], "T-1", "7"),
    "opening_inventory": [(2, "T-1", "7", 9)],
    "sales_text": [
        ("old.txt", line_no, line) for line_no, line in enumerate(EXPORT_LINES, 1)
    ],
    "sales_feed": [
        (1, make_utc_timestamp(monday(2), 30), "T-1", "007", monday(2), 6),
        (2, make_utc_timestamp(monday(2), 30), "T-1", None, monday(2), 1),
    ],
    "stock_counts": [
        (1, make_utc_timestamp(monday(2), 8), "T-1", "007", 5),
        (2, make_utc_timestamp(monday(2), 8), "T-1", "7", None),
    ],
}
EXPECTED_WEEKLY_UNITS = [("007", 4), ("007", 4), ("7", 8), ("7", 8)]


def write_text_id_inputs(folder, tables: dict[str, list[tuple]]) -> str:
    (folder / FORMAT_FILE).write_text(json.dumps(asdict(TEXT_ID_FORMAT)))
    for spec in map(TEXT_ID_FORMAT.adapt, TABLE_SPECS):
        pq.write_table(
            make_arrow_table(spec, tables.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


@pytest.fixture(scope="module")
def chain_dir(tmp_path_factory) -> str:
    return write_text_id_inputs(tmp_path_factory.mktemp("text-ids"), TABLES)


@pytest.fixture
def caught_up(spark, chain_dir, tmp_path):
    """Return a function that writes a streaming job's inputs to the landing directory, runs the job and returns it."""

    def run_job(job_type):
        for spec in job_type.streams:
            (stream_dir := tmp_path / "landing" / spec.name).mkdir(parents=True)
            if spec is SALES_TEXT:
                (stream_dir / "old.txt").write_text("\n".join(EXPORT_LINES))
            else:
                pq.write_table(
                    make_arrow_table(TEXT_ID_FORMAT.adapt(spec), TABLES[spec.name]),
                    stream_dir / "rows.parquet",
                )
        job = job_type(Chain(spark, chain_dir), Outputs(spark, tmp_path / "out"))
        job.catch_up(str(tmp_path / "landing"))
        return job

    return run_job


def test_id_type_applies_only_to_store_and_sku_ids():
    schema = "count_id bigint, store_id bigint, sku_id bigint, units bigint"
    assert (
        TEXT_ID_FORMAT.with_ids(schema)
        == "count_id bigint, store_id string, sku_id string, units bigint"
    )
    assert SourceFormat().with_ids(schema) == schema
    assert TEXT_ID_FORMAT.adapt(DAILY_SALES).column_headers == [
        "Shop",
        "Item",
        "Day",
        "units",
    ]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (
            maintenance.upsert_daily_sales,
            "units",
            sorted([*EXPECTED_WEEKLY_UNITS, ("007", 6)]),
        ),
        (maintenance.refresh_weekly_sales, "new_units", [("007", 6)]),
        (maintenance.backfill_weekly_from_text, "added_units", [("007", 3)]),
        (maintenance.chunked_weekly_rebuild, "weekly_units", EXPECTED_WEEKLY_UNITS),
        (maintenance.merge_stock_counts, "units_on_hand", [("007", 5), ("7", 9)]),
        (planning.forward_profit_risk, "stores", [("007", 1), ("7", 1)]),
        (planning.budget_order_plan, "planned_units", [("007", 3), ("7", 0)]),
        (planning.bucketed_stock_cover, "weekly_units", EXPECTED_WEEKLY_UNITS),
        (forecasting.demand_level_shifts, "level_units", [("007", 4), ("7", 8)]),
    ],
)
def test_batch_jobs_preserve_string_ids(spark, chain_dir, job, column, expected):
    assert values(job(spark, chain_dir), "sku_id", column) == expected


@pytest.mark.parametrize(
    ("job_type", "columns", "expected"),
    [
        (FeedUpsert, ("sku_id", "units"), [("007", 6)]),
        (FeedHealth, ("messages", "incomplete_messages"), [(2, 1)]),
        (CapAlerts, ("sku_id", "excess_units"), [("007", 2)]),
        (CountOrders, ("sku_id", "forecast"), [("007", 3)]),
        (CountSellThrough, ("sku_id", "sold_units"), [("007", 6)]),
    ],
)
def test_streaming_jobs_preserve_string_ids(caught_up, job_type, columns, expected):
    assert values(caught_up(job_type).result(), *columns) == expected


def test_live_ledger_preserves_string_ids(caught_up):
    job = caught_up(LiveLedger)
    job.close_remaining_weeks()
    assert values(
        job.result().filter(f"week = '{monday(3)}'"), "sku_id", "forecast"
    ) == [("007", 4.5), ("7", 5)]


def test_cold_start_holds_out_some_pairs(spark, tmp_path):
    daily_rows = [
        row
        for store in range(60)
        for row in weekly_rows([6] * 12, f"T-{store}", "milk")
    ]
    rates = values(
        learning.cold_start_demand(
            spark, write_text_id_inputs(tmp_path, {"daily_sales": daily_rows})
        ),
        "predicted_rate",
    )
    assert 0 < len(rates) < 30 and rates == pytest.approx([6] * len(rates))
