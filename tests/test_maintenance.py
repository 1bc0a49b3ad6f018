"""Tests for table maintenance jobs: idempotency, incremental updates and crash recovery."""

from datetime import date, timedelta

import pytest

from shelfcast.plans import maintenance, planning
from shelfcast.schemas import DAILY_SALES
from shelfcast.sources.tables import Outputs
from tests.compare import by_week, values
from tests.failures import (
    SimulatedCrash,
    get_file_mtimes,
    crash_during_write,
    count_rows_by_file,
)
from tests.tables import make_df, make_utc_timestamp, monday, weekly_rows, write_tables

HISTORY = weekly_rows([5, 6, 7])


def make_message(
    message_id: int,
    sale_date: date,
    units: int | None,
    hours: int = 30,
    store_id: int | None = 1,
) -> tuple:
    return (
        message_id,
        make_utc_timestamp(sale_date, hours),
        store_id,
        10,
        sale_date,
        units,
    )


def test_upsert_handles_crashes_replays_and_stale_messages(spark, tmp_path):
    feed = [
        make_message(1, monday(1), 60, hours=50),
        make_message(2, monday(9), None),
        make_message(3, monday(1), 4, store_id=None),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        daily_sales=[*HISTORY, (1, None, monday(0), 9)],
        sales_feed=feed,
    )
    output_dir = tmp_path / "out"
    with crash_during_write("keyless_messages"), pytest.raises(SimulatedCrash):
        maintenance.upsert_daily_sales(spark, input_dir, output_dir)
    with crash_during_write("sales_history"), pytest.raises(SimulatedCrash):
        maintenance.upsert_daily_sales(spark, input_dir, output_dir)
    assert values(
        Outputs(spark, output_dir).table("sales_history").read(), "units"
    ) == [5, 6, 7]

    expected = [(0, "inserted"), (5, "history"), (7, "history"), (60, "updated")]
    stale_dir = write_tables(
        tmp_path / "older", sales_feed=[make_message(9, monday(1), 1)]
    )
    for batch_dir in (input_dir, input_dir, stale_dir):
        assert (
            values(
                maintenance.upsert_daily_sales(spark, batch_dir, output_dir),
                "units",
                "origin",
            )
            == expected
        )
    assert values(
        Outputs(spark, output_dir).table("keyless_messages").read(),
        "message_id",
        "null_columns",
    ) == [(3, ["store_id"])]
    assert values(
        Outputs(spark, output_dir).table("keyless_sales").read(), "null_columns"
    ) == [["sku_id"]]


def test_refresh_rewrites_only_affected_weeks_and_preserves_earlier_corrections(
    spark, tmp_path
):
    output_dir = tmp_path / "out"
    first_batch_dir = write_tables(
        tmp_path / "first",
        daily_sales=HISTORY,
        sales_feed=[make_message(1, monday(1), 60)],
    )
    assert values(
        maintenance.refresh_weekly_sales(spark, first_batch_dir, output_dir),
        "old_units",
        "new_units",
    ) == [(6, 60)]
    assert [
        path.name for path in output_dir.glob("weekly_totals/*.append/period=*")
    ] == [f"period={monday(1)}"]
    assert maintenance.refresh_weekly_sales(
        spark, first_batch_dir, output_dir
    ).isEmpty()

    second_batch_dir = write_tables(
        tmp_path / "second",
        daily_sales=HISTORY,
        sales_feed=[make_message(2, monday(1) + timedelta(3), 2)],
    )
    assert values(
        maintenance.refresh_weekly_sales(spark, second_batch_dir, output_dir),
        "old_units",
        "new_units",
    ) == [(60, 62)]
    assert by_week(
        Outputs(spark, output_dir).table("weekly_totals").read(), "weekly_units"
    ) == [5, 62, 7]


def test_backfill_deduplicates_resent_files_and_existing_days(spark, tmp_path):
    lines = [
        "Loc|Sku|Fecha|Uni",
        f"1|10|{monday(-1)}|3",
        f"1|10|{monday(0)}|99",
        f"1|10|{monday(0) + timedelta(1)}|2",
    ]
    for file_name in ("sent", "sent", "resent"):
        text_rows = [
            (file_name, line_number, line) for line_number, line in enumerate(lines)
        ]
        added_df = maintenance.backfill_weekly_from_text(
            spark,
            write_tables(
                tmp_path / file_name, daily_sales=HISTORY, sales_text=text_rows
            ),
            tmp_path / "out",
        )
        assert values(added_df, "week", "added_units", "weekly_units") == [
            (monday(-1), 3, 3),
            (monday(0), 2, 7),
        ]
    assert by_week(
        Outputs(spark, tmp_path / "out").table("weekly_totals").read(), "weekly_units"
    ) == [3, 7, 6, 7]


def test_rebuild_resumes_from_completed_chunk_and_merges_week_across_year_boundary(
    spark, tmp_path
):
    daily_df = make_df(
        spark,
        DAILY_SALES,
        [
            (1, 10, date(2019, 12, 31), 1),
            (1, 10, date(2020, 1, 1), 2),
            (1, 10, None, 4),
        ],
    )
    maintenance.ChunkedRebuild(daily_df, Outputs(spark, tmp_path)).load(max_chunks=1)
    first_chunk_mtimes = get_file_mtimes(tmp_path)

    resumed = maintenance.ChunkedRebuild(daily_df, Outputs(spark, tmp_path))
    assert resumed.pending() == ["2020-01-01", "undated"]
    assert values(resumed.finish(), "week", "weekly_units", "source_rows") == [
        (None, 4, 1),
        (date(2019, 12, 30), 3, 2),
    ]
    assert first_chunk_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_older_stock_count_does_not_overwrite_newer_count(spark, tmp_path):
    newer = (1, make_utc_timestamp(monday(6)), 1, 10, 8)
    older = (2, make_utc_timestamp(monday(0)), 1, 10, 3)
    incomplete = (
        3,
        make_utc_timestamp(monday(9)),
        1,
        10,
        None,
    )
    for batch_index, counts in enumerate([[newer, incomplete], [older, incomplete]]):
        input_dir = write_tables(
            tmp_path / str(batch_index),
            opening_inventory=[(2, 1, 10, 50)],
            stock_counts=counts,
        )
        assert values(
            maintenance.merge_stock_counts(spark, input_dir, tmp_path / "out"),
            "units_on_hand",
            "origin",
        ) == [(8, "updated")]
    assert values(
        Outputs(spark, tmp_path / "out").table("incomplete_counts").read(), "count_id"
    ) == [3]


def test_rerun_overwrites_orders_for_target_week_only(spark, tmp_path):
    for run_index, units in enumerate([[4], [4, 4], [4, 8]]):
        orders_df = planning.monday_order_plan(
            spark,
            write_tables(tmp_path / str(run_index), daily_sales=weekly_rows(units)),
            tmp_path / "out",
        )
    assert values(orders_df, "week", "order_units") == [(monday(1), 2), (monday(2), 4)]


@pytest.mark.parametrize(
    "job",
    [
        maintenance.upsert_daily_sales,
        maintenance.refresh_weekly_sales,
        maintenance.backfill_weekly_from_text,
        maintenance.merge_stock_counts,
    ],
)
def test_replayed_batch_writes_no_new_data_files(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, tmp_path)
    row_counts_before = count_rows_by_file(tmp_path)
    job(spark, awkward_dir, tmp_path)
    assert count_rows_by_file(tmp_path) == row_counts_before


def test_refresh_recovers_from_crash_between_totals_and_feed_figures_writes(
    spark, tmp_path
):
    feed = [
        make_message(1, monday(1), 60),
        make_message(2, monday(1) + timedelta(1), 1),
    ]
    output_dir = tmp_path / "out"
    with crash_during_write("feed_figures"), pytest.raises(SimulatedCrash):
        first_batch_dir = write_tables(
            tmp_path / "first", daily_sales=HISTORY, sales_feed=feed[:1]
        )
        maintenance.refresh_weekly_sales(spark, first_batch_dir, output_dir)
    maintenance.refresh_weekly_sales(
        spark,
        write_tables(tmp_path / "all", daily_sales=HISTORY, sales_feed=feed),
        output_dir,
    )
    assert by_week(
        Outputs(spark, output_dir).table("weekly_totals").read(), "weekly_units"
    ) == [5, 61, 7]
