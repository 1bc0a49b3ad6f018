"""Check the shuffles, sorts and intermediate writes of the most expensive jobs."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from shelfcast.models.demand import DemandFeatures
from shelfcast.operators.deliveries import sell_through
from shelfcast.operators.terms import priced_weekly_sales
from shelfcast.operators.validation import duplicate_days
from shelfcast.plans import learning
from shelfcast.plans.derived import Chain
from shelfcast.schemas import DAILY_SALES, SALES_FEED, STOCK_COUNTS
from shelfcast.sources.tables import Outputs
from shelfcast.streaming.ledger import LiveLedger
from tests.compare import by_week, values
from tests.tables import make_df, make_utc_timestamp, monday, weekly_rows, write_tables

SHUFFLE_PATTERN = r"Exchange (?:hash|range)partitioning"


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.fixture
def written(monkeypatch, plan_of):
    """Record Parquet writes and return a function that looks up their columns and plans by path substring."""
    original_write = DataFrameWriter.parquet
    writes = {}

    def record_and_write(writer, path, **options):
        writes[path] = writer._df.columns, plan_of(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return lambda name: [
        write_info for path, write_info in writes.items() if name in path
    ]


def test_hidden_demand_avoids_window_functions_and_handles_pre_epoch_dates(
    spark, tmp_path, plan_of
):
    pre_epoch_week = date(1969, 12, 22)
    sales = [
        *weekly_rows([7, 14]),
        (2, 10, pre_epoch_week + timedelta(6), 3),
        (2, 10, pre_epoch_week + timedelta(9), 4),
    ]
    demand_df = learning.hidden_demand_days(
        spark, write_tables(tmp_path, daily_sales=sales)
    )
    assert "Window" not in plan_of(demand_df)
    rows = values(demand_df, "store_id", "week", "recorded_units", "silent_days")
    assert rows[:2] == [(1, monday(0), 7, 6), (1, monday(1), 14, 0)]
    assert rows[2:4] == [
        (2, pre_epoch_week, 3, 0),
        (2, pre_epoch_week + timedelta(7), 4, 2),
    ]
    assert len(rows) == 3 + (monday(1) - pre_epoch_week).days // 7


def test_hidden_demand_estimate_writes_only_required_columns(spark, tmp_path, written):
    demand_df = learning.hidden_demand_estimate(
        spark, write_tables(tmp_path, daily_sales=weekly_rows([7]))
    )
    assert values(demand_df) == [(1, 10, monday(0), 7, 0, 7)]
    [(columns, _)] = written("shelfcast-hidden-demand")
    assert columns == [
        "store_id",
        "sku_id",
        "week",
        "recorded_units",
        "hidden_units",
        "blind_estimate",
    ]


def test_restored_order_plan_avoids_window_functions(spark, tmp_path, written):
    sales = [(1, 10, monday(0) + timedelta(day), 2) for day in range(28) if day != 16]
    orders_df = learning.restored_order_plan(
        spark, write_tables(tmp_path, daily_sales=sales)
    )
    assert values(orders_df, "forecast") == [15]
    [(_, plan)] = written("shelfcast-restored-histories")
    assert "Window" not in plan


def test_priced_weekly_sales_shuffles_once_and_keeps_latest_price(spark, plan_of):
    prices = [(0, 5.0), (1, 9.0), (2, 5.0), (3, None), (7, 3.0), (7, 4.0), (70, None)]
    rows = [
        (1, 10, monday(0) + timedelta(day), 2, price, 1.0, 6) for day, price in prices
    ]
    schema = f"{DAILY_SALES.schema}, price double, cost double, pack_size bigint"
    weekly_df = priced_weekly_sales(
        spark.createDataFrame([*rows, (1, 10, None, None, 8.0, 1.0, 6)], schema)
    )
    assert len(re.findall(SHUFFLE_PATTERN, plan_of(weekly_df))) == 1
    expected = [
        (None, 0, None),
        (monday(0), 8, 5),
        (monday(1), 4, 4),
        (monday(10), 2, 4),
    ]
    assert values(weekly_df, "week", "weekly_units", "price") == expected


def test_duplicate_days_shuffles_once(spark, plan_of):
    duplicates_df = duplicate_days(
        make_df(spark, DAILY_SALES, [*weekly_rows([1, 2, 3]), *weekly_rows([1, 5])])
    )
    assert len(re.findall(SHUFFLE_PATTERN, plan_of(duplicates_df))) == 1
    assert values(duplicates_df, "kind", "surplus_units") == [
        ("conflicting", 0),
        ("identical", 1),
    ]


def test_late_message_updates_ledger_without_shuffling_lots(spark, tmp_path, written):
    chain = Chain(spark, write_tables(tmp_path / "in", daily_sales=weekly_rows([4])))
    job = LiveLedger(chain, Outputs(spark, tmp_path / "out"))
    for batch_id, week in enumerate([4, 2, 2]):
        job.apply(
            make_df(
                spark,
                SALES_FEED,
                [(week, make_utc_timestamp(monday(week), 30), 1, 10, monday(week), 3)],
            ),
            f"b-{batch_id}",
        )
    assert by_week(job.result(), "demand_units") == [0, 3, 0]
    assert values(spark.read.parquet(*job.ledger.folders()), "week") == [
        monday(week) for week in (1, 2, 2, 3, 3)
    ]
    assert not any(
        re.search("REBALANCE|FileScan parquet [^]]*profit", plan)
        for _, plan in written("live_ledger")
    )


def test_sell_through_does_not_shuffle_by_sale_date_or_count_id(
    spark, configured, plan_of
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_df = make_df(
        spark,
        STOCK_COUNTS,
        [(store, make_utc_timestamp(monday(0), 5), store, 10, 9) for store in (1, 2)],
    )
    sales = [
        (1, 10, monday(0) + timedelta(day), units)
        for day, units in [(7, 50), (6, -8), (3, 5), (0, 4), (-1, 50)]
    ]
    sell_through_df = sell_through(counts_df, make_df(spark, DAILY_SALES, sales))
    assert not re.search(
        f"{SHUFFLE_PATTERN}.*(sale_date|count_id)", plan_of(sell_through_df)
    )
    assert values(sell_through_df, "reported_days", "sold_units", "sold_out_on") == [
        (0, 0, None),
        (3, 1, sales[2][2]),
    ]


@pytest.mark.parametrize(
    ("max_lifts", "join"), [(500_000, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_seasonal_lifts_are_broadcast_only_within_size_limit(
    spark, tmp_path, configured, plan_of, monkeypatch, max_lifts, join
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "1"})
    monkeypatch.setattr("shelfcast.models.demand.MAX_BROADCAST_LIFTS", max_lifts)
    series_df = Chain(
        spark, write_tables(tmp_path, daily_sales=weekly_rows([4] * 60))
    ).series
    training_df = DemandFeatures(series_df).before(0)
    assert join in plan_of(training_df)
    assert values(training_df, "mean_4", "season_4") == [(4, 0)] * 59
