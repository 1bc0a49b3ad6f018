"""Test streaming jobs with redeliveries, corrections, late data, restarts and mid-batch crashes."""

import random
import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from shelfcast.operators.validation import incomplete_rows
from shelfcast.plans.derived import Chain
from shelfcast.schemas import DAILY_SALES, SALES_FEED, STOCK_COUNTS
from shelfcast.sources.tables import Outputs
from shelfcast.streaming.feed import FeedUpsert
from shelfcast.streaming.silence import SilentStoreAlarms
from tests.compare import values
from tests.tables import make_df, make_utc_timestamp, monday

CATALOG = [(2, 10, 10.0, 6.0, 21, 6)]


def make_message(
    message_id: int,
    day: int,
    units: int | None,
    hours: float = 30,
    store_id: int | None = 1,
) -> tuple:
    """Build a sales message dated ``day`` days after the start of week 0, received ``hours`` after that day began."""
    sale_date = monday(0) + timedelta(day)
    return (
        message_id,
        make_utc_timestamp(sale_date, hours),
        store_id,
        10,
        sale_date,
        units,
    )


def test_quarantine_deduplication_reads_only_matching_week_and_unpartitioned_rows(
    spark, tmp_path, empty_dir
):
    outputs = Outputs(spark, tmp_path)
    quarantine = FeedUpsert(Chain(spark, empty_dir), outputs).quarantine

    def make_null_key_df(*weeks: int):
        messages = [
            (week, make_utc_timestamp(monday(week)), None, 10, monday(0), 1)
            for week in weeks
        ]
        return incomplete_rows(make_df(spark, SALES_FEED, messages), "store_id")

    outputs.table("keyless_messages", quarantine.schema).append(make_null_key_df(0))
    quarantine.append_new(make_null_key_df(0, 1, 2, 3), "message_id").append_new(
        make_null_key_df(2), "message_id"
    )
    assert values(quarantine.read_around(make_null_key_df(2)), "message_id") == [0, 2]
    assert values(outputs.table("keyless_messages").read(), "message_id") == [
        0,
        1,
        2,
        3,
    ]


def heard(store_id: int | None, hours: float, microseconds: int = 0) -> tuple:
    return (
        0,
        make_utc_timestamp(monday(0), hours) + timedelta(microseconds=microseconds),
        store_id,
        None,
        None,
        None,
    )


def read_change_log(job: SilentStoreAlarms) -> list[tuple]:
    changes_df = job.outputs.spark.read.parquet(*job.alarms.folders())
    return [
        change[1:] for change in values(changes_df, "revision", "store_id", "change")
    ]
