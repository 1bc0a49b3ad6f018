"""Streaming alarms for stores that stop reporting, using Spark's state store and event-time timeouts.

A store's state is its *activity intervals*: sessions with no gap longer than the silence threshold.
The gaps between intervals are its past alarms, so state grows with the number of alarms rather than
messages, and arbitrarily late messages can still be merged in. A timeout after the last interval
raises an open alarm once messages from other stores advance the watermark past it.

The per-key overhead of calling Python far exceeds the cost of merging a store's messages. Stores are
therefore hashed into groups, each with one state row and one timeout, set to its earliest deadline.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from itertools import batched, pairwise

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfcast.functions.numeric import all_not_null
from shelfcast.operators.frames import union_by_name
from shelfcast.plans.derived import Chain
from shelfcast.schemas import SALES_FEED
from shelfcast.scratch import checkpoint
from shelfcast.sources.keyed import open_keyed_table
from shelfcast.sources.tables import Outputs
from shelfcast.streaming.job import StreamJob
from shelfcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_SILENCE = timedelta(hours=48)

# Like the number of shuffle partitions, this must not change for the lifetime of a checkpoint.
NUM_STORE_GROUPS = 512

ALARM_SCHEMA = "store_id bigint, last_heard_at timestamp, alarm_at timestamp, resumed_at timestamp, change string"

# Inclusive (start, end) bounds of each interval, in epoch microseconds.
Intervals = list[tuple[int, int]]


def _group_intervals_by_store(
    batches: Iterable[pd.DataFrame],
) -> dict[str | None, Intervals]:
    intervals_by_store = defaultdict(list)
    for pdf in batches:
        stores = pdf["store"].to_numpy(dtype=object, na_value=None)
        for store, start, end in zip(
            stores, pdf["first"].tolist(), pdf["last"].tolist(), strict=True
        ):
            intervals_by_store[store].append((start, end))
    return intervals_by_store


def _merge_intervals(intervals: Intervals, max_gap_us: int) -> Intervals:
    merged = []
    for start, end in sorted(intervals):
        if merged and start - merged[-1][1] <= max_gap_us:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _find_alarms(intervals: Intervals, is_overdue: bool) -> dict[int, int | None]:
    """Map the start of each gap to the time the store resumed reporting, or None if the alarm is still open."""
    closed_alarms = {
        previous[1]: current[0] for previous, current in pairwise(intervals)
    }
    return closed_alarms | {intervals[-1][1]: None} if is_overdue else closed_alarms


def _diff_alarms(old: dict, new: dict) -> Iterator[tuple[int, int | None, str]]:
    for last_heard_at in old.keys() - new.keys():
        yield last_heard_at, old[last_heard_at], "withdrawn"
    for last_heard_at, resumed_at in new.items() - old.items():
        yield last_heard_at, resumed_at, (
            "raised"
            if resumed_at is None
            else "closed" if old.get(last_heard_at) is None else "revised"
        )


def _aggregate_activity_intervals(feed_df: DataFrame, max_gap_us: int) -> DataFrame:
    """Pre-aggregate to ``store, first, last`` per ``max_gap_us`` time bucket, so a busy store shuffles only a few rows."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = pa.table(batch).group_by(["store", "stretch"], use_threads=False)
            bounds = buckets.aggregate([("time", "min"), ("time", "max")]).select(
                ["store", "time_min", "time_max"]
            )
            yield from bounds.rename_columns(["store", "first", "last"]).to_batches()

    received_us = F.unix_micros("received_at")
    events_df = feed_df.where(all_not_null("received_at")).select(
        F.col("store_id").cast("string").alias("store"),
        received_us.alias("time"),
        F.floor(received_us / max_gap_us).alias("stretch"),
    )
    return events_df.mapInArrow(
        aggregate_batches, "store string, first bigint, last bigint"
    )


def alarm_changes(
    feed_df: DataFrame,
    max_silence: timedelta = MAX_SILENCE,
    num_groups: int = NUM_STORE_GROUPS,
) -> DataFrame:
    """Return a stream of ``ALARM_SCHEMA`` rows whose ``change`` is 'raised', 'closed', 'revised' or 'withdrawn'.

    A row with a null ``change`` only reports its store's latest message time. Messages with a null
    store advance the watermark but raise no alarms. Timeouts have millisecond precision, so they may
    fire up to 1 ms early. Set ``num_groups`` before the first run, so that each group has at most a
    few thousand stores.
    """
    max_gap_us = max_silence // timedelta(microseconds=1)

    def get_deadline_ms(intervals: Intervals) -> int:
        return (intervals[-1][1] + max_gap_us) // 1000

    def update_group_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        saved_state = zip(*state.get, strict=True) if state.exists else []
        store_states = {
            store: (list(batched(bounds, 2)), is_overdue)
            for store, bounds, is_overdue in saved_state
        }
        new_intervals = _group_intervals_by_store([] if state.hasTimedOut else batches)
        watermark_ms = state.getCurrentWatermarkMs()
        updates = []
        timed_out_stores = {
            store
            for store, (intervals, is_overdue) in store_states.items()
            if not is_overdue and get_deadline_ms(intervals) <= watermark_ms
        }
        for store in new_intervals.keys() | timed_out_stores:
            old_intervals, was_overdue = store_states.get(store, ([], False))
            intervals = _merge_intervals(
                [*old_intervals, *new_intervals.get(store, [])], max_gap_us
            )
            updates.append((store, intervals[-1][1], None, None))
            if store is not None:
                store_states[store] = (
                    intervals,
                    get_deadline_ms(intervals) <= watermark_ms,
                )
                updates += [
                    (store, *change)
                    for change in _diff_alarms(
                        _find_alarms(old_intervals, was_overdue),
                        _find_alarms(*store_states[store]),
                    )
                ]
        if store_states:
            all_intervals, overdue_flags = zip(*store_states.values(), strict=True)
            state.update(
                (
                    list(store_states),
                    [
                        [bound for interval in intervals for bound in interval]
                        for intervals in all_intervals
                    ],
                    list(overdue_flags),
                )
            )
        if deadlines := [
            get_deadline_ms(intervals)
            for intervals, is_overdue in store_states.values()
            if not is_overdue
        ]:
            state.setTimeoutTimestamp(max(min(deadlines) - 1, 1))
        yield pd.DataFrame(
            updates, columns=["store", "heard", "resumed", "change"], dtype=object
        )

    # Spark drops rows older than the watermark, so duplicate each row. One copy advances the watermark
    # and is filtered out; the other has a null event time, so it is never dropped as late data.
    event_times = F.explode(F.array(F.timestamp_micros("last"), F.lit(None)))
    watermarked_df = (
        _aggregate_activity_intervals(feed_df, max_gap_us)
        .withColumn("tick", event_times)
        .withWatermark("tick", "0 seconds")
        .where(F.isnull("tick"))
    )
    grouped = watermarked_df.withColumn(
        "store_group", F.pmod(F.xxhash64("store"), F.lit(num_groups))
    ).groupBy("store_group")
    updates_df = grouped.applyInPandasWithState(
        update_group_state,
        outputStructType="store string, heard bigint, resumed bigint, change string",
        stateStructType="stores array<string>, span_ends array<array<bigint>>, overdue array<boolean>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.EventTimeTimeout,
    )
    return updates_df.select(
        F.col("store").cast(feed_df.schema["store_id"].dataType).alias("store_id"),
        F.timestamp_micros("heard").alias("last_heard_at"),
        F.timestamp_micros(F.col("heard") + max_gap_us).alias("alarm_at"),
        F.timestamp_micros("resumed").alias("resumed_at"),
        "change",
    )


class SilentStoreAlarms(StreamJob):
    """Raise an alarm whenever a store sends no messages for over 48 hours, and close it when the store resumes.

    Time is measured by the latest ``received_at`` across all messages. Each alarm change is written once,
    as a new revision in ``store_alarms``. Withdrawn alarms stay in the table but are excluded from the result.
    """

    streams = (SALES_FEED,)

    def __init__(self, chain: Chain, outputs: Outputs):
        super().__init__(chain, outputs)
        self.alarms = open_keyed_table(
            self.outputs, "store_alarms", ALARM_SCHEMA, ("store_id", "last_heard_at")
        )
        self.clock = self.outputs.table("feed_clock", "last_heard_at timestamp")

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return super().start(alarm_changes(stream_df), trigger_interval)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        # Materialize the micro-batch exactly once, even on a retry, because evaluating it commits the state.
        updates_df = checkpoint(batch_df, "alarm-changes")
        self.clock.overwrite(
            union_by_name([self.clock.read(), updates_df]).agg(
                F.max("last_heard_at").alias("last_heard_at")
            ),
            label,
        )
        self.alarms.revise(updates_df.where(all_not_null("change")), label)

    def result(self) -> DataFrame:
        is_past_deadline = (
            F.col("alarm_at") < self.clock.read().agg(F.max("last_heard_at")).scalar()
        )
        return (
            self.alarms.read()
            .where((F.col("change") != "withdrawn") & is_past_deadline)
            .drop("change")
        )
