"""Streaming jobs that process the daily sales feed, which includes redelivered messages and corrections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import utc_date, utc_hour, utc_week, week_monday
from shelfcast.functions.numeric import all_not_null, total
from shelfcast.operators.deliveries import (
    MESSAGE_ORDER,
    latest_figures,
    clean_feed_messages,
)
from shelfcast.operators.frames import semi_join, lookup, union_by_name, anti_join
from shelfcast.operators.outliers import quantile_caps
from shelfcast.operators.validation import incomplete_rows, quarantine_schema
from shelfcast.operators.weekly import pair_weeks, weekly_sales
from shelfcast.plans.derived import Chain
from shelfcast.schemas import (
    DAILY_SALES,
    PAIR_KEY,
    PAIR_DAY_KEY,
    PAIR_WEEK_KEY,
    SALES_FEED,
    WEEKLY_SCHEMA,
)
from shelfcast.scratch import checkpoint
from shelfcast.sources.keyed import KeyedTable, open_keyed_table
from shelfcast.sources.tables import Outputs, Table, get_partition_names
from shelfcast.streaming.job import StreamJob

ON_TIME_DAYS = 1


def open_latest_sales_table(outputs: Outputs) -> KeyedTable:
    """Open the table of the latest message per store, SKU and day, partitioned by week of sale."""
    return open_keyed_table(
        outputs,
        "feed_figures",
        SALES_FEED.schema,
        PAIR_DAY_KEY,
        week_monday("sale_date"),
    )


def _deduplicate_messages(messages_df: DataFrame, seen_table: Table) -> DataFrame:
    """Deduplicate messages within and across batches. Duplicates are identical, so they share a partition."""
    return checkpoint(
        anti_join(
            messages_df.distinct(), seen_table.read_around(messages_df), "message_id"
        ),
        "unseen-messages",
    )


class FeedUpsert(StreamJob):
    """Upsert the latest sales record per store, SKU and day, and count how many ``versions`` were reported."""

    streams = (SALES_FEED,)

    def __init__(self, chain: Chain, outputs: Outputs):
        super().__init__(chain, outputs)
        week = week_monday("sale_date")
        self.seen = self.outputs.table(
            "seen_messages", "message_id bigint, sale_date date", period=week
        )
        schema = f"{DAILY_SALES.schema}, message_id bigint, received_at timestamp, versions bigint"
        self.figures = open_keyed_table(
            self.outputs, "day_figures", schema, PAIR_DAY_KEY, week
        )
        self.quarantine = self.outputs.table(
            "keyless_messages", quarantine_schema(SALES_FEED), utc_week("received_at")
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        daily_df = df.groupBy(*PAIR_DAY_KEY).agg(
            F.max(F.struct(*MESSAGE_ORDER, "units")).alias("latest"),
            F.sum("versions").alias("versions"),
        )
        return daily_df.select(*PAIR_DAY_KEY, "latest.*", "versions")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.append_new(
            incomplete_rows(batch_df, *PAIR_DAY_KEY).distinct(), "message_id"
        )
        new_messages_df = _deduplicate_messages(
            clean_feed_messages(batch_df), self.seen
        )
        # Record message IDs last, so that a retried batch does not drop its own messages as duplicates.
        self.figures.merge(
            new_messages_df.withColumn("versions", F.lit(1)), self._combine, label
        )
        self.seen.append(new_messages_df, label)

    def result(self) -> DataFrame:
        return self.figures.read()


class FeedHealth(StreamJob):
    """Count deliveries and distinct, incomplete and late messages per UTC hour of receipt."""

    streams = (SALES_FEED,)
    _COUNTS = ("deliveries", "messages", "incomplete_messages", "late_messages")

    def __init__(self, chain: Chain, outputs: Outputs):
        super().__init__(chain, outputs)
        counts_ddl = ", ".join(f"{name} bigint" for name in self._COUNTS)
        schema = f"hour_start timestamp, {counts_ddl}, max_delay_days int"
        self.hours = open_keyed_table(
            self.outputs, "feed_hours", schema, ("hour_start",)
        )
        self.seen = self.outputs.table(
            "seen_messages",
            "message_id bigint, received_at timestamp",
            period=week_monday(utc_date("received_at")),
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        sum_exprs = [total(name).alias(name) for name in self._COUNTS]
        return df.groupBy("hour_start").agg(
            *sum_exprs, F.max("max_delay_days").alias("max_delay_days")
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        hour = utc_hour("received_at").alias("hour_start")
        delay_days = F.datediff(utc_date("received_at"), "sale_date")
        new_messages_df = _deduplicate_messages(batch_df, self.seen)
        metrics_df = new_messages_df.select(
            hour,
            F.lit(1).alias("messages"),
            F.when(~all_not_null(*DAILY_SALES.types), 1).alias("incomplete_messages"),
            F.when(delay_days > ON_TIME_DAYS, 1).alias("late_messages"),
            delay_days.alias("max_delay_days"),
        )
        self.hours.merge(
            union_by_name(
                [batch_df.select(hour, F.lit(1).alias("deliveries")), metrics_df]
            ),
            self._combine,
            label,
        )
        self.seen.append(new_messages_df, label)

    def result(self) -> DataFrame:
        return self.hours.read()


class CapAlerts(StreamJob):
    """Track open alerts for weeks in which a store-SKU pair's reported units exceed the SKU's historical cap.

    An alert resolved by a correction stays in the stored table with ``is_open`` set to false.
    """

    streams = (SALES_FEED,)

    def __init__(self, chain: Chain, outputs: Outputs):
        super().__init__(chain, outputs)
        self.figures = open_latest_sales_table(self.outputs)
        schema = f"{WEEKLY_SCHEMA}, cap bigint, is_open boolean"
        self.alerts = open_keyed_table(
            self.outputs, "cap_alerts", schema, PAIR_WEEK_KEY, F.col("week")
        )
        self.caps = self.outputs.table("outlier_caps", "sku_id bigint, cap bigint")
        if not self.caps.exists():
            self.caps.overwrite(
                quantile_caps(chain.weekly, chain.settings.cap_quantile)
            )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        messages_df = clean_feed_messages(batch_df)
        self.figures.merge(messages_df, latest_figures, label)
        affected_df = checkpoint(pair_weeks(messages_df), "touched-weeks")
        weeks = get_partition_names(affected_df, F.col("week"))
        weekly_df = weekly_sales(
            semi_join(self.figures.read(weeks), affected_df, *PAIR_KEY)
        )
        existing_alerts_df = self.alerts.read(weeks).select(
            *PAIR_WEEK_KEY, F.lit(True).alias("raised")
        )
        candidates_df = lookup(
            lookup(weekly_df, existing_alerts_df, *PAIR_WEEK_KEY),
            self.caps.read(),
            "sku_id",
        )
        candidates_df = candidates_df.withColumn(
            "is_open", F.col("weekly_units") > F.col("cap")
        )
        self.alerts.upsert(candidates_df.filter(F.col("is_open") | F.col("raised")))

    def result(self) -> DataFrame:
        open_alerts_df = self.alerts.read().filter("is_open").drop("is_open")
        return open_alerts_df.withColumn(
            "excess_units", F.col("weekly_units") - F.col("cap")
        )
