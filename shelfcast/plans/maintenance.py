"""Incremental maintenance of the stored sales and stock tables.

Every job is safe to interrupt and idempotent: only changed rows are written, so a rerun writes none.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.calendar import utc_date, utc_week, week_monday
from shelfcast.functions.numeric import all_not_null, total
from shelfcast.operators import deliveries
from shelfcast.operators.frames import semi_join, lookup, union_by_name, anti_join
from shelfcast.operators.validation import incomplete_rows
from shelfcast.operators.weekly import (
    merge_tallies,
    pair_weeks,
    to_row_tallies,
    weekly_sales,
)
from shelfcast.plans.loading import ExportTables
from shelfcast.reporting import log
from shelfcast.schemas import (
    DAILY_SALES,
    PAIR_KEY,
    PAIR_DAY_KEY,
    PAIR_SCHEMA,
    PAIR_WEEK_KEY,
    SALES_FEED,
    WEEKLY_SCHEMA,
    WEEKLY_WITH_COUNTS_SCHEMA,
)
from shelfcast.scratch import checkpoint
from shelfcast.sources.inputs import open_inputs_and_outputs
from shelfcast.sources.keyed import open_keyed_table
from shelfcast.sources.tables import Outputs, get_partition_names, get_schema_ddl

HISTORY_SCHEMA = f"{PAIR_SCHEMA}, sale_date date, units bigint, origin string, message_id bigint, received_at timestamp"
STOCK_SCHEMA = f"{PAIR_SCHEMA}, units_on_hand int, counted_at timestamp, origin string, count_id bigint"


def _append_to_quarantine(
    outputs: Outputs, name: str, rows: DataFrame, id_col: str, timestamp_col: str
) -> None:
    outputs.table(name, get_schema_ddl(rows), utc_week(timestamp_col)).append_new(
        rows.distinct(), id_col
    )


def upsert_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected daily sales into the history table and return the full history.

    The table is created on the first run and partitioned by month; a merge reads only the affected partitions.
    """
    inputs, outputs = open_inputs_and_outputs(spark, data_dir, output_dir)
    history_table = open_keyed_table(
        outputs,
        "sales_history",
        HISTORY_SCHEMA,
        PAIR_DAY_KEY,
        F.trunc("sale_date", "month"),
    )
    if not history_table.exists():
        outputs.store("keyless_sales", incomplete_rows(inputs.daily, *PAIR_DAY_KEY))
        history_table.overwrite(deliveries.aggregate_daily_history(inputs.daily))
    _append_to_quarantine(
        outputs,
        "keyless_messages",
        incomplete_rows(inputs.feed, *PAIR_DAY_KEY),
        "message_id",
        "received_at",
    )
    return (
        history_table.merge(
            deliveries.clean_feed_messages(inputs.feed), deliveries.merge_days
        )
        .read()
        .drop("received_at")
    )


class WeeklyTotals:
    """A weekly sales table updated incrementally with feed corrections and export backfills.

    For each day, the feed takes precedence over the sales history, which takes precedence over the
    exports. Feed records and backfilled days are also persisted, so a pair's week can be recomputed
    from all three sources whenever one changes. They are written after the totals, so if a run fails
    between the writes, the next run detects the same changes again.
    """

    def __init__(self, daily_df: DataFrame, outputs: Outputs):
        self.daily = daily_df.filter(all_not_null(*PAIR_DAY_KEY))
        self.week = week_monday("sale_date")
        self.table = open_keyed_table(
            outputs, "weekly_totals", WEEKLY_SCHEMA, PAIR_WEEK_KEY, F.col("week")
        )
        self.figures = open_keyed_table(
            outputs, "feed_figures", SALES_FEED.schema, PAIR_DAY_KEY, self.week
        )
        self.backfilled = outputs.table(
            "backfilled_days", DAILY_SALES.schema, period=self.week
        )
        if not self.table.exists():
            self.table.overwrite(weekly_sales(self.daily))

    def _history(self, weeks: set[str]) -> DataFrame:
        if not weeks:
            return self.daily.limit(0)
        # The date range predicate is pushed down to the Parquet scan; the filter on the derived week cannot be.
        in_range = F.col("sale_date").between(
            F.to_date(F.lit(min(weeks))), F.date_add(F.lit(max(weeks)), 6)
        )
        return self.daily.filter(in_range & self.week.isin(sorted(weeks)))

    def _rebuild(self, feed_updates_df: DataFrame, new_days_df: DataFrame) -> DataFrame:
        """Upsert the totals changed by feed updates and backfilled days, and return them with their previous units."""
        affected_keys_df = checkpoint(
            pair_weeks(union_by_name([feed_updates_df, new_days_df])), "touched-weeks"
        )
        weeks = get_partition_names(affected_keys_df, F.col("week"))

        def filter_to_affected(*dfs: DataFrame) -> DataFrame:
            return semi_join(
                union_by_name(dfs).withColumn("week", self.week),
                affected_keys_df,
                *PAIR_WEEK_KEY,
            )

        latest_feed_df = deliveries.latest_figures(
            filter_to_affected(self.figures.read(weeks), feed_updates_df)
        )
        non_feed_df = anti_join(
            filter_to_affected(
                self._history(weeks), self.backfilled.read(weeks), new_days_df
            ),
            latest_feed_df,
            *PAIR_DAY_KEY,
        )
        previous_df = semi_join(
            self.table.read(weeks), affected_keys_df, *PAIR_WEEK_KEY
        ).withColumnRenamed("weekly_units", "old_units")
        comparison_df = lookup(
            weekly_sales(union_by_name([non_feed_df, latest_feed_df])),
            previous_df,
            *PAIR_WEEK_KEY,
        )
        changed_df = checkpoint(
            comparison_df.filter(~F.equal_null("old_units", "weekly_units")),
            "altered-weeks",
        )
        self.table.revise(changed_df)
        return changed_df

    def apply_feed(self, feed_df: DataFrame) -> DataFrame:
        """Apply new and corrected feed records, and return the inserted or updated weekly rows."""
        feed_updates_df = checkpoint(
            self.figures.changes(feed_df, deliveries.latest_figures), "new-figures"
        )
        changed_df = self._rebuild(feed_updates_df, self.backfilled.read([]))
        self.figures.revise(feed_updates_df)
        return changed_df.select(
            *PAIR_WEEK_KEY, "old_units", F.col("weekly_units").alias("new_units")
        )

    def backfill(self, exported_df: DataFrame) -> DataFrame:
        """Backfill exported days missing from the history, dropping exact duplicates, and return their weekly rows."""
        days_df = exported_df.filter(all_not_null(*PAIR_DAY_KEY)).select(
            *DAILY_SALES.types
        )
        weeks = get_partition_names(days_df, self.week)
        unseen_df = anti_join(
            days_df.distinct(), self.backfilled.read(weeks), *DAILY_SALES.types
        )
        new_days_df = checkpoint(
            anti_join(unseen_df, self._history(weeks), *PAIR_DAY_KEY), "new-days"
        )
        self._rebuild(self.figures.read([]), new_days_df)
        backfilled_df = self.backfilled.append(new_days_df).read(weeks)
        backfill_totals_df = backfilled_df.groupBy(
            *PAIR_KEY, self.week.alias("week")
        ).agg(
            F.count_distinct("sale_date").cast("int").alias("added_days"),
            total("units").alias("added_units"),
        )
        return lookup(backfill_totals_df, self.table.read(weeks), *PAIR_WEEK_KEY)


def refresh_weekly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the stored weekly totals for only the weeks affected by the feed, and return the changed rows."""
    inputs, outputs = open_inputs_and_outputs(spark, data_dir, output_dir)
    return WeeklyTotals(inputs.daily, outputs).apply_feed(inputs.feed)


def backfill_weekly_from_text(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the stored weekly totals from older exports without double-counting resent files or existing days."""
    inputs, outputs = open_inputs_and_outputs(spark, data_dir, output_dir)
    exported_df = ExportTables(outputs).load(inputs.export_lines).accepted.read()
    return WeeklyTotals(inputs.daily, outputs).backfill(exported_df)


class ChunkedRebuild:
    """A resumable rebuild of the weekly table, with one chunk per calendar year and one for null dates.

    Each chunk's partial aggregates are written under its label, which also serves as its completion marker.
    Use a new output directory to rebuild after the source sales change.
    """

    def __init__(self, daily_df: DataFrame, outputs: Outputs):
        self.daily = daily_df
        self.outputs = outputs
        self.chunks = outputs.table("weekly_chunks", WEEKLY_WITH_COUNTS_SCHEMA)
        self.years = sorted(get_partition_names(daily_df, F.trunc("sale_date", "year")))

    def pending(self) -> list[str]:
        return [year for year in self.years if not self.chunks.has(year)]

    def load(self, max_chunks: int | None = None) -> None:
        """Aggregate and write the pending chunks, up to ``max_chunks``."""
        for year in self.pending()[:max_chunks]:
            sale_date = F.col("sale_date")
            year_start = F.lit(year).try_cast("date")
            chunk_df = self.daily.filter(
                F.when(year_start.isNull(), sale_date.isNull()).otherwise(
                    (sale_date >= year_start)
                    & (sale_date < F.add_months(year_start, 12))
                )
            )
            self.chunks.append(merge_tallies(to_row_tallies(chunk_df)), label=year)
            log.info("chunk %s: stored", year)

    def finish(self) -> DataFrame:
        """Load any pending chunks and write the weekly table, merging weeks that span a year boundary."""
        self.load()
        partials_df = self.chunks.read()
        within_year = F.equal_null(F.year("week"), F.year(F.date_add("week", 6)))
        return self.outputs.store(
            "rebuilt_weekly",
            union_by_name(
                [
                    partials_df.filter(within_year),
                    merge_tallies(partials_df.filter(~within_year)),
                ]
            ),
        )


def chunked_weekly_rebuild(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the weekly table one year at a time, committing each chunk and skipping completed ones on resume."""
    inputs, outputs = open_inputs_and_outputs(spark, data_dir, output_dir)
    rebuild = ChunkedRebuild(inputs.daily, outputs)
    while rebuild.pending():
        rebuild.load(max_chunks=1)
    return rebuild.finish()


def _counted_in_month(month: str) -> Column:
    """Return a filter for the month as a plain timestamp range, so it is pushed down to the Parquet scan."""
    if month == "undated":
        return F.isnull("counted_at")
    month_start = datetime.fromisoformat(month).replace(tzinfo=UTC)
    return (F.col("counted_at") >= month_start) & (
        F.col("counted_at") < (month_start + timedelta(31)).replace(day=1)
    )


def merge_stock_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each pair's latest stock count into the stock table and return its contents.

    The table is initialised from the opening inventory. Counts are merged in monthly batches, newest first,
    so the table is nearly up to date early in the run; an older count never overwrites a newer one.
    """
    inputs, outputs = open_inputs_and_outputs(spark, data_dir, output_dir)
    stock_table = open_keyed_table(outputs, "stock_on_hand", STOCK_SCHEMA, PAIR_KEY)
    if not stock_table.exists():
        stock_table.overwrite(deliveries.opening_stock(inputs.inventory))
    incomplete_df = incomplete_rows(inputs.counts, *deliveries.COUNT_FIELDS)
    _append_to_quarantine(
        outputs, "incomplete_counts", incomplete_df, "count_id", "counted_at"
    )
    counts_df = deliveries.clean_stock_counts(inputs.counts)
    month_col = F.trunc(utc_date("counted_at"), "month")
    for month in sorted(get_partition_names(counts_df, month_col), reverse=True):
        stock_table.merge(
            counts_df.filter(_counted_in_month(month)), deliveries.merge_stock
        )
    return stock_table.read().drop("count_id")
