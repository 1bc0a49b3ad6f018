"""Streaming job that applies the weekly Monday ordering rule to the sales feed."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import last_values, moving_forecast, evaluate_once
from shelfcast.functions.calendar import add_weeks, utc_date, week_monday, weeks_from
from shelfcast.operators.deliveries import latest_figures, clean_feed_messages
from shelfcast.operators.frames import semi_join, lookup, compute_partition_count
from shelfcast.operators.grids import attach_weekly
from shelfcast.operators.ledger import (
    LEDGER_COLUMNS,
    carryover_replay_state,
    ledger_rows,
    initial_replay_state,
    replay,
)
from shelfcast.operators.weekly import distinct_pairs, pair_weeks, weekly_sales
from shelfcast.plans.derived import Chain
from shelfcast.schemas import PAIR_KEY, PAIR_SCHEMA, PAIR_WEEK_KEY, SALES_FEED
from shelfcast.scratch import checkpoint
from shelfcast.sources.keyed import open_keyed_table
from shelfcast.sources.tables import Outputs, get_partition_names
from shelfcast.streaming.feed import open_latest_sales_table
from shelfcast.streaming.job import StreamJob

WEEK_CLOSE_HOUR = 12

# Target number of ledger rows that each task replays and writes.
_ROWS_PER_TASK = 250_000

_MEASURES_SCHEMA = ", ".join(
    f"{name} double" for name in LEDGER_COLUMNS if name not in PAIR_WEEK_KEY
)
_STATE_SCHEMA = "recent array<double>, marks array<struct<received: double, gone: double, sold: double>>"


def _get_oldest_open_week(timestamp: Column) -> Column:
    """Return the oldest week open at ``timestamp``. A week closes at ``WEEK_CLOSE_HOUR`` UTC on the next Monday."""
    return week_monday(
        utc_date(timestamp - F.make_dt_interval(F.lit(0), F.lit(WEEK_CLOSE_HOUR)))
    )


class LiveLedger(StreamJob):
    """Maintain the ledger for the weeks after the sales history, using weekly demand from the feed.

    A week closes once the feed's event time, ``received_at``, passes noon UTC on the next Monday.
    Messages received after that cutoff go to ``late_messages``. A message that was received on time
    but is processed later still counts: only its store-SKU pair is replayed, from that week onward.

    Every stored row includes the starting state for the next week: the pair's ``recent`` demand and
    its inventory lots, encoded as ``marks`` (see ``operators.ledger``).
    """

    streams = (SALES_FEED,)

    def __init__(self, chain: Chain, outputs: Outputs):
        super().__init__(chain, outputs)
        self.figures = open_latest_sales_table(self.outputs)
        self.late = self.outputs.table("late_messages", SALES_FEED.schema)
        self.ledger = open_keyed_table(
            self.outputs,
            "live_ledger",
            f"{PAIR_SCHEMA}, week date, {_MEASURES_SCHEMA}, {_STATE_SCHEMA}",
            PAIR_WEEK_KEY,
            F.col("week"),
        )
        self.pairs = self.outputs.table(
            "live_pairs",
            f"{PAIR_SCHEMA}, last_week date, pack_size int, life_weeks int, price double, cost double, {_STATE_SCHEMA}",
        )
        if not self.pairs.exists():
            pairs_df = chain.with_parameters(chain.recent_series)
            self.pairs.overwrite(
                pairs_df.withColumns(
                    {"recent": F.col("units"), "marks": initial_replay_state()}
                )
            )

    @cached_property
    def weeks(self) -> list[str]:
        last_weeks_df = self.pairs.read().select("last_week").distinct()
        horizon_weeks = F.explode(
            weeks_from(add_weeks("last_week", 1), self.chain.settings.horizon)
        )
        return sorted(
            get_partition_names(
                last_weeks_df.select(horizon_weeks.alias("week")), F.col("week")
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        messages_df = clean_feed_messages(batch_df)
        week = self.figures.period
        is_on_time = week >= _get_oldest_open_week(F.col("received_at"))
        accepted_df = messages_df.filter(is_on_time & week.isin(self.weeks))
        self.late.append_new(messages_df.filter(~is_on_time).distinct(), "message_id")
        self.figures.supersede(accepted_df, latest_figures, label)

        if closed_weeks := self.ledger.periods():
            revised_df = checkpoint(
                pair_weeks(accepted_df.filter(week.isin(sorted(closed_weeks)))),
                "revised-weeks",
            )
            if first_revised_week := min(
                get_partition_names(revised_df, F.col("week")), default=None
            ):
                pairs_df = checkpoint(
                    semi_join(self.pairs.read(), distinct_pairs(revised_df), *PAIR_KEY),
                    "revised-pairs",
                )
                self._replay(
                    pairs_df,
                    {name for name in closed_weeks if name >= first_revised_week},
                )

        oldest_open_week = batch_df.agg(
            _get_oldest_open_week(F.max("received_at")).cast("string")
        ).first()[0]
        self._close(
            {
                name
                for name in self.weeks
                if oldest_open_week and name < oldest_open_week
            }
        )

    def close_remaining_weeks(self) -> None:
        """Close all open weeks without waiting for event time to advance, e.g. after the feed has ended."""
        self._close(set(self.weeks))

    def _close(self, due_weeks: set[str]) -> None:
        if pending_weeks := due_weeks - self.ledger.periods():
            self._replay(self.pairs.read(), pending_weeks)

    def _replay(self, pairs_df: DataFrame, weeks: set[str]) -> None:
        """Replay and upsert consecutive ``weeks`` for the given pairs, starting from the previous week's state.

        Closed weeks are rewritten only from each pair's first week with changed demand. All other
        columns are derived from demand, so change detection reads and compares only that column.
        """
        settings = self.chain.settings
        start_index = self.weeks.index(min(weeks))
        num_partitions = compute_partition_count(
            pairs_df, pairs_df.count() * len(weeks), _ROWS_PER_TASK
        )
        demand_df = weekly_sales(
            semi_join(self.figures.read(weeks), pairs_df, *PAIR_KEY)
        )
        if start_index > 0:
            carryover = semi_join(
                self.ledger.read([self.weeks[start_index - 1]]), pairs_df, *PAIR_KEY
            )
            pairs_df = lookup(
                pairs_df.drop("recent", "marks"),
                carryover.select(*PAIR_KEY, "recent", "marks"),
                *PAIR_KEY,
            )

        def forecast_at_step(_: Column, step: Column) -> Column:
            return moving_forecast(
                F.col("units"),
                step + settings.window,
                settings.window,
                settings.safety_units,
            )

        grid_df = pairs_df.withColumn("weeks", F.lit(sorted(weeks)).cast("array<date>"))
        grid_df = attach_weekly(grid_df, demand_df, demands="weekly_units").withColumn(
            "unchanged", F.lit(0)
        )
        if weeks <= self.ledger.periods():
            grid_df = attach_weekly(
                grid_df,
                semi_join(self.ledger.read(weeks), pairs_df, *PAIR_KEY),
                booked="demand_units",
            )
            first_change = F.array_position(
                F.zip_with("demands", "booked", lambda new, old: new != old), True
            )
            grid_df = (
                grid_df.withColumn("unchanged", first_change - 1)
                .filter(F.col("unchanged") >= 0)
                .drop("booked")
            )
        grid_df = (
            grid_df.repartition(num_partitions, *PAIR_KEY)
            .withColumn(
                "units",
                evaluate_once(
                    F.concat(last_values("recent", settings.window), "demands")
                ),
            )
            .withColumn(
                "forecasts", evaluate_once(F.transform("weeks", forecast_at_step))
            )
        )
        carryover = {
            "recent": F.slice("units", F.col("step") + 2, settings.window),
            "marks": carryover_replay_state(),
        }
        updates_df = ledger_rows(replay(grid_df, start=F.col("marks"))).filter(
            F.col("step") >= F.col("unchanged")
        )
        self.ledger.revise(updates_df.withColumns(carryover), gather=False)

    def result(self) -> DataFrame:
        return self.ledger.read().select(*LEDGER_COLUMNS)
