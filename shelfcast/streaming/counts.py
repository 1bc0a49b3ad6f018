"""Streaming jobs that process stock counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import add_weeks, utc_date, utc_week, week_monday
from shelfcast.operators import deliveries
from shelfcast.operators.frames import semi_join, union_by_name
from shelfcast.operators.planning import next_forecast
from shelfcast.operators.validation import incomplete_rows, quarantine_schema
from shelfcast.operators.weekly import distinct_pairs
from shelfcast.plans.derived import Chain
from shelfcast.schemas import PAIR_KEY, PAIR_SCHEMA, SALES_FEED, STOCK_COUNTS
from shelfcast.scratch import checkpoint
from shelfcast.sources.keyed import open_keyed_table
from shelfcast.sources.tables import Outputs, get_partition_names
from shelfcast.streaming.feed import open_latest_sales_table
from shelfcast.streaming.job import StreamJob

_COUNT_KEY_SCHEMA = f"count_id bigint, {PAIR_SCHEMA}"


class CountOrders(StreamJob):
    """Suggest an order in whole packs for each stock count, using the forecast as of the end of the sales history."""

    streams = (STOCK_COUNTS,)

    def __init__(self, chain: Chain, outputs: Outputs):
        super().__init__(chain, outputs)
        self.orders = self.outputs.table(
            "count_orders",
            f"{_COUNT_KEY_SCHEMA}, week date, on_hand int, forecast double, pack_size int, order_units bigint",
            period=F.col("week"),
        )
        self.quarantine = self.outputs.table(
            "incomplete_counts", quarantine_schema(STOCK_COUNTS), utc_week("counted_at")
        )
        self.forecasts = self.outputs.table(
            "forecasts", f"{PAIR_SCHEMA}, forecast double"
        )
        if not self.forecasts.exists():
            self.forecasts.overwrite(next_forecast(chain.recent_series, chain.settings))

    def apply(self, batch_df: DataFrame, label: str) -> None:
        self.quarantine.append_new(
            incomplete_rows(batch_df, *deliveries.COUNT_FIELDS).distinct(), "count_id"
        )
        orders_df = deliveries.count_orders(
            batch_df.distinct(), self.forecasts.read(), self.chain.skus
        )
        self.orders.append_new(orders_df, "count_id")

    def result(self) -> DataFrame:
        return self.orders.read()


class CountSellThrough(StreamJob):
    """Compute the next seven days' sales and the sell-out date for each stock count with units on hand.

    Either stream may be ahead of the other, so both are persisted. A micro-batch recomputes only the
    counts for the store-SKU pairs and weeks that its rows can affect.
    """

    streams = (STOCK_COUNTS, SALES_FEED)

    def __init__(self, chain: Chain, outputs: Outputs):
        super().__init__(chain, outputs)
        self.figures = open_latest_sales_table(self.outputs)
        self.counts = self.outputs.table(
            "shelf_counts", STOCK_COUNTS.schema, week_monday(utc_date("counted_at"))
        )
        self.matches = open_keyed_table(
            self.outputs,
            "sell_through",
            f"{_COUNT_KEY_SCHEMA}, units_on_hand int, counted_on date, "
            "reported_days int, sold_units bigint, sold_out_on date",
            key=("count_id",),
            period=week_monday("counted_on"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        messages_df = deliveries.clean_feed_messages(batch_df)
        counts_df = deliveries.clean_stock_counts(batch_df)
        self.figures.supersede(
            messages_df.select(*SALES_FEED.types), deliveries.latest_figures, label
        )
        self.counts.append_new(
            counts_df.select(*STOCK_COUNTS.types).distinct(), "count_id"
        )

        # A count's seven-day window extends into the next week, so a sale also affects the previous week's counts.
        sale_weeks = F.explode(
            F.array(self.figures.period, add_weeks(self.figures.period, -1))
        )
        count_weeks_df = counts_df.select(*PAIR_KEY, self.counts.period.alias("week"))
        affected_df = union_by_name(
            [count_weeks_df, messages_df.select(*PAIR_KEY, sale_weeks.alias("week"))]
        )
        pairs_df = checkpoint(distinct_pairs(affected_df), "touched")
        weeks = get_partition_names(affected_df, F.col("week"))
        sales_df = semi_join(
            self.figures.read(
                weeks | get_partition_names(affected_df, add_weeks("week", 1))
            ),
            pairs_df,
            *PAIR_KEY,
        )
        self.matches.upsert(
            deliveries.sell_through(
                semi_join(self.counts.read(weeks), pairs_df, *PAIR_KEY), sales_df
            )
        )

    def result(self) -> DataFrame:
        return self.matches.read().drop("counted_on")
