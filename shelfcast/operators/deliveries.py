"""Incremental store updates to the history: daily sales messages and stock counts.

Both feeds contain duplicates and arrive out of order. Every reduction here keeps the maximum row
per key, so it is commutative, associative and idempotent.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.functions.arrays import evaluate_once
from shelfcast.functions.calendar import utc_date, week_monday
from shelfcast.functions.numeric import non_negative, all_not_null
from shelfcast.functions.stock import net_requirement, round_to_pack
from shelfcast.operators.catalogs import deduplicate_sheet, with_product_parameters
from shelfcast.operators.frames import latest_per_key, lookup
from shelfcast.schemas import PAIR_KEY, PAIR_DAY_KEY

MESSAGE_ORDER = ("received_at", "message_id")
COUNT_ORDER = ("counted_at", "count_id")
COUNT_FIELDS = (*PAIR_KEY, "units_on_hand")


def clean_feed_messages(feed: DataFrame) -> DataFrame:
    """Drop messages with a null store, product or day, and fill null units with 0."""
    return feed.filter(all_not_null(*PAIR_DAY_KEY)).fillna({"units": 0})


def latest_figures(feed: DataFrame) -> DataFrame:
    """Return the latest valid message per store, product and day."""
    return latest_per_key(clean_feed_messages(feed), PAIR_DAY_KEY, MESSAGE_ORDER)


def _merge_latest_with_origin(
    df: DataFrame,
    key_cols: tuple[str, ...],
    order_cols: tuple[str, ...],
    value_col: str,
    base_origin: str,
) -> DataFrame:
    """Upsert incoming rows into existing rows. ``df`` holds both; incoming rows have a null ``origin``."""
    merged_df = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, value_col)).alias("latest"),
        F.bool_or(F.col("origin") != "inserted").alias("in_base"),
    )
    origin = (
        F.when(F.isnull(f"latest.{order_cols[0]}"), base_origin)
        .when(F.col("in_base"), "updated")
        .otherwise("inserted")
    )
    return merged_df.select(*key_cols, "latest.*", origin.alias("origin"))


def aggregate_daily_history(daily: DataFrame) -> DataFrame:
    """Sum sales per store, product and day, and set ``origin`` to 'history'."""
    daily_totals = (
        daily.filter(all_not_null(*PAIR_DAY_KEY))
        .groupBy(*PAIR_DAY_KEY)
        .agg(F.zeroifnull(F.sum("units")).alias("units"))
    )
    return daily_totals.withColumn("origin", F.lit("history"))


def merge_days(days_and_messages: DataFrame) -> DataFrame:
    """Keep the latest message per pair and day, marked 'updated' or 'inserted', falling back to the history row."""
    return _merge_latest_with_origin(
        days_and_messages, PAIR_DAY_KEY, MESSAGE_ORDER, "units", "history"
    )


def opening_stock(inventory: DataFrame) -> DataFrame:
    """Convert the inventory sheet to ``units_on_hand`` per pair, with ``origin`` set to 'opening'."""
    return deduplicate_sheet(
        inventory.filter(all_not_null(*PAIR_KEY)), *PAIR_KEY
    ).select(
        *PAIR_KEY,
        non_negative("opening_units").alias("units_on_hand"),
        F.lit("opening").alias("origin"),
    )


def clean_stock_counts(counts: DataFrame) -> DataFrame:
    """Drop counts with a null store, product or quantity, and clamp negative quantities to 0."""
    return counts.filter(all_not_null(*COUNT_FIELDS)).withColumn(
        "units_on_hand", non_negative("units_on_hand")
    )


def merge_stock(stock_and_counts: DataFrame) -> DataFrame:
    """Keep the latest count per pair, marked 'updated' or 'inserted', falling back to the opening stock row."""
    return _merge_latest_with_origin(
        stock_and_counts, PAIR_KEY, COUNT_ORDER, "units_on_hand", "opening"
    )


def count_orders(counts: DataFrame, forecasts: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute an order in whole packs for each valid stock count. Missing forecasts default to the safety units."""
    forecast = F.coalesce("forecast", F.lit(defaults.SAFETY_UNITS))
    on_hand = F.col("units_on_hand")
    return with_product_parameters(
        lookup(clean_stock_counts(counts), forecasts, *PAIR_KEY), skus
    ).select(
        "count_id",
        *PAIR_KEY,
        week_monday(utc_date("counted_at")).alias("week"),
        on_hand.alias("on_hand"),
        forecast.alias("forecast"),
        "pack_size",
        round_to_pack(net_requirement(forecast, on_hand), F.col("pack_size")).alias(
            "order_units"
        ),
    )


def sell_through(
    counts: DataFrame, daily_sales: DataFrame, span_days: int = 7
) -> DataFrame:
    """Accumulate daily sales over ``span_days`` from each positive stock count to find its sell-out date.

    ``counts`` and ``daily_sales`` must be deduplicated. Each pair's sales are collected into one row,
    bounded by the number of calendar days, so each count is shuffled once rather than once per day of its span.
    """
    sales_by_pair = (
        daily_sales.filter(all_not_null("units"))
        .repartition(*PAIR_KEY)
        .groupBy(*PAIR_KEY)
    )
    sales_df = sales_by_pair.agg(
        F.collect_list(F.struct("sale_date", "units")).alias("days")
    )
    sales_df = sales_df.select(
        *PAIR_KEY,
        F.col("days.sale_date").alias("dates"),
        F.col("days.units").alias("sold"),
    )
    in_stock_df = counts.filter(all_not_null(*PAIR_KEY) & (F.col("units_on_hand") > 0))
    in_stock_df = in_stock_df.select(
        "count_id",
        *PAIR_KEY,
        "units_on_hand",
        utc_date("counted_at").alias("counted_on"),
    )

    def is_in_span(day: Column) -> Column:
        return F.datediff(day["dates"], "counted_on").between(0, span_days - 1)

    def build_state(sold: Column, sold_out_on: Column) -> Column:
        return F.struct(
            sold.cast("bigint").alias("sold_units"),
            sold_out_on.cast("date").alias("sold_out_on"),
        )

    def accumulate_sales(acc: Column, day: Column) -> Column:
        sold = acc["sold_units"] + day["sold"]
        return build_state(
            sold,
            F.coalesce(
                acc["sold_out_on"], F.when(sold >= F.col("units_on_hand"), day["dates"])
            ),
        )

    span_sales = F.sort_array(
        F.filter(F.coalesce(F.arrays_zip("dates", "sold"), F.array()), is_in_span)
    )
    joined_df = lookup(in_stock_df, sales_df, *PAIR_KEY).withColumn(
        "span", evaluate_once(span_sales)
    )
    result_df = joined_df.withColumn(
        "end",
        evaluate_once(
            F.aggregate("span", build_state(F.lit(0), F.lit(None)), accumulate_sales)
        ),
    )
    return result_df.select(
        *in_stock_df.columns, F.size("span").alias("reported_days"), "end.*"
    )
