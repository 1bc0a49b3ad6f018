"""Price, cost and pack size taken from the sales rows, which vary by store and over time.

These three are a pair's pricing *terms*. Each is resolved independently as the latest finite value in
the pair's sales, taking the maximum within a day. Undated rows contribute no terms, and null ids are
treated as regular key values.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import let, evaluate_once
from shelfcast.functions.numeric import finite_or_null, all_not_null, total
from shelfcast.operators.catalogs import normalize_terms
from shelfcast.operators.frames import lookup, repartition_by_row_count
from shelfcast.operators.weekly import BLOCK_WEEKS, WEEK_LABELS
from shelfcast.schemas import PAIR_KEY, PRICING_COLUMNS
from shelfcast.scratch import checkpoint

# Target number of blocks that each task explodes into weeks.
_BLOCKS_PER_TASK = 50_000


def _aggregate_priced_blocks(sales: DataFrame) -> DataFrame:
    """Sum sales per pair, terms and block of weeks beginning on the Monday ``start``, as in ``weekly.week_blocks``.

    ``days`` is a bitmask of the days in the block that have these terms. Undated rows map to the first day.
    """
    day = F.col("day")
    valid_terms = {
        term: F.when(all_not_null("sale_date"), F.col(term)) for term in PRICING_COLUMNS
    }
    valid_terms |= {
        term: finite_or_null(valid_terms[term]) for term in ("price", "cost")
    }
    # The Unix epoch is a Thursday, so adding 3 aligns blocks to Mondays.
    day_offset = F.zeroifnull(
        F.pmod(F.unix_date("sale_date") + 3, F.lit(7 * BLOCK_WEEKS))
    )
    with_offsets = sales.withColumns({"day": day_offset, **valid_terms})
    weekly_totals = [
        total(F.when(day.between(7 * week_index, 7 * week_index + 6), F.col("units")))
        for week_index in range(BLOCK_WEEKS)
    ]
    day_bitmask = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), day))
    by_block = with_offsets.groupBy(
        *PAIR_KEY, *PRICING_COLUMNS, F.date_sub("sale_date", day).alias("start")
    )
    return by_block.agg(
        F.array(*weekly_totals).alias("totals"), day_bitmask.alias("days")
    )


def priced_weekly_sales(sales: DataFrame, label: str = "monday") -> DataFrame:
    """Build the weekly table with the terms as of each week's Sunday. A term is null until the pair's first value."""

    def latest_in_week(term: str) -> Column:
        # One max per weekday allows a hash aggregate; a max over (date, value) structs would force a sort aggregate.
        weekday_maxima = [
            F.max(F.when(F.col("weekday") == day, F.col(term)))
            for day in reversed(range(7))
        ]
        return F.coalesce(*weekday_maxima).alias(term)

    blocks = repartition_by_row_count(
        checkpoint(_aggregate_priced_blocks(sales), "priced-blocks"),
        _BLOCKS_PER_TASK,
        *PAIR_KEY,
    )
    monday_offset = 7 * F.col("slot")
    last_weekday = F.coalesce(
        *[
            F.when(F.bit_get("days", monday_offset + day) == 1, day)
            for day in reversed(range(7))
        ]
    )
    exploded = blocks.select(
        "*", F.posexplode("totals").alias("slot", "units")
    ).withColumn("weekday", last_weekday)
    week = WEEK_LABELS[label](F.date_add("start", monday_offset)).alias("week")
    by_week = exploded.filter(all_not_null("weekday")).groupBy(*PAIR_KEY, week)
    fill_window = (
        Window.partitionBy(*PAIR_KEY)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = {
        term: F.last(term, ignorenulls=True).over(fill_window)
        for term in PRICING_COLUMNS
    }
    return by_week.agg(
        total("units").alias("weekly_units"), *map(latest_in_week, PRICING_COLUMNS)
    ).withColumns(forward_filled)


def latest_terms(sales: DataFrame, *key_columns: str) -> DataFrame:
    """Return the latest finite value of each term per key."""

    def latest_value(term: str) -> Column:
        dated_value = F.when(
            F.isnotnull(finite_or_null(F.col(term))), F.struct("sale_date", term)
        )
        return F.max(dated_value)[term].alias(term)

    return (
        sales.filter(all_not_null("sale_date"))
        .groupBy(*key_columns)
        .agg(*map(latest_value, PRICING_COLUMNS))
    )


def attach_terms(grid: DataFrame, weekly: DataFrame, first_week: Column) -> DataFrame:
    """Add a ``terms`` array with the terms as of each grid week, from a priced weekly table with defaults applied.

    Weeks without a row are forward-filled from the pair's previous row. No grid week may precede
    ``first_week``; of the rows up to and including that week, only each pair's latest is shuffled.
    """
    term_row = F.struct("week", *PRICING_COLUMNS)
    is_earlier = F.col("earlier")
    by_pair = weekly.withColumn("earlier", F.col("week") <= first_week).groupBy(
        *PAIR_KEY
    )
    term_rows = F.array_append(
        F.collect_list(F.when(~is_earlier, term_row)),
        F.max(F.when(is_earlier, term_row)),
    )

    def with_defaults(raw_terms: Column) -> Column:
        return F.struct(
            *[
                value.alias(name)
                for name, value in normalize_terms(
                    *[raw_terms[term] for term in PRICING_COLUMNS]
                ).items()
            ]
        )

    def terms_as_of(week: Column) -> Column:
        return let(
            F.array_max(F.filter("rows", lambda row: row.week <= week)), with_defaults
        )

    joined = lookup(
        grid, by_pair.agg(term_rows.alias("rows")), *PAIR_KEY, match_nulls=True
    )
    return joined.withColumn(
        "terms", evaluate_once(F.transform("weeks", terms_as_of))
    ).drop("rows")
