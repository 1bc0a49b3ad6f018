"""Aggregate daily sales to weekly totals.

Duplicate rows and returns are included, null units count as 0, and a null store, product or date
forms its own group. Weeks without sales rows produce no weekly row.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.functions.calendar import add_weeks, week_monday, week_prior_sunday
from shelfcast.functions.numeric import all_not_null
from shelfcast.operators.ranking import top_n_rows
from shelfcast.schemas import PAIR_KEY, PAIR_WEEK_KEY
from shelfcast.scratch import checkpoint

WEEK_LABELS = {"monday": week_monday, "prior_sunday": week_prior_sunday}
BLOCK_WEEKS = 8

# Rows are replicated in batches of at most this many copies to keep the exploded arrays small.
_COPIES_PER_BATCH = 10_000


def label_weeks(
    daily_df: DataFrame, label: str = "monday", *extra_cols: str
) -> DataFrame:
    """Map daily rows to ``week`` and ``weekly_units`` without aggregating. ``label`` selects the week's label date."""
    week = WEEK_LABELS[label]("sale_date").alias("week")
    return daily_df.select(
        *PAIR_KEY, week, F.zeroifnull("units").alias("weekly_units"), *extra_cols
    )


def with_monday_labels(weekly_df: DataFrame) -> DataFrame:
    """Normalize ``week`` from any of the ``WEEK_LABELS`` conventions to the week's Monday."""
    return weekly_df.withColumn("week", week_monday(F.date_add("week", 1)))


def is_after_cutoff(as_of: date | None) -> Column:
    """Return a predicate for sales dated after ``as_of``. It is false if ``sale_date`` is null or ``as_of`` is None."""
    return (
        F.isnotnull("sale_date") & (F.col("sale_date") > as_of)
        if as_of
        else F.lit(False)
    )


def week_blocks(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate week-labelled rows into blocks of consecutive weeks, grouped by pair, block and ``group_cols``.

    ``week`` is the block's first week and ``weekly_units`` is an array of totals, with null for weeks
    that have no rows. Hashing, shuffling and sorting cost far more per row than per byte, so a few
    wide rows are cheaper to process than one row per week.
    """
    slot = F.col("slot")
    slotted_df = df.withColumn(
        "slot", F.pmod(F.floor(F.unix_date("week") / 7), F.lit(BLOCK_WEEKS)).cast("int")
    )
    slot_totals = [
        F.sum(F.when(slot == i, F.col("weekly_units"))) for i in range(BLOCK_WEEKS)
    ]
    grouped = slotted_df.fillna({"slot": 0}).groupBy(
        *PAIR_KEY, add_weeks("week", -slot).alias("week"), *group_cols
    )
    return grouped.agg(F.array(*slot_totals).alias("weekly_units"))


def explode_week_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode ``week_blocks`` output to one row per week with sales, preserving the order and columns."""
    weeks_df = blocks_df.select(
        "*", F.posexplode("weekly_units").alias("slot", "total")
    ).filter(all_not_null("total"))
    dated_df = weeks_df.withColumns(
        {"week": add_weeks("week", F.col("slot")), "weekly_units": F.col("total")}
    )
    return dated_df.drop("slot", "total")


def _replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    batches_df = df.withColumn(
        "remaining",
        F.explode(F.sequence(num_copies, F.lit(1), F.lit(-_COPIES_PER_BATCH))),
    )
    copy_indices = F.sequence(F.lit(1), F.least("remaining", F.lit(_COPIES_PER_BATCH)))
    return batches_df.withColumn("remaining", F.explode(copy_indices)).drop("remaining")


def split_sales(
    daily_df: DataFrame,
    as_of: date | None,
    label: str = "monday",
    earlier: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Split sales into ``week_blocks`` up to ``as_of`` and the daily rows dated after it.

    Both results come from a single eager scan of the sales. ``earlier`` is an optional weekly table of
    additional sales with the same ``label``; its units are added to the blocks.
    """
    is_late = is_after_cutoff(as_of)
    # Group post-cutoff rows only with their exact duplicates, and count them instead of summing their units.
    late_cols = {
        "late_date": F.when(is_late, F.col("sale_date")),
        "late_units": F.when(is_late, F.col("units")),
    }
    flagged_df = daily_df.withColumns(
        {**late_cols, "units": F.when(is_late, 1).otherwise(F.col("units"))}
    )
    labelled_df = label_weeks(flagged_df, label, *late_cols)
    if earlier is not None:
        labelled_df = labelled_df.unionByName(
            earlier.select(*PAIR_WEEK_KEY, "weekly_units"), allowMissingColumns=True
        )
    blocks_df = checkpoint(week_blocks(labelled_df, *late_cols), "week-blocks")
    late_df = _replicate_rows(
        blocks_df.filter(all_not_null("late_date")), F.array_max("weekly_units")
    )
    return (
        blocks_df.filter(F.isnull("late_date")).drop(*late_cols),
        late_df.select(*PAIR_KEY, *late_cols).toDF(*PAIR_KEY, "sale_date", "units"),
    )


def weekly_sales(daily_df: DataFrame, label: str = "monday") -> DataFrame:
    """Aggregate daily sales to ``weekly_units`` per store, product and Monday-to-Sunday week."""
    return explode_week_blocks(week_blocks(label_weeks(daily_df, label)))


def to_row_tallies(daily_df: DataFrame) -> DataFrame:
    """Convert each daily row to a partial aggregate with its week, its units and ``source_rows`` set to 1."""
    return label_weeks(daily_df).withColumn("source_rows", F.lit(1))


def merge_tallies(tallies_df: DataFrame) -> DataFrame:
    """Sum partial aggregates per store, product and week. They are additive, so they can be merged incrementally."""
    return tallies_df.groupBy(*PAIR_WEEK_KEY).agg(
        *[F.sum(name).alias(name) for name in ("weekly_units", "source_rows")]
    )


def sort_series(weekly_df: DataFrame) -> DataFrame:
    return weekly_df.orderBy(*PAIR_WEEK_KEY)


def preview(weekly_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` rows ordered by pair and week, nulls first, numbered in ``row_no``."""
    return top_n_rows(weekly_df, PAIR_WEEK_KEY, count, "row_no")


def distinct_pairs(df: DataFrame) -> DataFrame:
    return df.select(*PAIR_KEY).distinct()


def pair_weeks(daily_df: DataFrame) -> DataFrame:
    """Return the distinct pair and week combinations, deriving the week from ``sale_date``."""
    return daily_df.select(*PAIR_KEY, week_monday("sale_date").alias("week")).distinct()


def last_weeks(weekly_df: DataFrame, count: int = defaults.HORIZON) -> DataFrame:
    """Return the latest ``count`` distinct non-null weeks in the table, which may not be consecutive."""
    return (
        weekly_df.filter(all_not_null("week"))
        .select("week")
        .distinct()
        .orderBy(F.desc("week"))
        .limit(count)
    )


def last_rows(weekly_df: DataFrame, count: int) -> DataFrame:
    """Return the latest ``count`` weekly rows for each pair. Spark applies the limit before the shuffle."""
    window_spec = Window.partitionBy(*PAIR_KEY).orderBy(F.desc("week"))
    return (
        weekly_df.withColumn("place", F.row_number().over(window_spec))
        .filter(F.col("place") <= count)
        .drop("place")
    )


def sorted_weeks_subquery(weeks_df: DataFrame) -> Column:
    """Return a scalar subquery that collects already distinct weeks into a sorted array."""
    return weeks_df.agg(F.sort_array(F.collect_list("week"))).scalar()


def filter_horizon(weekly_df: DataFrame, weeks_df: DataFrame) -> DataFrame:
    """Filter to the rows whose ``week`` appears in ``weeks_df``."""
    return weekly_df.filter(
        F.array_contains(sorted_weeks_subquery(weeks_df), F.col("week"))
    )
