"""Weekly sales collected into one row of arrays per store-product pair.

A pair has at most one total per calendar week, regardless of the number of daily rows, so its
arrays are bounded by the length of the history. Once they are collected, forecasts and backtests are
row-level expressions and need no further shuffle.

A *history* is sparse and holds only the weeks that have sales rows: ``weeks`` and ``units``.
A *series* is dense and holds every week from ``first_week`` to ``last_week``: ``recorded`` is the raw
total, or null without sales rows, and ``units`` is the capped total, or 0.

Caps and the calendar are also derived from the histories, so materialize the histories first; they are small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import CAP_QUANTILE
from shelfcast.functions.arrays import evaluate_once
from shelfcast.functions.calendar import add_weeks, weeks_between, weeks_from
from shelfcast.functions.numeric import all_not_null, total
from shelfcast.operators.outliers import attach_caps, capped, quantile_caps
from shelfcast.operators.weekly import BLOCK_WEEKS, week_blocks
from shelfcast.schemas import PAIR_KEY


def build_pair_histories(sales: DataFrame) -> DataFrame:
    """Build the history of every pair, including those with null ids, sorted by week with nulls first.

    ``sales`` is a weekly table, or daily rows after ``weekly.label_weeks``.
    """
    units = F.col("weekly_units").cast("array<double>").alias("units")
    weeks = F.array(
        *[add_weeks("week", offset) for offset in range(BLOCK_WEEKS)]
    ).alias("weeks")
    # Partial aggregation does not shrink collect_list output, so repartition first to avoid building the lists twice.
    by_pair = week_blocks(sales).repartition(*PAIR_KEY).groupBy(*PAIR_KEY)
    collected = (
        by_pair.agg(
            F.sort_array(F.collect_list(F.struct("week", weeks, units))).alias("blocks")
        )
        .withColumn("units", evaluate_once(F.flatten("blocks.units")))
        .withColumn(
            "weeks",
            F.filter(
                F.flatten("blocks.weeks"),
                lambda _, index: F.isnotnull(F.get("units", index)),
            ),
        )
    )
    return collected.select(*PAIR_KEY, "weeks", F.array_compact("units").alias("units"))


def explode_histories(histories: DataFrame) -> DataFrame:
    """Explode histories into a weekly table with one row per pair and week."""
    exploded = histories.select(
        *PAIR_KEY, "units", F.posexplode("weeks").alias("index", "week")
    )
    return exploded.select(
        *PAIR_KEY, "week", F.get("units", "index").alias("weekly_units")
    )


def latest_week(histories: DataFrame) -> Column:
    """Return the latest week among pairs with non-null ids, as a scalar subquery."""
    return (
        histories.filter(all_not_null(*PAIR_KEY))
        .agg(F.max(F.element_at("weeks", -1)))
        .scalar()
    )


def apply_cap(histories: DataFrame) -> DataFrame:
    """Cap the units of each history at its ``cap`` column, then drop that column."""
    return histories.withColumn(
        "units", evaluate_once(F.transform("units", capped))
    ).drop("cap")


def capped_histories(
    histories: DataFrame, cap_quantile: float = CAP_QUANTILE
) -> DataFrame:
    """Cap outliers in the histories, as ``outliers.winsorize`` does for the weekly table."""
    return apply_cap(
        attach_caps(
            histories, quantile_caps(explode_histories(histories), cap_quantile)
        )
    )


def _pad_trailing_gap(units: Column, index: Column) -> Column:
    next_week = F.coalesce(F.get("weeks", index + 1), add_weeks("last_week", 1))
    gap_weeks = weeks_between(F.get("weeks", index), next_week) - 1
    return F.array_prepend(F.array_repeat(F.lit(None).cast("double"), gap_weeks), units)


def cap_and_fill(series: DataFrame) -> DataFrame:
    """Add ``units``, the ``recorded`` totals capped at ``cap`` with gaps zero-filled, and drop ``cap``."""
    units = F.transform("recorded", lambda units: F.zeroifnull(capped(units)))
    return series.withColumn("units", evaluate_once(units)).drop("cap")


def dense_series(histories: DataFrame, caps: DataFrame | None = None) -> DataFrame:
    """Build the series of every pair with non-null ids and a dated row. All series end in the same week.

    ``caps`` defaults to ``quantile_caps`` over all the weeks in ``histories``.
    """
    caps = quantile_caps(explode_histories(histories)) if caps is None else caps
    with_bounds = histories.withColumns(
        {"first_week": F.array_min("weeks"), "last_week": latest_week(histories)}
    )
    # A null week has a null gap length, so its padded array is null and array_compact drops it.
    recorded = F.flatten(F.array_compact(F.transform("units", _pad_trailing_gap)))
    with_caps = attach_caps(
        with_bounds.filter(all_not_null(*PAIR_KEY, "first_week")), caps
    )
    return cap_and_fill(with_caps.withColumn("recorded", evaluate_once(recorded))).drop(
        "weeks"
    )


def recent_weeks(histories: DataFrame, num_weeks: int) -> DataFrame:
    """Return the pairs of ``dense_series`` with only the last ``num_weeks`` weeks in ``recorded``, for ``cap_and_fill``.

    Weeks without sales rows are null, including those before a pair's first week. Older history is not processed.
    """
    with_bounds = histories.withColumns(
        {"first_week": F.array_min("weeks"), "last_week": latest_week(histories)}
    )
    slice_start = F.greatest(F.size("weeks") - num_weeks + 1, F.lit(1))
    recent = with_bounds.filter(all_not_null(*PAIR_KEY, "first_week")).withColumn(
        "weeks", evaluate_once(F.slice("weeks", slice_start, num_weeks))
    )

    def units_for_week(week: Column) -> Column:
        position = F.nullifzero(F.array_position("weeks", week)).cast("int")
        return F.get("units", F.size("units") - F.size("weeks") + position - 1)

    recorded = F.transform(
        weeks_from(add_weeks("last_week", 1 - num_weeks), num_weeks), units_for_week
    )
    return recent.withColumn("recorded", evaluate_once(recorded)).drop("weeks", "units")


def series_ends(capped_weekly: DataFrame, num_weeks: int) -> DataFrame:
    """Aggregate the last ``num_weeks`` weeks of every series from a capped weekly table, without collecting histories."""
    valid_rows = capped_weekly.filter(all_not_null(*PAIR_KEY, "week"))
    with_last_week = valid_rows.withColumn(
        "last_week", valid_rows.agg(F.max("week")).scalar()
    )
    age_weeks = weeks_between("week", "last_week")
    units = [
        total(F.when(age_weeks == weeks_ago, F.col("weekly_units")))
        for weeks_ago in reversed(range(num_weeks))
    ]
    return with_last_week.groupBy(*PAIR_KEY, "last_week").agg(
        F.array(*units).alias("units")
    )


def split_holdout(series: DataFrame, holdout_weeks: int) -> DataFrame:
    """Move the last ``holdout_weeks`` weeks of each series to ``held_out``, dropping pairs with no training weeks."""
    train_weeks = F.size("units") - holdout_weeks
    train_columns = {
        "units": F.slice("units", 1, train_weeks),
        "last_week": add_weeks("last_week", -holdout_weeks),
    }
    eligible = series.filter(train_weeks > 0).drop("recorded")
    return eligible.withColumns(
        {**train_columns, "held_out": F.slice("units", -holdout_weeks, holdout_weeks)}
    )


def series_rows(series: DataFrame) -> DataFrame:
    """Explode series into one row per pair and week, with its ``units`` and a ``filled`` flag for zero-filled gaps."""
    exploded = series.select(
        *PAIR_KEY,
        "first_week",
        "recorded",
        F.posexplode("units").alias("index", "units"),
    )
    return exploded.select(
        *PAIR_KEY,
        add_weeks("first_week", F.col("index")).alias("week"),
        "units",
        F.isnull(F.get("recorded", "index")).alias("filled"),
    )
