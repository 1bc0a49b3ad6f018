"""Offer weeks and their sales uplift over a baseline of neighbouring non-offer weeks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once, value_at
from shelfcast.functions.calendar import week_monday, weeks_between
from shelfcast.operators.catalogs import enrich_store
from shelfcast.operators.frames import lookup_aggregate
from shelfcast.schemas import PAIR_KEY

# The baseline window extends this many weeks before and after an offer week.
NEIGHBOUR_WEEKS = 4


def attach_offers(
    series: DataFrame, stores: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add ``offers``: the distinct series indexes, past and future, of the product's offers in the store's market."""
    market_offers = calendar.groupBy("sku_id", "market").agg(
        F.collect_set(week_monday("offer_date")).alias("offers")
    )
    joined = lookup_aggregate(
        enrich_store(series, stores), market_offers, "sku_id", "market"
    )
    indexes = F.transform("offers", lambda week: weeks_between("first_week", week))
    return joined.withColumn("offers", evaluate_once(F.coalesce(indexes, F.array())))


def offer_weeks(series: DataFrame, units_column: str, length: Column) -> DataFrame:
    """Return one row per offer in the first ``length`` weeks of a series, with ``offer_units`` and ``usual_units``.

    ``units_column`` names the array to read. The baseline, ``usual_units``, is the mean of the neighbouring
    non-offer weeks within the first ``length`` weeks. Offers with no such weeks are dropped.
    """
    index = F.col("index")
    last_index = F.col("length") - 1
    offers = (
        series.withColumn("length", length)
        .withColumn("index", F.explode("offers"))
        .filter(index.between(0, last_index))
    )
    neighbours = F.sequence(
        F.greatest(index - NEIGHBOUR_WEEKS, F.lit(0)),
        F.least(index + NEIGHBOUR_WEEKS, last_index),
    )
    with_baseline = offers.withColumn(
        "ordinary", evaluate_once(F.array_except(neighbours, "offers"))
    ).filter(F.size("ordinary") > 0)
    baseline_total = sum(
        value_at(units_column, F.get("ordinary", position))
        for position in range(2 * NEIGHBOUR_WEEKS)
    )
    baseline = (baseline_total / F.size("ordinary")).alias("usual_units")
    return with_baseline.select(
        *PAIR_KEY, value_at(units_column, index).alias("offer_units"), baseline
    )


def offer_uplift(series: DataFrame) -> DataFrame:
    """Compare each product's uncapped offer-week sales with their baseline. ``series`` must have ``offers``."""
    offer_total = F.sum("offer_units")
    baseline_total = F.sum("usual_units")
    return (
        offer_weeks(series, "recorded", F.size("recorded"))
        .groupBy("sku_id")
        .agg(
            F.count("*").alias("offer_weeks"),
            offer_total.cast("bigint").alias("offer_units"),
            baseline_total.alias("usual_units"),
            F.when(
                baseline_total >= 0.001, 100 * (offer_total / baseline_total - 1)
            ).alias("uplift_pct"),
        )
    )
