"""Offer-week demand: the regular demand forecast multiplied by a learned per-product uplift."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import non_negative, total
from shelfcast.models.demand import DemandFeatures, DemandModel
from shelfcast.operators.frames import lookup, union_by_name
from shelfcast.operators.offers import offer_weeks
from shelfcast.operators.planning import next_forecast
from shelfcast.schemas import PAIR_KEY, PAIR_WEEK_KEY
from shelfcast.scratch import checkpoint

# Strength of the prior, in units of regular sales, that shrinks a product's uplift towards the chain-wide uplift.
PRIOR_UNITS = 100.0


@dataclass(frozen=True)
class OfferForecast:
    """Per-product ``uplifts``, the regular demand ``model``, and the resulting forecast ``rows``."""

    uplifts: DataFrame
    model: DemandModel
    rows: DataFrame


def _fit_uplifts(series: DataFrame, origin: int, prior_units: float) -> DataFrame:
    offers = union_by_name(
        [
            offer_weeks(series, "units", F.size("units") + origin),
            series.select("sku_id"),
        ]
    )
    sums = [
        non_negative(total(name)).alias(name) for name in ("offer_units", "usual_units")
    ]
    products = checkpoint(offers.groupBy("sku_id").agg(*sums), "offer-sales")

    def smoothed_uplift(prior_uplift: Column | float) -> Column:
        return F.round(
            (F.col("offer_units") + prior_units * prior_uplift)
            / (F.col("usual_units") + prior_units),
            6,
        )

    return products.withColumn(
        "uplift",
        smoothed_uplift(products.agg(*sums).select(smoothed_uplift(1.0)).first()[0]),
    )


def forecast_offers(
    series: DataFrame, origin: int, horizon: int, prior_units: float = PRIOR_UNITS
) -> OfferForecast:
    """Train on all weeks before ``origin`` and forecast the offers in the ``horizon`` weeks starting there.

    ``series`` must be materialised and include ``offers``. Past offer weeks are divided by the uplift before
    the demand model is fitted, so that neither recent offers nor last year's are mistaken for regular demand.
    """
    uplifts = _fit_uplifts(series, origin, prior_units)
    with_uplift = lookup(series, uplifts.select("sku_id", "uplift"), "sku_id")

    def remove_uplift(units: Column, index: Column) -> Column:
        return F.when(
            F.array_contains("offers", index), units / F.col("uplift")
        ).otherwise(units)

    features = DemandFeatures(
        with_uplift.withColumn("units", F.transform("units", remove_uplift)), horizon
    )
    model = DemandModel.fit(features.training(origin))
    regular_forecast = features.at(origin).select(
        *PAIR_WEEK_KEY, "offset", model.predict().alias("usual_units")
    )

    history = F.slice("units", 1, non_negative(F.size("units") + origin))
    pairs = next_forecast(
        with_uplift.withColumns({"all_units": F.col("units"), "units": history})
    ).drop("units")
    index = F.size("all_units") + F.col("offset")
    planned_offers = lookup(regular_forecast, pairs, *PAIR_KEY).filter(
        F.array_contains("offers", index)
    )
    rows = planned_offers.select(
        *PAIR_WEEK_KEY,
        "usual_units",
        (F.col("usual_units") * F.col("uplift")).alias("offer_units"),
        F.get("all_units", index).alias("actual_units"),
        F.col("forecast").alias("baseline"),
    )
    return OfferForecast(uplifts, model, rows)
