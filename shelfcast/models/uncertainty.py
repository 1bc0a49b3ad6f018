"""Quantiles of next week's demand, estimated from the residuals of the point forecast."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import non_negative
from shelfcast.operators.frames import lookup
from shelfcast.operators.quantiles import histogram, quantile, summarize_histogram

QUANTILES = {"q50": 0.5, "q90": 0.9}


def _forecast_bucket() -> Column:
    """Bucket forecasts by magnitude, since slow and fast sellers have very different error distributions."""
    return F.floor(2 * F.log2(1 + F.col("predicted_units")))


def _error_scale() -> Column:
    return F.pow(1 + F.col("predicted_units"), 0.75)


def fit_error_quantiles(training: DataFrame) -> DataFrame:
    """Compute quantiles of the scaled error, to two decimals, for each ``predicted_units`` bucket."""
    scaled_error = (
        F.rint(
            (F.col("actual_units") - F.col("predicted_units")) / _error_scale() * 100
        )
        / 100
    )
    counts = histogram(
        training.select(_forecast_bucket().alias("band"), scaled_error.alias("miss")),
        "miss",
        ["band"],
    )
    return summarize_histogram(
        counts,
        ["band"],
        **{f"{name}_miss": quantile(level) for name, level in QUANTILES.items()},
    )


def predict_quantiles(rows: DataFrame, error_quantiles: DataFrame) -> DataFrame:
    """Add the ``QUANTILES`` in whole units. Buckets unseen in training fall back to standard normal errors."""
    columns = {}
    for name, level in QUANTILES.items():
        scaled_error = F.coalesce(f"{name}_miss", F.lit(NormalDist().inv_cdf(level)))
        columns[name] = non_negative(
            F.rint(F.col("predicted_units") + scaled_error * _error_scale())
        ).cast("bigint")
    return lookup(
        rows.withColumn("band", _forecast_bucket()), error_quantiles, "band"
    ).withColumns(columns)


def evaluate_quantiles(rows: DataFrame) -> DataFrame:
    """Return one row per quantile with its coverage, its pinball loss and the baseline's pinball loss."""
    actual = F.col("actual_units")
    predicted = F.col("predicted")
    level = F.col("quantile")

    def pinball_loss(forecast: Column) -> Column:
        return F.avg(
            F.greatest((actual - forecast) * level, (actual - forecast) * (level - 1))
        )

    quantile_structs = [
        F.struct(F.lit(value).alias("quantile"), F.col(name).alias("predicted"))
        for name, value in QUANTILES.items()
    ]
    return (
        rows.select(actual, "baseline", F.inline(F.array(*quantile_structs)))
        .groupBy("quantile")
        .agg(
            F.avg((actual < predicted).cast("int")).alias("share_below"),
            F.avg((actual <= predicted).cast("int")).alias("share_at_or_below"),
            pinball_loss(predicted).alias("loss"),
            pinball_loss(F.col("baseline")).alias("baseline_loss"),
        )
    )
