"""Cold-start estimates of weekly demand for products a store has never sold, based on other stores and products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.functions.arrays import array_sum, last_values
from shelfcast.functions.numeric import non_negative
from shelfcast.operators.frames import lookup
from shelfcast.schemas import PAIR_KEY
from shelfcast.scratch import checkpoint

# (grouping key, shrinkage) per effect. Each effect is fitted on the residuals of the previous ones.
# Shrinkage is a pseudo-count of additional store-SKU pairs with zero residual.
EFFECTS = ((("sku_id",), 0.5), (("store_id",), 1.0), (("region", "sku_id"), 10.0))


def active_rates(series_df: DataFrame, weeks: int = HORIZON) -> DataFrame:
    """Return mean weekly units as ``actual_rate`` for store-SKU pairs with a sales record in the last ``weeks``."""
    recent_records = F.slice(
        "recorded", -F.least(F.size("recorded"), F.lit(weeks)), weeks
    )
    rate = array_sum(last_values("units", weeks)) / weeks
    return series_df.filter(F.exists(recent_records, F.isnotnull)).select(
        *PAIR_KEY, rate.alias("actual_rate")
    )


def predict_rates(training_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add ``predicted_rate`` to the pairs in ``target_df``. Both DataFrames must include the store's ``region``.

    ``log1p(rate)`` is modelled as the global mean plus product, store and region-product effects.
    Effects for keys not seen in training default to 0.
    """
    log_rate = F.log1p(non_negative("actual_rate"))
    estimate = F.col("estimate")
    global_mean = F.lit(training_df.agg(F.avg(log_rate)).first()[0] or 0.0)
    training_df, target_df = (
        df.withColumn("estimate", global_mean) for df in (training_df, target_df)
    )
    for key_cols, shrinkage in EFFECTS:
        effect = F.sum(log_rate - estimate) / (F.count("*") + shrinkage)
        effects_df = checkpoint(
            training_df.groupBy(*key_cols).agg(effect.alias("effect")), "rate-effects"
        )
        training_df, target_df = (
            lookup(df, effects_df, *key_cols)
            .withColumn("estimate", estimate + F.zeroifnull("effect"))
            .drop("effect")
            for df in (training_df, target_df)
        )
    return target_df.withColumn("predicted_rate", non_negative(F.expm1(estimate))).drop(
        "estimate"
    )
