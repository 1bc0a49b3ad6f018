"""Exponential smoothing forecasts for each pair's series."""

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.functions.arrays import evaluate_once
from shelfcast.functions.calendar import add_weeks
from shelfcast.operators.frames import expand_variants
from shelfcast.schemas import PAIR_KEY

NEGLIGIBLE_UNITS = 0.001
SMOOTHING_WEIGHTS = tuple(step / 20 for step in range(1, 20))


def damped_trend_forecast(
    series: DataFrame,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
    damping: float = 0.9,
    horizon: int = HORIZON,
) -> DataFrame:
    """Forecast the next ``horizon`` weeks with Holt's method and a damped trend (Gardner and McKenzie, 1985)."""

    def update_state(state: Column, units: Column) -> Column:
        trend = state["trend"] * damping
        correction = (units - state["level"] - trend) * level_weight
        return F.struct(
            (state["level"] + trend + correction).alias("level"),
            (trend + correction * trend_weight).alias("trend"),
        )

    # The level is initialized to the first week's units, so the first update is a no-op.
    initial_state = F.struct(
        F.get("units", 0).alias("level"), F.lit(0.0).alias("trend")
    )
    fitted = series.select(
        *PAIR_KEY,
        "last_week",
        evaluate_once(F.aggregate("units", initial_state, update_state)).alias("state"),
    )
    trend_factors = accumulate(damping**lead for lead in range(1, horizon + 1))
    leads = expand_variants(
        fitted,
        [
            {"lead_weeks": lead, "reach": factor}
            for lead, factor in enumerate(trend_factors, 1)
        ],
    )
    forecast = F.col("state.level") + F.col("state.trend") * F.col("reach")
    return leads.select(
        *PAIR_KEY,
        add_weeks("last_week", F.col("lead_weeks")).alias("week"),
        "lead_weeks",
        F.when(forecast >= NEGLIGIBLE_UNITS, forecast).otherwise(0.0).alias("forecast"),
    )


def intermittent_forecast(series: DataFrame, weight: float = 0.1) -> DataFrame:
    """Forecast intermittent demand by smoothing each pair's demand size and interval separately (Croston, 1972)."""

    def build_state(
        demand_weeks: Column, size: Column, interval: Column, weeks_since_demand: Column
    ) -> Column:
        return F.struct(
            demand_weeks.alias("demand_weeks"),
            size.alias("demand_size"),
            interval.alias("demand_interval"),
            weeks_since_demand.alias("waited"),
        )

    def update_state(state: Column, units: Column) -> Column:
        demand_weeks = state["demand_weeks"]
        size = state["demand_size"]
        interval = state["demand_interval"]
        weeks_since_demand = state["waited"] + 1
        state_after_demand = build_state(
            demand_weeks + 1,
            F.coalesce(size + (units - size) * weight, units),
            F.coalesce(interval + (weeks_since_demand - interval) * weight, F.lit(1.0)),
            F.lit(0),
        )
        return F.when(units > 0, state_after_demand).otherwise(
            build_state(demand_weeks, size, interval, weeks_since_demand)
        )

    null_double = F.lit(None).cast("double")
    final_state = F.aggregate(
        "units",
        build_state(F.lit(0).cast("bigint"), null_double, null_double, F.lit(0)),
        update_state,
    )
    fitted = series.select(*PAIR_KEY, F.inline(F.array(final_state))).drop("waited")
    return fitted.withColumn(
        "forecast", F.zeroifnull(F.col("demand_size") / F.col("demand_interval"))
    )


def tuned_smoothing(
    series: DataFrame, weights: Sequence[float] = SMOOTHING_WEIGHTS
) -> DataFrame:
    """Return each pair's smoothing weight with the lowest squared one-week-ahead error, and its next forecast.

    The search takes thousands of steps per pair, so it is vectorized with NumPy across a batch of pairs.
    """
    alphas = np.array(weights)
    output_columns = ["alpha", "squared_error", "next_forecast"]

    def tune_bucket(bucket: pd.Series) -> np.ndarray:
        # Left-pad each series with its first value, which equalizes the lengths without adding error.
        max_length = max(map(len, bucket))
        padded_units = np.stack(
            [
                np.concatenate([np.full(max_length - len(row), row[0]), row])
                for row in bucket
            ],
            axis=1,
        )
        levels = np.tile(padded_units[0], (len(alphas), 1))
        squared_errors = np.zeros((len(alphas), len(bucket)))
        for actuals in padded_units:
            residuals = actuals - levels
            squared_errors += residuals**2
            levels += alphas[:, None] * residuals
        best_indexes = squared_errors.argmin(axis=0)
        pair_indexes = np.arange(len(bucket))
        return np.column_stack(
            [
                alphas[best_indexes],
                squared_errors[best_indexes, pair_indexes],
                levels[best_indexes, pair_indexes].clip(0),
            ]
        )

    @F.pandas_udf(", ".join(f"{name} double" for name in output_columns))
    def tune_alpha(units: pd.Series) -> pd.DataFrame:
        results = np.zeros((len(units), len(output_columns)))
        # Bucket series by length so that one mistyped year cannot inflate the padding of a whole batch.
        for bucket_indexes in units.groupby(
            units.map(lambda row: len(row).bit_length())
        ).indices.values():
            results[bucket_indexes] = tune_bucket(units.iloc[bucket_indexes])
        return pd.DataFrame(results, columns=output_columns)

    tuned = series.select(
        *PAIR_KEY,
        F.size("units").cast("bigint").alias("series_weeks"),
        tune_alpha("units").alias("best"),
    )
    return tuned.select(*PAIR_KEY, "series_weeks", "best.*")
