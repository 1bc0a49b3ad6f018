"""Moving-average forecasts and their error metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import FORECAST_WINDOW, HORIZON, SAFETY_UNITS
from shelfcast.functions.arrays import (
    last_indexes,
    moving_forecast,
    sums_before,
    value_at,
)
from shelfcast.functions.calendar import add_weeks
from shelfcast.functions.numeric import non_negative, percent
from shelfcast.operators.frames import aggregate_variants
from shelfcast.schemas import PAIR_KEY


def _with_weekly_forecasts(
    pairs: DataFrame, window: int, safety_units: float
) -> DataFrame:
    weekly = pairs.select("*", F.posexplode("units").alias("index", "actual"))
    return weekly.withColumn(
        "forecast",
        moving_forecast(F.col("units"), F.col("index"), window, safety_units),
    )


def baseline_forecast(
    histories: DataFrame,
    window: int = FORECAST_WINDOW,
    safety_units: float = SAFETY_UNITS,
) -> DataFrame:
    """Forecast every recorded week from the ``window`` recorded weeks before it, skipping gaps."""
    return _with_weekly_forecasts(histories, window, safety_units).select(
        *PAIR_KEY,
        F.get("weeks", "index").alias("week"),
        F.col("actual").alias("weekly_units"),
        "forecast"
    )


def calendar_forecast(
    series: DataFrame, window: int = FORECAST_WINDOW, safety_units: float = SAFETY_UNITS
) -> DataFrame:
    """Forecast every series week from the ``window`` calendar weeks before it; gaps count as 0."""
    return _with_weekly_forecasts(series, window, safety_units).select(
        *PAIR_KEY,
        add_weeks("first_week", F.col("index")).alias("week"),
        F.col("actual").alias("units"),
        "forecast"
    )


def error_metrics(error: Column) -> list[Column]:
    """Return the ``scored_rows``, ``mae``, ``rmse`` and ``bias`` aggregates of ``error`` (forecast minus actual)."""
    return [
        F.count(error).alias("scored_rows"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("bias"),
    ]


def forecast_errors(df: DataFrame, *group_cols: str) -> DataFrame:
    """Score ``forecast`` against ``demand_units`` per group, including weighted absolute percentage error (WAPE)."""
    error = F.col("forecast") - F.col("demand_units")
    wape = percent(F.sum(F.abs(error)), F.sum(F.abs("demand_units")))
    return df.groupBy(*group_cols).agg(*error_metrics(error), wape.alias("wape_pct"))


def _explode_holdout_weeks(series: DataFrame, horizon: int) -> DataFrame:
    return series.withColumn("index", F.explode(last_indexes("units", horizon)))


def forecast_sensitivity(
    series: DataFrame,
    windows: Sequence[int] = (2, 4, 8, 13),
    safety_units: Sequence[int] = (0, 1, 2),
    horizon: int = HORIZON,
) -> DataFrame:
    """Compute error metrics over the last ``horizon`` weeks for every combination of window and safety units.

    Only weeks with enough history for the longest window are scored, so all variants use the same rows.
    """
    units, index = F.col("units"), F.col("index")
    window_errors = [
        F.struct(
            F.lit(window).alias("window_weeks"),
            (window_sum / window - value_at(units, index)).alias("miss"),
        )
        for window, window_sum in sums_before(units, index, windows).items()
    ]
    scored_df = (
        _explode_holdout_weeks(series, horizon)
        .filter(index >= max(windows))
        .select(F.inline(F.array(*window_errors)))
    )
    errors = scored_df.withColumn("safety_units", F.explode(F.lit(list(safety_units))))
    variants = [
        {"window_weeks": window, "safety_units": safety}
        for window in windows
        for safety in safety_units
    ]
    return aggregate_variants(
        errors, variants, *error_metrics(F.col("miss") + F.col("safety_units"))
    )


def rolling_origin_errors(
    series: DataFrame,
    window: int = FORECAST_WINDOW,
    horizon: int = HORIZON,
    safety_units: float = SAFETY_UNITS,
) -> DataFrame:
    """Compute errors per product and lead time, holding each origin's forecast constant for ``horizon`` weeks."""
    origins = _with_weekly_forecasts(series, window, safety_units).filter(
        F.col("index") >= window
    )
    future_actuals = F.posexplode(F.slice("units", F.col("index") + 1, horizon)).alias(
        "step", "later_units"
    )
    return (
        origins.select("sku_id", "forecast", future_actuals)
        .groupBy("sku_id", (F.col("step") + 1).alias("lead_weeks"))
        .agg(*error_metrics(F.col("forecast") - F.col("later_units")))
        .select(
            "sku_id",
            "lead_weeks",
            F.col("scored_rows").alias("comparisons"),
            "mae",
            "bias",
        )
    )


def best_window_per_pair(
    series: DataFrame,
    windows: Sequence[int] = (2, 4, 8, 13, 26),
    horizon: int = HORIZON,
) -> DataFrame:
    """Return each pair's window with the lowest MAE over the last ``horizon`` weeks, and its next forecast.

    Weeks before the start of a series count as 0. Ties are broken in favor of the shortest window.
    """
    units, index = F.col("units"), F.col("index")
    actual = value_at(units, index)

    def score_window(window: int, window_sum: Column) -> Column:
        # Sum whole numbers and divide once, so that floating-point rounding does not affect ties.
        mae = F.sum(F.abs(window_sum - actual * window)) / (window * horizon)
        last_window_sum = F.max_by(
            window_sum + actual - value_at(units, index - window), index
        )
        forecast = non_negative(last_window_sum / window)
        return F.struct(
            mae.alias("mae"),
            F.lit(window).alias("window_weeks"),
            forecast.alias("next_forecast"),
        )

    scores = [
        score_window(window, window_sum)
        for window, window_sum in sums_before(units, index, windows).items()
    ]
    best_df = (
        _explode_holdout_weeks(series, horizon)
        .groupBy(*PAIR_KEY)
        .agg(F.array_min(F.array(*scores)).alias("best"))
    )
    return best_df.select(
        *PAIR_KEY, "best.window_weeks", "best.mae", "best.next_forecast"
    )
