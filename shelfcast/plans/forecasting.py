"""Demand patterns, per-pair forecasts and forecast errors, all computed on capped weekly units."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    forecast,
    level_shifts,
    patterns,
    reconciliation,
    smoothing,
)
from shelfcast.operators.ledger import explode_grid
from shelfcast.operators.series import series_rows
from shelfcast.operators.shift_scopes import classify_shift_scopes
from shelfcast.plans.derived import Chain
from shelfcast.settings import DEFAULT_SETTINGS, Settings


def dense_weekly_series(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each pair's weekly units from its first week to the end of the history, with gaps filled with 0."""
    return series_rows(Chain(spark, data_dir, settings).series)


def demand_pattern_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each pair as smooth, erratic, intermittent or lumpy, to guide the choice of forecasting method."""
    return patterns.classify_demand_patterns(Chain(spark, data_dir, settings).series)


def seasonal_week_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's seasonal index of units per store by week of the year."""
    return patterns.seasonal_week_index(Chain(spark, data_dir, settings).series)


def pair_trend_season_fit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit a trend and annual seasonality to each pair with at least a year of history."""
    return patterns.fit_trend_and_seasonality(Chain(spark, data_dir, settings).series)


def demand_level_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Segment each pair's demand at sustained level shifts; the last segment reflects its current level."""
    return level_shifts.level_segments(Chain(spark, data_dir, settings).series)


def level_shift_scopes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Classify each level shift as store-wide, product-wide or specific to the pair."""
    return classify_shift_scopes(demand_level_shifts(spark, data_dir, settings))


def level_forecast_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare 12-week holdout errors of the level since a pair's last shift with four-week and full-history means."""
    series_df = Chain(spark, data_dir, settings).leak_free_series
    return level_shifts.held_out_errors(series_df, settings.horizon, settings.window)


def baseline_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each recorded week as one plus the mean of the pair's previous four recorded weeks."""
    histories_df = Chain(spark, data_dir, settings).clean_histories
    return forecast.baseline_forecast(
        histories_df, settings.window, settings.safety_units
    )


def calendar_week_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each week as one plus the mean of the previous four calendar weeks, treating gaps as 0."""
    return forecast.calendar_forecast(
        Chain(spark, data_dir, settings).series, settings.window, settings.safety_units
    )


def forecast_error_by_sku(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the baseline forecast error per product over the backtest weeks."""
    return forecast.forecast_errors(
        explode_grid(Chain(spark, data_dir, settings).forecast_grid), "sku_id"
    )


def forecast_sensitivity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the error over the last 12 weeks for windows of 2, 4, 8 and 13 weeks and 0 to 2 safety units."""
    return forecast.forecast_sensitivity(
        Chain(spark, data_dir, settings).series, horizon=settings.horizon
    )


def rolling_origin_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each product's four-week moving average error 1 to 12 weeks ahead, over all forecast origins."""
    series_df = Chain(spark, data_dir, settings).series
    return forecast.rolling_origin_errors(
        series_df, settings.window, settings.horizon, settings.safety_units
    )


def best_window_per_pair(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each pair's most accurate moving average window over the last 12 weeks, and its next forecast."""
    return forecast.best_window_per_pair(
        Chain(spark, data_dir, settings).series, horizon=settings.horizon
    )


def damped_trend_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each pair's next 12 weeks using exponential smoothing with a damped trend."""
    return smoothing.damped_trend_forecast(
        Chain(spark, data_dir, settings).series, horizon=settings.horizon
    )


def intermittent_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate each pair's weekly rate from smoothed demand sizes and intervals, which suits slow-moving items."""
    return smoothing.intermittent_forecast(Chain(spark, data_dir, settings).series)


def tuned_smoothing(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the smoothing parameter that best fits each pair's history, and its next forecast."""
    return smoothing.tuned_smoothing(Chain(spark, data_dir, settings).series)


def reconciled_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each product's next 12 weeks, reconciled across the store, market, region and chain levels."""
    chain = Chain(spark, data_dir, settings)
    return reconciliation.reconcile(
        *reconciliation.base_forecasts(chain.series, chain.stores, settings.horizon)
    )


def reconciliation_errors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure how reconciliation affects forecast error at each hierarchy level, holding out the last 12 weeks."""
    chain = Chain(spark, data_dir, settings)
    return reconciliation.held_out_errors(
        chain.leak_free_series, chain.stores, settings.horizon
    )
