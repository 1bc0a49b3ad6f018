import numpy as np
import pytest

from shelfcast.operators.patterns import FIT_COLUMNS
from shelfcast.plans import forecasting
from tests.compare import index_by_pair, by_week, load_series_by_pair, values
from tests.tables import weekly_rows, write_tables


def test_baseline_skips_missing_weeks_and_calendar_forecast_zero_fills_them(
    spark, tmp_path
):
    input_dir = write_tables(
        tmp_path, daily_sales=weekly_rows([2, 4, 6, 8, 10, None, None, 3, 5])
    )
    assert by_week(forecasting.baseline_forecast(spark, input_dir), "forecast") == [
        1,
        1,
        1,
        1,
        6,
        8,
        7.75,
    ]
    assert by_week(
        forecasting.calendar_week_forecast(spark, input_dir), "forecast"
    ) == [1, 1, 1, 1, 6, 8, 7, 5.5, 4.25]


def test_constant_series_yields_constant_forecast_and_fit(spark, tmp_path):
    input_dir = write_tables(tmp_path, daily_sales=weekly_rows([7] * 60))
    assert (
        values(forecasting.damped_trend_forecast(spark, input_dir), "forecast")
        == [7] * 12
    )
    assert values(
        forecasting.best_window_per_pair(spark, input_dir),
        "window_weeks",
        "mae",
        "next_forecast",
    ) == [(2, 0, 7)]
    assert values(
        forecasting.pair_trend_season_fit(spark, input_dir), *FIT_COLUMNS
    ) == [(pytest.approx(7), 0, 0, 0, 0)]


def test_demand_pattern_thresholds_are_inclusive_lower_bounds(spark, tmp_path):
    interval_threshold_rows = weekly_rows([5] * 25 + [0] * 8, sku_id=1)
    cv2_threshold_rows = weekly_rows([None] * 31 + [3, 17], sku_id=2)
    patterns_df = forecasting.demand_pattern_classes(
        spark,
        write_tables(
            tmp_path, daily_sales=interval_threshold_rows + cv2_threshold_rows
        ),
    )
    assert values(patterns_df, "sku_id", "mean_interval", "size_cv2", "pattern") == [
        (1, 1.32, 0, "intermittent"),
        (2, 1, 0.49, "erratic"),
    ]


def test_trend_season_fit_matches_least_squares(spark, data_dir):
    series = {
        pair: units
        for pair, units in load_series_by_pair(data_dir).items()
        if len(units) >= 52
    }
    fits = index_by_pair(forecasting.pair_trend_season_fit(spark, data_dir))
    assert fits.keys() == series.keys()
    for pair, units in series.items():
        t = np.arange(len(units))
        design = np.array(
            [t**0, t, np.sin(2 * np.pi * t / 52), np.cos(2 * np.pi * t / 52)]
        )
        coefficients = np.linalg.solve(design @ design.T, design @ units)
        expected = [
            *coefficients,
            np.sqrt(np.mean((units - coefficients @ design) ** 2)),
        ]
        assert [fits[pair][column] for column in FIT_COLUMNS] == pytest.approx(
            expected, rel=1e-7, abs=1e-6
        )


def test_tuned_smoothing_selects_alpha_with_lowest_squared_error(spark, data_dir):
    series = load_series_by_pair(data_dir)
    tuned = index_by_pair(forecasting.tuned_smoothing(spark, data_dir))
    assert tuned.keys() == series.keys()
    for pair, units in series.items():
        alphas = np.array([tuned[pair]["alpha"], *np.linspace(0.05, 0.95, 19)])
        levels = np.full(len(alphas), units[0])
        squared_errors = np.zeros(len(alphas))
        for observed in units[1:]:
            squared_errors += (observed - levels) ** 2
            levels += alphas * (observed - levels)
        assert tuned[pair]["squared_error"] == pytest.approx(squared_errors[0])
        assert squared_errors[0] == pytest.approx(squared_errors.min())
        assert tuned[pair]["next_forecast"] == pytest.approx(max(levels[0], 0))
