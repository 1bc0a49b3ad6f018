"""Compare pruned change point detection with brute-force segmentation and with the unpruned search."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.operators.level_shifts import find_change_points
from shelfcast.plans.forecasting import demand_level_shifts, level_forecast_errors
from tests.compare import records, load_series_by_pair, values
from tests.tables import monday, weekly_rows, write_tables

SERIES_STRATEGY = st.lists(
    st.sampled_from([0.0, 0.0, 1.0, 2.0, 6.0]), min_size=1, max_size=13
).map(np.array)


def enumerate_segmentations(start: int, length: int, min_weeks: int):
    yield [start]
    for boundary in range(start + min_weeks, length - min_weeks + 1):
        yield from (
            [start, *rest]
            for rest in enumerate_segmentations(boundary, length, min_weeks)
        )


def cost(units: np.ndarray, starts: list[int], penalty: float) -> float:
    return sum(
        segment.var() * len(segment) + penalty
        for segment in np.split(units, starts[1:])
    )


def compute_unpruned_cost(units: np.ndarray, penalty: float) -> float:
    prefix_sums = np.append(0, units.cumsum())
    prefix_squares = np.append(0, (units**2).cumsum())
    min_costs = np.append(0, np.full(len(units), np.inf))
    for stop in range(min(4, len(units)), len(units) + 1):
        starts = np.arange(max(stop - 3, 1))
        segment_sse = (
            prefix_squares[stop]
            - prefix_squares[starts]
            - (prefix_sums[stop] - prefix_sums[starts]) ** 2 / (stop - starts)
        )
        min_costs[stop] = (min_costs[starts] + segment_sse).min() + penalty
    return min_costs[-1]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(SERIES_STRATEGY, min_size=1, max_size=4),
    st.sampled_from([0, 0.5, 2, 6, 18]),
    st.integers(2, 4),
)
def test_change_points_match_brute_force_including_ties(series, penalty, min_weeks):
    for units, actual_starts in zip(
        series,
        find_change_points(series, np.full(len(series), penalty), min_weeks),
        strict=True,
    ):
        candidates = [
            (cost(units, starts, penalty), starts)
            for starts in enumerate_segmentations(0, len(units), min_weeks)
        ]
        min_cost = min(candidates)[0]
        assert (
            actual_starts
            == min(
                (len(starts), starts)
                for candidate_cost, starts in candidates
                if candidate_cost <= min_cost + 1e-6
            )[1]
        )


def test_segments_match_unpruned_optimum_and_cover_every_week_once(spark, data_dir):
    series = load_series_by_pair(data_dir)
    segments_by_pair = defaultdict(list)
    for row in records(demand_level_shifts(spark, data_dir)):
        segments_by_pair[row["store_id"], row["sku_id"]].append(row)
    assert segments_by_pair.keys() == series.keys()
    for pair, units in series.items():
        rows = sorted(segments_by_pair[pair], key=lambda row: row["first_week"])
        *starts, end = np.cumsum([0, *[row["weeks"] for row in rows]])
        penalty = (
            3
            * math.log(len(units))
            * max((np.diff(units) ** 2).sum() / max(2 * len(units) - 2, 1), 1)
        )
        assert end == len(units) and min(row["weeks"] for row in rows) >= min(4, end)
        assert cost(units, starts, penalty) == pytest.approx(
            compute_unpruned_cost(units, penalty), abs=1e-5, rel=1e-12
        )
        levels = [segment.mean() for segment in np.split(units, starts[1:])]
        assert [row["level_units"] for row in rows] == pytest.approx(levels)
        assert [row["shift_units"] for row in rows] == pytest.approx(
            [None, *np.diff(levels)]
        )
        assert all(
            previous["last_week"] + timedelta(7) == current["first_week"]
            for previous, current in pairwise(rows)
        )


def test_detects_step_increase_and_delisting_but_ignores_spike(spark, tmp_path):
    histories = [
        [5] * 10 + [20] * 8,
        [7] * 24,
        [3] * 12 + [20] + [3] * 11,
        [None] * 17 + [1, 1, 1, 20, 20, 20, 20],
    ]
    daily_rows = [
        row
        for store_id, units in enumerate(histories)
        for row in weekly_rows(units, store_id)
    ]
    shifts_df = demand_level_shifts(
        spark, write_tables(tmp_path, daily_sales=daily_rows)
    )
    assert values(shifts_df, "store_id", "first_week", "last_week", "shift_units") == [
        (0, monday(0), monday(9), None),
        (0, monday(10), monday(17), 15),
        (0, monday(18), monday(23), -20),
        (1, monday(0), monday(23), None),
        (2, monday(0), monday(23), None),
        (3, monday(17), monday(23), None),
    ]


def test_latest_level_forecast_is_evaluated_on_holdout_weeks(spark, tmp_path):
    daily_rows = weekly_rows([30] * 10 + [9] * 9 + [19] + [10] * 12) + weekly_rows(
        [None] * 25 + [5], 2
    )
    assert values(
        level_forecast_errors(spark, write_tables(tmp_path, daily_sales=daily_rows))
    ) == [(10, 1, 1, 0, 1.5, 10)]
