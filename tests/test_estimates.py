"""Check that sketch and bootstrap estimates stay within their error bounds of the reference results."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.operators.bootstrap import bootstrap_gain_interval
from shelfcast.plans import backtests, profiling
from shelfcast.plans.backtests_sql import POLICY_COMPARISON_BY_STORE
from shelfcast.plans.derived_sql import KEYS_NOT_NULL, WEEK_START, WEEKLY_CTES
from tests.compare import records, run_sql


def assert_count_within_tolerance(estimate: int, exact: int) -> None:
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_rank_within_tolerance(
    estimate: int | None,
    sorted_values: list[int] | None,
    quantile: float,
    relative_error: float,
) -> None:
    if not sorted_values:
        assert estimate is None
        return
    ranks = np.flatnonzero(np.array(sorted_values) == estimate)
    assert (
        np.abs(ranks - (len(sorted_values) - 1) * quantile).min()
        <= relative_error * len(sorted_values) + 1
    )


def assert_close_to_reference_bootstrap(interval: dict, gains: np.ndarray) -> None:
    resampled_totals = (
        np.random.default_rng(0)
        .choice(np.rint(gains * 100), (20_000, len(gains)))
        .sum(axis=1)
        / 100
    )
    p1, p5, p95, p99 = np.percentile(resampled_totals, [1, 5, 95, 99], method="nearest")
    assert p1 <= interval["gain_low"] <= p5
    assert p95 <= interval["gain_high"] <= p99


def test_approx_sales_profile_is_within_tolerance(spark, data_dir):
    sql = """
        SELECT sku_id, count(*) AS sales_rows, count(DISTINCT store_id) AS stores,
               count(DISTINCT store_id || ' ' || sale_date) AS store_days,
               list(units ORDER BY units) FILTER (units IS NOT NULL) AS units
        FROM daily_sales GROUP BY sku_id"""
    exact = {row["sku_id"]: row for row in run_sql(sql, data_dir).to_pylist()}
    estimates = records(profiling.approx_sales_profile(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row["sku_id"]]
        assert row["sales_rows"] == expected["sales_rows"]
        assert_count_within_tolerance(row["stores"], expected["stores"])
        assert_count_within_tolerance(row["store_days"], expected["store_days"])
        for percentile in (50, 95, 99):
            assert_rank_within_tolerance(
                row[f"p{percentile}"], expected["units"], percentile / 100, 0.001
            )


def test_approx_sku_caps_are_within_tolerance(spark, data_dir):
    sql = f"""
        WITH {WEEKLY_CTES}
        SELECT sku_id, list_sort(list(weekly_units)) AS units FROM weekly WHERE sku_id IS NOT NULL GROUP BY sku_id"""
    exact = {row["sku_id"]: row["units"] for row in run_sql(sql, data_dir).to_pylist()}
    estimates = records(profiling.approx_sku_caps(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        units = exact[row["sku_id"]]
        assert_rank_within_tolerance(row["cap"], units, 0.995, 0.0005)
        assert (row["weekly_rows"], row["rows_above"]) == (
            len(units),
            sum(sold > row["cap"] for sold in units),
        )


def test_approx_store_reach_is_within_tolerance(spark, data_dir):
    store_count_template = "count(DISTINCT store_id) OVER (PARTITION BY sku_id ORDER BY week RANGE INTERVAL {} WEEK PRECEDING)"
    reach_columns = ", ".join(
        f"{store_count_template.format(window_weeks - 1)} AS stores_{window_weeks}w"
        for window_weeks in (1, 4, 12)
    )
    sql = f"""
        SELECT DISTINCT sku_id, week, sum(sales) OVER (PARTITION BY sku_id, week) AS sales_rows, {reach_columns}
        FROM (SELECT store_id, sku_id, {WEEK_START} AS week, count(*) AS sales FROM daily_sales WHERE {KEYS_NOT_NULL} AND units > 0
            GROUP BY ALL)"""
    exact = {
        (row["sku_id"], row["week"]): row for row in run_sql(sql, data_dir).to_pylist()
    }
    estimates = records(profiling.approx_store_reach(spark, data_dir))
    assert len(estimates) == len(exact)
    for row in estimates:
        expected = exact[row["sku_id"], row["week"]]
        assert row["sales_rows"] == expected["sales_rows"]
        for column in ("stores_1w", "stores_4w", "stores_12w"):
            assert_count_within_tolerance(row[column], expected[column])


def test_profit_gain_interval_matches_reference_bootstrap(spark, data_dir):
    gains = run_sql(POLICY_COMPARISON_BY_STORE, data_dir)["profit_gain"].to_numpy()
    (interval,) = records(backtests.profit_gain_interval(spark, data_dir))
    assert (interval["stores"], interval["better_stores"]) == (
        len(gains),
        (gains > 0).sum(),
    )
    assert interval["total_gain"] == pytest.approx(gains.sum())
    if len(gains):
        assert_close_to_reference_bootstrap(interval, gains)
    else:
        assert interval["gain_low"] is interval["gain_high"] is None


@pytest.mark.parametrize("stores", [1, 2, 1500])
def test_gain_interval_is_deterministic_and_accurate_across_blocks(spark, stores):
    gains = np.round(np.random.default_rng(stores).lognormal(3, 1.5, stores) - 40, 2)
    gains_df = spark.createDataFrame(
        pa.table({"store_id": np.arange(stores), "profit_gain": gains})
    )
    interval = records(bootstrap_gain_interval(gains_df, block_size=256))
    assert (
        records(bootstrap_gain_interval(gains_df.repartition(3), block_size=256))
        == interval
    )
    assert_close_to_reference_bootstrap(interval[0], gains)


def test_gain_interval_does_not_narrow_with_tiny_blocks(spark):
    gains = np.round(np.random.default_rng(0).normal(0, 50, 60), 2)
    gains_df = spark.createDataFrame(
        pa.table({"store_id": np.arange(60), "profit_gain": gains})
    )
    assert_close_to_reference_bootstrap(
        *records(bootstrap_gain_interval(gains_df, block_size=1)), gains
    )
