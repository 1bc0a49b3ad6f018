"""Compare each job expressible in SQL with its reference query on sample, edge-case, short-history and empty tables."""

from importlib import import_module

import pytest

from shelfcast.cli import get_batch_jobs
from tests.compare import assert_job_equals_sql

JOBS_WITHOUT_SQL = {
    "approx_sales_profile",
    "approx_sku_caps",
    "approx_store_reach",
    "budget_forward_test",
    "budget_order_plan",
    "budget_sensitivity",
    "demand_level_shifts",
    "forward_profit_risk",
    "hindsight_best_profit",
    "level_forecast_errors",
    "level_shift_scopes",
    "pair_trend_season_fit",
    "profit_gain_interval",
    "reconciled_forecast",
    "reconciliation_errors",
    "safety_stock_for_fill_rate",
    "tuned_smoothing",
}
JOBS = {
    name: job
    for name, job in get_batch_jobs().items()
    if name not in JOBS_WITHOUT_SQL and not job.__module__.endswith("learning")
}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dirs, name):
    job = JOBS[name]
    assert_job_equals_sql(
        spark,
        job,
        getattr(import_module(f"{job.__module__}_sql"), name.upper()),
        data_dirs,
    )
