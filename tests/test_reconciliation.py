"""Test hierarchical forecast reconciliation against a dense-matrix reference implementation."""

from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.operators.reconciliation import NODE_KEY, reconcile
from shelfcast.plans.derived_sql import SERIES_CTES, CATALOG_CTES
from shelfcast.plans.forecasting import reconciled_forecast, reconciliation_errors
from shelfcast.plans.forecasting_sql import DAMPED_TREND_FORECAST
from shelfcast.scratch import checkpoint
from tests.compare import assert_same_table, records, run_sql, values
from tests.tables import monday, weekly_rows, write_tables

BASE_FORECASTS_SQL = f"""
WITH {SERIES_CTES}, {CATALOG_CTES},
placed AS (
    SELECT area_level, if(area_level = 'total', NULL, region) AS region,
           if(area_level = 'market', market, NULL) AS market, sku_id, week, later, units
    FROM (SELECT *, unnest(['market', 'region', 'total']) AS area_level FROM series LEFT JOIN stores USING (store_id))
),
sums AS (
    SELECT area_level, region, market, sku_id, ahead, max(week) AS last_week, count(*) FILTER (later = 0) AS pairs,
           greatest(sum(units) FILTER (later < 13), 0) AS recent, sum(units) FILTER (later BETWEEN 52 AND 64) AS base,
           sum(units) FILTER (later = 52 - ahead) AS season
    FROM (SELECT *, unnest(range(1, 13))::INTEGER AS ahead FROM placed WHERE later < 65) GROUP BY ALL
)
SELECT area_level, region, market, NULL::BIGINT AS store_id, sku_id, last_week + 7 * ahead AS week, pairs,
       if(base > 0 AND season > 0, recent * season / base, recent / 13) AS base_forecast
FROM sums
UNION ALL
SELECT 'store', region, market, store_id, sku_id, week, 1, forecast
FROM ({DAMPED_TREND_FORECAST}) LEFT JOIN stores USING (store_id)"""

LEVEL_DEPTHS = {"total": 0, "region": 1, "market": 2, "store": 3}

# Covers a market name shared by two regions, and null region and market names.
STORE_LOCATIONS = [
    ("n", "a"),
    ("n", "a"),
    ("n", "a"),
    ("n", "b"),
    ("s", "a"),
    ("s", None),
    (None, None),
    (None, None),
]


def place_of(node: dict) -> tuple:
    return (node["region"], node["market"], node["store_id"])[
        : LEVEL_DEPTHS[node["area_level"]]
    ]


def iter_hierarchies(nodes: list[dict]):
    """Yield the summing matrix, base forecasts and reconciled forecasts for each SKU and week."""
    grouped = defaultdict(list)
    for node in sorted(nodes, key=lambda node: -LEVEL_DEPTHS[node["area_level"]]):
        grouped[node["sku_id"], node["week"]].append(node)
    for tree in grouped.values():
        paths = list(map(place_of, tree))
        leaves = [path for path in paths if len(path) == LEVEL_DEPTHS["store"]]
        summing_matrix = np.array(
            [[leaf[: len(path)] == path for leaf in leaves] for path in paths], float
        )
        yield summing_matrix, *(
            np.array([node[name] for node in tree])
            for name in ("base_forecast", "forecast")
        )


def brute_force_nnls(
    summing_matrix: np.ndarray, base_forecasts: np.ndarray
) -> np.ndarray:
    """Return the weighted non-negative least-squares fit by trying every subset of stores fixed at zero."""
    scale = summing_matrix.sum(axis=1) ** -0.5
    candidates = []
    for free_mask in product([False, True], repeat=summing_matrix.shape[1]):
        store_forecasts = np.linalg.lstsq(
            summing_matrix[:, list(free_mask)] * scale[:, None], base_forecasts * scale
        )[0]
        if (store_forecasts >= 0).all():
            candidates.append(summing_matrix[:, list(free_mask)] @ store_forecasts)
    return min(
        candidates,
        key=lambda forecasts: (((forecasts - base_forecasts) * scale) ** 2).sum(),
    )


def reconciled(spark, base_forecast_fn) -> list[dict]:
    leaves = [(*location, store) for store, location in enumerate(STORE_LOCATIONS)]
    nodes = [
        dict(
            zip(
                NODE_KEY,
                (level, *path, *[None] * (3 - depth), sku, monday(0)),
                strict=True,
            )
        )
        | {"pairs": len(store_ids), "base_forecast": float(base_forecast_fn(store_ids))}
        for sku, (level, depth) in product(range(40), LEVEL_DEPTHS.items())
        for path in dict.fromkeys(leaf[:depth] for leaf in leaves)
        if (store_ids := [leaf[2] for leaf in leaves if leaf[:depth] == path])
    ]
    nodes_df = spark.createDataFrame(pa.Table.from_pylist(nodes))
    stores_df = nodes_df.filter("area_level = 'store'")
    areas_df = nodes_df.filter("area_level != 'store'")
    return records(
        reconcile(stores_df.drop("area_level", "pairs"), areas_df.drop("store_id"))
    )


def test_reconcile_matches_dense_nnls_on_random_base_forecasts(spark):
    rng = np.random.default_rng(0)
    nodes = reconciled(
        spark, lambda store_ids: rng.choice([0, 1, 1, 30]) * rng.exponential()
    )
    assert sum(node["forecast"] == 0 < node["base_forecast"] for node in nodes) > 40
    for summing_matrix, base_forecasts, forecasts in iter_hierarchies(nodes):
        np.testing.assert_allclose(
            forecasts, brute_force_nnls(summing_matrix, base_forecasts), atol=1e-6
        )


def test_coherent_forecasts_are_unchanged(spark):
    for _, base_forecasts, forecasts in iter_hierarchies(reconciled(spark, sum)):
        np.testing.assert_allclose(forecasts, base_forecasts, rtol=1e-12)


def test_job_matches_reference_base_forecasts_and_satisfies_kkt_conditions(
    spark, data_dir
):
    result_df = checkpoint(reconciled_forecast(spark, data_dir), "result")
    assert_same_table(result_df.drop("forecast"), run_sql(BASE_FORECASTS_SQL, data_dir))
    for summing_matrix, base_forecasts, forecasts in iter_hierarchies(
        records(result_df)
    ):
        store_forecasts = forecasts[: summing_matrix.shape[1]]
        gradient = (
            (forecasts - base_forecasts) / summing_matrix.sum(axis=1) @ summing_matrix
        )
        np.testing.assert_allclose(
            summing_matrix @ store_forecasts, forecasts, atol=1e-5
        )
        assert (
            (store_forecasts >= 0).all()
            and (gradient > -1e-5).all()
            and (gradient[store_forecasts > 0] < 1e-5).all()
        )


def test_errors_are_computed_on_held_out_weeks(spark, tmp_path):
    histories = [[10] * 20 + [7] * 12, [5] * 20 + [6] * 12, [None] * 25 + [5]]
    daily = [
        row
        for store, units in enumerate(histories)
        for row in weekly_rows(units, store)
    ]
    errors_df = reconciliation_errors(spark, write_tables(tmp_path, daily_sales=daily))
    area_rows = [(level, 12, 13, 2, 2, 2) for level in ("market", "region", "total")]
    assert values(errors_df) == [
        pytest.approx(row) for row in sorted([*area_rows, ("store", 24, 6.5, 2, 2, 2)])
    ]
