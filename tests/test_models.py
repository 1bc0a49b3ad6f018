"""Tests for the learned models: holdout accuracy, no data leakage, and valid output on edge-case inputs."""

from datetime import timedelta
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.models import expected_rates
from shelfcast.models.demand import FEATURES, DemandModel
from shelfcast.models.targets import choose_targets
from shelfcast.operators.frames import literal_dataframe
from shelfcast.plans import learning
from shelfcast.plans.derived_sql import (
    LATEST_FEED_CTE,
    NEXT_FORECAST_CTES,
    SERIES_CTES,
    CATALOG_CTES,
)
from shelfcast.plans.maintenance_sql import UPSERT_DAILY_SALES
from shelfcast.plans.planning_sql import FORWARD_TEST
from shelfcast.plans.profiling_sql import STOCK_WITHOUT_SALES
from shelfcast.plans.quality_sql import SILENT_STORE_SPELLS
from shelfcast.plans.stages_sql import BASELINE_BACKTEST
from shelfcast.sources.tables import Outputs
from tests.compare import (
    assert_same_table,
    by_week,
    records,
    run_sql,
    load_series_by_pair,
    read_stored_reports,
    values,
)
from tests.failures import SimulatedCrash, crash_during_write
from tests.tables import make_utc_timestamp, monday, weekly_rows, write_tables

HELD_OUT_WEEKS_SQL = f"""
WITH {SERIES_CTES}
SELECT store_id, sku_id, week, units AS actual_units,
       1 + sum(units) OVER (PARTITION BY store_id, sku_id ORDER BY week ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) / 4
       AS baseline
FROM series QUALIFY later < 12 AND earlier + later >= 12"""

# One row per store-SKU week: the latest stock count, a flag for store reporting gaps, and mean in-stock sales.
COUNTED_WEEKS_SQL = f"""
WITH {SERIES_CTES},
counted AS (
    SELECT store_id, sku_id, date_trunc('week', make_timestamp(epoch_us(counted_at)))::DATE AS week,
           max((counted_at, audit_id, units_on_hand))[3] AS on_hand
    FROM (FROM shelf_audits UNION ALL FROM stock_counts) WHERE units_on_hand IS NOT NULL GROUP BY ALL
)
SELECT store_id, sku_id, week, on_hand, avg(units) FILTER (on_hand > 0) OVER (PARTITION BY store_id, sku_id) AS level,
       EXISTS (
           FROM ({SILENT_STORE_SPELLS}) s
           WHERE s.store_id = series.store_id AND series.week BETWEEN first_day AND last_day - 6
       ) AS silent
FROM series LEFT JOIN counted USING (store_id, sku_id, week)"""

CONTRIBUTION_COLUMNS = [
    "recent_sales_units",
    "season_units",
    "margin_units",
    "shelf_life_units",
    "pack_units",
]


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def assert_finite_non_negative(predictions: pd.Series) -> None:
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_demand_forecast(spark, data_dir, sample_dir):
    result_df = learning.learned_demand_forecast(spark, data_dir)
    assert_same_table(
        result_df.drop("predicted_units"), run_sql(HELD_OUT_WEEKS_SQL, data_dir)
    )
    pdf = to_pandas(result_df)
    assert_finite_non_negative(pdf.predicted_units)
    if data_dir == sample_dir:
        model_errors = pdf.predicted_units - pdf.actual_units
        baseline_errors = pdf.baseline - pdf.actual_units
        assert model_errors.abs().sum() < 0.9 * baseline_errors.abs().sum()
        assert (model_errors**2).sum() < 0.95 * (baseline_errors**2).sum()


def test_demand_forecast_has_no_lookahead_bias(spark, tmp_path):
    units = np.random.default_rng(0).integers(0, 10, (4, 100))
    perturbed_units = np.hstack([units[:, :94], 9 - units[:, 94:]])
    predictions = []
    for name, sales in [("usual", units), ("changed", perturbed_units)]:
        daily = [
            row
            for store, series in enumerate(sales)
            for row in weekly_rows(series.tolist(), store)
        ]
        result_df = learning.learned_demand_forecast(
            spark, write_tables(tmp_path / name, daily_sales=daily)
        )
        predictions.append(values(result_df, "week", "store_id", "predicted_units"))
    n_unaffected = sum(week <= monday(94) for week, _, _ in predictions[0])
    assert predictions[0][:n_unaffected] == predictions[1][:n_unaffected]
    assert predictions[0][n_unaffected:] != predictions[1][n_unaffected:]


def test_demand_quantiles(spark, data_dir, sample_dir):
    pdf = to_pandas(learning.learned_demand_quantiles(spark, data_dir))
    expected = run_sql(HELD_OUT_WEEKS_SQL, data_dir).to_pandas()
    assert len(pdf) == len(expected) == len(pdf := pdf.merge(expected))
    assert ((0 <= pdf.q50) & (pdf.q50 <= pdf.q90)).all()
    if data_dir == sample_dir:
        for quantile, predicted in [(0.5, pdf.q50), (0.9, pdf.q90)]:
            assert (pdf.actual_units < predicted).mean() <= quantile + 0.02
            assert (pdf.actual_units <= predicted).mean() >= quantile - 0.02
            residuals = [
                pdf.actual_units - forecast for forecast in (predicted, pdf.baseline)
            ]
            loss, baseline_loss = (
                np.maximum(quantile * err, (quantile - 1) * err).sum()
                for err in residuals
            )
            assert loss < 0.9 * baseline_loss


def test_targets_cover_every_pair_and_equal_sum_of_contributions(
    spark, data_dir, tmp_path
):
    targets = to_pandas(learning.learned_target_stock(spark, data_dir, tmp_path))
    assert (
        len(targets)
        == len(targets.drop_duplicates(["store_id", "sku_id", "week"]))
        == 12 * len(load_series_by_pair(data_dir))
    )
    assert_finite_non_negative(targets.expected_units)
    assert_finite_non_negative(targets.target_units)
    explanations = to_pandas(
        learning.explain_learned_targets(spark, data_dir, tmp_path)
    ).merge(targets)
    assert len(explanations) == len(targets)
    np.testing.assert_allclose(
        explanations[CONTRIBUTION_COLUMNS].sum(axis=1),
        explanations.target_units,
        atol=1e-6,
    )


def test_targets_beat_baseline_profit_and_are_reproducible(spark, sample_dir, tmp_path):
    targets_df = learning.learned_target_stock(spark, sample_dir, tmp_path)
    profits = (
        to_pandas(learning.learned_forward_test(spark, sample_dir, tmp_path))
        .groupby("policy")
        .profit.sum()
    )
    rule_based_profits = (
        run_sql(FORWARD_TEST, sample_dir).to_pandas().groupby("policy").profit.sum()
    )
    assert profits.baseline == pytest.approx(rule_based_profits.baseline)
    assert profits.learned > max(
        1.1 * rule_based_profits.baseline, rule_based_profits.plan
    )
    assert_same_table(
        learning.explain_learned_targets(spark, sample_dir).drop(*CONTRIBUTION_COLUMNS),
        targets_df,
    )


def test_targets_respond_to_margin_shelf_life_and_pack_size(spark, tmp_path):
    products = {
        "thin margin": (10.0, 9.0, 7, 1),
        "wide margin": (10.0, 1.0, 7, 1),
        "keeps long": (10.0, 9.0, 70, 1),
        "huge pack": (10.0, 5.0, 7, 500),
        "sold at a loss": (5.0, 6.0, 70, 1),
    }
    units = np.random.default_rng(0).poisson(20, 80).tolist()
    input_dir = write_tables(
        tmp_path,
        daily_sales=[
            row
            for sku in range(len(products))
            for row in weekly_rows(units, sku_id=sku)
        ],
        sku_catalog=[
            (sku, sku, *attributes) for sku, attributes in enumerate(products.values())
        ],
    )
    sku_means = (
        to_pandas(learning.explain_learned_targets(spark, input_dir))
        .groupby("sku_id")
        .mean(numeric_only=True)
    )
    means = sku_means.set_axis(list(products))
    assert means.margin_units["thin margin"] < 0 < means.margin_units["wide margin"]
    assert (
        means.shelf_life_units["thin margin"]
        == 0
        < means.shelf_life_units["keeps long"]
    )
    assert (
        means.pack_units["huge pack"]
        < 0
        == means.target_units["huge pack"]
        == means.target_units["sold at a loss"]
    )


def test_cold_start(spark, data_dir, sample_dir):
    active_pairs_sql = f"""
        WITH {SERIES_CTES}
        SELECT store_id, sku_id, if((store_id - sku_id) % 5 = 0, 'holdout', 'training') AS pair_kind,
               sum(units) / 12 AS actual_rate
        FROM series WHERE later < 12 GROUP BY ALL HAVING NOT bool_and(filled)"""
    expected_sql = f"""
        FROM ({active_pairs_sql}) WHERE pair_kind = 'holdout'
        UNION ALL SELECT *, 'new', NULL FROM ({STOCK_WITHOUT_SALES})
        WHERE store_id IS NOT NULL AND sku_id IS NOT NULL"""
    result_df = learning.cold_start_demand(spark, data_dir)
    assert_same_table(result_df.drop("predicted_rate"), run_sql(expected_sql, data_dir))
    pdf = to_pandas(result_df)
    assert_finite_non_negative(pdf.predicted_rate)
    if data_dir == sample_dir:
        sku_means = (
            run_sql(active_pairs_sql, data_dir)
            .to_pandas()
            .query("pair_kind == 'training'")
            .groupby("sku_id")
            .actual_rate.mean()
        )
        naive_error = (
            (pdf.sku_id.map(sku_means).fillna(0) - pdf.actual_rate).abs().sum()
        )
        assert (pdf.predicted_rate - pdf.actual_rate).abs().sum() < 0.85 * naive_error


def test_waste_risk(spark, data_dir, sample_dir):
    expected_sql = f"""
        SELECT store_id, sku_id, week, waste_units > 0 AS wasted FROM ({BASELINE_BACKTEST})
        QUALIFY dense_rank() OVER (ORDER BY week DESC) <= 4 AND store_id IS NOT NULL AND sku_id IS NOT NULL"""
    result_df = learning.waste_risk_model(spark, data_dir)
    assert_same_table(
        result_df.drop("waste_probability"), run_sql(expected_sql, data_dir)
    )
    pdf = to_pandas(result_df)
    assert pdf.waste_probability.between(0, 1).all()
    if data_dir == sample_dir:
        mean_positive_rank = pdf.waste_probability.rank()[pdf.wasted].mean()
        assert (mean_positive_rank - (pdf.wasted.sum() + 1) / 2) / (
            ~pdf.wasted
        ).sum() > 0.95


def test_waste_risk_with_no_positive_training_labels(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        daily_sales=weekly_rows([5] * 12),
        sku_catalog=[(2, 10, 2.0, 1.0, 365, 1)],
    )
    pdf = to_pandas(learning.waste_risk_model(spark, input_dir))
    assert len(pdf) == 4 and pdf.waste_probability.between(0, 0.5).all()


def test_store_clusters(spark, data_dir, sample_dir):
    sales = (
        run_sql("FROM daily_sales WHERE units > 0", data_dir)
        .to_pandas()
        .dropna(subset=["store_id", "sku_id"])
    )
    units = sales.astype({"units": "int64"}).pivot_table(
        "units", "store_id", "sku_id", "sum", fill_value=0
    )
    pdf = (
        to_pandas(learning.store_demand_clusters(spark, data_dir))
        .set_index("store_id")
        .sort_index()
    )
    assert pdf.total_units.to_dict() == units.sum(axis=1).to_dict()
    if pdf.empty:
        return
    sales_mix = units.div(pdf.total_units, axis=0)
    centroids = sales_mix.groupby(pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((sales_mix.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    np.testing.assert_array_equal(pdf.cluster_id, distances.argmin(axis=1))
    np.testing.assert_allclose(pdf.squared_distance, distances.min(axis=1), atol=1e-12)
    if data_dir == sample_dir:
        assert (
            pdf.squared_distance.sum()
            < 0.8 * ((sales_mix - sales_mix.mean()) ** 2).to_numpy().sum()
        )
        rerun_df = learning.store_demand_clusters(spark, data_dir)
        assert values(rerun_df, "store_id", "cluster_id") == list(
            pdf.cluster_id.items()
        )


def test_stores_with_same_sales_mix_share_a_cluster(spark, tmp_path):
    store_sales = [(1, 2), (3, 6), (10, 20), (1, 1), (7, 7), (5, 0)]
    daily = [
        (store, sku, None, units)
        for store, sales in enumerate(store_sales)
        for sku, units in enumerate(sales)
    ]
    pdf = to_pandas(
        learning.store_demand_clusters(spark, write_tables(tmp_path, daily_sales=daily))
    )
    assert sorted(pdf.groupby("cluster_id").store_id.apply(sorted)) == [
        [0, 1, 2],
        [3, 4],
        [5],
    ]
    assert set(pdf.cluster_id) == {0, 1, 2}


def assert_marginals_match(pdf: pd.DataFrame) -> None:
    for key in ("store_id", "sku_id"):
        totals = (
            pdf[["observed_rate", "expected_rate"]]
            .mul(pdf.series_weeks, axis=0)
            .groupby(pdf[key])
            .sum()
        )
        np.testing.assert_allclose(
            totals.expected_rate, totals.observed_rate, rtol=1e-8
        )


def test_expected_rates_are_multiplicative_and_match_marginals(spark, data_dir):
    pdf = to_pandas(learning.store_sku_expected_rates(spark, data_dir))
    mean_rates = {
        pair: units.mean()
        for pair, units in load_series_by_pair(data_dir).items()
        if units.sum() > 0
    }
    assert pdf.set_index(
        ["store_id", "sku_id"]
    ).observed_rate.to_dict() == pytest.approx(mean_rates)
    assert_marginals_match(pdf)
    design_matrix = pd.get_dummies(pdf[["store_id", "sku_id"]].astype(str)).to_numpy(
        float
    )
    log_rates = np.log(pdf.expected_rate.to_numpy())
    np.testing.assert_allclose(
        design_matrix @ np.linalg.lstsq(design_matrix, log_rates)[0],
        log_rates,
        atol=1e-9,
    )


def test_expected_rates_converge_on_sparsely_connected_assortment(spark, tmp_path):
    chain = [
        (store, sku, monday(0), 1 + (store * 7 + sku * sku) % 30)
        for store in range(8)
        for sku in (store, store + 1)
    ]
    pdf = to_pandas(
        learning.store_sku_expected_rates(
            spark, write_tables(tmp_path, daily_sales=[*chain, (50, 50, monday(0), 3)])
        )
    )
    np.testing.assert_allclose(pdf.performance, 1, rtol=1e-7)


def test_hidden_demand_imputes_reporting_gaps_and_stockouts(spark, tmp_path):
    days = [monday(0) + timedelta(day) for day in range(7 * 30)]
    gap_days = days[68:80]
    stockout_days = days[7 * 27 + 4 : 7 * 28]
    sales = [
        (store, sku, day, 20 if day.weekday() >= 5 else 10)
        for store in range(1, 6)
        for sku in (10, 11)
        for day in days
        if not (store == 1 and day in gap_days)
        and not ((store, sku) == (2, 10) and day in stockout_days)
    ]
    input_dir = write_tables(
        tmp_path,
        daily_sales=[row for row in sales if row[2] < monday(25)],
        sales_feed=[
            (i, make_utc_timestamp(row[2], 30), *row)
            for i, row in enumerate(sales)
            if row[2] >= monday(25)
        ],
        stock_counts=[
            (1, make_utc_timestamp(monday(27), 7), 2, 10, 40),
            (2, make_utc_timestamp(monday(27), 7), 3, 10, 40),
        ],
    )
    pdf = to_pandas(learning.hidden_demand_days(spark, input_dir))
    assert len(pdf) == 5 * 2 * 30
    assert (pdf.silent_days.sum(), pdf.empty_days.sum()) == (
        2 * len(gap_days),
        len(stockout_days),
    )
    np.testing.assert_allclose(pdf.demand_units, 90, rtol=0.02)


def test_data_entry_outlier_does_not_inflate_hidden_demand(spark, tmp_path):
    sales = [
        (1, 10, monday(0) + timedelta(day), 1) for day in range(91) if day // 7 != 6
    ]
    result_df = learning.hidden_demand_days(
        spark, write_tables(tmp_path, daily_sales=[*sales, (1, 10, monday(5), 9999)])
    )
    (hidden_units,) = values(result_df.where("silent_days > 0"), "hidden_units")
    assert 7 <= hidden_units < 21


def test_hidden_demand_preserves_recorded_units(spark, data_dir):
    result_df = learning.hidden_demand_days(spark, data_dir)
    expected_sql = f"SELECT store_id, sku_id, sum(units)::BIGINT AS units FROM ({UPSERT_DAILY_SALES}) GROUP BY ALL"
    assert_same_table(
        result_df.groupBy("store_id", "sku_id").agg(
            F.sum("recorded_units").alias("units")
        ),
        run_sql(expected_sql, data_dir),
    )
    assert result_df.where(
        "hidden_units < 0 OR (hidden_units > 0 AND silent_days + empty_days = 0)"
    ).isEmpty()


def test_demand_model_trains_on_earliest_weeks_and_persists_parameters(spark, tmp_path):
    units, models = np.random.default_rng(0).integers(0, 10, (6, 110)), []
    for name, sales in [
        ("usual", units),
        ("changed", np.hstack([9 - units[:, :3], units[:, 3:]])),
    ]:
        daily = [
            row
            for store, series in enumerate(sales)
            for row in weekly_rows(series.tolist(), store)
        ]
        learning.learned_demand_forecast(
            spark, write_tables(tmp_path / name, daily_sales=daily), tmp_path / name
        )
        models += records(Outputs(spark, tmp_path / name).table("demand_model").read())
    assert [models[0][name] for name in FEATURES] != [
        models[1][name] for name in FEATURES
    ]
    assert {
        "half_life_weeks",
        "giant_units",
        "max_season_ratio",
        "cap_quantile",
    } <= models[0].keys()
    for report_name in ("training_errors", "held_out_errors"):
        methods = {
            row["method"]
            for row in read_stored_reports(spark, tmp_path / "usual", report_name)
        }
        assert methods == {"predicted_units", "baseline"}


@pytest.mark.parametrize("cost", [9.9, 9.0, 5.0, 0.01])
def test_one_week_target_matches_newsvendor_quantile_including_tails(spark, cost):
    product = {
        "mean_4": 10_000.0,
        "price": 10_000.0,
        "cost": 1000 * cost,
        "life_weeks": 1,
        "pack_size": 1,
    }
    (target,) = values(
        choose_targets(
            literal_dataframe(spark, [product]), DemandModel({"mean_4": 1.0})
        ),
        "target_units",
    )
    assert target == pytest.approx(
        10_000 + 100 * np.sqrt(3) / np.pi * np.log((10 - cost) / cost), abs=0.6
    )


def write_constant_demand_inputs(input_dir, weeks: int, units: int = 30) -> str:
    """Write inputs for one store-SKU pair with constant weekly sales over its history and the next twelve weeks.

    The unit margin equals the unit cost, so the optimal target is the median demand.
    """
    feed = [
        (week, make_utc_timestamp(monday(week), 30), 1, 10, monday(week), units)
        for week in range(weeks, weeks + 12)
    ]
    catalogs = {
        "sku_catalog": [(2, 10, 10.0, 5.0, 7, 1)],
        "store_catalog": [(2, 1, 'Ñorte, "alto"', " a|b ")],
    }
    return write_tables(
        input_dir, daily_sales=weekly_rows([units] * weeks), sales_feed=feed, **catalogs
    )


def test_targets_are_retrained_when_history_changes(spark, tmp_path):
    outputs = Outputs(spark, tmp_path / "out")
    extended_dir = write_constant_demand_inputs(tmp_path / "grown", 46)
    learning.learned_target_stock(
        spark, write_constant_demand_inputs(tmp_path / "first", 40), outputs.folder
    )
    assert {
        row["policy"]
        for row in read_stored_reports(spark, outputs.folder, "held_out_profit")
    } == {"learned", "baseline"}
    assert {*FEATURES, "price", "cost", "life_weeks", "pack_size"} <= set(
        outputs.table("learned_targets").read().columns
    )

    profits = dict(
        values(
            learning.learned_forward_test(spark, extended_dir, outputs.folder),
            "policy",
            "profit",
        )
    )
    assert profits["learned"] == 12 * 30 * 5
    sheet_df = learning.learned_target_sheet(spark, extended_dir, outputs.folder)
    assert values(sheet_df) == [
        (1, 10, 'Ñorte, "alto"', " a|b ", monday(46), *[30] * 12)
    ]
    assert len(outputs.table("learned_targets").writes()) == 2
    (model_id,) = values(outputs.table("learned_sheet_model").read(), "model_id")
    assert set(values(outputs.table("learned_targets").read(), "model_id")) == {
        model_id
    }


def test_crash_between_model_and_target_writes_keeps_previous_targets_and_model(
    spark, tmp_path
):
    units = np.random.default_rng(0).poisson(40, (2, 70)).tolist()
    first_dir, second_dir = (
        write_tables(tmp_path / str(i), daily_sales=weekly_rows(units[i]))
        for i in (0, 1)
    )
    explanations = values(learning.explain_learned_targets(spark, first_dir, tmp_path))
    with crash_during_write("learned_targets"), pytest.raises(SimulatedCrash):
        learning.explain_learned_targets(spark, second_dir, tmp_path)
    assert Outputs(spark, tmp_path).table("target_models").read().count() == 2
    assert (
        values(learning.explain_learned_targets(spark, first_dir, tmp_path))
        == explanations
    )


def test_offer_forecast(spark, data_dir, sample_dir, tmp_path):
    planned_offers_sql = f"""
        WITH {NEXT_FORECAST_CTES}, {CATALOG_CTES}, {LATEST_FEED_CTE},
        offers AS (
            SELECT DISTINCT store_id, sku_id, date_trunc('week', offer_date)::DATE AS week, forecast
            FROM next_forecast JOIN stores USING (store_id) JOIN offer_calendar USING (sku_id, market)
            WHERE offer_date - next_forecast.week BETWEEN 0 AND 83
        )
        SELECT offers.*, coalesce(weekly_units, 0) AS demand
        FROM offers LEFT JOIN feed_weekly USING (store_id, sku_id, week)"""
    pdf = to_pandas(learning.offer_demand_forecast(spark, data_dir, tmp_path))
    expected = run_sql(planned_offers_sql, data_dir).to_pandas()
    assert len(pdf) == len(expected) == len(pdf := pdf.merge(expected))
    assert_finite_non_negative(pdf.usual_units)
    assert_finite_non_negative(pdf.offer_units)
    if data_dir == sample_dir:
        assert (
            pdf.usual_units.sum()
            < pdf.offer_units.sum()
            == pytest.approx(pdf.demand.sum(), rel=0.2)
        )
        assert (pdf.offer_units - pdf.demand).abs().sum() < 0.95 * (
            pdf.forecast - pdf.demand
        ).abs().sum()
        assert len(read_stored_reports(spark, tmp_path, "held_out_offers")) == 2


def test_cold_start_does_not_leak_held_out_pairs(spark, tmp_path):
    predictions = []
    for held_out_units in (1, 6):
        daily = [
            (store, sku, monday(0), 1 + store if (store - sku) % 5 else held_out_units)
            for store in range(9)
            for sku in range(3)
        ]
        result_df = learning.cold_start_demand(
            spark, write_tables(tmp_path / str(held_out_units), daily_sales=daily)
        )
        predictions.append(
            [
                rate
                for *_, rate in values(
                    result_df, "store_id", "sku_id", "predicted_rate"
                )
            ]
        )
    assert len(predictions[0]) == 6 and predictions[0] == pytest.approx(predictions[1])


def test_waste_risk_does_not_leak_same_week_demand(spark, tmp_path):
    units = np.random.default_rng(0).integers(0, 10, (5, 24))
    results = []
    for last_units in (0, 9):
        daily = [
            row
            for store, sales in enumerate(units)
            for row in weekly_rows([*sales.tolist(), last_units], store)
        ]
        result_df = learning.waste_risk_model(
            spark, write_tables(tmp_path / str(last_units), daily_sales=daily)
        )
        results.append(to_pandas(result_df.orderBy("week", "store_id")))
    assert (results[0].wasted != results[1].wasted).any()
    np.testing.assert_allclose(
        results[0].waste_probability, results[1].waste_probability, atol=1e-6
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_expected_rates_converge_on_sparse_and_skewed_sales(spark, tmp_path, seed):
    rng = np.random.default_rng(seed)
    pairs = {(int(store), int(sku)) for store, sku in rng.integers(40, size=(90, 2))}
    daily = [
        (*pair, monday(int(rng.integers(100))), int(10 ** rng.uniform(0, 6)))
        for pair in sorted(pairs)
    ]
    assert_marginals_match(
        to_pandas(
            learning.store_sku_expected_rates(
                spark, write_tables(tmp_path, daily_sales=daily)
            )
        )
    )


def test_stockouts_are_tracked_across_weeks_until_restock(spark, tmp_path):
    no_sale_days_by_scenario = {
        "stops for good": range(140, 161),
        "refilled on Friday": range(70, 74),
        "sells out and stays empty": range(73, 91),
        "sells out in the week after its count": range(80, 98),
        "idle without a count": range(70, 84),
        "trades on": (),
    }
    counts = [
        (20, 0, 0),
        (21, 0, 0),
        (22, 0, 0),
        (10, 1, 0),
        (10, 2, 30),
        (10, 3, 100),
        (10, 5, 100),
    ]
    sales = [
        (1, sku, monday(0) + timedelta(day), 10)
        for sku, no_sale_days in enumerate(no_sale_days_by_scenario.values())
        for day in range(161)
        if day not in no_sale_days
    ]
    counts = [
        (i, make_utc_timestamp(monday(week), 7), 1, sku, units)
        for i, (week, sku, units) in enumerate(counts)
    ]
    input_dir = write_tables(
        tmp_path, daily_sales=sales, stock_counts=counts[:4], shelf_audits=counts[4:]
    )
    pdf = to_pandas(learning.hidden_demand_days(spark, input_dir))
    assert pdf.groupby("sku_id").empty_days.sum().tolist() == [21, 4, 18, 18, 0, 0]
    np.testing.assert_allclose(
        pdf.groupby("sku_id").hidden_units.sum(), [210, 40, 180, 180, 0, 0], rtol=0.03
    )
    forecasts = dict(
        values(learning.restored_order_plan(spark, input_dir), "sku_id", "forecast")
    )
    assert forecasts[0] == forecasts[5] == 71


def test_slow_mover_with_sales_above_stock_count_is_not_flagged_as_stockout(
    spark, tmp_path
):
    fast_mover_sales = [(1, 11, monday(0) + timedelta(day), 5) for day in range(140)]
    input_dir = write_tables(
        tmp_path,
        daily_sales=[*fast_mover_sales, *weekly_rows([1] * 20)],
        shelf_audits=[(1, make_utc_timestamp(monday(5), 7), 1, 10, 3)],
    )
    assert (
        by_week(
            learning.hidden_demand_days(spark, input_dir).where("sku_id = 10"),
            "empty_days",
        )
        == [0] * 20
    )


def test_hidden_demand_covers_every_week_from_first_sale_to_end_of_data(
    spark, data_dir
):
    expected_sql = f"""
    WITH sold AS (SELECT store_id, sku_id, date_trunc('week', sale_date) AS week FROM ({UPSERT_DAILY_SALES}))
    SELECT store_id, sku_id,
           unnest(generate_series(min(week), (SELECT max(week) FROM sold), INTERVAL 7 DAY))::DATE AS week
    FROM sold GROUP BY store_id, sku_id"""
    result_df = learning.hidden_demand_estimate(spark, data_dir).where(
        "demand_units = recorded_units + hidden_units"
    )
    assert_same_table(
        result_df.select("store_id", "sku_id", "week"), run_sql(expected_sql, data_dir)
    )


def test_hidden_demand_approximates_in_stock_sales_and_reports_holdout_error(
    spark, sample_dir, tmp_path
):
    pdf = to_pandas(learning.hidden_demand_estimate(spark, sample_dir, tmp_path))
    pdf = pdf.merge(run_sql(COUNTED_WEEKS_SQL, sample_dir).to_pandas()).dropna(
        subset="level"
    )
    for censored in (pdf[pdf.on_hand <= 0], pdf[pdf.silent]):
        assert censored.demand_units.sum() == pytest.approx(
            censored.level.sum(), rel=0.15
        )
        assert (
            censored.demand_units - censored.level
        ).abs().sum() <= censored.level.sum() / 2
    in_stock = pdf[pdf.on_hand > pdf.recorded_units]
    assert in_stock.hidden_units.sum() <= 0.03 * in_stock.recorded_units.sum()
    (metrics,) = read_stored_reports(spark, tmp_path, "withheld_weeks")
    assert (
        metrics["weeks"] > 1000
        and 0 < metrics["mean_absolute_error"] < 0.7 * metrics["mean_units"]
    )


@pytest.mark.parametrize(
    ("n_products", "density"), [(257, 1.0), (300, 0.6), (1000, 0.1)]
)
def test_expected_rates_converge_in_few_passes_on_large_assortment(
    spark, tmp_path, n_products, density
):
    rng = np.random.default_rng(n_products)
    pairs = np.argwhere(rng.random((40, n_products)) < density).tolist()
    daily = [
        (*pair, monday(int(rng.integers(30))), int(10 ** rng.uniform(0, 3)))
        for pair in pairs
    ]
    with (
        patch.object(
            expected_rates, "_derivatives", wraps=expected_rates._derivatives
        ) as derivatives_spy,
        patch.object(
            expected_rates, "_curvature_times", wraps=expected_rates._curvature_times
        ) as curvature_spy,
    ):
        pdf = to_pandas(
            learning.store_sku_expected_rates(
                spark, write_tables(tmp_path, daily_sales=daily)
            )
        )
    assert len(pdf) == len(pairs)
    assert_marginals_match(pdf)
    assert derivatives_spy.call_count + curvature_spy.call_count <= 35
