"""Jobs that train global models across all store-SKU pairs. Predictions are evaluated on holdout data."""

import uuid

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_not_null
from shelfcast.models import (
    clusters,
    cold_start,
    offer_demand,
    targets,
    uncertainty,
    waste_risk,
)
from shelfcast.models.demand import (
    DemandFeatures,
    DemandModel,
    compare_with_baseline,
    split_one_week_holdout,
)
from shelfcast.models.expected_rates import expected_rates
from shelfcast.models.hidden_demand import hidden_demand, withheld_errors
from shelfcast.operators.catalogs import enrich_store
from shelfcast.operators.frames import literal_dataframe, empty_dataframe, union_by_name
from shelfcast.operators.grids import attach_weekly, future_grid
from shelfcast.operators.ledger import backtest_kpis, fifo_ledger
from shelfcast.operators.offers import attach_offers
from shelfcast.operators.planning import forward_test, monday_orders, pivot_targets
from shelfcast.operators.profiling import stock_without_sales
from shelfcast.operators.series import build_pair_histories
from shelfcast.plans.derived import Chain
from shelfcast.plans.learned_plan import LearnedPlan
from shelfcast.reporting import log_summaries
from shelfcast.schemas import (
    PAIR_KEY,
    PAIR_WEEK_KEY,
    SALES_FEED,
    SHELF_AUDITS,
    STOCK_COUNTS,
)
from shelfcast.scratch import checkpoint
from shelfcast.settings import DEFAULT_SETTINGS, Settings
from shelfcast.sources.tables import Outputs

HOLDOUT_FOLDS = 5


def _one_week_predictions(
    chain: Chain, outputs: Outputs
) -> tuple[DataFrame, DataFrame]:
    """Fit and persist a model, then return the training and holdout sets with the reloaded model's ``predicted_units``."""
    features = DemandFeatures(chain.series)
    train_df, holdout_df = split_one_week_holdout(features, chain.settings.horizon)
    model = DemandModel.fit(features.training(-chain.settings.horizon))
    settings = {
        "cap_quantile": chain.settings.cap_quantile,
        "held_out_weeks": chain.settings.horizon,
    }
    model_df = outputs.store(
        "demand_model", literal_dataframe(chain.spark, [model.as_row() | settings])
    )
    prediction = DemandModel.from_row(model_df.first()).predict()
    return train_df.withColumn("predicted_units", prediction), holdout_df.withColumn(
        "predicted_units", prediction
    )


def learned_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return out-of-sample one-week-ahead forecasts for the last 12 weeks, alongside the baseline forecast."""
    outputs = Outputs(spark, output_dir)
    train_df, holdout_df = _one_week_predictions(
        Chain(spark, data_dir, settings), outputs
    )
    log_summaries(
        outputs,
        training_errors=compare_with_baseline(train_df, "predicted_units"),
        held_out_errors=compare_with_baseline(holdout_df, "predicted_units"),
    )
    return holdout_df.select(
        *PAIR_WEEK_KEY, "actual_units", "baseline", "predicted_units"
    )


def learned_demand_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the out-of-sample median and 90th percentile of one-week-ahead demand for the last 12 weeks."""
    outputs = Outputs(spark, output_dir)
    train_df, holdout_df = _one_week_predictions(
        Chain(spark, data_dir, settings), outputs
    )
    error_quantiles_df = outputs.store(
        "error_quantiles", uncertainty.fit_error_quantiles(train_df)
    )
    predictions_df = uncertainty.predict_quantiles(holdout_df, error_quantiles_df)
    log_summaries(
        outputs, held_out_quantiles=uncertainty.evaluate_quantiles(predictions_df)
    )
    return predictions_df.select(*PAIR_WEEK_KEY, "actual_units", *uncertainty.QUANTILES)


def learned_target_stock(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Persist each pair's expected demand and profit-maximising target stock for the next 12 Mondays.

    The method is first backtested on a holdout of the last 12 weeks, and its errors and profit are
    reported alongside the baseline's. The model is then refitted on the full history.
    The stored plan includes all inputs to each target.
    """
    chain = Chain(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    learned_plan = LearnedPlan(chain, outputs)
    holdout_df = learned_plan.rehearse().select(
        *PAIR_WEEK_KEY, "actual_units", "baseline", "expected_units", "target_units"
    )
    holdout_df = outputs.store("target_rehearsal", holdout_df)
    ledger_df = fifo_ledger(
        chain.with_parameters(targets.build_backtest_grid(holdout_df)), "policy"
    )
    log_summaries(
        outputs,
        held_out_errors=compare_with_baseline(holdout_df, "expected_units"),
        held_out_profit=backtest_kpis(ledger_df, "policy"),
    )
    return learned_plan.learn().select(*PAIR_WEEK_KEY, "expected_units", "target_units")


def explain_learned_targets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Decompose each learned target into unit contributions from recent sales, season, margin, shelf life and pack size.

    Uses the plan that ``learned_target_stock`` wrote to ``output_dir``, or trains a new one if
    none matches the current history.
    """
    learned_plan = LearnedPlan(
        Chain(spark, data_dir, settings), Outputs(spark, output_dir)
    )
    plan_df = learned_plan.current()
    # An empty plan references no model, so fall back to any stored one.
    model_row = (
        learned_plan.model_of(plan_df).first() or learned_plan.models.read().first()
    )
    return targets.explain_targets(plan_df, DemandModel.from_row(model_row))


def learned_target_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Export the learned target stock to CSV for planners, pivoted by week, and return the data read back.

    Uses the plan that ``learned_target_stock`` wrote to ``output_dir``, or trains a new one if none matches
    the current history. The ``learned_sheet_model`` table records the model and settings used for the export.
    """
    chain = Chain(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    learned_plan = LearnedPlan(chain, outputs)
    plan_df = learned_plan.current()
    pairs_df = plan_df.groupBy(*PAIR_KEY).agg(
        F.sort_array(F.collect_list(F.struct("week", "target_units"))).alias("targets")
    )
    sheet_df = pivot_targets(
        pairs_df.withColumn("weeks", F.col("targets.week")),
        chain.stores,
        settings.horizon,
    )
    outputs.store("learned_sheet_model", learned_plan.model_of(plan_df))
    return outputs.store_sheet("learned_target_sheet", sheet_df)


def learned_forward_test(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare the learned targets with the baseline rule per product, using subsequent sales from the feed.

    Uses the plan that ``learned_target_stock`` wrote to ``output_dir``, or trains a new one if
    none matches the current history.
    """
    chain = Chain(spark, data_dir, settings)
    plan_df = LearnedPlan(chain, Outputs(spark, output_dir)).current()
    pairs_df = chain.with_parameters(future_grid(chain.recent_series, settings.horizon))
    grid_df = attach_weekly(pairs_df, plan_df, targets="target_units")
    return forward_test(grid_df, chain.feed_weekly, settings, learned=F.col("targets"))


def offer_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Forecast each pair's demand with and without the offers planned for the next 12 weeks.

    The method is first backtested on the offers of the last 12 weeks, and its errors are reported alongside
    the baseline's. The uplifts and the model are then fitted on the full history and persisted.
    """
    chain = Chain(spark, data_dir, settings)
    outputs = Outputs(spark, output_dir)
    series_df = attach_offers(chain.series, chain.stores, chain.offers).select(
        *PAIR_KEY, "last_week", "units", "offers"
    )
    series_df = checkpoint(series_df, "offer-series")
    backtest = offer_demand.forecast_offers(
        series_df, -settings.horizon, settings.horizon
    )
    log_summaries(
        outputs, held_out_offers=compare_with_baseline(backtest.rows, "offer_units")
    )
    forecast = offer_demand.forecast_offers(series_df, 0, settings.horizon)
    parameters = {
        "prior_units": offer_demand.PRIOR_UNITS,
        "cap_quantile": settings.cap_quantile,
    }
    outputs.store(
        "offer_model", literal_dataframe(spark, [forecast.model.as_row() | parameters])
    )
    outputs.store("offer_uplifts", forecast.uplifts)
    return outputs.store(
        "offer_forecast",
        forecast.rows.select(*PAIR_WEEK_KEY, "usual_units", "offer_units"),
    )


def _fold_index(id_col: str) -> Column:
    """Return the ID modulo ``HOLDOUT_FOLDS``, hashing non-integer IDs first."""
    return F.pmod(
        F.coalesce(F.col(id_col).try_cast("bigint"), F.xxhash64(id_col)),
        F.lit(HOLDOUT_FOLDS),
    )


def cold_start_demand(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict a weekly sales rate for stocked pairs with no sales ('new') and for a 20% holdout of active pairs.

    The holdout pairs measure prediction accuracy. They form diagonals of the store-product
    matrix, so every store and product keeps most of its pairs in the training set.
    """
    chain = Chain(spark, data_dir, settings)
    is_holdout = _fold_index("store_id") == _fold_index("sku_id")
    pair_kind = F.when(is_holdout, "holdout").otherwise("training")
    active_df = cold_start.active_rates(chain.series).withColumn("pair_kind", pair_kind)
    new_df = (
        stock_without_sales(chain.inventory, chain.histories)
        .dropna()
        .withColumn("pair_kind", F.lit("new"))
    )
    pairs_df = checkpoint(
        enrich_store(union_by_name([active_df, new_df]), chain.stores), "pair-rates"
    )
    is_training = F.col("pair_kind") == "training"
    predictions_df = cold_start.predict_rates(
        pairs_df.filter(is_training), pairs_df.filter(~is_training)
    )
    return predictions_df.select(
        *PAIR_KEY, "pair_kind", "actual_rate", "predicted_rate"
    )


def waste_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Predict the probability of waste in each of the last four backtest weeks, training on the earlier weeks.

    The ``waste_model`` table holds the path of the latest model, for use with ``LogisticRegressionModel.load``.
    """
    outputs = Outputs(spark, output_dir)
    examples_df = checkpoint(
        waste_risk.waste_examples(Chain(spark, data_dir, settings).baseline_grid),
        "waste-examples",
    )
    model_path = outputs.path(f"waste_models/{uuid.uuid4().hex}")
    waste_risk.fit_waste_model(examples_df.filter(~F.col("held_out"))).save(model_path)
    outputs.store("waste_model", literal_dataframe(spark, [{"path": model_path}]))
    model = LogisticRegressionModel.load(model_path)
    predictions_df = outputs.store(
        "waste_risk", waste_risk.predict_waste(examples_df.filter("held_out"), model)
    )
    log_summaries(
        outputs,
        held_out_waste_risk=waste_risk.evaluate_waste_predictions(predictions_df),
    )
    return predictions_df


def store_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into five clusters by product mix, so that they can share forecasts and settings."""
    return clusters.store_clusters(Chain(spark, data_dir).daily)


def store_sku_expected_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each pair's weekly sales rate with the rate expected from store size and product popularity."""
    return expected_rates(Chain(spark, data_dir, settings).series)


def _estimate_hidden_demand(chain: Chain, feed_df: DataFrame) -> DataFrame:
    audits_df = chain.read_if_present(SHELF_AUDITS).withColumnRenamed(
        "audit_id", "count_id"
    )
    return hidden_demand(
        chain.daily,
        feed_df,
        union_by_name([audits_df, chain.read_if_present(STOCK_COUNTS)]),
    )


def hidden_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's non-reporting and stockout days, expected sales rate and unobserved demand per week.

    Stock levels come from the stock counts and historical shelf audits, if present in ``data_dir``.
    """
    chain = Chain(spark, data_dir)
    return _estimate_hidden_demand(chain, chain.feed)


def hidden_demand_estimate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each pair's weekly sales plus the demand left unobserved by stockouts and non-reporting stores.

    Reports the error on in-stock weeks whose sales were held out. See ``hidden_demand_days`` for a breakdown by cause.
    """
    demand_df = hidden_demand_days(spark, data_dir).select(
        *PAIR_WEEK_KEY, "recorded_units", "hidden_units", "blind_estimate"
    )
    demand_df = checkpoint(demand_df, "hidden-demand")
    log_summaries(Outputs(spark, output_dir), withheld_weeks=withheld_errors(demand_df))
    recorded = F.col("recorded_units").cast("double")
    return demand_df.select(
        *PAIR_WEEK_KEY,
        recorded,
        "hidden_units",
        (recorded + F.col("hidden_units")).alias("demand_units"),
    )


def restored_order_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Plan next Monday's orders from estimated total demand instead of recorded sales.

    A pair that has been out of stock for weeks is therefore ordered at its underlying demand rate rather than zero.
    """
    chain = Chain(spark, data_dir, settings)
    max_sale_date = (
        chain.daily.filter(all_not_null(*PAIR_KEY)).agg(F.max("sale_date")).scalar()
    )
    demand_df = _estimate_hidden_demand(
        chain, empty_dataframe(spark, SALES_FEED.schema)
    ).filter(F.col("week") <= max_sale_date)
    weekly_df = demand_df.select(
        *PAIR_WEEK_KEY, F.rint("demand_units").alias("weekly_units")
    )
    chain.histories = checkpoint(build_pair_histories(weekly_df), "restored-histories")
    return monday_orders(chain.with_parameters(chain.recent_series), settings)
