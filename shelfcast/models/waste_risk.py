"""Probability that a store-product pair has waste in a week, using only data available on that week's Monday."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import FORECAST_WINDOW, SAFETY_UNITS
from shelfcast.functions.arrays import sum_before
from shelfcast.functions.numeric import clamp, non_negative, all_not_null
from shelfcast.operators.frames import literal_dataframe, union_by_name
from shelfcast.operators.ledger import ledger_rows, replay
from shelfcast.reporting import log
from shelfcast.schemas import PAIR_KEY, PAIR_WEEK_KEY


def _feature_columns() -> list[Column]:
    """Build features comparing expiring stock with demand, since only unsold expiring stock can be wasted."""
    expiring = F.col("expiring_units")
    step = F.col("step")
    forecast = non_negative(F.col("forecast") - SAFETY_UNITS)
    past_avg = F.try_divide(
        sum_before(F.col("demands"), step, FORECAST_WINDOW),
        F.least(step, F.lit(FORECAST_WINDOW)),
    )
    features = [F.lit(1.0), F.log1p(expiring)]
    for demand in (forecast, non_negative(F.coalesce(past_avg, forecast))):
        features += [
            F.log1p(demand),
            clamp((expiring - demand) / F.sqrt(demand + 1), -6.0, 6.0),
        ]
    return [F.when(expiring > 0, feature).otherwise(0.0) for feature in features]


def waste_examples(grid: DataFrame, held_out_weeks: int = 4) -> DataFrame:
    """Return the ``signals`` features, ``wasted`` label and ``held_out`` flag per ledger row with non-null keys."""
    return ledger_rows(replay(grid.filter(all_not_null(*PAIR_KEY)))).select(
        *PAIR_WEEK_KEY,
        (F.col("waste_units") > 0).alias("wasted"),
        (F.col("step") >= F.size("weeks") - held_out_weeks).alias("held_out"),
        F.array(*_feature_columns()).alias("signals"),
    )


def _with_features(examples: DataFrame) -> DataFrame:
    return examples.withColumns(
        {
            "features": array_to_vector(F.col("signals")),
            "label": F.col("wasted").cast("double"),
        }
    )


def fit_waste_model(
    examples: DataFrame, max_iterations: int = 1000
) -> LogisticRegressionModel:
    """Fit a logistic regression, adding one all-zero example per class so the fit is defined on any training set.

    Logs a warning if ``max_iterations``, which is stored with the model, is reached before convergence.
    """
    dummy_rows = literal_dataframe(
        examples.sparkSession,
        [
            {"wasted": label, "signals": [0.0] * len(_feature_columns())}
            for label in (False, True)
        ],
    )
    estimator = LogisticRegression(regParam=1e-4, maxIter=max_iterations, tol=1e-4)
    model = estimator.fit(_with_features(union_by_name([examples, dummy_rows])))
    if model.summary.totalIterations >= max_iterations:
        log.warning(
            "The waste model had not converged after %d iterations.", max_iterations
        )
    return model


def predict_waste(examples: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    scored = model.transform(_with_features(examples))
    return scored.select(
        *PAIR_WEEK_KEY,
        "wasted",
        vector_to_array(F.col("probability"))[1].alias("waste_probability"),
    )


def evaluate_waste_predictions(predictions: DataFrame) -> DataFrame:
    """Return a single row with the row count, the count of rows with waste, the Brier score and the ROC AUC."""
    labelled = predictions.withColumn("label", F.col("wasted").cast("double"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="waste_probability")
    auc = None if labelled.isEmpty() else evaluator.evaluate(labelled)
    return labelled.agg(
        F.count("*").alias("rows"),
        F.count_if("wasted").alias("wasted_rows"),
        F.avg(F.pow(F.col("waste_probability") - F.col("label"), 2)).alias(
            "brier_score"
        ),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
