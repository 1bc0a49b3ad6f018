"""Check the demand model's sufficient statistics against a reference computed from one row per example."""

import math
import random

import numpy as np
import pytest

from shelfcast.models.demand import (
    FEATURES,
    DemandFeatures,
    DemandModel,
    Hyperparameters,
)
from shelfcast.models.regression import fit_ridge
from tests.tables import monday


@pytest.mark.parametrize(
    ("leads", "before", "tuning"),
    [(5, 0, Hyperparameters()), (1, -3, Hyperparameters(math.inf, math.inf))],
)
def test_fit_from_slices_matches_row_level_fit(
    spark, monkeypatch, leads, before, tuning
):
    monkeypatch.setattr("shelfcast.models.training._PAIRS_PER_SLICE", 3)
    rng = random.Random(0)
    lengths_by_sku = {10: (1, 2, 4, 30, 60, 70, 70, 300), 11: (20, 5), 12: (1,)}
    series_rows = [
        (
            store,
            sku,
            monday(0),
            [
                rng.choice([0.0, 0.0, 0.0, 0.0, 2.5, 7.0, -1.0, 3000.0])
                for _ in range(length)
            ],
        )
        for sku, lengths in lengths_by_sku.items()
        for store, length in enumerate(lengths)
    ]
    series_df = spark.createDataFrame(
        series_rows,
        "store_id bigint, sku_id bigint, last_week date, units array<double>",
    )
    features = DemandFeatures(series_df, leads, tuning)
    training = features.training(before)
    examples_pdf = features.before(before).toPandas()
    model = DemandModel.fit(training, tuning).fit_variance(training)

    def fit_reference(
        terms: list, scale, names: tuple[str, ...], prior: dict[str, float]
    ) -> dict[str, float]:
        scaled = np.array([term / scale for term in terms])
        return fit_ridge(scaled @ scaled.T, names, prior)

    magnitude = np.abs(
        [examples_pdf.mean_4, examples_pdf.mean_26, examples_pdf.actual_units / 4]
    ).max(axis=0)
    outlier_scale = np.maximum(magnitude / tuning.giant_units, 1)
    decay_scale = 2 ** (-examples_pdf.offset / (2 * tuning.half_life_weeks))
    terms = [examples_pdf[name] for name in (*FEATURES, "actual_units")]
    expected = fit_reference(
        terms, outlier_scale * decay_scale, FEATURES, {"mean_4": 0.5, "mean_13": 0.5}
    )
    mean = sum(
        examples_pdf[name] * weight for name, weight in model.weights.items()
    ).clip(lower=0)
    terms, names = [mean, mean**2, (examples_pdf.actual_units - mean) ** 2], (
        "variance_linear",
        "variance_quadratic",
    )
    variance_weights = fit_reference(
        terms,
        (1 + mean) * outlier_scale**2 * decay_scale,
        names,
        {"variance_linear": 1.0},
    )
    expected |= {name: max(weight, 0.0) for name, weight in variance_weights.items()}
    assert {name: model.as_row()[name] for name in expected} == pytest.approx(
        expected, abs=2e-6
    )
