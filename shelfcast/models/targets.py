"""Target stock levels that maximise expected profit, and their breakdown by contributing factor."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import non_negative
from shelfcast.models.demand import SALES_FEATURES, DemandModel
from shelfcast.operators.grids import expand_policies
from shelfcast.schemas import PAIR_KEY, PAIR_WEEK_KEY

# Profit is rounded to cents, so a unit that adds less than half a cent is not worth stocking.
_MIN_GAIN = 0.005


def _newsvendor_target(
    model: DemandModel, life_weeks: Column, pack_size: Column
) -> Column:
    """Return the newsvendor target stock, accounting for multi-week shelf life and pack size.

    Demand is modelled as logistic with the fitted mean and variance. Stock earns its margin on this
    week's sales, and counts as waste only where it exceeds demand over the whole shelf life. Ordering
    whole packs raises stock above the target. Expected profit is concave in stock, so bisection finds
    the optimum, and the best target is one of the two adjacent candidates, or zero.
    """
    linear = model.variance_linear
    quadratic = model.variance_quadratic

    @F.pandas_udf("bigint")
    def optimize(
        mean: pd.Series,
        price: pd.Series,
        cost: pd.Series,
        life: pd.Series,
        pack: pd.Series,
    ) -> pd.Series:
        mean, price, cost, life, pack = (
            column.to_numpy(float)[:, None]
            for column in (mean, price, cost, life, pack)
        )

        def logistic_scale(expected: np.ndarray) -> np.ndarray:
            return (
                np.sqrt(3 * (linear * expected + quadratic * expected**2 + 1e-6))
                / np.pi
            )

        def overage(stock: np.ndarray, expected: np.ndarray) -> np.ndarray:
            return logistic_scale(expected) * np.logaddexp(
                0, (stock - expected) / logistic_scale(expected)
            )

        def demand_cdf(stock: np.ndarray, expected: np.ndarray) -> np.ndarray:
            return (1 + np.tanh((stock - expected) / logistic_scale(expected) / 2)) / 2

        optimum = np.zeros_like(mean)
        step = mean + logistic_scale(mean) * np.log1p(
            np.maximum(price - cost, 0) / _MIN_GAIN
        )
        while (step := step / 2).max() > 0.01:
            stock = optimum + step
            marginal_gain = (price - cost) * (
                1 - demand_cdf(stock, mean)
            ) - cost * demand_cdf(stock, mean * life) / life
            optimum = np.where(
                (marginal_gain > _MIN_GAIN) & (step > 0.01), stock, optimum
            )

        packs = np.maximum(np.floor(optimum / pack) + [0, 1], 1)
        single_week_targets = np.clip(
            np.rint(optimum), (packs - 1) * pack + 1, packs * pack
        )
        multi_week_targets = np.maximum(np.floor(optimum - (pack - 1) / 2) + [0, 1], 1)
        candidates = np.where(life == 1, single_week_targets, multi_week_targets)
        stock = np.where(
            life == 1,
            packs * pack,
            np.maximum(multi_week_targets + (pack - 1) / 2, pack),
        )
        profit = (price - cost) * (stock - overage(stock, mean)) - cost * overage(
            stock, mean * life
        ) / life
        best_target = np.take_along_axis(
            candidates, profit.argmax(axis=1)[:, None], axis=1
        )
        is_profitable = (profit.max(axis=1, keepdims=True) > 0) & (price > cost)
        return pd.Series((best_target * is_profitable).ravel().astype(np.int64))

    return optimize(
        "expected_units",
        "price",
        non_negative("cost"),
        life_weeks,
        F.greatest(pack_size, F.lit(1)),
    )


def choose_targets(rows: DataFrame, model: DemandModel) -> DataFrame:
    """Add ``expected_units`` and ``target_units`` to feature rows that include the product parameters."""
    predictions = rows.withColumn("expected_units", model.predict())
    return predictions.withColumn(
        "target_units",
        _newsvendor_target(model, F.col("life_weeks"), F.col("pack_size")),
    )


def explain_targets(targets: DataFrame, model: DemandModel) -> DataFrame:
    """Decompose each target into five additive contributions by applying one factor at a time.

    Recent sales and seasonality sum to expected demand. Margin adjusts that to the optimal stock for a
    one-week shelf life and a pack size of one. The actual shelf life is applied next, then the actual pack size.
    """
    levels = {
        "recent_sales_units": non_negative(model.contribution(SALES_FEATURES)),
        "season_units": F.col("expected_units"),
        "margin_units": F.col("one_week_target"),
        "shelf_life_units": F.col("unpacked_target"),
        "pack_units": F.col("target_units"),
    }
    previous_levels = [F.lit(0.0), *levels.values()]
    intermediate_targets = targets.withColumns(
        {
            "one_week_target": _newsvendor_target(model, F.lit(1), F.lit(1)),
            "unpacked_target": _newsvendor_target(model, F.col("life_weeks"), F.lit(1)),
        }
    )
    contributions = [
        (level - previous).cast("double").alias(name)
        for (name, level), previous in zip(
            levels.items(), previous_levels, strict=False
        )
    ]
    return intermediate_targets.select(
        *PAIR_WEEK_KEY, "expected_units", "target_units", *contributions
    )


def build_backtest_grid(targets: DataFrame) -> DataFrame:
    """Build a backtest grid for the 'learned' and 'baseline' policies from one origin's ``choose_targets`` rows."""
    steps = F.sort_array(
        F.collect_list(F.struct("week", "actual_units", "target_units", "baseline"))
    )
    pairs = targets.groupBy(*PAIR_KEY).agg(steps.alias("steps"))
    grid = pairs.withColumns(
        {"weeks": F.col("steps.week"), "demands": F.col("steps.actual_units")}
    )
    return expand_policies(
        grid, learned=F.col("steps.target_units"), baseline=F.col("steps.baseline")
    ).drop("steps")
