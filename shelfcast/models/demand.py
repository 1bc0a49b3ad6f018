"""Global demand model for all store-product pairs: linear in recent sales and product seasonality.

Weeks are indexed by their offset from the end of the series: -1 is the last series week and 0 the
first week after it. A forecast made at an *origin* uses only earlier weeks; lead 1 is the origin itself.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from shelfcast.defaults import FORECAST_WINDOW, HORIZON, SAFETY_UNITS
from shelfcast.functions.arrays import sums_before
from shelfcast.functions.calendar import WEEKS_PER_YEAR, add_weeks
from shelfcast.functions.numeric import clamp, non_negative
from shelfcast.models.regression import fit_ridge, weighted_sum
from shelfcast.models.training import (
    LEVEL_WINDOWS,
    SEASON_LEVELS,
    Examples,
    TrainingSet,
    product_slices,
)
from shelfcast.operators.forecast import error_metrics
from shelfcast.operators.frames import lookup, repartition_by_row_count
from shelfcast.schemas import PAIR_KEY
from shelfcast.scratch import checkpoint
from shelfcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

SALES_FEATURES = ("mean_1", *[f"mean_{weeks}" for weeks in LEVEL_WINDOWS], "dormant")
SEASON_FEATURES = (*[f"season_{weeks}" for weeks in LEVEL_WINDOWS], "season_peak")
FEATURES = (*SALES_FEATURES, *SEASON_FEATURES)


@dataclass(frozen=True)
class Hyperparameters:
    """Hyperparameters of the demand model, persisted with it.

    The model trains on the full history, and a week's sample weight halves every ``half_life_weeks``.
    Above ``giant_units`` per week, errors are scaled by sales so that no high-volume pair dominates
    the fit. ``season_prior_units`` is added to the numerator and denominator of each seasonal ratio,
    which shrinks the seasonality of low-volume products. Ratios beyond ``max_season_ratio`` are
    assumed to be launches or delistings and are clipped. Infinity disables the decay and either limit.
    """

    half_life_weeks: float = 26.0
    giant_units: float = 200.0
    season_prior_units: float = 50.0
    max_season_ratio: float = 4.0


DEFAULT_HYPERPARAMETERS = Hyperparameters()

# Each pair expands to about a thousand feature rows.
_PAIRS_PER_TASK = 10_000

# Broadcast the seasonality table if it has at most this many lifts (about 60 bytes each).
MAX_BROADCAST_LIFTS = 500_000


def _product_seasonality(
    series: DataFrame, leads: int, tuning: Hyperparameters
) -> DataFrame:
    """Compute lifts per product and origin: last year's sales at each lead relative to the weeks before the origin."""
    weekly = series.select(
        "sku_id",
        F.size("units").alias("length"),
        F.posexplode("units").alias("index", "units"),
    )
    origin = (F.col("index") - F.col("length") + WEEKS_PER_YEAR).alias("origin")
    total_units = non_negative(F.sum("units")).alias("units")
    product_sales = weekly.groupBy("sku_id", origin).agg(
        total_units, F.count("*").alias("series")
    )
    window = (
        Window.partitionBy("sku_id")
        .orderBy("origin")
        .rangeBetween(-max(LEVEL_WINDOWS), leads + 1)
    )
    windowed = product_sales.withColumn(
        "nearby", F.collect_list(F.struct("origin", "units", "series")).over(window)
    )
    by_lead = (
        windowed.where(F.col("origin") <= 0)
        .select("sku_id", "origin", F.explode("nearby").alias("other"))
        .withColumn("lead", F.explode(F.sequence(F.lit(1), F.lit(leads))))
    )

    def lift(target_span: tuple, base_span: tuple) -> Column:
        """Return the relative change in units per series between two origin-relative week ranges, or 0 if unknown."""
        relative_week = F.col("other.origin") - F.col("origin")
        target_units, target_series, base_units, base_series = (
            F.sum(F.when(relative_week.between(*span), F.col("other")[name]))
            for span in (target_span, base_span)
            for name in ("units", "series")
        )
        prior = tuning.season_prior_units
        max_ratio = tuning.max_season_ratio
        ratio = (target_units + prior) / (
            base_units * target_series / base_series + prior
        )
        return clamp(F.coalesce(ratio, F.lit(1.0)), 1 / max_ratio, max_ratio) - 1

    target = F.col("lead") - 1
    around_target = (target - 2, target + 2)
    lifts = [
        lift(around_target, (-weeks, -1)).alias(f"lift_{weeks}")
        for weeks in LEVEL_WINDOWS
    ]
    return (
        by_lead.groupBy("sku_id", "origin", "lead")
        .agg(
            F.struct(
                "lead", *lifts, lift((target, target), around_target).alias("lift_peak")
            ).alias("lifts")
        )
        .groupBy("sku_id", "origin")
        .agg(F.sort_array(F.collect_list("lifts")).alias("lifts"))
    )


class DemandFeatures:
    """Build training and inference rows: one per pair, origin and lead, for series that start before the origin.

    In addition to the features, each row has the target ``week`` and its ``offset``, the ``actual_units``
    (null past the end of the series), the ``baseline`` forecast and the series ``length``.
    """

    def __init__(
        self,
        series: DataFrame,
        leads: int = 1,
        tuning: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    ):
        self.series = checkpoint(
            series.select(*PAIR_KEY, "last_week", "units"), "series"
        )
        # Scan partitions are sized by bytes, so repartition by pair count after the scan.
        self._dealt = repartition_by_row_count(self.series, _PAIRS_PER_TASK, *PAIR_KEY)
        self.leads = leads
        self.seasons = self._stored_seasons = checkpoint(
            _product_seasonality(self.series, leads, tuning), "seasons"
        )
        # Seasonality does not grow with the store count, whereas a shuffle join moves a row per pair and origin.
        if self.seasons.count() * leads <= MAX_BROADCAST_LIFTS:
            self.seasons = F.broadcast(self.seasons)

    @cached_property
    def _slices(self) -> PandasCogroupedOps:
        return product_slices(self.series, self._stored_seasons, _PAIRS_PER_TASK)

    def training(self, offset: int) -> TrainingSet:
        """Return the same examples as ``before``, as a ``TrainingSet`` for model fitting."""
        return TrainingSet(self._slices, self.leads, offset)

    def before(self, offset: int) -> DataFrame:
        """Return feature rows for all target weeks before ``offset``, from every historical origin."""
        return self.between(1 - F.size("units"), offset - 1).where(
            F.col("offset") < offset
        )

    def at(self, origin: int) -> DataFrame:
        return self.between(origin, origin)

    def between(self, first_origin: Column | int, last_origin: int) -> DataFrame:
        units, n_observed = F.col("units"), F.col("seen")
        start_origin = F.greatest(F.lit(first_origin), 1 - F.size(units))
        eligible = self._dealt.where(start_origin <= last_origin).withColumn(
            "length", F.size(units)
        )
        at_origin = eligible.withColumn(
            "origin", F.explode(F.sequence(start_origin, F.lit(last_origin)))
        )
        at_origin = at_origin.withColumn("seen", F.col("length") + F.col("origin"))
        sums = sums_before(units, n_observed, (1, FORECAST_WINDOW, *LEVEL_WINDOWS))
        averages = {
            f"mean_{weeks}": sums[weeks] / F.least(n_observed, F.lit(weeks))
            for weeks in (1, *LEVEL_WINDOWS)
        }
        levels = at_origin.withColumns(
            {
                **averages,
                "baseline": sums[FORECAST_WINDOW] / FORECAST_WINDOW + SAFETY_UNITS,
            }
        )
        levels = levels.withColumn("units", F.slice(units, n_observed + 1, self.leads))
        rows = lookup(levels, self.seasons, "sku_id", "origin")
        rows = rows.withColumn("step", F.explode(F.lit(list(range(self.leads)))))

        means = {weeks: F.col(f"mean_{weeks}") for weeks in (1, *LEVEL_WINDOWS)}
        is_active = (means[4] > 0).cast("double")
        lifts = F.get("lifts", "step")
        base_means = {span: means[weeks] for span, weeks in SEASON_LEVELS.items()}
        offset = F.col("origin") + F.col("step")
        return rows.select(
            *PAIR_KEY,
            "length",
            offset.alias("offset"),
            add_weeks("last_week", offset + 1).alias("week"),
            F.get(units, "step").alias("actual_units"),
            "baseline",
            *[mean.alias(f"mean_{weeks}") for weeks, mean in means.items()],
            (means[26] * (1 - is_active)).alias("dormant"),
            *[
                (mean * is_active * F.zeroifnull(lifts[f"lift_{span}"])).alias(
                    f"season_{span}"
                )
                for span, mean in base_means.items()
            ],
        )


def split_one_week_holdout(
    features: DemandFeatures, held_out_weeks: int = HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Split into training rows and a holdout of the last weeks, limited to series that start before the holdout."""
    holdout = features.between(-held_out_weeks, -1).where(
        F.col("length") > held_out_weeks
    )
    return features.before(-held_out_weeks), holdout


def compare_with_baseline(rows: DataFrame, prediction_col: str) -> DataFrame:
    """Return one row of error metrics for ``prediction_col`` and one for the baseline."""
    forecasts = rows.unpivot(
        "actual_units", [prediction_col, "baseline"], "method", "forecast"
    )
    return forecasts.groupBy("method").agg(
        *error_metrics(F.col("forecast") - F.col("actual_units"))
    )


def _size_scale_factor(examples: Examples, tuning: Hyperparameters) -> np.ndarray:
    relative_level = (
        np.maximum(abs(examples["mean_4"]), abs(examples["mean_26"]))
        / tuning.giant_units
    )
    return np.maximum(
        np.maximum(relative_level, 1.0),
        abs(examples["actual_units"]) / (4 * tuning.giant_units),
    )


def _age_discount(examples: Examples, tuning: Hyperparameters) -> np.ndarray:
    """Return the divisor for each row's error, chosen so that the squared error halves every half-life."""
    return np.exp2(np.maximum(-examples["offset"], 0) / (2 * tuning.half_life_weeks))


@dataclass(frozen=True)
class DemandModel:
    """Linear demand model. The variance of demand around a forecast m is ``linear * m + quadratic * m ** 2``."""

    weights: dict[str, float]
    tuning: Hyperparameters = DEFAULT_HYPERPARAMETERS
    variance_linear: float = 1.0
    variance_quadratic: float = 0.0

    @classmethod
    def fit(
        cls, training: TrainingSet, tuning: Hyperparameters = DEFAULT_HYPERPARAMETERS
    ) -> "DemandModel":
        def build_terms(examples: Examples) -> tuple[list[np.ndarray], np.ndarray]:
            scale = _size_scale_factor(examples, tuning) * _age_discount(
                examples, tuning
            )
            return [examples[name] for name in (*FEATURES, "actual_units")], scale

        gram = training.cross_products(len(FEATURES) + 1, build_terms)
        return cls(
            fit_ridge(gram, FEATURES, prior={"mean_4": 0.5, "mean_13": 0.5}), tuning
        )

    def fit_variance(self, training: TrainingSet) -> "DemandModel":
        weights, tuning = self.weights, self.tuning

        def build_terms(examples: Examples) -> tuple[list[np.ndarray], np.ndarray]:
            mean = np.maximum(
                sum(examples[name] * weight for name, weight in weights.items()), 0.0
            )
            scale = (
                (1 + mean)
                * _size_scale_factor(examples, tuning) ** 2
                * _age_discount(examples, tuning)
            )
            return [mean, mean * mean, (examples["actual_units"] - mean) ** 2], scale

        names = ("variance_linear", "variance_quadratic")
        fitted = fit_ridge(
            training.cross_products(len(names) + 1, build_terms),
            names,
            prior={"variance_linear": 1.0},
        )
        return replace(
            self, **{name: max(weight, 0.0) for name, weight in fitted.items()}
        )

    def contribution(self, features: Sequence[str]) -> Column:
        return weighted_sum({name: self.weights[name] for name in features})

    def predict(self) -> Column:
        """Return the expected units for a ``DemandFeatures`` row."""
        return non_negative(weighted_sum(self.weights))

    def as_row(self) -> dict[str, float]:
        """Serialize the weights, variance coefficients and hyperparameters to a flat dict."""
        variances = {
            "variance_linear": self.variance_linear,
            "variance_quadratic": self.variance_quadratic,
        }
        return {
            name: float(value)
            for name, value in (self.weights | variances | asdict(self.tuning)).items()
        }

    @classmethod
    def from_row(cls, row: Row) -> "DemandModel":
        tuning = Hyperparameters(
            **{
                parameter.name: row[parameter.name]
                for parameter in fields(Hyperparameters)
            }
        )
        return cls(
            {name: row[name] for name in FEATURES},
            tuning,
            row["variance_linear"],
            row["variance_quadratic"],
        )
