"""Persistence of the learned target stock plan, with lineage to its model and input history."""

import hashlib
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.models.demand import (
    DEFAULT_HYPERPARAMETERS,
    DemandFeatures,
    DemandModel,
    Hyperparameters,
)
from shelfcast.models.targets import choose_targets
from shelfcast.operators.catalogs import with_product_parameters
from shelfcast.operators.frames import literal_dataframe
from shelfcast.plans.derived import Chain
from shelfcast.reporting import log
from shelfcast.schemas import PAIR_KEY
from shelfcast.sources.tables import Outputs


class LearnedPlan:
    """Manages the ``learned_targets`` and ``target_models`` tables in an output directory.

    The model table is append-only. Each model has a ``model_id`` and a digest of its input series
    and product parameters. Every plan row references its model, so a failure between the two writes
    leaves the old plan linked to the old model, and a plan built from a different history is detected.
    """

    def __init__(
        self,
        chain: Chain,
        outputs: Outputs,
        hyperparameters: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    ):
        self.chain = chain
        self.tuning = hyperparameters
        self.models = outputs.table("target_models")
        self.table = outputs.table("learned_targets")

    @cached_property
    def _features(self) -> DemandFeatures:
        return DemandFeatures(
            self.chain.series, self.chain.settings.horizon, self.tuning
        )

    @cached_property
    def _origin(self) -> dict:
        """The input digest and settings that a plan depends on, in addition to the model parameters."""
        row_hash = F.xxhash64(
            *PAIR_KEY, "last_week", "units", "price", "cost", "life_weeks", "pack_size"
        )
        digest = (
            with_product_parameters(self.chain.series, self.chain.skus)
            .agg(F.hex(F.bit_xor(row_hash)))
            .first()[0]
        )
        settings = self.chain.settings
        return {
            "history_digest": digest or "",
            "cap_quantile": settings.cap_quantile,
            "horizon": settings.horizon,
        }

    def _learn_at(self, origin: int) -> tuple[DemandModel, DataFrame]:
        train_df = self._features.training(origin)
        model = DemandModel.fit(train_df, self.tuning).fit_variance(train_df)
        return model, choose_targets(
            with_product_parameters(self._features.at(origin), self.chain.skus), model
        )

    def rehearse(self) -> DataFrame:
        """Return out-of-sample targets for the last ``horizon`` weeks of the history."""
        return self._learn_at(-self.chain.settings.horizon)[1]

    def learn(self) -> DataFrame:
        """Fit a model on the full history, persist the model and its plan, and return the plan."""
        model, targets_df = self._learn_at(0)
        model_row = model.as_row() | self._origin
        model_id = hashlib.sha256(repr(model_row).encode()).hexdigest()[:16]
        self.models.append(
            literal_dataframe(self.chain.spark, [{"model_id": model_id, **model_row}]),
            label=model_id,
        )
        return self.table.overwrite(
            targets_df.drop("actual_units").withColumn("model_id", F.lit(model_id))
        ).read()

    def model_of(self, plan_df: DataFrame) -> DataFrame:
        """Return the stored row of the plan's model, or an empty DataFrame if the plan is empty."""
        return self.models.read().join(plan_df.select("model_id").limit(1), "model_id")

    def current(self) -> DataFrame:
        """Return the stored plan if it matches the current history and settings; otherwise retrain."""
        if self.table.exists() and "model_id" in (plan_df := self.table.read()).columns:
            model_row = self.model_of(plan_df).first()
            if model_row and self._origin.items() <= model_row.asDict().items():
                return plan_df
            log.warning(
                "%s was learned from other inputs or settings, so it is learned again.",
                self.table.path,
            )
        return self.learn()
