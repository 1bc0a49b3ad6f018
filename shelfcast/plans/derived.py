"""Derived tables shared by most jobs."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import grids
from shelfcast.operators.catalogs import with_pair_parameters
from shelfcast.operators.deliveries import latest_figures
from shelfcast.operators.outliers import attach_caps, quantile_caps
from shelfcast.operators.series import (
    apply_cap,
    cap_and_fill,
    dense_series,
    explode_histories,
    build_pair_histories,
    recent_weeks,
)
from shelfcast.operators.weekly import (
    is_after_cutoff,
    label_weeks,
    last_weeks,
    weekly_sales,
)
from shelfcast.scratch import checkpoint
from shelfcast.settings import DEFAULT_SETTINGS, Settings
from shelfcast.sources.inputs import Inputs
from shelfcast.sources.tables import Outputs


class Chain(Inputs):
    """The retail chain's input tables and the tables lazily derived from them for the given settings."""

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ):
        super().__init__(spark, folder)
        self.settings = settings

    @cached_property
    def sales(self) -> DataFrame:
        """Sales excluding rows dated after the ``as_of`` cutoff."""
        return self.read(self.source.sales).filter(
            ~is_after_cutoff(self.settings.as_of)
        )

    @cached_property
    def weekly(self) -> DataFrame:
        return weekly_sales(self.daily)

    @cached_property
    def feed_weekly(self) -> DataFrame:
        return weekly_sales(latest_figures(self.feed))

    @cached_property
    def histories(self) -> DataFrame:
        """Per-pair sales histories, checkpointed on first access so the tables below share one daily sales scan."""
        return checkpoint(build_pair_histories(label_weeks(self.daily)), "histories")

    @cached_property
    def caps(self) -> DataFrame:
        return quantile_caps(
            explode_histories(self.histories), self.settings.cap_quantile
        )

    @cached_property
    def clean_histories(self) -> DataFrame:
        return apply_cap(attach_caps(self.histories, self.caps))

    @cached_property
    def series(self) -> DataFrame:
        return dense_series(self.histories, self.caps)

    @cached_property
    def leak_free_series(self) -> DataFrame:
        """Dense series with caps computed only from weeks before the holdout period, to avoid data leakage."""
        train_df = grids.rows_before_replay(self.histories, self.settings.horizon)
        return dense_series(
            self.histories, quantile_caps(train_df, self.settings.cap_quantile)
        )

    @cached_property
    def recent_series(self) -> DataFrame:
        """Series truncated to the trailing weeks needed for the next forecast."""
        return self.series_ends(self.settings.window)

    def series_ends(self, num_weeks: int) -> DataFrame:
        return cap_and_fill(
            attach_caps(recent_weeks(self.histories, num_weeks), self.caps)
        ).drop("recorded")

    @cached_property
    def replay_weeks(self) -> DataFrame:
        return last_weeks(explode_histories(self.histories), self.settings.horizon)

    @cached_property
    def forecast_grid(self) -> DataFrame:
        window = self.settings.window
        safety_units = self.settings.safety_units
        return grids.demand_grid(
            self.clean_histories, self.replay_weeks, window, safety_units
        )

    @cached_property
    def baseline_grid(self) -> DataFrame:
        return self.with_parameters(self.forecast_grid)

    @cached_property
    def leak_free_grid(self) -> DataFrame:
        return self.with_parameters(grids.leak_free_grid(self.histories, self.settings))

    def with_parameters(self, pairs_df: DataFrame) -> DataFrame:
        return with_pair_parameters(pairs_df, self.skus, self.inventory)

    def under(self, settings: Settings) -> "Chain":
        """Return a copy with different settings. It reuses ``histories``, so it keeps this chain's ``as_of``."""
        new_chain = Chain(
            self.spark, self.folder, replace(settings, as_of=self.settings.as_of)
        )
        new_chain.histories = self.histories
        return new_chain


def load_stored_settings(outputs: Outputs) -> Settings:
    """Load the settings that ``planning.tuned_order_plan`` wrote to an output directory."""
    return Settings(**outputs.table("chain_settings").read().first().asDict())
