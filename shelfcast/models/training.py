"""Sufficient statistics for fitting the demand model.

Each pair yields an example per origin and lead, over a thousand in total, but fitting needs only their
Gram matrix. The series are therefore partitioned by product and store slice, each slice is cogrouped with
its product's seasonality, and the examples are aggregated as arrays without being materialised as rows.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from shelfcast.operators.frames import lookup, compute_partition_count
from shelfcast.scratch import checkpoint
from shelfcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

LEVEL_WINDOWS = (4, 13, 26)

# Maps each seasonal lift to the window of the moving average it scales.
SEASON_LEVELS = {**{weeks: weeks for weeks in LEVEL_WINDOWS}, "peak": 13}

_PAIRS_PER_SLICE = 1_000
_EXAMPLE_BATCH_SIZE = 20_000

# Columns of ``DemandFeatures`` as arrays that broadcast to the shape (leads, pairs, origins).
Examples = dict[str, np.ndarray]


def product_slices(
    series: DataFrame, seasons: DataFrame, pairs_per_task: int
) -> PandasCogroupedOps:
    """Salt each product's series into slices of bounded size and cogroup them with the product's seasonality."""
    counts = series.groupBy("sku_id").agg(
        F.ceil(F.count("*") / _PAIRS_PER_SLICE).alias("slices")
    )
    counts = checkpoint(counts, "product-slices")
    n_parts = compute_partition_count(series, series.count(), pairs_per_task)
    salt = F.pmod(F.xxhash64("store_id"), "slices")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    salted = lookup(series, counts, "sku_id").select(
        "sku_id", salt.alias("slice"), "units"
    )
    replicated = lookup(seasons, counts, "sku_id").select(
        "sku_id", all_salts.alias("slice"), "origin", "lifts"
    )
    left, right = (
        df.repartition(n_parts, "sku_id", "slice").groupBy("sku_id", "slice")
        for df in (salted, replicated)
    )
    return left.cogroup(right)


def _seasonal_lifts(
    seasons: pa.Table, leads: int, n_weeks: int
) -> dict[int | str, np.ndarray]:
    """Return each lift by lead and origin for the last ``n_weeks`` origins before 0. Missing lifts are 0."""
    origins = seasons["origin"].to_numpy()
    in_range = (-n_weeks <= origins) & (origins < 0)
    flat_lifts = seasons["lifts"].combine_chunks().filter(in_range).flatten()
    lifts = {span: np.zeros((leads, n_weeks)) for span in SEASON_LEVELS}
    for span, matrix in lifts.items():
        matrix[:, origins[in_range]] = (
            flat_lifts.field(f"lift_{span}").to_numpy().reshape(-1, leads).T
        )
    return lifts


def _build_examples(
    units: pa.Array, lifts: dict[int | str, np.ndarray], leads: int, cutoff: int
) -> Examples:
    """Build the training examples for a batch of series. Cells where ``known`` is false are padding."""
    lengths = units.value_lengths().to_numpy()[:, None]
    origins = np.arange(1 - lengths.max(), cutoff)
    weeks = np.arange(origins[0] - (max_lag := max(LEVEL_WINDOWS)), leads)
    sales = np.zeros((len(units), len(weeks)))
    sales[(-lengths <= weeks) & (weeks < 0)] = units.flatten().fill_null(0).to_numpy()
    shifted = sliding_window_view(sales, len(origins), axis=1).transpose(1, 0, 2)

    n_observed = lengths + origins
    running_sum = 0.0
    means = {}
    for lag in range(1, max_lag + 1):
        running_sum += shifted[max_lag - lag]
        if lag in (1, *LEVEL_WINDOWS):
            means[lag] = running_sum / np.clip(n_observed, 1, lag)
    is_active = means[4] > 0
    offset = origins + np.arange(leads)[:, None, None]
    lift_idx = slice(origins[0], cutoff or None)
    return {
        "known": (n_observed > 0) & (offset < cutoff),
        "offset": offset,
        "actual_units": shifted[max_lag : max_lag + leads].copy(),
        **{f"mean_{window}": mean for window, mean in means.items()},
        "dormant": means[26] * ~is_active,
        **{
            f"season_{span}": means[SEASON_LEVELS[span]]
            * is_active
            * lifts[span][:, None, lift_idx]
            for span in lifts
        },
    }


def _iter_example_batches(
    series: pa.Table, seasons: pa.Table, leads: int, cutoff: int
) -> Iterator[Examples]:
    units = series["units"].combine_chunks()
    lengths = units.value_lengths().to_numpy()
    lifts = _seasonal_lifts(seasons, leads, lengths.max(initial=0))
    # Batch series of similar length together, so that one very long series does not force padding on the rest.
    remaining = np.argsort(-lengths, kind="stable")[
        : np.count_nonzero(1 - lengths < cutoff)
    ]
    while len(remaining):
        batch_indices, remaining = np.split(
            remaining, [_EXAMPLE_BATCH_SIZE // (leads * lengths[remaining[0]]) + 1]
        )
        yield _build_examples(units.take(batch_indices), lifts, leads, cutoff)


@dataclass(frozen=True)
class TrainingSet:
    """Training examples for all observed weeks ``before`` an offset, from every origin in the ``product_slices``."""

    slices: PandasCogroupedOps
    leads: int
    before: int

    def cross_products(
        self,
        n_terms: int,
        build_terms: Callable[[Examples], tuple[Sequence[np.ndarray], np.ndarray]],
    ) -> np.ndarray:
        """Compute the Gram matrix of the terms. ``build_terms`` returns the terms and the scale to divide them by."""
        leads, cutoff = self.leads, min(self.before, 0)

        def compute_partial_gram(series: pa.Table, seasons: pa.Table) -> pa.Table:
            partial_gram = np.zeros((n_terms, n_terms))
            for examples in _iter_example_batches(series, seasons, leads, cutoff):
                terms, scale = build_terms(examples)
                weight = examples["known"] / scale
                scaled = np.empty((n_terms, weight.size))
                for term, row in zip(terms, scaled, strict=True):
                    np.multiply(term, weight, out=row.reshape(weight.shape))
                partial_gram += scaled @ scaled.T
            return pa.table(
                {"cell": np.arange(partial_gram.size), "product": partial_gram.ravel()}
            )

        partials = self.slices.applyInArrow(
            compute_partial_gram, "cell bigint, product double"
        )
        gram = np.zeros((n_terms, n_terms))
        for cell, value in partials.groupBy("cell").sum("product").collect():
            gram.flat[cell] = value
        return gram
