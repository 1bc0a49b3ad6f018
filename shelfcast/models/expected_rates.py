"""Expected sales rate of each store-product pair, given store size and product popularity.

The factors that match every store's and every product's total units are those of a Poisson regression.
Store factors have a closed form given the product factors, which leaves a convex objective with one
parameter per product. Newton's method minimises it. The step size comes from the objective's generalised
self-concordance (Bach, 2010), which guarantees descent at every step, so the method cannot diverge.

Each Newton system is solved by conjugate gradients, with one pass over the stores per iteration,
so the full Hessian is used but never materialised. Its diagonal blocks serve as the preconditioner;
the block size affects the number of passes but not the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum, evaluate_once
from shelfcast.operators.frames import lookup
from shelfcast.schemas import PAIR_KEY
from shelfcast.scratch import checkpoint
from shelfcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

# Products per Hessian block in the block-diagonal preconditioner, which bounds its size.
BLOCK_PRODUCTS = 256

# Hessian damping, proportional to the gradient. It stabilises the first steps and vanishes near the minimum.
_DAMPING = 0.1


def _compute_pair_shares(
    stores: pa.RecordBatch, log_factors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each pair's store index, product index, total store units and fitted share of those units."""
    store = stores["products"].value_parent_indices().to_numpy()
    product, weeks = (
        stores[name].flatten().to_numpy() for name in ("products", "weeks")
    )
    weights = weeks * np.exp(log_factors[product])
    return (
        store,
        product,
        stores["units"].to_numpy()[store],
        weights / np.bincount(store, weights)[store],
    )


def _derivatives(
    stores: DataFrame, log_factors: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each product's fitted units and its row of the corresponding diagonal Hessian block."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            store, product, units, shares = _compute_pair_shares(batch, log_factors)
            for block in np.unique(product // width):
                in_block = product // width == block
                scaled_shares = np.zeros((len(batch), width))
                scaled_shares[store[in_block], product[in_block] % width] = (
                    shares * np.sqrt(units)
                )[in_block]
                fitted = np.bincount(
                    product[in_block] % width, (shares * units)[in_block], width
                )
                sums = np.column_stack(
                    [fitted, np.diag(fitted) - scaled_shares.T @ scaled_shares]
                )
                rows, columns = sums.nonzero()
                yield pa.record_batch(
                    {
                        "row": block * width + rows,
                        "column": columns,
                        "value": sums[rows, columns],
                    }
                )

    partials = stores.mapInArrow(
        compute_partial_sums, "row bigint, column bigint, value double"
    )
    rows, columns, values = (
        col.to_numpy()
        for col in partials.groupBy("row", "column").sum("value").toArrow().columns
    )
    sums = np.zeros((len(log_factors), 1 + width))
    sums[rows, columns] = values
    return sums[:, 0], sums[:, 1:]


def _curvature_times(
    stores: DataFrame, log_factors: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Return the Hessian-vector product: the derivative of fitted units along ``direction`` in log-factor space."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            store, product, units, shares = _compute_pair_shares(batch, log_factors)
            centered = (
                direction[product]
                - np.bincount(store, shares * direction[product])[store]
            )
            changes = np.bincount(product, units * shares * centered)
            yield pa.record_batch(
                {"product": np.flatnonzero(changes), "change": changes[changes != 0]}
            )

    totals = (
        stores.mapInArrow(compute_partial_sums, "product bigint, change double")
        .groupBy("product")
        .sum("change")
    )
    return np.bincount(
        *[col.to_numpy() for col in totals.toArrow().columns], len(direction)
    )


def _conjugate_gradients(
    matvec: Callable, precondition: Callable, rhs: np.ndarray, atol: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) = rhs`` to within ``atol`` per element, for a positive definite linear ``matvec``."""
    solution = np.zeros(len(rhs))
    residual = rhs
    direction = 0.0
    rho = 1.0
    while (np.abs(residual) > atol).any():
        preconditioned = precondition(residual)
        previous_rho = rho
        rho = residual @ preconditioned
        direction = preconditioned + rho / previous_rho * direction
        matvec_result = matvec(direction)
        step_size = rho / (direction @ matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
    return solution


def _newton_step(
    stores: DataFrame,
    log_factors: np.ndarray,
    units: np.ndarray,
    neg_gradient: np.ndarray,
    hessian_blocks: np.ndarray,
) -> np.ndarray:
    damping = _DAMPING * np.abs(neg_gradient) + 1e-13 * units
    width = hessian_blocks.shape[1]
    blocks = [slice(start, start + width) for start in range(0, len(units), width)]

    def matvec(direction: np.ndarray) -> np.ndarray:
        return _curvature_times(stores, log_factors, direction) + damping * direction

    def precondition(residual: np.ndarray) -> np.ndarray:
        damped = (
            hessian_blocks[block, : len(units[block])] + np.diag(damping[block])
            for block in blocks
        )
        return np.concatenate(
            list(map(np.linalg.solve, damped, (residual[block] for block in blocks)))
        )

    # Inexact Newton: a loose tolerance is sufficient far from the minimum.
    error = np.abs(neg_gradient / units).max()
    return _conjugate_gradients(
        matvec, precondition, neg_gradient, min(error, 1) * min(0.1, error**0.5) * units
    )


def _fit_log_factors(
    stores: DataFrame, units: np.ndarray, weeks: np.ndarray, tolerance: float
) -> np.ndarray:
    log_factors = np.log(units / weeks)
    while len(units):
        fitted, hessian_blocks = _derivatives(
            stores, log_factors, min(len(units), BLOCK_PRODUCTS)
        )
        if (np.abs(units - fitted) <= tolerance * units).all():
            break
        step = _newton_step(stores, log_factors, units, units - fitted, hessian_blocks)
        step_range = max(np.ptp(step), 1e-12)
        log_factors = log_factors + step * np.log1p(step_range) / step_range
    return log_factors


def expected_rates(series: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Return the observed and expected weekly rate of each pair with sales, and their ratio as ``performance``.

    The expected rate is a store factor times a product factor, fitted to match each store's total
    units exactly and each product's within a relative ``tolerance``. Only per-product aggregates
    are collected to the driver.
    """
    totals = series.select(
        *PAIR_KEY,
        F.size("units").cast("bigint").alias("series_weeks"),
        evaluate_once(array_sum("units")).alias("units"),
    )
    pairs = checkpoint(totals.filter(F.col("units") > 0), "pair-totals")
    sku_ids, units, weeks = (
        pairs.groupBy("sku_id")
        .sum("units", "series_weeks")
        .toArrow()
        .sort_by("sku_id")
        .columns
    )

    def join_product_values(name: str, values: np.ndarray) -> DataFrame:
        return lookup(
            pairs,
            series.sparkSession.createDataFrame(
                pa.table({"sku_id": sku_ids, name: values})
            ),
            "sku_id",
        )

    items = F.collect_list(F.struct("product", "series_weeks"))
    by_store = join_product_values("product", np.arange(len(sku_ids))).groupBy(
        "store_id"
    )
    stores = by_store.agg(
        F.sum("units").alias("units"),
        items["product"].alias("products"),
        items["series_weeks"].alias("weeks"),
    )
    log_factors = _fit_log_factors(
        checkpoint(stores, "store-ranges"),
        units.to_numpy(),
        weeks.to_numpy(),
        tolerance,
    )

    with_factors = join_product_values("factor", np.exp(log_factors))
    store_size = F.sum("units") / F.sum(F.col("series_weeks") * F.col("factor"))
    store_sizes = with_factors.groupBy("store_id").agg(store_size.alias("size"))
    observed = F.col("units") / F.col("series_weeks")
    expected = F.col("size") * F.col("factor")
    return lookup(with_factors, store_sizes, "store_id").select(
        *PAIR_KEY,
        "series_weeks",
        observed.alias("observed_rate"),
        expected.alias("expected_rate"),
        (observed / expected).alias("performance"),
    )
