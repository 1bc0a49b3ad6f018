"""Classify demand level shifts as pair-specific, store-wide or product-wide.

A refit or a new competitor affects many products in one store; a launch or a delisting affects one product
in many stores. Shifts are pre-aggregated map-side per store and week and per product and week, so each
window partition sorts at most one row per calendar week, however large the store or product is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import percent
from shelfcast.operators.frames import lookup_aggregate
from shelfcast.schemas import PAIR_WEEK_KEY
from shelfcast.scratch import checkpoint

# Minimum count and percentage of peers that must shift in the same direction for a shift to count as shared.
MIN_SHIFTED_PEERS = 3
MIN_SHIFTED_PEER_PCT = 20.0

# Shifts within this many days count as simultaneous. Segments are longer than the window, so no pair is counted twice.
_SHIFT_TOLERANCE_DAYS = 7

_SCOPE_KEYS = {"store": "store_id", "product": "sku_id"}


def _weekly_shift_counts(segments: DataFrame, scope: str) -> DataFrame:
    """Count, per scope key and week, the ``rises`` and ``falls`` within tolerance and the series started (``running``)."""
    week_window = Window.partitionBy(_SCOPE_KEYS[scope]).orderBy(F.unix_date("week"))
    shift = F.col("shift_units")
    tolerance_window = week_window.rangeBetween(
        -_SHIFT_TOLERANCE_DAYS, _SHIFT_TOLERANCE_DAYS
    )
    shift_counts = F.struct(
        F.sum(F.count_if(shift > 0)).over(tolerance_window).alias("rises"),
        F.sum(F.count_if(shift < 0)).over(tolerance_window).alias("falls"),
        F.sum(F.count_if(shift.isNull())).over(week_window).alias("running"),
    )
    return segments.groupBy(_SCOPE_KEYS[scope], "week").agg(shift_counts.alias(scope))


def classify_shift_scopes(
    segments: DataFrame,
    min_shifted_peers: int = MIN_SHIFTED_PEERS,
    min_shifted_pct: float = MIN_SHIFTED_PEER_PCT,
) -> DataFrame:
    """Return one row per rise or fall in ``level_shifts.level_segments``, with the ``scope`` that best explains it.

    ``store_peers`` counts the store's other series that had started by the week of the shift, and
    ``store_companions`` those that shifted in the same direction within a week; likewise for the product.
    The scope is ``store`` or ``product`` if it meets both thresholds. If both scopes qualify, the one with
    the higher share of shifted peers is chosen, with ties going to ``store``. If neither does, it is ``pair``.
    """
    segments = checkpoint(
        segments.withColumnRenamed("first_week", "week"), "level-segments"
    )
    shifts = segments.filter(F.col("shift_units") != 0)
    peer_counts = {}
    for scope, key in _SCOPE_KEYS.items():
        shifts = lookup_aggregate(
            shifts, _weekly_shift_counts(segments, scope), key, "week"
        )
        shift_counts = F.col(scope)
        peer_counts[f"{scope}_peers"] = shift_counts.running - 1
        peer_counts[f"{scope}_companions"] = (
            F.when(F.col("shift_units") > 0, shift_counts.rises).otherwise(
                shift_counts.falls
            )
            - 1
        )

    def qualifying_pct(scope: str) -> Column:
        shifted_peers = F.col(f"{scope}_companions")
        shifted_pct = percent(shifted_peers, f"{scope}_peers")
        return F.when(
            (shifted_peers >= min_shifted_peers) & (shifted_pct >= min_shifted_pct),
            shifted_pct,
        )

    store_pct, product_pct = map(qualifying_pct, _SCOPE_KEYS)
    best_scope = (
        F.when(store_pct >= F.zeroifnull(product_pct), "store")
        .when(product_pct.isNotNull(), "product")
        .otherwise("pair")
    )
    return shifts.withColumns(peer_counts).select(
        *PAIR_WEEK_KEY,
        "level_units",
        "shift_units",
        *peer_counts,
        best_scope.alias("scope"),
    )
