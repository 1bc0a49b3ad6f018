"""Level shift detection in each pair's demand, using PELT change point detection (Killick et al., 2012).

Each series is segmented to minimize the squared deviations from the segment means plus a penalty
per segment. The penalty grows with the series' length and noise variance, which is estimated from
first differences so that the shifts themselves barely inflate it.

The search runs backward from the last week, prunes boundaries that can no longer end an optimal
segment, and is vectorized over a batch of series. Pairs are independent and need no shuffle.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import FORECAST_WINDOW, HORIZON
from shelfcast.functions.arrays import array_sum, let, mean_before, evaluate_once
from shelfcast.functions.calendar import add_weeks
from shelfcast.operators.series import split_holdout
from shelfcast.schemas import PAIR_KEY
from shelfcast.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_SEGMENT_WEEKS = 4
PENALTY_WEIGHT = 3.0

# Segmentations whose costs differ by at most this much are treated as tied.
_TIE_TOLERANCE = 1e-6
# Number of series searched together, small enough for their arrays to fit in the CPU cache.
_SERIES_PER_BATCH = 256


def find_change_points(
    series: list[np.ndarray], penalties: np.ndarray, min_weeks: int
) -> list[list[int]]:
    """Return the segment start indexes of each series. Ties prefer fewer segments, then earlier boundaries.

    Each dynamic programming *cell* represents one suffix of one series and stores its optimal segmentation.
    """
    lengths = np.array([len(units) for units in series])
    offsets = np.cumsum(lengths + 1) - lengths - 1
    # The sum of squares is the same for all segmentations, so a segment's cost reduces to -sum^2 / length.
    centred = [units[::-1] - np.round(units.mean()) for units in series]
    cumsums = np.concatenate([np.append(0, np.cumsum(units)) for units in centred])
    tolerances = np.maximum(
        _TIE_TOLERANCE, [4 * np.spacing(units @ units) for units in centred]
    )
    min_cost = np.zeros(len(cumsums))
    chosen_cost = np.zeros(len(cumsums))
    n_segments = np.zeros(len(cumsums), int)
    first_length = np.zeros(len(cumsums), int)

    # Each candidate has a series id, the cell that follows the first segment, and the step at which it is pruned.
    end_step = lengths.max() + 1
    series_ids = np.arange(len(series))
    tail_cells = offsets
    prune_at = np.full(len(series), end_step)
    for weeks in range(min_weeks, end_step):
        active_ids = np.flatnonzero(lengths >= weeks)
        cells = offsets[active_ids] + weeks
        is_active = (lengths[series_ids] >= weeks) & (prune_at > weeks)
        new_ids = active_ids if weeks >= 2 * min_weeks else active_ids[:0]
        series_ids = np.append(series_ids[is_active], new_ids)
        tail_cells = np.append(
            tail_cells[is_active], offsets[new_ids] + weeks - min_weeks
        )
        prune_at = np.append(prune_at[is_active], np.full(len(new_ids), end_step))

        current_cells = offsets[series_ids] + weeks
        segment_cost = penalties[series_ids] - (
            cumsums[current_cells] - cumsums[tail_cells]
        ) ** 2 / (current_cells - tail_cells)
        min_cost[cells] = np.inf
        np.minimum.at(min_cost, current_cells, segment_cost + min_cost[tail_cells])
        tie_threshold = min_cost[current_cells] + tolerances[series_ids]
        tied = np.flatnonzero(
            segment_cost + chosen_cost[tail_cells]
            <= tie_threshold + 4 * np.abs(np.spacing(tie_threshold))
        )
        tied = tied[
            np.lexsort(
                (-tail_cells[tied], n_segments[tail_cells[tied]], series_ids[tied])
            )
        ]
        best = tied[np.diff(series_ids[tied], prepend=-1) > 0]
        chosen_cost[cells] = np.minimum(
            segment_cost[best] + chosen_cost[tail_cells[best]], tie_threshold[best]
        )
        n_segments[cells], first_length[cells] = (
            n_segments[tail_cells[best]] + 1,
            cells - tail_cells[best],
        )
        # A candidate that is worse by more than one penalty can be pruned once a boundary here becomes
        # feasible, min_weeks steps from now.
        is_dominated = (
            segment_cost + min_cost[tail_cells] - penalties[series_ids] > tie_threshold
        )
        prune_at = np.minimum(
            prune_at, np.where(is_dominated, weeks + min_weeks, end_step)
        )

    segmentations = []
    for offset, length in zip(offsets.tolist(), lengths.tolist(), strict=True):
        starts = [0]
        while starts[-1] < length:
            starts.append(
                starts[-1] + (int(first_length[offset + length - starts[-1]]) or length)
            )
        segmentations.append(starts[:-1])
    return segmentations


def _segment_penalty(weight: float) -> Column:
    squared_diffs = F.transform(
        "units",
        lambda units, index: F.zeroifnull(units - F.get("units", index - 1)) ** 2,
    )
    noise_variance = F.try_divide(array_sum(squared_diffs), 2 * (F.size("units") - 1))
    return weight * F.log(F.size("units")) * F.greatest(noise_variance, F.lit(1.0))


def _with_segments(
    series: DataFrame, min_weeks: int, penalty_weight: float
) -> DataFrame:
    """Add ``segments``, an array of ``start, weeks, level_units`` structs."""
    if min_weeks < 1:
        raise ValueError("A segment needs at least one week.")

    @F.arrow_udf("array<int>")
    def find_segment_starts(units: pa.Array, penalties: pa.Array) -> pa.Array:
        rows, penalties = units.to_numpy(zero_copy_only=False), penalties.to_numpy()
        batches = [
            slice(start, start + _SERIES_PER_BATCH)
            for start in range(0, len(rows), _SERIES_PER_BATCH)
        ]
        starts = [
            row_starts
            for batch in batches
            for row_starts in find_change_points(
                rows[batch], penalties[batch], min_weeks
            )
        ]
        return pa.array(starts, pa.list_(pa.int32()))

    def build_segment(start: Column, index: Column) -> Column:
        weeks = F.coalesce(F.get("starts", index + 1), F.size("units")) - start
        level = array_sum(F.slice("units", start + 1, weeks)) / weeks
        return F.struct(
            start.alias("start"), weeks.alias("weeks"), level.alias("level_units")
        )

    with_starts = series.withColumn(
        "starts", find_segment_starts("units", _segment_penalty(penalty_weight))
    )
    return with_starts.withColumn(
        "segments", evaluate_once(F.transform("starts", build_segment))
    )


def level_segments(
    series: DataFrame,
    min_weeks: int = MIN_SEGMENT_WEEKS,
    penalty_weight: float = PENALTY_WEIGHT,
) -> DataFrame:
    """Return one row per pair and segment, with its weeks, mean ``level_units`` and shift from the previous segment.

    Segments cover every week exactly once and span at least ``min_weeks``, unless the whole series is shorter.
    The penalty per segment is ``penalty_weight * log(series length) * noise variance``, where the variance
    is half the mean squared week-over-week change, floored at 1.
    """
    segmented = _with_segments(series, min_weeks, penalty_weight)
    current = F.col("segment")
    previous = F.get("segments", F.col("number") - 1)
    return segmented.select(
        "*", F.posexplode("segments").alias("number", "segment")
    ).select(
        *PAIR_KEY,
        add_weeks("first_week", current.start).alias("first_week"),
        add_weeks("first_week", current.start + current.weeks - 1).alias("last_week"),
        "segment.weeks",
        "segment.level_units",
        (current.level_units - previous.level_units).alias("shift_units"),
    )


def held_out_errors(
    series: DataFrame, horizon: int = HORIZON, window: int = FORECAST_WINDOW
) -> DataFrame:
    """Compute each product's mean absolute error for three level estimates, holding out the last ``horizon`` weeks.

    The estimates are the means of the last segment, the last ``window`` weeks and the whole training history.
    """
    train = _with_segments(
        split_holdout(series, horizon), MIN_SEGMENT_WEEKS, PENALTY_WEIGHT
    )
    units = F.col("units")
    levels = {
        "segment": F.element_at("segments", -1).level_units,
        "window": mean_before(units, F.size(units), window),
        "history": array_sum(units) / F.size(units),
    }

    def mean_absolute_error(level: Column) -> Column:
        return (
            array_sum(F.transform("held_out", lambda actual: F.abs(actual - level)))
            / horizon
        )

    return train.groupBy("sku_id").agg(
        F.count("*").alias("pairs"),
        F.count_if(F.size("segments") > 1).alias("shifted_pairs"),
        *[
            F.avg(let(level, mean_absolute_error)).alias(f"{name}_error")
            for name, level in levels.items()
        ],
    )
