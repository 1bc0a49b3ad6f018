"""Column expressions for weekly time series stored as arrays, oldest first. Indexes are zero-based."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.defaults import FORECAST_WINDOW, SAFETY_UNITS


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for ``withColumn`` so that it is evaluated only once per row.

    Catalyst inlines a column's expression into the filters and lambdas that reference it, which
    re-evaluates an expensive array expression for every element. Generator output is not inlined.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. Acts as a let binding inside a lambda."""
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def last_values(values: Column | str, count: int) -> Column:
    """Return the last ``count`` values, left-padded with zeros if the array is shorter."""
    return F.slice(F.concat(F.array_repeat(F.lit(0.0), count), values), -count, count)


def last_indexes(values: Column | str, count: int) -> Column:
    """Return the indexes of the last ``count`` values. Leading indexes are negative if the array is shorter."""
    return F.sequence(F.size(values) - count, F.size(values) - 1)


def value_at(values: Column | str, index: Column) -> Column:
    """Return the value at ``index``, or 0 if it is null or out of bounds."""
    return F.zeroifnull(F.get(values, index))


def sums_before(
    values: Column, index: Column, windows: Sequence[int]
) -> dict[int, Column]:
    """Return the trailing sum before ``index`` for each window size.

    The sums are unrolled because Spark generates code for plain additions but interprets lambdas.
    """
    cumulative_sums = list(
        accumulate(value_at(values, index - lag) for lag in range(1, max(windows) + 1))
    )
    return {window: cumulative_sums[window - 1] for window in windows}


def sum_before(values: Column, index: Column, window: int) -> Column:
    return sums_before(values, index, [window])[window]


def mean_before(values: Column, index: Column, window: int = FORECAST_WINDOW) -> Column:
    """Return the mean of the ``window`` values before ``index``. Out-of-bounds positions count as 0."""
    return sum_before(values, index, window) / window


def moving_forecast(
    values: Column,
    index: Column,
    window: int = FORECAST_WINDOW,
    safety_units: float = SAFETY_UNITS,
) -> Column:
    """Return the baseline forecast for ``index``: the trailing moving average plus ``safety_units``.

    Falls back to ``safety_units`` alone when there is less than a full window of history.
    """
    return (
        F.when(index >= window, mean_before(values, index, window)).otherwise(0.0)
        + safety_units
    )
