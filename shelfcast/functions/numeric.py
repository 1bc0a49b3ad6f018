"""Column expressions for missing values, null-safe aggregates and monetary amounts."""

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return true when none of the columns is null."""
    return reduce(operator.and_, map(F.isnotnull, columns))


def finite_or_null(value: Column) -> Column:
    """Replace infinite and NaN values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value)


def fill_missing(value: Column, replacement: float) -> Column:
    """Replace null, NaN and infinite values with ``replacement``."""
    return F.coalesce(finite_or_null(value), F.lit(replacement))


def non_negative(value: Column | str) -> Column:
    """Replace negative and null values with 0."""
    return F.greatest(value, F.lit(0))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def percent(numerator: Column, denominator: Column | str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(value), F.lit(0))


def count_distinct_with_null(column: str) -> Column:
    """Count distinct values, including null as one value."""
    return F.count_distinct(column) + F.coalesce(
        F.max(F.isnull(column).cast("int")), F.lit(0)
    )


def round_to_cents(amount: Column) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return F.rint(amount * 100) / 100 + 0.0


def sum_money(amount: str) -> Column:
    """Sum amounts as whole cents so that the result does not depend on row order."""
    return total(F.rint(F.col(amount) * 100)) / 100
