"""Column expressions for order quantities and profit."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.numeric import non_negative, round_to_cents


def shelf_life_weeks(days: Column) -> Column:
    """Convert days to whole weeks, rounding up, with a minimum of one."""
    return F.greatest(F.ceil(days / 7), F.lit(1)).cast("int")


def net_requirement(forecast: Column, on_hand: Column) -> Column:
    """Return the forecast demand not covered by on-hand stock."""
    return non_negative(forecast - on_hand)


def round_to_pack(units: Column, pack_size: Column) -> Column:
    """Round ``units`` up to a multiple of the pack size."""
    return F.ceil(units / pack_size) * pack_size


def profit(sold: Column, waste: Column, price: Column, cost: Column) -> Column:
    """Return the sales margin minus the cost of waste, rounded to cents. Lost sales incur no penalty."""
    return round_to_cents(sold * (price - cost) - waste * cost)


def fill_rate_pct(sold: Column, demand: Column) -> Column:
    """Return the percentage of demand fulfilled. Demand below one unit is treated as one."""
    return sold * 100 / F.greatest(demand, F.lit(1))
