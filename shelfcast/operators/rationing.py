"""Allocate a product's limited supply across stores to maximize chain-wide expected profit.

Every pack of a product consumes the same amount of supply, and the marginal gain per pack within a
store is non-increasing. The optimal allocation therefore fills every pack whose gain exceeds a
*cutoff*, and assigns the remaining supply to packs whose gain equals it.

The cutoff is derived from pack counts per gain, which are aggregated map-side. Only the pairs tied at
the cutoff are sorted, using a distributed sort, so no product has to fit in a single task regardless
of how many stores sell it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clamp, non_negative
from shelfcast.operators.budget import DEMAND_WEEKS, expected_cents
from shelfcast.operators.frames import lookup, lookup_aggregate, union_by_name
from shelfcast.operators.ranking import with_running_totals
from shelfcast.schemas import PAIR_WEEK_KEY
from shelfcast.scratch import checkpoint

# Default percentage of the stores' planned packs that the supplier delivers.
SUPPLY_PCT = 50


def _integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    return F.call_function("div", dividend, divisor)


def _resolve_supplies(
    offers: DataFrame, supply_pct: int, overrides: DataFrame | None
) -> DataFrame:
    """Return ``sku_id, supply_packs`` for every product in ``offers``."""
    products = offers.groupBy("sku_id", "pack_size").agg(
        F.sum("planned_packs").alias("planned_packs")
    )
    packs = _integer_divide(F.col("planned_packs") * supply_pct, F.lit(100))
    if overrides is not None:
        products = lookup(
            products,
            overrides.groupBy("sku_id").agg(F.min("supply_units").alias("stated")),
            "sku_id",
        )
        packs = F.coalesce(_integer_divide("stated", "pack_size"), packs)
    return products.select("sku_id", non_negative(packs).alias("supply_packs"))


def _with_gain_cutoffs(offers: DataFrame, supplies: DataFrame) -> DataFrame:
    """Add each product's ``cut_off`` (highest gain of an unfilled pack, or 0) and ``left`` (packs available at that gain)."""
    gain_levels = (
        offers.select("sku_id", F.inline("tiers"))
        .groupBy("sku_id", "gain")
        .agg(F.sum("packs").alias("packs"))
    )
    gain_levels = with_running_totals(
        gain_levels, [F.desc("gain")], {"wanted": F.col("packs")}, by=["sku_id"]
    )
    unfilled_df = lookup(gain_levels, supplies, "sku_id").filter(
        F.col("wanted") > F.col("supply_packs")
    )
    remaining_packs = F.col("supply_packs") - F.col("wanted") + F.col("packs")
    cutoffs_df = unfilled_df.groupBy("sku_id").agg(
        F.max("gain").alias("cut_off"), F.max_by(remaining_packs, "gain").alias("left")
    )
    return lookup(supplies, cutoffs_df, "sku_id").fillna(0, ["cut_off", "left"])


def _sum_tier_packs(tiers: Column) -> Column:
    return F.aggregate(
        tiers, F.lit(0).cast("bigint"), lambda acc, tier: acc + tier.packs
    )


def allocate_supply(
    offers: DataFrame, supply_pct: int = SUPPLY_PCT, supplies: DataFrame | None = None
) -> DataFrame:
    """Compute each pair's order from ``budget.pair_offers``, maximizing the expected profit of each product's supply.

    The supply defaults to ``supply_pct`` of the planned packs, rounded down. ``supplies`` can override it
    with ``sku_id, supply_units`` rows: the minimum per product is used, rounded down to whole packs, and a
    negative value is treated as 0. Orders never exceed the plan, unprofitable packs are not allocated, and
    pairs with no allocation are kept. Ties in gain are broken by lowest store id.
    ``next_pack_profit`` is the marginal profit of one more pack of the product, and therefore the
    maximum premium worth paying for it.
    """
    offers = checkpoint(offers, "pair-offers")
    allocated_df = lookup_aggregate(
        offers,
        _with_gain_cutoffs(offers, _resolve_supplies(offers, supply_pct, supplies)),
        "sku_id",
    )
    packs_above_cutoff = _sum_tier_packs(
        F.filter("tiers", lambda tier: tier.gain > F.col("cut_off"))
    )
    packs_at_cutoff = _sum_tier_packs(
        F.filter("tiers", lambda tier: tier.gain == F.col("cut_off"))
    )
    allocated_df = allocated_df.withColumns(
        {"packs": packs_above_cutoff, "tied": packs_at_cutoff}
    ).drop("tiers")

    packs = F.col("packs")
    tied_packs = F.col("tied")
    pack_size = F.col("pack_size")
    tied_df = with_running_totals(
        allocated_df.filter(tied_packs > 0),
        [F.col("store_id")],
        {"asked": tied_packs},
        by=["sku_id"],
    )
    resolved_df = tied_df.withColumn(
        "packs",
        packs + clamp(F.col("left") - F.col("asked") + tied_packs, 0, tied_packs),
    )
    return union_by_name([allocated_df.filter(tied_packs == 0), resolved_df]).select(
        *PAIR_WEEK_KEY,
        "on_hand",
        (F.col("planned_packs") * pack_size).alias("planned_units"),
        (packs * pack_size).alias("order_units"),
        (expected_cents(packs) / 100).alias("expected_profit"),
        (F.col("supply_packs") * pack_size).alias("supply_units"),
        (F.col("cut_off") / DEMAND_WEEKS / 100).alias("next_pack_profit"),
    )
