"""Select the packs that maximize expected profit within each store's purchasing budget.

An order is scored by the profit its stock would have made in each of the store-SKU pair's recent
weeks: the margin on units sold at that week's demand, minus the cost of units that would not sell
within their shelf life. The marginal profit of each additional pack is non-increasing, so any number
of packs can be grouped into a few *tiers* of equal gain. Allocating a store's budget across its
products is then a bounded knapsack problem over tiers. Monetary amounts are in whole cents.

Tiers are computed with column expressions on each pair's row. Pairs are shuffled once, by store, and
the size of each group is bounded by the store's assortment.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum, last_values, evaluate_once
from shelfcast.functions.numeric import clamp, finite_or_null, non_negative, total
from shelfcast.operators.frames import aggregate_variants, expand_variants, lookup
from shelfcast.operators.knapsack import solve_bounded_knapsack
from shelfcast.operators.planning import monday_orders
from shelfcast.schemas import PAIR_WEEK_KEY
from shelfcast.settings import DEFAULT_SETTINGS, Settings

# Default store budget, as a percentage of the cost of its planned orders.
BUDGET_PCT = 40

# Number of recent weeks of demand used to score an order.
DEMAND_WEEKS = 13

_OFFER_COLUMNS = (
    "sku_id",
    "week",
    "on_hand",
    "planned_packs",
    "pack_size",
    "life_weeks",
    "price",
    "cost",
    "demands",
)


def _to_cents(amount: Column | str) -> Column:
    """Convert an amount to whole cents, rounding halves away from zero."""
    return F.rint(F.round(amount, 2) * 100)


def budget_to_cents(amount: Column | str) -> Column:
    """Convert a user-supplied budget to cents, returning null if it is not finite."""
    return finite_or_null(_to_cents(amount))


def percent_of_cents(cents: Column, pct: Column | int) -> Column:
    """Return ``pct`` percent of an amount, rounded down to whole cents."""
    amount = cents * pct / 100
    # Avoid ``floor``: it returns a 64-bit integer, which a mistyped price can overflow.
    return amount - amount % 1


def _weekly_profit_cents(
    existing_units: Column, units: Column, demand: Column
) -> Column:
    sold = clamp(demand - existing_units, 0, units)
    wasted = clamp(existing_units + units - demand * F.col("life_weeks"), 0, units)
    return sold * (F.col("price") - F.col("cost")) - wasted * F.col("cost")


def _marginal_profit_cents(existing_units: Column, units: Column) -> Column:
    """Return the profit in cents from adding ``units`` to ``existing_units``, summed over the recent weeks."""
    return array_sum(
        F.transform(
            "demands",
            lambda demand: _weekly_profit_cents(existing_units, units, demand),
        )
    )


def _with_gain_tiers(offers: DataFrame) -> DataFrame:
    """Add ``tiers``: one ``packs, gain, cost`` struct per range of planned packs with the same positive gain."""
    on_hand = F.col("on_hand")
    pack_size = F.col("pack_size")
    planned_packs = F.col("planned_packs")
    stock_levels = F.concat(
        "demands", F.transform("demands", lambda demand: demand * F.col("life_weeks"))
    )

    def get_pack_bounds(level: Column) -> Column:
        packs = clamp((level - on_hand) / pack_size, 0, planned_packs)
        return F.array(F.floor(packs), F.ceil(packs))

    def build_tier(packs_before: Column, index: Column) -> Column:
        return F.struct(
            (F.get("bounds", index + 1) - packs_before).alias("packs"),
            _marginal_profit_cents(on_hand + packs_before * pack_size, pack_size).alias(
                "gain"
            ),
            (pack_size * F.col("cost")).alias("cost"),
        )

    bounds = F.array_union(
        F.flatten(F.transform(stock_levels, get_pack_bounds)),
        F.array(F.lit(0), planned_packs),
    )
    tiers = F.transform(F.array_remove("bounds", planned_packs), build_tier)
    offers_with_bounds = offers.withColumn(
        "bounds", evaluate_once(F.sort_array(bounds))
    )
    return offers_with_bounds.withColumn(
        "tiers", F.filter(tiers, lambda tier: tier.gain > 0)
    )


def pair_offers(pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Compute each pair's planned order and marginal profit ``tiers`` from its series and parameters.

    Pairs with a negative pack size or cost cannot be ordered and are excluded.
    """
    orderable_pairs = pairs.filter((F.col("pack_size") > 0) & (F.col("cost") >= 0))
    offers = monday_orders(
        orderable_pairs, settings, "units", "life_weeks", "price", "cost"
    ).withColumns(
        {
            "planned_packs": F.call_function("div", "order_units", "pack_size"),
            "price": _to_cents("price"),
            "cost": _to_cents("cost"),
        }
    )
    offers = offers.withColumn(
        "demands",
        evaluate_once(F.transform(last_values("units", DEMAND_WEEKS), non_negative)),
    )
    return _with_gain_tiers(offers).select("store_id", *_OFFER_COLUMNS, "tiers")


def group_offers_by_store(
    pairs: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Collect ``pair_offers`` into one ``store_id, planned_cents, offers`` row per store."""
    offers_by_store = (
        pair_offers(pairs, settings).repartition("store_id").groupBy("store_id")
    )
    return offers_by_store.agg(
        F.sum(order_cost_cents(F.col("planned_packs"))).alias("planned_cents"),
        F.sort_array(F.collect_list(F.struct(*_OFFER_COLUMNS, "tiers"))).alias(
            "offers"
        ),
    )


def allocate_packs(stores: DataFrame) -> DataFrame:
    """Allocate each store's budget and return one row per pair with the ``packs`` to order.

    Expects the output of ``group_offers_by_store`` with an added ``budget_cents`` column.
    """

    @F.arrow_udf("array<bigint>")
    def select_packs(tiers: pa.Array, budgets: pa.Array) -> pa.Array:
        allocations = []
        for store_tiers, budget in zip(tiers, budgets.to_pylist(), strict=True):
            packs, gains, costs = (
                field.to_numpy() for field in store_tiers.values.flatten().flatten()
            )
            sku_indexes = np.repeat(
                np.arange(len(store_tiers)), store_tiers.values.value_lengths()
            )
            allocations.append(
                np.bincount(
                    sku_indexes,
                    solve_bounded_knapsack(costs, gains, packs, budget),
                    len(store_tiers),
                ).astype(np.int64)
            )
        return pa.array(allocations, pa.list_(pa.int64()))

    allocated_df = stores.withColumn(
        "packs", select_packs("offers.tiers", "budget_cents")
    )
    store_cols = [name for name in stores.columns if name != "offers"]
    return allocated_df.select(
        *store_cols, F.inline(F.arrays_zip("offers", "packs"))
    ).select(*store_cols, "offers.*", "packs")


def expected_cents(packs: Column) -> Column:
    """Return a ``pair_offers`` row's mean weekly profit over recent demand, with ``packs`` added to its stock."""
    return (
        _marginal_profit_cents(F.lit(0), F.col("on_hand") + packs * F.col("pack_size"))
        / DEMAND_WEEKS
    )


def realized_profit_cents(packs: Column, demand: Column) -> Column:
    """Return a ``pair_offers`` row's profit for one week of ``demand``, with ``packs`` added to its stock."""
    return _weekly_profit_cents(
        F.lit(0), F.col("on_hand") + packs * F.col("pack_size"), demand
    )


def order_cost_cents(packs: Column) -> Column:
    return packs * F.col("pack_size") * F.col("cost")


def prorated_packs(pct: Column | int) -> Column:
    """Return ``pct`` percent of a pair's planned packs, rounded down."""
    return F.floor(F.col("planned_packs") * pct / 100)


def optimize_budget_orders(
    stores: DataFrame, budget_pct: int = BUDGET_PCT, budgets: DataFrame | None = None
) -> DataFrame:
    """Return the order for each pair that maximizes its store's expected profit within the budget.

    ``stores`` is the output of ``group_offers_by_store``. The budget is ``budget_pct`` of the planned
    cost, rounded down to cents, unless overridden by ``budgets`` (``store_id, store_budget``). If a
    store has several overrides, the lowest is used; a negative one is treated as 0. Orders never
    exceed the plan, unprofitable packs are not bought, and pairs with a zero order are retained.
    Ties are broken deterministically.
    """
    budget = percent_of_cents(F.col("planned_cents"), budget_pct)
    if budgets is not None:
        overrides = budgets.groupBy("store_id").agg(
            F.min(budget_to_cents("store_budget")).alias("stated")
        )
        stores = lookup(stores, overrides, "store_id")
        budget = F.coalesce("stated", budget)
    orders = allocate_packs(stores.withColumn("budget_cents", non_negative(budget)))
    units = F.col("packs") * F.col("pack_size")
    expected_profit = F.col("expected_cents")
    return orders.withColumn("expected_cents", expected_cents(F.col("packs"))).select(
        *PAIR_WEEK_KEY,
        "on_hand",
        (F.col("planned_packs") * F.col("pack_size")).alias("planned_units"),
        units.alias("order_units"),
        (units * F.col("cost") / 100).alias("order_cost"),
        (expected_profit / 100).alias("expected_profit"),
        (F.col("budget_cents") / 100).alias("store_budget"),
        (
            F.rint(F.sum(expected_profit).over(Window.partitionBy("store_id"))) / 100
            + 0.0
        ).alias("store_profit"),
    )


def budget_sensitivity(
    stores: DataFrame, budget_pcts: Sequence[int] = (0, 20, 40, 60, 80, 100)
) -> DataFrame:
    """Compute chain-wide spend and expected profit per budget level from ``group_offers_by_store`` output.

    ``even_cut_profit`` is the expected profit if every order is instead prorated and rounded down to whole packs.
    """
    variants = [{"budget_pct": pct} for pct in budget_pcts]
    budget = percent_of_cents(F.col("planned_cents"), F.col("budget_pct"))
    orders = allocate_packs(
        expand_variants(stores, variants).withColumn("budget_cents", budget)
    )
    amounts = {
        "order_cost": order_cost_cents(F.col("packs")),
        "expected_profit": expected_cents(F.col("packs")),
        "even_cut_profit": expected_cents(prorated_packs(F.col("budget_pct"))),
    }
    sums = [(F.rint(total(name)) / 100).alias(name) for name in amounts]
    return aggregate_variants(
        orders.withColumns(amounts).select("budget_pct", *amounts), variants, *sums
    )
