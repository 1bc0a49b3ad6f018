"""Allocate one chain-wide purchasing budget across stores to maximize expected profit.

This is a greedy knapsack: packs from all stores are bought in ascending order of cost per unit of gain
until one exceeds the remaining budget. Adding the affordable fraction of that pack gives an upper bound
on the optimum, so the optimality gap is less than one pack's gain, regardless of the number of stores.

The tiers from ``budget.pair_offers`` are ranked with a distributed sort, so no store or product has to
fit in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import clamp, non_negative, total
from shelfcast.operators import budget
from shelfcast.operators.frames import aggregate_variants, lookup
from shelfcast.operators.ranking import with_running_totals
from shelfcast.schemas import PAIR_KEY, PAIR_WEEK_KEY
from shelfcast.scratch import checkpoint


def _allocate_packs(offers: DataFrame, budget_cents: float) -> DataFrame:
    """Add the ``packs`` to order and ``missed``, the prorated gain of the first pack that exceeds the budget."""
    tiers = offers.select(
        *PAIR_KEY, F.posexplode("tiers").alias("place", "tier")
    ).select(*PAIR_KEY, "place", "tier.*")
    packs = F.col("packs")
    cost = F.col("cost")
    gain = F.col("gain")
    ranked_df = with_running_totals(
        tiers, [cost / gain, *map(F.col, (*PAIR_KEY, "place"))], {"spent": packs * cost}
    )
    remaining_cents = budget_cents - (F.col("spent") - packs * cost)
    affordable_packs = F.when(
        cost > 0, clamp(remaining_cents / cost, 0, packs)
    ).otherwise(packs)
    allocations = ranked_df.filter(affordable_packs > 0).groupBy(*PAIR_KEY)
    allocations = allocations.agg(
        F.sum(F.floor(affordable_packs)).alias("packs"),
        F.sum(affordable_packs % 1 * gain).alias("missed"),
    )
    return lookup(offers.drop("tiers"), allocations, *PAIR_KEY).fillna(
        0, ["packs", "missed"]
    )


def _resolve_chain_budget_cents(
    offers: DataFrame, budget_pct: int, chain_budget: float | None = None
) -> float:
    default_cents = budget.percent_of_cents(
        total(budget.order_cost_cents(F.col("planned_packs"))), budget_pct
    )
    return offers.select(
        non_negative(
            F.coalesce(budget.budget_to_cents(F.lit(chain_budget)), default_cents)
        )
    ).first()[0]


def allocate_pooled_budget(
    offers: DataFrame,
    budget_pct: int = budget.BUDGET_PCT,
    chain_budget: float | None = None,
) -> DataFrame:
    """Compute each pair's order from ``budget.pair_offers`` under one budget shared by all stores.

    The budget is ``chain_budget`` if given, otherwise ``budget_pct`` of the planned cost rounded down to
    cents. A negative budget is treated as 0. Orders never exceed the plan, unprofitable packs are not
    bought, and pairs with no order are kept. Ties are broken by lowest store id, then product id.
    ``store_budget`` is the amount allocated to the store. ``missed_profit`` is positive on at most one
    row, and is an upper bound on the additional profit of any other allocation.
    """
    offers = checkpoint(offers, "pair-offers")
    orders = _allocate_packs(
        offers, _resolve_chain_budget_cents(offers, budget_pct, chain_budget)
    )
    packs = F.col("packs")
    pack_size = F.col("pack_size")
    return orders.select(
        *PAIR_WEEK_KEY,
        "on_hand",
        (F.col("planned_packs") * pack_size).alias("planned_units"),
        (packs * pack_size).alias("order_units"),
        (budget.order_cost_cents(packs) / 100).alias("order_cost"),
        (budget.expected_cents(packs) / 100).alias("expected_profit"),
        (
            F.sum(budget.order_cost_cents(packs)).over(Window.partitionBy("store_id"))
            / 100
        ).alias("store_budget"),
        (F.col("missed") / budget.DEMAND_WEEKS / 100).alias("missed_profit"),
    )


def forward_test(
    store_offers: DataFrame, actuals: DataFrame, budget_pct: int = budget.BUDGET_PCT
) -> DataFrame:
    """Compare chain-wide totals for the full plan and three budget-cutting methods.

    ``store_offers`` is the output of ``budget.group_offers_by_store``.

    ``expected_profit`` is in-sample, and therefore optimistic: it uses the weeks the orders were optimized on.
    ``realized_profit`` applies the same calculation to the order week's units in the weekly table
    ``actuals``, where missing or negative units count as zero demand.
    """
    store_offers = store_offers.withColumn(
        "budget_cents", budget.percent_of_cents(F.col("planned_cents"), budget_pct)
    )
    offers = checkpoint(
        budget.allocate_packs(store_offers).withColumnRenamed("packs", "store_packs"),
        "pair-offers",
    )
    orders = lookup(
        _allocate_packs(offers, _resolve_chain_budget_cents(offers, budget_pct)),
        actuals,
        *PAIR_WEEK_KEY,
    )
    packs_by_method = {
        "full plan": F.col("planned_packs"),
        "even cut": budget.prorated_packs(budget_pct),
        "store budgets": F.col("store_packs"),
        "pooled budget": F.col("packs"),
    }

    def build_metrics(method: str, packs: Column) -> Column:
        return F.struct(
            F.lit(method).alias("method"),
            budget.order_cost_cents(packs).alias("order_cost"),
            budget.expected_cents(packs).alias("expected_profit"),
            budget.realized_profit_cents(packs, non_negative("weekly_units")).alias(
                "realized_profit"
            ),
        )

    metrics_df = orders.select(
        F.inline(F.array(*[build_metrics(*item) for item in packs_by_method.items()]))
    )
    sums = [(F.rint(total(name)) / 100).alias(name) for name in metrics_df.columns[1:]]
    return aggregate_variants(
        metrics_df, [{"method": method} for method in packs_by_method], *sums
    )
