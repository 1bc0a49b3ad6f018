"""Maximum achievable profit per pair with perfect knowledge of demand, found by dynamic programming.

Lots are sold FIFO, so each lot covers one contiguous interval of a pair's cumulative demand. The only
state that affects later weeks is therefore ``served``, a plan's position in that cumulative demand.
A pack that is not needed this week is better ordered next week, when it is fresher. Each week thus has
two candidate orders: round the unmet demand up to whole packs, or round it down and lose the remainder.
All plans that round down reach the same state at the end of the week, so only the most profitable is
kept. The number of plans grows by one per week regardless of the quantities, and the search is exact.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import let, evaluate_once
from shelfcast.functions.numeric import sum_money, non_negative, round_to_cents
from shelfcast.operators.ledger import fifo_ledger
from shelfcast.schemas import PAIR_KEY


def _plan_struct(served: Column, profit: Column) -> Column:
    return F.struct(served.alias("served"), profit.alias("earned"))


def _add_lot(profit: Column, start: Column, units: Column, step: Column) -> Column:
    expiry_step = step + F.col("life_weeks")
    n_weeks = F.size("weeks")

    def build_plan(sold: Column) -> Column:
        waste = F.when(expiry_step <= n_weeks, units - sold).otherwise(0.0)
        return _plan_struct(
            start + sold,
            profit + sold * (F.col("price") - F.col("cost")) - waste * F.col("cost"),
        )

    return let(
        F.least(units, F.get("demand_before", F.least(expiry_step, n_weeks)) - start),
        build_plan,
    )


def _extend_plans(plans: Column, step: Column) -> Column:
    demand_start = F.get("demand_before", step)
    demand_end = F.get("demand_before", step + 1)

    def apply_order(plan: Column, round_fn: Callable[[Column], Column]) -> Column:
        def order_from(start: Column) -> Column:
            packs = round_fn(non_negative(demand_end - start) / F.col("pack_size"))
            return let(
                packs * F.col("pack_size"),
                lambda units: _add_lot(plan["earned"], start, units, step),
            )

        return let(F.greatest(plan["served"], demand_start), order_from)

    understocked_plans = F.filter(plans, lambda plan: plan["served"] < demand_end)
    best_round_down_profit = F.array_max(
        F.transform(
            understocked_plans, lambda plan: apply_order(plan, F.floor)["earned"]
        )
    )
    return F.array_append(
        F.transform(plans, lambda plan: apply_order(plan, F.ceil)),
        _plan_struct(demand_end, best_round_down_profit),
    )


def hindsight_best_profit(grid: DataFrame) -> DataFrame:
    """Compute each pair's profit under the grid's forecasts, its optimal profit, and the difference as ``regret``.

    Pairs with a negative pack size or cost are excluded because they have no meaningful optimum.
    """
    cumulative_demand = F.aggregate(
        "demands",
        F.array(F.lit(0.0)),
        lambda acc, demand: F.array_append(
            acc, F.element_at(acc, -1) + non_negative(demand)
        ),
    )
    no_order_plan = _add_lot(F.lit(0.0), F.lit(0.0), F.col("opening_units"), F.lit(0))
    plans = F.aggregate(
        F.transform("weeks", lambda _, step: step),
        F.array(no_order_plan),
        _extend_plans,
    )
    best_profit = F.when(
        F.col("price") > F.col("cost"), F.array_max(plans["earned"])
    ).otherwise(no_order_plan["earned"])
    solved_df = (
        grid.filter((F.col("pack_size") > 0) & (F.col("cost") >= 0))
        .withColumn("demand_before", evaluate_once(cumulative_demand))
        .withColumn("best_profit", evaluate_once(round_to_cents(best_profit)))
    )
    return (
        fifo_ledger(solved_df, "best_profit")
        .groupBy(*PAIR_KEY)
        .agg(
            sum_money("profit").alias("baseline_profit"),
            F.max("best_profit").alias("best_profit"),
        )
        .withColumn(
            "regret", round_to_cents(F.col("best_profit") - F.col("baseline_profit"))
        )
    )
