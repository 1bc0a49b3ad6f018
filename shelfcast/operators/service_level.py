"""Search for the safety stock that each product needs to reach a target fill rate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.defaults import SAFETY_UNITS
from shelfcast.functions.numeric import sum_money, non_negative, all_not_null
from shelfcast.operators.frames import lookup, union_by_name
from shelfcast.operators.grids import offset_forecasts
from shelfcast.operators.ledger import fifo_ledger
from shelfcast.scratch import checkpoint

CANDIDATES_PER_PASS = 8
INITIAL_CANDIDATES = (0, 1, 2, 4, 8, 16, 24, 32)


def _evaluate_candidates(grid: DataFrame, target_pct: float) -> DataFrame:
    candidate_grid = offset_forecasts(
        grid.withColumn("safety_units", F.explode("probes")),
        F.col("safety_units") - SAFETY_UNITS,
    )
    totals = (
        fifo_ledger(candidate_grid, "safety_units")
        .groupBy("sku_id", "safety_units")
        .agg(
            F.sum(non_negative("demand_units")).alias("positive_demand"),
            F.sum("sold_units").alias("sold_units"),
            F.sum("waste_units").alias("waste_units"),
            sum_money("profit").alias("profit"),
        )
    )
    meets_target = F.col("sold_units") * 100 >= F.col("positive_demand") * target_pct
    return checkpoint(totals.withColumn("suffices", meets_target), "safety-trials")


def _next_candidates(trials: DataFrame) -> DataFrame:
    """Return the next candidates for products whose lowest passing value is not yet adjacent to a failing one."""
    search_state = trials.groupBy("sku_id").agg(
        F.min(F.when(F.col("suffices"), F.col("safety_units"))).alias("high"),
        F.collect_list("safety_units").alias("tried"),
    )
    high, low = F.col("high"), F.col("low")
    max_failing = F.array_max(
        F.filter("tried", lambda units: high.isNull() | (units < high))
    )
    steps = F.sequence(F.lit(1), F.lit(CANDIDATES_PER_PASS))
    exponential_candidates = F.transform(
        steps, lambda step: low * F.pow(2, step).cast("bigint")
    )
    interval_candidates = F.transform(
        steps,
        lambda step: low + F.ceil((high - low - 1) * step / (CANDIDATES_PER_PASS + 1)),
    )
    return (
        search_state.withColumn("low", max_failing)
        .filter(high.isNull() | (high - low > 1))
        .select(
            "sku_id",
            F.when(high.isNull(), exponential_candidates)
            .otherwise(F.array_distinct(interval_candidates))
            .alias("probes"),
        )
    )


def safety_stock_for_fill_rate(grid: DataFrame, target_pct: float = 95) -> DataFrame:
    """Find, per product, the safety units that serve ``target_pct`` of demand while one unit fewer does not.

    ``grid`` is a baseline grid with the default safety units. Each pass backtests several candidates
    at once for the products that have not converged. Candidates grow exponentially until one meets
    the target, then narrow the interval between a failing and a passing value. The search terminates
    because a large enough safety stock serves all demand.
    """
    if not 0 <= target_pct <= 100:
        raise ValueError(
            f"A fill rate lies between 0 and 100 percent, not at {target_pct}."
        )
    grid = checkpoint(
        grid.filter(all_not_null("sku_id")).drop("units", "positions"), "safety-grid"
    )
    trials = _evaluate_candidates(
        grid.withColumn(
            "probes", F.lit(list(INITIAL_CANDIDATES)).cast("array<bigint>")
        ),
        target_pct,
    )
    while not (candidates := _next_candidates(trials)).isEmpty():
        trials = union_by_name(
            [
                trials,
                _evaluate_candidates(lookup(grid, candidates, "sku_id"), target_pct),
            ]
        )
    outcome = F.struct(
        "positive_demand", "safety_units", "sold_units", "waste_units", "profit"
    )
    min_passing = (
        trials.filter("suffices")
        .groupBy("sku_id")
        .agg(F.min_by(outcome, "safety_units").alias("outcome"))
    )
    return min_passing.select("sku_id", "outcome.*")
