"""Scenario and sensitivity analysis for the backtest.

Each pair's row is expanded into variants after the shuffles, so all variants share one scan of the sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.defaults import SAFETY_UNITS
from shelfcast.functions.arrays import moving_forecast, value_at
from shelfcast.functions.numeric import clamp, round_to_cents, total
from shelfcast.operators.frames import (
    aggregate_variants,
    expand_variants,
    lookup,
    union_by_name,
)
from shelfcast.operators.grids import (
    demand_grid,
    expand_policies,
    expand_scenarios,
    offset_forecasts,
)
from shelfcast.operators.ledger import backtest_kpis, fifo_ledger, kpi_aggregates
from shelfcast.operators.outliers import product_statistics
from shelfcast.operators.quantiles import quantile, sum_above_quantile
from shelfcast.operators.series import apply_cap, explode_histories
from shelfcast.scratch import checkpoint
from shelfcast.settings import DEFAULT_SETTINGS, Settings


def policy_sensitivity(
    grid: DataFrame,
    windows: Sequence[int] = (2, 4, 8),
    safety_units: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Compute a baseline grid's KPIs for each combination of forecast window and safety units."""

    def moving_averages(window: int) -> Column:
        return F.transform(
            "positions",
            lambda index: moving_forecast(F.col("units"), index, window, 0.0),
        )

    window_grid = expand_scenarios(
        grid,
        "window_weeks",
        {window: {"forecasts": moving_averages(window)} for window in windows},
    )
    variant_grid = window_grid.withColumn(
        "safety_units", F.explode(F.lit(list(safety_units)))
    )
    grid = offset_forecasts(variant_grid, F.col("safety_units"))
    variants = [
        {"window_weeks": window, "safety_units": units}
        for window in windows
        for units in safety_units
    ]
    return aggregate_variants(
        fifo_ledger(grid, "window_weeks", "safety_units"), variants, *kpi_aggregates()
    )


def cap_sensitivity(
    pairs: DataFrame,
    weeks: DataFrame,
    permilles: Sequence[int] = (950, 990, 995, 1000),
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the KPIs and the number of capped weekly rows for each cap quantile, given in thousandths.

    ``pairs`` holds uncapped histories with their parameters.
    """
    caps = product_statistics(
        explode_histories(pairs),
        caps=F.array(*[quantile(permille / 1000) for permille in permilles]),
        lowered=F.array(
            *[sum_above_quantile(permille / 1000) for permille in permilles]
        ),
    )
    caps = checkpoint(caps, "caps")
    variants = [
        {"cap_permille": permille, "variant": index}
        for index, permille in enumerate(permilles)
    ]
    pairs_with_cap = expand_variants(
        lookup(pairs, caps, "sku_id"), variants
    ).withColumn("cap", F.get("caps", "variant"))
    ledger = fifo_ledger(
        demand_grid(
            apply_cap(pairs_with_cap), weeks, settings.window, settings.safety_units
        ),
        *variants[0],
    )
    capped_counts = expand_variants(caps, variants).select(
        *variants[0], F.get("lowered", "variant").alias("capped_rows")
    )
    kpis = aggregate_variants(
        union_by_name([ledger, capped_counts]),
        variants,
        total("capped_rows").alias("capped_rows"),
        *kpi_aggregates(),
    )
    return kpis.drop("variant")


def evaluate_scenarios(
    grid: DataFrame, scenarios: dict[str, dict[str, Column]]
) -> DataFrame:
    """Compute KPIs and the profit gain over the 'current' grid per product and scenario (see ``expand_scenarios``)."""
    ledger = fifo_ledger(
        expand_scenarios(grid, "scenario", {"current": {}, **scenarios}), "scenario"
    )
    current_profit = F.max(
        F.when(F.col("scenario") == "current", F.col("profit"))
    ).over(Window.partitionBy("sku_id"))
    kpis = backtest_kpis(ledger, "scenario", "sku_id")
    return kpis.withColumn(
        "profit_gain", round_to_cents(F.col("profit") - current_profit)
    )


def _supply_scenarios() -> dict[str, dict[str, Column]]:
    return {
        "single_units": {"pack_size": F.lit(1)},
        "half_pack": {
            "pack_size": F.greatest(F.ceil(F.col("pack_size") / 2), F.lit(1))
        },
        "extra_week": {"life_weeks": F.col("life_weeks") + 1},
    }


def pack_and_life_what_if(grid: DataFrame) -> DataFrame:
    """Run ``evaluate_scenarios`` for single units, half packs and one extra week of shelf life."""
    return evaluate_scenarios(grid, _supply_scenarios())


def _newsvendor_forecasts(lookback: int) -> Column:
    price = F.col("price")
    critical_ratio = clamp(F.when(price > 0, (price - F.col("cost")) / price), 0.0, 1.0)
    quantile_index = F.floor(critical_ratio * (lookback - 1) + 0.5).cast("int")

    def forecast_at(index: Column) -> Column:
        lookback_indexes = F.sequence(index - lookback, index - 1)
        return F.get(
            F.sort_array(F.transform(lookback_indexes, lambda i: value_at("units", i))),
            quantile_index,
        )

    return F.transform("positions", forecast_at)


def compare_policies(
    grid: DataFrame, by: str = "sku_id", lookback: int = 13
) -> DataFrame:
    """Compare the baseline with a proposed newsvendor policy on a leak-free grid, grouped by ``by``.

    The proposal stocks up to a quantile of the last ``lookback`` weeks. The quantile is the critical ratio
    (margin / price), at which the expected profit of one more unit equals its expected waste cost.
    """
    policies = {
        "baseline": F.col("forecasts"),
        "proposal": _newsvendor_forecasts(lookback),
    }
    kpis = backtest_kpis(
        fifo_ledger(expand_policies(grid, **policies), "policy"), by, "policy"
    )
    metrics = {"sold": "sold_units", "waste": "waste_units", "profit": "profit"}
    pivot_columns = [
        F.max(F.when(F.col("policy") == policy, F.col(column))).alias(
            f"{policy}_{name}"
        )
        for policy in policies
        for name, column in metrics.items()
    ]
    comparison = kpis.groupBy(by).agg(
        F.max("demand_units").alias("demand_units"), *pivot_columns
    )
    return comparison.withColumn(
        "profit_gain",
        round_to_cents(F.col("proposal_profit") - F.col("baseline_profit")),
    )


def profit_levers(
    grid: DataFrame, lookback: int = 13, safety_units: float = SAFETY_UNITS
) -> DataFrame:
    """Compute per-product KPIs and profit gain for each single change to the baseline policy, on a leak-free grid.

    ``lever_rank`` ranks a product's scenarios by descending profit gain; 'current' is the unchanged baseline.
    """
    forecasts = F.col("forecasts")
    scenarios = {
        **_supply_scenarios(),
        "no_safety_unit": {
            "forecasts": F.transform(forecasts, lambda units: units - safety_units)
        },
        "pause_when_idle": {
            "forecasts": F.transform(
                forecasts,
                lambda units: F.when(units > safety_units, units).otherwise(0.0),
            )
        },
        "stock_by_margin": {"forecasts": _newsvendor_forecasts(lookback)},
    }
    rank_window = Window.partitionBy("sku_id").orderBy(
        F.desc("profit_gain"), F.col("scenario") != "current", "scenario"
    )
    return evaluate_scenarios(grid, scenarios).withColumn(
        "lever_rank", F.row_number().over(rank_window)
    )
