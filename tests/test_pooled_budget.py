"""Test the pooled budget plan against dynamic programming, and its forward test against a pure Python reference."""

import random
from itertools import product

import pytest

from shelfcast.cli import main
from shelfcast.plans.derived import Chain
from shelfcast.plans.planning import (
    budget_forward_test,
    budget_order_plan,
    pooled_budget_plan,
)
from shelfcast.scratch import scratch_scope
from shelfcast.sources.tables import Outputs
from tests.compare import index_by_pair, run_sql, load_series_by_pair, values
from tests.tables import weekly_rows, write_tables
from tests.test_budget import (
    ORDERABLE_PAIRS_SQL,
    compute_reference_max_gain,
    cents,
    earned,
)


def test_plan_is_within_reported_missed_profit_of_optimum(spark, tmp_path):
    rng = random.Random(2)
    pairs = list(product(range(6), range(8)))
    input_dir = write_tables(
        tmp_path,
        daily_sales=[
            row
            for pair in pairs
            for row in weekly_rows(rng.choices(range(-1, 9), k=14), *pair)
        ],
        sku_catalog=[
            (sku, sku, rng.choice([0.5, 1.5]), sku / 10, 7 + 7 * (sku % 2), 1 + sku % 3)
            for sku in range(8)
        ],
        opening_inventory=[
            (row_id, *pair, rng.randrange(3)) for row_id, pair in enumerate(pairs)
        ],
    )
    rows = index_by_pair(pooled_budget_plan(spark, input_dir, budget_pct=30)).values()
    series = load_series_by_pair(input_dir)
    choices = []
    for plan in run_sql(ORDERABLE_PAIRS_SQL, input_dir).to_pylist():
        demands = series[plan["store_id"], plan["sku_id"]].clip(0)[-13:]
        orders = range(0, plan["order_units"] + 1, plan["pack_size"])
        choices.append(
            [
                (order * cents(plan["cost"]), earned(plan, demands, order))
                for order in orders
            ]
        )
    budget = sum(options[-1][0] for options in choices) * 30 // 100
    profit, missed_profit = (
        1300 * sum(row[name] for row in rows)
        for name in ("expected_profit", "missed_profit")
    )
    total_cost = sum(cents(row["order_cost"]) for row in rows)
    assert (
        len(rows) == len(pairs) and sum(row["missed_profit"] > 0 for row in rows) == 1
    )
    assert total_cost <= budget and profit == pytest.approx(
        compute_reference_max_gain(choices, total_cost)
    )
    assert compute_reference_max_gain(choices, budget) <= profit + missed_profit


def test_explicit_budget_funds_most_profitable_packs_and_breaks_ties_by_store_id(
    spark, tmp_path, configured
):
    # Disable partition coalescing so that the ranking spans multiple tasks.
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    input_dir = write_tables(
        tmp_path / "in",
        daily_sales=[
            row
            for pair in product(range(40), range(3))
            for row in weekly_rows([4] * 13, *pair)
        ],
        sku_catalog=[(sku, sku, 4.0 - sku, 1.0, 7, 2) for sku in range(3)],
    )
    cli_args = ["--chain-budget", "263", "--results", str(tmp_path / "out")]
    assert main(["job", "pooled_budget_plan", "--input", input_dir, *cli_args]) == 0

    result_df = Outputs(spark, tmp_path / "out").table("pooled_budget_plan").read()
    orders = [
        units for *_, units in values(result_df, "sku_id", "store_id", "order_units")
    ]
    assert orders == [4] * 40 + [*[4] * 25, 2, *[0] * 14] + [0] * 40
    assert values(result_df.filter("sku_id = 0"), "store_id", "store_budget") == list(
        enumerate([8] * 25 + [6] + [4] * 14)
    )
    assert values(
        result_df.filter("missed_profit > 0"), "store_id", "sku_id", "missed_profit"
    ) == [(25, 1, 2.0)]


def test_forward_test_matches_per_pair_reference(spark, data_dir):
    with scratch_scope(spark):
        result = values(budget_forward_test(spark, data_dir))
        per_store, pooled = (
            index_by_pair(job(spark, data_dir))
            for job in (budget_order_plan, pooled_budget_plan)
        )
    feed_rows = values(
        Chain(spark, data_dir).feed_weekly, "store_id", "sku_id", "week", "weekly_units"
    )
    actual_units = {row[:3]: row[3] for row in feed_rows}
    series = load_series_by_pair(data_dir)
    totals = {
        method: [0, 0, 0]
        for method in ("even cut", "full plan", "pooled budget", "store budgets")
    }
    for plan in run_sql(ORDERABLE_PAIRS_SQL, data_dir).to_pylist():
        pair = (plan["store_id"], plan["sku_id"])
        planned = plan["order_units"]
        pack_size = plan["pack_size"]
        history = [*[0] * 13, *series[pair].clip(0)][-13:]
        realized = max(actual_units.get((*pair, per_store[pair]["week"])) or 0, 0)
        orders = (
            planned * 40 // (100 * pack_size) * pack_size,
            planned,
            pooled[pair]["order_units"],
            per_store[pair]["order_units"],
        )
        for sums, order in zip(totals.values(), orders, strict=True):
            sums[0] += order * cents(plan["cost"]) / 100
            sums[1] += earned(plan, history, order) / 1300
            sums[2] += earned(plan, [realized], order) / 100
    assert result == [
        pytest.approx((method, *sums), abs=0.006) for method, sums in totals.items()
    ]
