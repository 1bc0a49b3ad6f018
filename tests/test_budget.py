"""Tests for budget-constrained order plans against exhaustive search and a dynamic programming reference."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.cli import main
from shelfcast.operators.frames import literal_dataframe
from shelfcast.operators.knapsack import solve_bounded_knapsack
from shelfcast.plans.backtests_sql import PAIR_PARAMETERS
from shelfcast.plans.planning import budget_order_plan, budget_sensitivity
from shelfcast.plans.planning_sql import MONDAY_ORDER_PLAN
from shelfcast.sources.tables import Outputs
from tests.compare import index_by_pair, records, run_sql, load_series_by_pair, values
from tests.tables import weekly_rows, write_tables

ITEM_TYPES_STRATEGY = st.lists(
    st.tuples(st.integers(0, 12), st.integers(1, 15), st.integers(1, 6)), max_size=5
)

ORDERABLE_PAIRS_SQL = f"""
SELECT store_id, sku_id, on_hand, order_units, a.pack_size, life_weeks, price, b.cost
FROM ({MONDAY_ORDER_PLAN}) a JOIN ({PAIR_PARAMETERS}) b USING (store_id, sku_id)
WHERE a.pack_size > 0 AND b.cost >= 0"""


def solve_knapsack_gain(item_types: list[tuple], budget: int) -> int:
    costs, gains, counts = np.array(item_types, float).reshape(-1, 3).T
    quantities = solve_bounded_knapsack(costs, gains, counts.astype(np.int64), budget)
    assert (
        (quantities >= 0) & (quantities <= counts)
    ).all() and costs @ quantities <= budget
    return gains @ quantities


def compute_reference_max_gain(
    choices: list[list[tuple[int, int]]], budget: int
) -> int:
    """Return the maximum gain from one ``(cost, gain)`` option per list, by dynamic programming over the budget."""
    max_gains = np.zeros(budget + 1)
    for options in choices:
        affordable = [(cost, gain) for cost, gain in options if cost <= budget]
        max_gains = np.max(
            [
                np.append([-np.inf] * cost, max_gains[: budget + 1 - cost] + gain)
                for cost, gain in affordable
            ],
            0,
        )
    return max_gains[-1]


def cents(amount: float) -> int:
    return int((Decimal(repr(amount)) * 100).to_integral_value(ROUND_HALF_UP))


def earned(pair: dict, demands: list[float], order_units: int) -> float:
    stock = pair["on_hand"] + order_units
    price = cents(pair["price"])
    cost = cents(pair["cost"])
    units_sold = sum(min(stock, units) for units in demands)
    return (
        units_sold * (price - cost)
        - sum(max(0, stock - units * pair["life_weeks"]) for units in demands) * cost
    )


@settings(deadline=None, max_examples=300)
@given(ITEM_TYPES_STRATEGY, st.integers(0, 90))
def test_knapsack_matches_exhaustive_search(item_types, budget):
    costs, gains, _ = np.array(item_types).reshape(-1, 3).T
    selections = np.array(
        list(product(*[range(count + 1) for *_, count in item_types]))
    )
    assert (
        solve_knapsack_gain(item_types, budget)
        == (selections @ gains)[selections @ costs <= budget].max()
    )


@pytest.mark.parametrize("seed", range(20))
def test_knapsack_is_optimal_for_strongly_correlated_gains_and_costs(seed):
    rng = np.random.default_rng(seed)
    costs = rng.integers(2, rng.choice([6, 300]), 25)
    item_types = list(
        zip(
            costs,
            3 * costs + rng.integers(0, 2, 25),
            rng.integers(1, 40, 25),
            strict=True,
        )
    )
    budget = int(rng.integers(sum(cost * count for cost, _, count in item_types) // 4))
    choices = [
        [(cost * quantity, gain * quantity) for quantity in range(count + 1)]
        for cost, gain, count in item_types
    ]
    assert solve_knapsack_gain(item_types, budget) == compute_reference_max_gain(
        choices, budget
    )


def test_knapsack_scales_to_billions_of_packs():
    assert (
        solve_knapsack_gain(
            [(600, 400, 10**9), (900, 600, 10**9), (7, 1, 10**9)], 3 * 10**11 + 299
        )
        == 2 * 10**11 + 42
    )


def test_plan_maximizes_profit_within_each_store_budget(spark, data_dir):
    plan_by_pair = index_by_pair(budget_order_plan(spark, data_dir))
    series = load_series_by_pair(data_dir)
    pairs_by_store = defaultdict(list)
    for pair in run_sql(ORDERABLE_PAIRS_SQL, data_dir).to_pylist():
        pairs_by_store[pair["store_id"]].append(pair)
    assert len(plan_by_pair) == sum(map(len, pairs_by_store.values()))
    for store, pairs in pairs_by_store.items():
        budget = (
            sum(pair["order_units"] * cents(pair["cost"]) for pair in pairs) * 2 // 5
        )
        rows, choices = [plan_by_pair[store, pair["sku_id"]] for pair in pairs], []
        for pair, row in zip(pairs, rows, strict=True):
            demands = [
                max(units, 0)
                for units in [0] * 13 + series[store, pair["sku_id"]].tolist()
            ][-13:]
            order_sizes = range(0, pair["order_units"] + 1, pair["pack_size"])
            choices.append(
                [
                    (size * cents(pair["cost"]), earned(pair, demands, size))
                    for size in order_sizes
                ]
            )
            assert (row["planned_units"], row["store_budget"]) == (
                pair["order_units"],
                budget / 100,
            )
            selected_option = choices[-1][order_sizes.index(row["order_units"])]
            assert (
                row["order_cost"] * 100,
                row["expected_profit"] * 1300,
            ) == pytest.approx(selected_option)
        max_gain = compute_reference_max_gain(choices, budget)
        assert round(sum(row["order_cost"] for row in rows) * 100) <= budget
        assert round(sum(row["expected_profit"] for row in rows) * 1300) == max_gain
        assert {row["store_profit"] for row in rows} == {round(max_gain / 13) / 100}


@pytest.fixture
def three_products(tmp_path) -> str:
    """Write inputs where two stores each plan one pack of three SKUs, with (cost, profit) of (60, 66), (50, 50), (50, 50)."""
    sales_rows = [
        row
        for store in (1, 2)
        for sku in (10, 11, 12)
        for row in weekly_rows([11] * 9 + [9] * 4, store, sku)
    ]
    catalog_rows = [
        (2, 10, 12.6, 6.0, 70, 10),
        (3, 11, 10.0, 5.0, 70, 10),
        (4, 12, 10.0, 4.995, 70, 10),
    ]
    return write_tables(tmp_path, daily_sales=sales_rows, sku_catalog=catalog_rows)


def test_explicit_budget_selects_two_cheaper_packs_over_greedy_choice(
    spark, three_products
):
    budgets_df = literal_dataframe(
        spark, [{"store_id": 1, "store_budget": amount} for amount in (100.0, 500.0)]
    )
    orders_df = budget_order_plan(spark, three_products, budgets=budgets_df)
    assert values(
        orders_df.filter("order_units > 0"),
        "store_id",
        "sku_id",
        "order_cost",
        "store_budget",
    ) == [
        (1, 11, 50, 100),
        (1, 12, 50, 100),
        (2, 10, 60, 64),
    ]


def test_cli_applies_budget_options(spark, three_products, tmp_path):
    (tmp_path / "budgets.csv").write_text("store_id,store_budget\n1,-5\n2,\n")
    options = [
        "--results",
        str(tmp_path / "out"),
        "--budgets",
        str(tmp_path / "budgets.csv"),
        "--budget-pct",
        "70",
    ]
    assert main(["job", "budget_order_plan", "--input", three_products, *options]) == 0
    orders_df = Outputs(spark, tmp_path / "out").table("budget_order_plan").read()
    assert values(orders_df.groupBy("store_id", "store_budget").sum("order_cost")) == [
        (1, 0, 0),
        (2, 112, 110),
    ]


def test_profit_is_monotonic_in_budget_and_at_least_even_cut_baseline(
    spark, three_products, empty_dir
):
    rows = records(budget_sensitivity(spark, three_products).orderBy("budget_pct"))
    assert [row["order_cost"] for row in rows] == [0, 0, 120, 120, 220, 320]
    profits = [row["expected_profit"] for row in rows]
    assert (
        profits == sorted(profits)
        and [row["even_cut_profit"] for row in rows] == [0] * 5 + profits[-1:]
    )
    assert values(budget_sensitivity(spark, empty_dir), "expected_profit") == [0] * 6


def test_plan_handles_extreme_sales_and_prices(spark, tmp_path):
    sales_rows = [
        row
        for sku in (10, 11, 12)
        for row in weekly_rows([2 * 10**9] * 13, sku // 11, sku)
    ]
    catalog_rows = [
        (2, 10, 3.0, 1.0, 7, 1),
        (3, 11, 1e300, 1e15, 7, 1),
        (4, 12, 1e15, 1.0, 7, 1),
    ]
    orders_df = budget_order_plan(
        spark, write_tables(tmp_path, daily_sales=sales_rows, sku_catalog=catalog_rows)
    )
    assert values(orders_df.filter("store_id = 0"), "order_units", "store_profit") == [
        (8 * 10**8, 16 * 10**8)
    ]
    assert (
        orders_df.filter(
            "order_cost <= store_budget AND order_units BETWEEN 0 AND planned_units"
        ).count()
        == 3
    )
