"""Test short-supply allocation against exhaustive search and a hand-computed example."""

import random
from itertools import product

import pytest

from shelfcast.cli import main
from shelfcast.plans.planning import short_supply_allocation
from shelfcast.sources.tables import Outputs
from tests.compare import index_by_pair, run_sql, load_series_by_pair, values
from tests.tables import weekly_rows, write_tables
from tests.test_budget import ORDERABLE_PAIRS_SQL, earned


def test_allocation_maximizes_expected_profit(spark, tmp_path):
    rng = random.Random(1)
    pairs = list(product(range(4), range(12)))
    input_dir = write_tables(
        tmp_path,
        daily_sales=[
            row
            for pair in pairs
            for row in weekly_rows(rng.choices(range(-1, 9), k=14), *pair)
        ],
        sku_catalog=[
            (sku, sku, rng.choice([0.5, 1.5, 4.0]), 1.0, 7 + 7 * (sku % 2), 1 + sku % 3)
            for sku in range(12)
        ],
        opening_inventory=[
            (row_id, *pair, rng.randrange(3)) for row_id, pair in enumerate(pairs)
        ],
    )
    result = index_by_pair(short_supply_allocation(spark, input_dir, supply_pct=35))
    series = load_series_by_pair(input_dir)
    plans = run_sql(ORDERABLE_PAIRS_SQL, input_dir).to_pylist()
    assert len(result) == len(plans) == len(pairs)
    for sku in range(12):
        sku_plans = [plan for plan in plans if plan["sku_id"] == sku]
        rows, pack_size, choices = (
            [result[plan["store_id"], sku] for plan in sku_plans],
            sku_plans[0]["pack_size"],
            [],
        )
        for plan in sku_plans:
            demands = series[plan["store_id"], sku].clip(0)[-13:]
            choices.append(
                [
                    (order, earned(plan, demands, order))
                    for order in range(0, plan["order_units"] + 1, pack_size)
                ]
            )
        totals = [
            tuple(map(sum, zip(*allocation, strict=True)))
            for allocation in product(*choices)
        ]
        supply = (
            sum(plan["order_units"] for plan in sku_plans)
            * 35
            // (100 * pack_size)
            * pack_size
        )
        best, best_with_extra_pack = (
            max(gain for units, gain in totals if units <= limit)
            for limit in (supply, supply + pack_size)
        )
        assert (
            sum(row["order_units"] for row in rows) <= supply == rows[0]["supply_units"]
        )
        assert sum(row["expected_profit"] for row in rows) * 1300 == pytest.approx(best)
        assert rows[0]["next_pack_profit"] * 1300 == pytest.approx(
            best_with_extra_pack - best
        )


def test_explicit_supplies_round_down_to_whole_packs_and_ties_break_by_store_id(
    spark, tmp_path, configured
):
    # Disable partition coalescing so that the store ranking for a single SKU spans multiple tasks.
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    input_dir = write_tables(
        tmp_path / "in",
        daily_sales=[
            row
            for pair in product(range(40), range(4))
            for row in weekly_rows([4] * 13, *pair)
        ],
        sku_catalog=[(sku, sku, 3.0, 1.0, 7, 2) for sku in range(4)],
    )
    supplies_path = tmp_path / "supplies.csv"
    supplies_path.write_text(
        "sku_id,supply_units\n0,500\n0,103\n1,-6\n2,9000\n3,\n77,8\n"
    )
    cli_args = [
        "--supplies",
        str(supplies_path),
        "--supply-pct",
        "10",
        "--results",
        str(tmp_path / "out"),
    ]
    assert (
        main(["job", "short_supply_allocation", "--input", input_dir, *cli_args]) == 0
    )

    result_df = Outputs(spark, tmp_path / "out").table("short_supply_allocation").read()
    orders = [
        units for *_, units in values(result_df, "sku_id", "store_id", "order_units")
    ]
    assert orders == [*[4] * 25, 2, *[0] * 14] + [0] * 40 + [4] * 40 + [
        *[4] * 6,
        *[0] * 34,
    ]
    sku_rows = values(
        result_df.select("sku_id", "supply_units", "next_pack_profit").distinct()
    )
    assert sku_rows == [(0, 102, 4.0), (1, 0, 4.0), (2, 9000, 0.0), (3, 24, 4.0)]
