import random
from dataclasses import replace

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shelfcast.operators.hindsight import hindsight_best_profit
from shelfcast.operators.ledger import backtest_kpis, fifo_ledger, trace_lots
from shelfcast.operators.service_level import safety_stock_for_fill_rate
from shelfcast.plans import backtests
from tests.brute_force import Shelf, make_grid
from tests.compare import by_week, records, values
from tests.tables import weekly_rows, write_tables

MOVEMENT_COLUMNS = ("order_units", "sold_units", "waste_units", "closing_units")
TWO_WEEK_LIFE_SCENARIO = Shelf(
    [5, 5, 5, 7.25, 9, 1],
    [3, 2, 8, 4, 9, 0],
    pack_size=6,
    life_weeks=2,
    opening_units=10,
)


@st.composite
def shelves(draw):
    num_weeks = draw(st.integers(1, 12))
    return Shelf(
        forecasts=[
            quarter_units / 4
            for quarter_units in draw(
                st.lists(st.integers(-8, 120), min_size=num_weeks, max_size=num_weeks)
            )
        ],
        demands=draw(
            st.lists(st.integers(-3, 30), min_size=num_weeks, max_size=num_weeks)
        ),
        pack_size=draw(st.sampled_from([-3, 1, 2, 6, 24])),
        life_weeks=draw(st.integers(1, 14)),
        opening_units=draw(st.integers(0, 60)),
    )


@pytest.mark.parametrize(
    ("shelf", "expected"),
    [
        (
            TWO_WEEK_LIFE_SCENARIO,
            [
                (0, 3, 0, 7, 12),
                (0, 2, 5, 0, -22),
                (6, 6, 0, 0, 24),
                (12, 4, 0, 8, 16),
                (6, 9, 0, 5, 36),
                (0, 0, 5, 0, -30),
            ],
        ),
        (
            Shelf([5, 1, 4], [2, 0, 9], pack_size=4, opening_units=3),
            [(4, 2, 5, 0, -22), (4, 0, 4, 0, -24), (4, 4, 0, 0, 16)],
        ),
        (
            Shelf(
                [6, 10, 3, 3], [1, 2, 1, 4], pack_size=5, life_weeks=3, opening_units=4
            ),
            [(5, 1, 0, 8, 4), (5, 2, 0, 11, 8), (0, 1, 5, 5, -26), (0, 4, 1, 0, 10)],
        ),
        (
            Shelf([2.25, 1, -1], [2, -3, 2], price=0.0, cost=0.0),
            [(3, 2, 1, 0, 0), (1, 0, 1, 0, 0), (0, 0, 0, 0, 0)],
        ),
    ],
    ids=[
        "opening stock expires",
        "nothing carries over",
        "three live lots",
        "negative demand and forecast",
    ],
)
def test_ledger_matches_hand_computed_cases(spark, shelf, expected):
    rows = values(
        fifo_ledger(make_grid(spark, [shelf])), "week", *MOVEMENT_COLUMNS, "profit"
    )
    assert [row[1:] for row in rows] == expected


def test_fill_rate_is_a_ratio_of_totals(spark):
    assert values(
        backtest_kpis(fifo_ledger(make_grid(spark, [TWO_WEEK_LIFE_SCENARIO])))
    ) == [(26, 24, 10, 36, 100 * 24 / 26)]


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(shelves(), min_size=40, max_size=40))
def test_ledger_and_lots_match_unit_level_simulation(spark, scenarios):
    grid_df = make_grid(spark, scenarios)
    ledger = values(fifo_ledger(grid_df), "store_id", "week", *MOVEMENT_COLUMNS)
    lots = records(trace_lots(grid_df))
    for store_id, scenario in enumerate(scenarios):
        expected_weeks = scenario.weeks()
        assert [row[2:] for row in ledger if row[0] == store_id] == expected_weeks
        ordered, sold, waste, _ = map(sum, zip(*expected_weeks, strict=True))
        store_lots = [lot for lot in lots if lot["store_id"] == store_id]
        totals = [
            sum(lot[column] for lot in store_lots)
            for column in ("received_units", "sold_units", "waste_units", "left_units")
        ]
        assert totals == [
            scenario.opening_units + ordered,
            sold,
            waste,
            expected_weeks[-1][-1],
        ]


def test_hindsight_profit_matches_brute_force_optimum(spark):
    rng = random.Random(1)
    scenarios = [
        Shelf(
            forecasts=[3] * 4,
            demands=[rng.choice([-1, 0, 1, 2, 3, 5, 7]) for _ in range(4)],
            pack_size=rng.choice([2, 3, 4, 6, 12]),
            life_weeks=rng.randint(1, 5),
            opening_units=rng.choice([0, 0, 1, 4, 30]),
            price=rng.choice([-1.0, 5.0, 6.0, 7.0, 10.0, 40.0]),
            cost=rng.choice([0.0, 6.0, 6.0]),
        )
        for _ in range(300)
    ]
    scenarios += [
        Shelf(
            [3] * 7,
            [rng.randint(0, 4) for _ in range(7)],
            pack_size=6,
            life_weeks=life_weeks,
        )
        for life_weeks in (2, 2, 3, 3, 4)
    ]
    actual = values(
        hindsight_best_profit(make_grid(spark, scenarios)),
        "store_id",
        "baseline_profit",
        "best_profit",
    )
    assert actual == [
        (store_id, scenario.profit(), scenario.best_profit())
        for store_id, scenario in enumerate(scenarios)
    ]


def test_hindsight_scales_to_large_quantities(spark):
    scenario = Shelf([0] * 12, [10**9 + 1] * 12, pack_size=10, price=2.0, cost=1.0)
    assert values(
        hindsight_best_profit(make_grid(spark, [scenario])), "best_profit"
    ) == [12 * 10**9]


def test_hindsight_covers_valid_pairs_with_non_negative_regret(spark, data_dir):
    rows = records(backtests.hindsight_best_profit(spark, data_dir))
    assert (
        len(rows)
        == backtests.pair_parameters(spark, data_dir)
        .filter("pack_size > 0 AND cost >= 0")
        .count()
    )
    assert all(row["regret"] >= 0 for row in rows)


def test_safety_stock_is_minimum_that_meets_target_fill_rate(spark):
    rng = random.Random(2)
    demand_scales = [0, 1, 3, 9, 20, 50, 200, 12_000]
    scenarios = [
        Shelf(
            [rng.randint(1, 4) for _ in range(6)],
            [rng.randint(-1, scale) for _ in range(6)],
            rng.choice([-2, 1, 6]),
            rng.randint(1, 3),
        )
        for _ in range(3)
        for scale in demand_scales
    ]

    def simulate_sold_units(sku_id, safety_units):
        adjusted_scenarios = [
            replace(
                scenario,
                forecasts=[units + safety_units - 1 for units in scenario.forecasts],
            )
            for scenario in scenarios[sku_id :: len(demand_scales)]
        ]
        return sum(
            week[1] for scenario in adjusted_scenarios for week in scenario.weeks()
        )

    rows = records(
        safety_stock_for_fill_rate(
            make_grid(spark, scenarios, products=len(demand_scales))
        )
    )
    assert sorted(row["sku_id"] for row in rows) == list(range(len(demand_scales)))
    for row in rows:
        target_units, safety_units = 0.95 * row["positive_demand"], row["safety_units"]
        assert (
            row["sold_units"]
            == simulate_sold_units(row["sku_id"], safety_units)
            >= target_units
        )
        assert (
            safety_units == 0
            or simulate_sold_units(row["sku_id"], safety_units - 1) < target_units
        )


def test_safety_stock_search_handles_empty_tables(spark, empty_dir):
    assert backtests.safety_stock_for_fill_rate(spark, empty_dir).isEmpty()


def test_leak_free_orders_ignore_current_and_future_sales(spark, tmp_path):
    units = [4, 9, 6, 5, 7, 3, 8, 6, 5, None, 7, 4, 6, 9, 5, 6]
    orders = []
    for name, sales in [("usual", units), ("surge", [*units[:10], *[500] * 6])]:
        input_dir = write_tables(tmp_path / name, daily_sales=weekly_rows(sales))
        orders.append(
            by_week(backtests.leak_free_backtest(spark, input_dir), "order_units")
        )
    assert orders[0][:7] == orders[1][:7]
    assert orders[0][7:] != orders[1][7:]
