"""End-to-end job tests on small datasets, checked against hand-computed results or a reference simulation."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest

from shelfcast.plans import backtests, forecasting, planning, profiling, quality
from shelfcast.sources.tables import Outputs
from tests.brute_force import Shelf
from tests.compare import records, read_stored_reports, values
from tests.tables import make_utc_timestamp, monday, weekly_rows, write_tables

# Unit margin of 4, unit cost of 6, 7-day shelf life and a pack size of 1.
PRODUCT_ROW = (2, 10, 10.0, 6.0, 7, 1)


def pair(
    weekly_units: list[int | None],
    product: tuple = PRODUCT_ROW,
    opening_units: int = 0,
    **overrides,
) -> dict:
    sheets = {
        "sku_catalog": [product],
        "opening_inventory": [(2, 1, 10, opening_units)],
    }
    return {
        "daily_sales": weekly_rows(weekly_units),
        "store_catalog": [(2, 1, "North", "Harbour")],
        **sheets,
        **overrides,
    }


# The baseline forecasts 1, 1, 1, 1, 6 and 8, sells 2, 1, 1, 1, 6 and 3, and wastes 5, for a profit of 26.
RISING_DEMAND = pair([2, 4, 6, 8, 10, 3], opening_units=2)

# In each of the last 12 weeks (out of sample), the baseline orders 6, sells 5 and wastes 1, for a total profit of 168.
STEADY_DEMAND = pair([5] * 25)

# Each case is (job, input tables, row filter, selected columns, expected rows).
CASES = [
    (
        backtests.stockout_runs,
        RISING_DEMAND,
        "true",
        "*",
        [(1, 10, monday(1), monday(4), 4, 3 + 5 + 7 + 4, 76)],
    ),
    (
        # A 2-week window forecasts 0, 0, 3, 5, 7 and 9. An 8-week window never fills, so only safety stock is ordered.
        backtests.policy_sensitivity,
        RISING_DEMAND,
        "window_weeks = 2 + 3 * safety_units",
        "window_weeks, sold_units, waste_units, profit",
        [(2, 20, 6, 44), (8, 12, 0, 48)],
    ),
    (
        # Weekly orders are 0, 4, 4, 4, 8 and 8 units with a pack size of 4, and 0, 2, 2, 2, 6 and 8 with a size of 2.
        backtests.pack_and_life_what_if,
        pair([2, 4, 6, 8, 10, 3], (*PRODUCT_ROW[:5], 4), opening_units=2),
        "true",
        "scenario, sold_units, waste_units, profit_gain",
        [
            ("current", 25, 5, 0),
            ("extra_week", 25, 0, 30),
            ("half_pack", 17, 5, -32),
            ("single_units", 14, 5, -44),
        ],
    ),
    (
        backtests.cap_sensitivity,
        pair([1] * 20 + [100]),
        "true",
        "cap_permille, capped_rows, demand_units, sold_units",
        [(950, 1, 12, 12), (990, 0, 111, 13), (995, 0, 111, 13), (1000, 0, 111, 13)],
    ),
    (
        backtests.loss_making_pairs,
        pair([1, 0, -2]),
        "true",
        "*",
        [(1, 10, 3, 1, 2, 4 - 12, 2, 1)],
    ),
    (
        # The target fill rate requires selling 32 of 33 units. In the week with a demand of 8,
        # a safety stock of 7 loses one sale and a safety stock of 6 loses two.
        backtests.safety_stock_for_fill_rate,
        RISING_DEMAND,
        "true",
        "*",
        [(10, 33, 7, 32, 5 + 3 + 1 + 2 + 11, 128 - 132)],
    ),
    (
        # The proposed policy stocks the sixth-lowest demand in a 13-week window: 5 until only five weeks of 5
        # remain in the window, then 9. The baseline orders 6, 7, 8, 9 and then 10.
        backtests.policy_comparison,
        pair([9] + [5] * 13 + [9] * 12),
        "true",
        "*",
        [(10, 108, 102, 8, 408 - 48, 8 * 5 + 4 * 9, 0, 304, 304 - 360)],
    ),
    (
        backtests.profit_levers,
        STEADY_DEMAND,
        "lever_rank <= 4",
        "lever_rank, scenario, profit_gain",
        [
            (1, "extra_week", 72),
            (2, "no_safety_unit", 72),
            (3, "stock_by_margin", 72),
            (4, "current", 0),
        ],
    ),
    (
        # The feed reports 9 units in the first week (after a correction) and 2 in the second. The plan stocks 5.
        planning.forward_test,
        STEADY_DEMAND
        | {
            "sales_feed": [
                (
                    index,
                    make_utc_timestamp(monday(30), index),
                    1,
                    10,
                    monday(week),
                    units,
                )
                for index, (week, units) in enumerate(
                    [(25, 1), (25, 9), (26, 2), (37, 50)]
                )
            ]
        },
        "true",
        "policy, demand_units, sold_units, waste_units, profit",
        [("baseline", 11, 8, 64, 32 - 384), ("plan", 11, 7, 53, 28 - 318)],
    ),
    (
        # Sales in the last 13 weeks total 39 units, versus 26 a year earlier.
        # Prior-year sales for the next two weeks are 5 and 2.
        planning.target_stock_plan,
        pair([2] * 13 + [5] + [2] * 38 + [3] * 13),
        f"week <= '{monday(66)}'",
        "week, recent_units, base_units, season_units, forecast, target_units",
        [(monday(65), 39, 26, 5, 7.5, 8), (monday(66), 39, 26, 2, 3, 3)],
    ),
    (
        planning.projected_market_orders,
        pair([5] * 4, (2, 10, 10.0, 6.0, 14, 12)),
        f"week <= '{monday(6)}'",
        "week, market, ordering_stores, order_units, waste_units, closing_units",
        [
            (monday(4), "Harbour", 1, 12, 0, 7),
            (monday(5), "Harbour", 0, 0, 2, 0),
            (monday(6), "Harbour", 1, 12, 0, 7),
        ],
    ),
    (
        planning.opening_stock_at_risk,
        pair([50, 3, None, 4, 3], (2, 10, 10.0, 6.0, 8, 1), opening_units=20),
        "true",
        "*",
        [(1, 10, 20, 2.5, 2, 8, 15, 90)],
    ),
    (
        # Stores 1 and 2 have surpluses of 7 and 4 units; stores 3, 4 and 5 have shortfalls of 5, 5 and 3.
        planning.store_transfer_plan,
        {
            "daily_sales": [
                (store, 10, monday(0), units)
                for store, units in [(3, 16), (4, 16), (5, 8), (6, 99)]
            ],
            "opening_inventory": [(2, 1, 10, 7), (3, 2, 10, 4)],
            "store_catalog": [
                (store, store, "North", "Harbour" if store < 6 else "harbour")
                for store in range(1, 7)
            ],
        },
        "true",
        "from_store_id, to_store_id, units",
        [(1, 3, 5), (1, 4, 2), (2, 4, 3), (2, 5, 1)],
    ),
    (
        # The baseline for offer week 1 uses weeks 0, 3, 4 and 5; the baseline for offer week 2 also includes week 6.
        planning.offer_uplift,
        pair(
            [4, 9, 6, None, 2, 2, 7],
            offer_calendar=[
                (day, 10, "Harbour", monday(0) + timedelta(day)) for day in (7, 9, 20)
            ],
        ),
        "true",
        "*",
        [(10, 2, 15, 8 / 4 + 15 / 5, 200)],
    ),
    (
        forecasting.intermittent_forecast,
        pair([4, 0, None, 14]),
        "true",
        "*",
        [(1, 10, 2, 5, 1.2, 5 / 1.2)],
    ),
    (
        forecasting.rolling_origin_errors,
        RISING_DEMAND,
        "true",
        "*",
        [(10, 1, 2, 4.5, 0.5), (10, 2, 1, 3, 3)],
    ),
    (
        forecasting.forecast_sensitivity,
        pair(list(range(1, 15))),
        "safety_units = 1",
        "window_weeks, scored_rows, mae, bias",
        [(2, 1, 0.5, -0.5), (4, 1, 1.5, -1.5), (8, 1, 3.5, -3.5), (13, 1, 6, -6)],
    ),
    (
        forecasting.seasonal_week_index,
        pair([1, None, 5]),
        "true",
        "*",
        [(10, 2, 1, 1, 0.5), (10, 3, 1, 0, 0), (10, 4, 1, 5, 2.5)],
    ),
    (
        profiling.region_market_rollup,
        pair(
            [],
            daily_sales=[
                (1, 10, monday(0), 3),
                (1, 11, monday(0), 2),
                (9, 10, monday(0), -1),
            ],
        ),
        "area_level != 'region'",
        "area_level, market, units, revenue, gross_margin, unpriced_units",
        [
            ("market", None, -1, -10, -4, 0),
            ("market", "Harbour", 5, 30, 12, 2),
            ("total", None, 4, 20, 8, 2),
        ],
    ),
    *[
        (
            profiling.pair_abc_classes,
            {
                "daily_sales": [(1, 10, None, 3), (1, 11, None, 2), (2, 10, None, 4)],
                "sku_catalog": [
                    PRODUCT_ROW,
                    (3, 11, price, 1.0, 7, 1),
                    (4, 12, 1e308, 1.0, 7, 1),
                ],
            },
            "true",
            "revenue_rank, revenue, abc_class",
            [(1, 2 * price, "A"), (2, 40, "C"), (3, 30, "C")],
        )
        for price in (1e15, 1e300)
    ],
    (
        quality.consistency_checks,
        pair(
            [3, -1, 2],
            (2, 10, 5.0, 5.0, 0, 1),
            store_catalog=[(2, 1, "North", " "), (3, 2, "North", "Harbour")],
        ),
        "failed_rows > 0",
        "*",
        [
            ("daily_sales", "negative_units", 3, 1, None),
            ("sku_catalog", "bad_shelf_life", 1, 1, 3),
            ("sku_catalog", "no_margin", 1, 1, 3),
            ("store_catalog", "missing_place", 2, 1, 3),
        ],
    ),
    (
        quality.duplicate_day_report,
        {
            "daily_sales": [
                row
                for units in ([3, 4, 1], [3, 4], [3, 7])
                for row in weekly_rows(units)
            ]
        },
        "true",
        "*",
        [
            (1, 10, monday(0), 3, 1, "identical", 3, 3, 6),
            (1, 10, monday(1), 3, 2, "conflicting", 4, 7, 4),
        ],
    ),
    (
        quality.iqr_outlier_weeks,
        pair([3, 4, 10, 11, 12, 13, 14, 20, 21]),
        "true",
        "weekly_units, low_fence, high_fence, side",
        [(3, 4, 20, "low"), (21, 4, 20, "high")],
    ),
    (
        quality.missing_week_gaps,
        {"daily_sales": [*weekly_rows([1, None, None, 0]), (2, 10, monday(4), 1)]},
        "true",
        "*",
        [
            (1, 10, monday(1), monday(2), 2, False),
            (1, 10, monday(4), monday(4), 1, True),
        ],
    ),
    (
        quality.uncatalogued_sales,
        pair(
            [],
            daily_sales=[
                (1, 11, monday(0), 2),
                (9, 11, monday(3), None),
                (9, None, None, 5),
                (1, 10, None, 1),
            ],
        ),
        "true",
        "*",
        [
            ("sku", 11, 2, 2, monday(0), monday(3)),
            ("store", 9, 2, 5, monday(3), monday(3)),
        ],
    ),
]


@pytest.mark.parametrize("case", CASES, ids=lambda case: case[0].__name__)
def test_job_returns_expected_rows(spark, tmp_path, case):
    job, tables, row_filter, columns, expected = case
    result_df = (
        job(spark, write_tables(tmp_path, **tables))
        .filter(row_filter)
        .select(*columns.split(", "))
    )
    assert values(result_df) == [pytest.approx(row) for row in expected]


def test_daily_expiry_backtest_matches_reference_simulation(spark, tmp_path):
    rng = random.Random(0)
    products = []
    sales = []
    inventory = []
    expected = []
    for sku, shelf_life_days in enumerate([1, 3, 6, 7, 8, 12, 14, 23]):
        pack_size = rng.choice([1, 4, 12])
        opening_units = rng.randrange(30)
        daily_units = [30] + [0] * 27 + [rng.randrange(-1, 5) for _ in range(84)]
        products.append((sku, sku, 10.0, 6.0, shelf_life_days, pack_size))
        inventory.append((sku, 1, sku, opening_units))
        sales += [
            (1, sku, monday(0) + timedelta(day), units)
            for day, units in enumerate(daily_units)
        ]
        expiry_days = [28 + shelf_life_days - 1] * opening_units
        for start in range(28, len(daily_units), 7):
            order = pack_size * math.ceil(
                max(1 + sum(daily_units[start - 28 : start]) / 4 - len(expiry_days), 0)
                / pack_size
            )
            expiry_days += [start + shelf_life_days - 1] * order
            available, sold = len(expiry_days), 0
            for day in range(start, start + 7):
                sold += len(expiry_days[: max(daily_units[day], 0)])
                expiry_days = [
                    expiry
                    for expiry in expiry_days[max(daily_units[day], 0) :]
                    if expiry > day
                ]
            expected.append(
                (
                    sku,
                    monday(start // 7),
                    order,
                    sold,
                    available - sold - len(expiry_days),
                    len(expiry_days),
                )
            )

    input_dir = write_tables(
        tmp_path, daily_sales=sales, sku_catalog=products, opening_inventory=inventory
    )
    ledger_df = backtests.daily_expiry_backtest(spark, input_dir)
    assert (
        values(
            ledger_df,
            "sku_id",
            "week",
            "order_units",
            "sold_units",
            "waste_units",
            "closing_units",
        )
        == expected
    )


def test_forward_profit_risk_matches_reference_bootstrap(spark, tmp_path):
    rng = np.random.default_rng(0)
    products = {10: (1, 1), 11: (2, 12), 12: (3, 6)}
    sales = {
        (store, sku): rng.integers(-1, 9, 13) for store in (1, 2) for sku in (10, 11)
    } | {(1, 12): np.full(13, 1)}
    input_dir = write_tables(
        tmp_path,
        daily_sales=[
            row
            for key, units in sales.items()
            for row in weekly_rows(units.tolist(), *key)
        ],
        sku_catalog=[
            (sku, sku, 10.0, 6.0, 7 * life_weeks, pack_size)
            for sku, (life_weeks, pack_size) in products.items()
        ],
        opening_inventory=[(index, *key, 9) for index, key in enumerate(sales)],
    )

    def simulate_profit_and_waste(sku: int, sampled_weeks: np.ndarray) -> np.ndarray:
        totals, (life_weeks, pack_size) = np.zeros(2), products[sku]
        for demand in (
            np.r_[units[-4:], units[sampled_weeks]]
            for key, units in sales.items()
            if key[1] == sku
        ):
            scenario = Shelf(
                [1 + demand[i : i + 4].mean() for i in range(12)],
                demand[4:].tolist(),
                pack_size,
                life_weeks,
                9,
            )
            totals += [
                scenario.profit(),
                sum(waste for _, _, waste, _ in scenario.weeks()),
            ]
        return totals

    result_df = planning.forward_profit_risk(spark, input_dir)
    assert values(result_df, "sku_id", "stores") == [(10, 2), (11, 2), (12, 1)]
    for row in records(result_df):
        profit, waste = np.array(
            [
                simulate_profit_and_waste(row["sku_id"], sample)
                for sample in rng.integers(13, size=(1000, 12))
            ]
        ).T
        assert abs(row["mean_profit"] - profit.mean()) <= 0.2 * profit.std()
        assert abs(row["mean_waste_units"] - waste.mean()) <= 0.2 * waste.std()
        assert (
            np.percentile(profit, 4) <= row["profit_low"] <= np.percentile(profit, 18)
        )
        assert (
            np.percentile(profit, 82) <= row["profit_high"] <= np.percentile(profit, 96)
        )


def test_validation_quarantines_incomplete_rows_and_reconciles_counts(spark, tmp_path):
    sales = [*weekly_rows([3, 4]), *weekly_rows([3, 5]), (None, 10, monday(0), None)]
    valid_df = quality.validate_daily_sales(
        spark, write_tables(tmp_path, daily_sales=sales), tmp_path
    )
    assert values(valid_df, "units", "source_rows") == [(3, 2), (9, 2)]
    assert values(
        Outputs(spark, tmp_path).table("incomplete_sales").read(), "null_columns"
    ) == [["store_id", "units"]]
    assert read_stored_reports(spark, tmp_path, "sales_rows") == [
        {"kept": 2, "merged": 2, "quarantined": 1, "read": 5}
    ]


def test_target_stock_plan_is_stored_with_parameters(spark, tmp_path):
    planning.target_stock_plan(spark, write_tables(tmp_path, **STEADY_DEMAND), tmp_path)
    stored_df = Outputs(spark, tmp_path).table("target_stock").read()
    stored_values = values(
        stored_df, "cap_quantile", "level_weeks", "season_lag_weeks", "recent_units"
    )
    assert set(stored_values) == {(0.995, 13, 52, 65)}
