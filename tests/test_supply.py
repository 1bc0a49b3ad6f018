"""Check supply failure statistics against hand-computed values and itemsets against brute-force enumeration."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from shelfcast.operators.itemsets import find_closed_itemsets
from shelfcast.operators.outages import refill_outlook
from shelfcast.plans.supply import (
    joint_stockout_sets,
    refill_outlook_errors,
    supply_failure_durations,
)
from tests.compare import values
from tests.tables import make_utc_timestamp, monday, write_tables


def audits(*counts: tuple) -> list[tuple]:
    """Build audit rows from ``(store, sku, day, units)`` tuples, with sequential IDs and timestamps at 20:00 UTC."""
    return [
        (
            audit_id,
            make_utc_timestamp(monday(0) + timedelta(day), 20),
            store,
            sku,
            units,
        )
        for audit_id, (store, sku, day, units) in enumerate(counts)
    ]


def test_failure_durations_match_hand_computed_values(spark, tmp_path):
    audit_rows = audits(
        *[
            (1, 10, 0, 0),
            (1, 10, 7, 0),
            (1, 10, 14, -2),
        ],  # A sale ends the stockout after 10 days; the next is censored.
        *[
            (2, 10, 0, 5),
            (2, 10, 0, 0),
            (2, 10, 10, 0),
        ],  # The recount takes precedence; censored at 10 days.
        *[
            (3, 10, 0, 0),
            (3, 10, 200, 4),
        ],  # Ended by an audit, not by the return or the zero-unit day.
        *[
            (1, 11, 0, 0),
            (1, 11, 7, 0),
        ],  # A same-day sale overrides the first audit; another comes 3 days after the second.
        *[(4, 10, 0, None), (None, 10, 0, 0), (4, None, 0, 0)],
    )
    sales = [
        (1, 10, 10, 1),
        (3, 10, 5, -1),
        (3, 10, 6, 0),
        (1, 11, 0, 2),
        (1, 11, 0, -2),
        (1, 11, 10, 1),
    ]
    daily_rows = [
        (store, sku, monday(0) + timedelta(day), units)
        for store, sku, day, units in sales
    ]
    survival_df = supply_failure_durations(
        spark,
        write_tables(tmp_path, shelf_audits=audit_rows * 2, daily_sales=daily_rows * 2),
    )
    expected = [
        (None, 0, 5, 0, 1, 1),
        (None, 3, 4, 1, 0, 3 / 4),
        (None, 10, 3, 1, 1, 1 / 2),
        (None, 200, 1, 1, 0, 0),
        (10, 0, 4, 0, 1, 1),
        (10, 10, 3, 1, 1, 2 / 3),
        (10, 200, 1, 1, 0, 0),
        (11, 3, 1, 1, 0, 0),
    ]
    assert values(survival_df) == [pytest.approx(row) for row in expected]


def test_refill_outlook_matches_hand_computed_values(spark):
    stockouts = [
        (10, 1, True),
        (10, 2, False),
        (10, 4, True),
        (10, 12, True),
        (11, 2, False),
        (11, 40, False),
    ]
    rows = [
        (store, sku, monday(0), days, ended)
        for store, (sku, days, ended) in enumerate(stockouts)
    ]
    failures_df = spark.createDataFrame(
        rows, "store_id bigint, sku_id bigint, first_day date, days int, ended boolean"
    )
    actual = values(
        refill_outlook(failures_df, horizon_days=10, min_precedents=2).drop(
            "sku_id", "first_day", "days"
        )
    )
    # After their second day, the three longer failures stayed out of stock for 1, 9 and all of the next 10 days.
    assert actual == [
        pytest.approx((1, "product", 2, 1 / 2, 1, (1 + 9) / 2)),
        pytest.approx((4, "all products", 3, 1 / 3, 2 / 3, (1 + 9 + 10) / 3)),
        (5, None, None, None, None, None),
    ]


def test_holdout_failures_are_scored_with_survival_curves_censored_at_cutoff(
    spark, tmp_path
):
    audit_rows = audits(
        *[
            (1, 10, 0, 0),
            (1, 10, 3, 5),
            (2, 10, 0, 0),
            (2, 10, 20, 5),
        ],  # Half end within a week, all within four.
        *[
            (3, 10, 90, 0),
            (3, 10, 150, 5),
        ],  # Ends after the day-100 cutoff, so its end must not leak into training.
        *[(4, 10, 110, 0), (4, 10, 112, 5)],
        *[
            (5, 10, 110, 0),
            (5, 10, 140, 5),
        ],  # Outlasts every failure in the training data.
        *[
            (6, 10, 110, 0),
            (6, 10, 117, 0),
        ],  # Known to outlast one week, but censored before four.
        *[
            (7, 10, 190, 0),
            (7, 10, 200, 5),
        ],  # Only its one-week horizon ends by the last audit.
    )
    actual = values(
        refill_outlook_errors(
            spark, write_tables(tmp_path, shelf_audits=audit_rows), held_out_days=100
        )
    )
    expected = [
        (7, 9, 4, 1 / 2, 1 / 4, 1 / 4, 3 / 16),
        (28, 8, 2, 1, 1 / 2, 1 / 2, 1 / 4),
    ]
    assert actual == [pytest.approx(row) for row in expected]


def mine_itemsets(
    spark, baskets: dict[tuple[int, int], set[int]], **limits
) -> list[tuple]:
    basket_items = [
        (store, sku, monday(week))
        for (store, week), skus in baskets.items()
        for sku in skus
    ]
    rows = [
        {"store_id": store, "sku_id": sku, "week": week}
        for store, sku, week in basket_items
    ]
    return values(
        find_closed_itemsets(
            spark.createDataFrame(pa.Table.from_pylist(rows + rows[:9])), **limits
        )
    )


def test_closed_itemsets_match_brute_force_enumeration(spark):
    rng = random.Random(0)
    products = [-3, 2, 9, 10, 11, 25, 100, 2**40]
    baskets = {
        (i % 7, i // 7): {sku for sku in products if rng.random() < 0.45} | {9}
        for i in range(70)
    }
    baskets = {
        key: skus | {11} if 10 in skus else skus for key, skus in baskets.items()
    }

    def find_supporting_baskets(itemset) -> list[tuple]:
        return [key for key, skus in baskets.items() if skus >= set(itemset)]

    expected = []
    for itemset in (
        subset for size in range(2, 9) for subset in combinations(products, size)
    ):
        if len(
            basket_keys := find_supporting_baskets(itemset)
        ) >= 4 and set.intersection(*map(baskets.get, basket_keys)) == set(itemset):
            share_pct = (
                100
                * len(basket_keys)
                / min(len(find_supporting_baskets([sku])) for sku in itemset)
            )
            expected.append(
                (
                    ",".join(map(str, itemset)),
                    len(itemset),
                    len(basket_keys),
                    len(dict(basket_keys)),
                    share_pct,
                )
            )
    assert len(expected) > 30
    assert mine_itemsets(spark, baskets, min_share=Fraction(1, 20)) == sorted(expected)


def test_stockout_of_all_products_yields_closed_itemset_instead_of_all_subsets(spark):
    baskets = {(store, 0): set(range(150)) for store in range(3)} | {(0, 1): {0, 149}}
    assert mine_itemsets(spark, baskets) == [
        (",".join(map(str, range(150))), 150, 3, 3, 100),
        ("0,149", 2, 4, 3, 100),
    ]


def test_baskets_use_latest_audit_per_utc_week(spark, tmp_path):
    zero_counts = [
        (store, sku, day, 0) for store in (1, 2, 3, 4) for sku, day in ((9, 0), (10, 6))
    ]
    input_dir = write_tables(
        tmp_path,
        shelf_audits=audits(*zero_counts, (4, 9, 3, 8), (3, 9, 3, None), (2, 9, 7, 0)),
    )
    assert values(joint_stockout_sets(spark, input_dir)) == [("9,10", 2, 3, 3, 75)]
