"""Test level shift scope classification against injected shifts and a brute-force pairwise comparison."""

from itertools import product

from shelfcast.plans.forecasting import demand_level_shifts, level_shift_scopes
from tests.compare import records, values
from tests.tables import monday, weekly_rows, write_tables


def test_injected_shifts_are_classified_by_scope(spark, tmp_path):
    def simulate_units(store: int, sku: int, week: int) -> int:
        store_shift = store == 0 and week >= 10 + sku % 2
        product_shift = sku == 1 and week >= 20
        pair_shift = (store, sku) == (3, 3) and week >= 20
        return 200 - 60 * (store_shift + product_shift + pair_shift)

    pairs = product(range(5), range(5))
    daily = [
        row
        for pair in pairs
        for row in weekly_rows(
            [simulate_units(*pair, week) for week in range(32)], *pair
        )
    ]
    result_df = level_shift_scopes(spark, write_tables(tmp_path, daily_sales=daily))
    assert values(result_df, "scope", "store_id", "sku_id", "week") == [
        ("pair", 3, 3, monday(20)),
        *[("product", store, 1, monday(20)) for store in range(5)],
        *[("store", 0, sku, monday(10 + sku % 2)) for sku in range(5)],
    ]


def test_peer_counts_companion_counts_and_scopes_match_brute_force(spark, data_dir):
    segments = records(demand_level_shifts(spark, data_dir))
    result = records(level_shift_scopes(spark, data_dir))
    shift_keys = [
        (seg["store_id"], seg["sku_id"], seg["first_week"])
        for seg in segments
        if seg["shift_units"]
    ]
    assert sorted(
        (row["store_id"], row["sku_id"], row["week"]) for row in result
    ) == sorted(shift_keys)
    for row in result:
        shares = {}
        for scope, group_key, peer_key in [
            ("store", "store_id", "sku_id"),
            ("product", "sku_id", "store_id"),
        ]:
            peer_segments = [
                seg
                for seg in segments
                if seg[group_key] == row[group_key] and seg[peer_key] != row[peer_key]
            ]
            peers = {
                seg[peer_key]
                for seg in peer_segments
                if seg["first_week"] <= row["week"]
            }
            within_one_week = [
                seg
                for seg in peer_segments
                if abs((seg["first_week"] - row["week"]).days) <= 7
            ]
            companions = {
                seg[peer_key]
                for seg in within_one_week
                if (seg["shift_units"] or 0) * row["shift_units"] > 0
            }
            assert (row[f"{scope}_peers"], row[f"{scope}_companions"]) == (
                len(peers),
                len(companions),
            )
            if len(companions) >= 3 and 5 * len(companions) >= len(peers):
                shares[scope] = len(companions) / len(peers)
        assert row["scope"] == max(shares, key=shares.get, default="pair")
