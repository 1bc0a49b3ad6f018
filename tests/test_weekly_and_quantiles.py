import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfcast.functions.numeric import fill_missing
from shelfcast.operators import outliers, profiling, quantiles
from shelfcast.operators.catalogs import with_pair_parameters
from shelfcast.operators.coverage import coverage_report, pair_coverage
from shelfcast.operators.grids import demand_grid
from shelfcast.operators.ledger import fifo_ledger
from shelfcast.operators.ranking import with_running_totals
from shelfcast.operators.series import capped_histories, build_pair_histories
from shelfcast.operators.weekly import filter_horizon, last_weeks, weekly_sales
from shelfcast.plans import profiling as profiling_jobs
from shelfcast.schemas import DAILY_SALES
from tests.compare import values
from tests.tables import make_df, monday, weekly_rows, write_tables


@pytest.mark.parametrize(
    ("label", "first"),
    [("monday", date(2016, 12, 26)), ("prior_sunday", date(2016, 12, 25))],
)
def test_weeks_run_from_monday_to_sunday_under_either_label(spark, label, first):
    sales = [(1, 2), (2, 3), (2, 1), (8, -1), (9, None)]
    daily_df = make_df(
        spark, DAILY_SALES, [(1, 10, date(2017, 1, day), units) for day, units in sales]
    )
    weekly_totals = values(weekly_sales(daily_df, label), "week", "weekly_units")
    assert [((week - first).days, units) for week, units in weekly_totals] == [
        (0, 2),
        (7, 3),
        (14, 0),
    ]


def test_cap_is_the_nearest_observed_value(spark):
    expected_caps = {101: 101, 102: 101, 150: 149, 200: 199}
    daily_rows = [
        row
        for size in expected_caps
        for row in weekly_rows(list(range(1, size + 1)), sku_id=size)
    ]
    weekly_df = weekly_sales(make_df(spark, DAILY_SALES, daily_rows))
    assert dict(values(outliers.quantile_caps(weekly_df))) == expected_caps
    assert (
        dict(
            values(outliers.winsorize(weekly_df).groupBy("sku_id").max("weekly_units"))
        )
        == expected_caps
    )


def test_winsorize_leaves_rows_with_null_units_or_sku_unchanged(spark):
    weekly_df = spark.sql(
        "FROM VALUES (1, 9), (1, NULL), (1, -7), (NULL, 99) AS rows(sku_id, weekly_units)"
    )
    capped_df = outliers.winsorize(weekly_df, spark.sql("SELECT 1 AS sku_id, 5 AS cap"))
    assert values(capped_df) == [(None, 99), (1, None), (1, -7), (1, 5)]


def test_quartiles_are_discrete_but_median_is_interpolated(spark):
    daily_df = make_df(
        spark, DAILY_SALES, [(1, 10, monday(0), units) for units in (4, 1, None, 3, 2)]
    )
    assert values(
        quantiles.describe_column(daily_df, "units"),
        "count",
        "null_count",
        "p25",
        "p50",
        "p75",
    ) == [(4, 1, 2, 3, 3)]
    assert values(
        profiling.units_stats(profiling.sales_tallies(daily_df)), "median"
    ) == [2.5]


def test_quantile_outside_unit_interval_is_rejected(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.quantile(99.5)


def test_exactly_ten_percent_of_weeks_is_not_low_coverage(spark):
    daily_rows = (
        weekly_rows([1] * 30)
        + weekly_rows([1] * 3, store_id=2)
        + weekly_rows([0] * 2, store_id=3)
    )
    assert values(
        coverage_report(
            pair_coverage(weekly_sales(make_df(spark, DAILY_SALES, daily_rows)))
        ),
        "low_pairs",
    ) == [1]


def test_horizon_skips_weeks_without_data(spark):
    weekly_df = weekly_sales(
        make_df(
            spark, DAILY_SALES, [*weekly_rows([1, 2, None, None, 3]), (1, 10, None, 4)]
        )
    )
    assert values(
        filter_horizon(weekly_df, last_weeks(weekly_df, 2)), "weekly_units"
    ) == [2, 3]


def test_fill_missing_replaces_null_nan_and_infinity(spark):
    filled_columns = [
        fill_missing(F.lit(value).cast("double"), 1.0).alias(f"c{n}")
        for n, value in enumerate([None, math.nan, -math.inf, 0])
    ]
    assert values(spark.range(1).select(*filled_columns)) == [(1, 1, 1, 0)]


def test_abc_thresholds_are_exact_to_the_cent(spark, tmp_path):
    daily_rows = [(store, 10, None, units) for store, units in enumerate([80, 15, 5])]
    input_dir = write_tables(
        tmp_path, daily_sales=daily_rows, sku_catalog=[(2, 10, 0.065, 0.01, 7, 1)]
    )
    classes_df = profiling_jobs.pair_abc_classes(spark, input_dir)
    assert values(classes_df, "revenue_rank", "revenue", "abc_class") == [
        (1, 5.6, "A"),
        (2, 1.05, "B"),
        (3, 0.35, "C"),
    ]


def test_running_totals_continue_across_partitions(spark, configured):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(600).withColumn(
        "group", F.when(F.col("id") % 6 > 0, (F.col("id") % 6 > 4).cast("int"))
    )
    totals_df = with_running_totals(
        df, [F.desc("id")], {"rank": F.lit(1), "sum": F.col("id")}, by=["group"]
    )
    actual = values(totals_df, "id", "group", "rank", "sum")
    assert len(actual) == 600
    for row_id, group, rank, running_total in actual:
        window_ids = [
            other_id
            for other_id, other_group, _, _ in actual
            if other_group == group and other_id >= row_id
        ]
        assert (rank, running_total) == (len(window_ids), sum(window_ids))


def test_operators_accept_string_ids(spark):
    daily_df = spark.sql(
        "FROM VALUES ('T-1', 'milk', DATE'2020-01-06', 3) AS rows(store_id, sku_id, sale_date, units)"
    )
    skus_df = spark.sql(
        "SELECT 2 AS sheet_row, 'milk' AS sku_id, 5D AS price, 2D AS cost, 7 AS shelf_life_days, 6 AS pack_size"
    )
    stock_df = spark.sql(
        "SELECT 2 AS sheet_row, 'T-1' AS store_id, 'milk' AS sku_id, 4 AS opening_units"
    )
    weekly_df = weekly_sales(daily_df)
    grid_df = with_pair_parameters(
        demand_grid(
            capped_histories(build_pair_histories(weekly_df)), last_weeks(weekly_df)
        ),
        skus_df,
        stock_df,
    )
    assert values(fifo_ledger(grid_df)) == [
        ("T-1", "milk", monday(0), 1, 0, 3, 3, 1, 0, 7)
    ]
