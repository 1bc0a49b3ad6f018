"""Tests for physical plan properties that matter at scale: scans, shuffles, skew and partitioning."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shelfcast.operators.catalogs import enrich_sku
from shelfcast.operators.frames import repartition_by_row_count
from shelfcast.operators.weekly import label_weeks, week_blocks
from shelfcast.plans import (
    backtests,
    learning,
    planning,
    profiling,
    quality,
    stages,
)
from shelfcast.plans.derived import Chain
from shelfcast.plans.profiling_sql import PAIR_ABC_CLASSES

SALES_SCAN_PATTERN = r"FileScan parquet \[[^]]*sale_date"


@pytest.fixture
def plans_of(spark, awkward_dir, capsys):
    """Return a function that captures the physical plans of a job's result and of every table it writes."""
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    def capture_plans(job) -> str:
        with patch.object(DataFrameWriter, "parquet", explain_and_write):
            job(spark, awkward_dir).explain()
        return capsys.readouterr().out

    return capture_plans


def test_backtest_scans_sales_once_and_avoids_sort_merge_join(plans_of):
    plans = plans_of(backtests.policy_sensitivity)
    assert len(re.findall(SALES_SCAN_PATTERN, plans)) == 1
    assert "SortMergeJoin" not in plans


@pytest.mark.parametrize(
    "job",
    [
        profiling.profile_inputs,
        profiling.approx_sku_caps,
        quality.consistency_checks,
        learning.hidden_demand_estimate,
        planning.tuned_order_plan,
    ],
)
def test_job_scans_sales_once(plans_of, job):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[(?![^]]*message_id)[^]]*sale_date#\d+,units",
                plans_of(job),
            )
        )
        == 1
    )


def test_cleaning_scans_weekly_units_twice(plans_of):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*weekly_units#\d+L",
                plans_of(stages.clean_weekly_sales),
            )
        )
        == 2
    )


def test_staged_backtest_applies_window_group_limit_before_shuffle(plans_of):
    assert re.search(
        r"WindowGroupLimit .*, 16, Partial", plans_of(stages.baseline_backtest)
    )


def test_sales_are_partially_aggregated_before_first_shuffle(plans_of):
    plan = plans_of(
        lambda spark, input_dir: week_blocks(label_weeks(Chain(spark, input_dir).daily))
    )
    assert plan.count("Exchange") == 1
    assert "partial_sum" in plan.split("Exchange")[1]


def test_skew_join_splits_hot_sku_when_catalog_is_too_large_to_broadcast(
    spark, awkward_dir, configured, capsys
):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    sales_df = spark.range(30_000, numPartitions=8).withColumn(
        "sku_id", F.when(F.col("id") % 9 > 0, 10).otherwise(F.col("id"))
    )
    enriched_df = enrich_sku(sales_df, Chain(spark, awkward_dir).skus)
    assert len(enriched_df.collect()) == 30_000
    enriched_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_partition_count_scales_with_row_count(spark):
    cores = spark.sparkContext.defaultParallelism
    repartitioned_dfs = [
        repartition_by_row_count(spark.range(n_rows * cores), 100, "id")
        for n_rows in (50, 300)
    ]
    assert [
        df.select(F.spark_partition_id()).distinct().count() for df in repartitioned_dfs
    ] == [cores, 3 * cores]
