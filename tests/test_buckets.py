"""Tests that tables bucketed by store-SKU pair preserve their rows and can be queried without a shuffle."""

import pytest

from shelfcast.operators.planning import stock_cover
from shelfcast.plans.derived import Chain
from shelfcast.plans.planning import bucketed_stock_cover
from shelfcast.plans.planning_sql import BUCKETED_STOCK_COVER
from shelfcast.sources.bucketed import open_bucketed_table
from shelfcast.sources.tables import Outputs
from tests.compare import assert_same_table, run_sql
from tests.failures import SimulatedCrash, crash_during_write


def test_new_session_joins_and_windows_bucketed_tables_without_shuffle(
    spark, awkward_dir, tmp_path, configured, capsys
):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    outputs = Outputs(spark, tmp_path / "planner's tables")
    bucketed_stock_cover(spark, awkward_dir, outputs.folder, buckets=3).explain()
    assert len(list(tmp_path.glob("*/weekly_by_pair/*/*.parquet"))) == 3
    # Simulate a new session: the catalog is empty but the data files remain.
    for table in spark.sql("SHOW TABLES LIKE 'shelfcast_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")

    cover_df = stock_cover(
        *[
            open_bucketed_table(outputs, name).read()
            for name in ("weekly_by_pair", "stock_by_pair")
        ]
    )
    cover_df.explain()
    plans = capsys.readouterr().out
    assert (
        plans.count("Bucketed: true") == 4
        and "SortMergeJoin" in plans
        and "Exchange" not in plans
    )
    assert_same_table(cover_df, run_sql(BUCKETED_STOCK_COVER, awkward_dir))


def test_null_keys_round_trip_and_overwrite_is_atomic(spark, awkward_dir, tmp_path):
    weekly_df = Chain(spark, awkward_dir).weekly
    outputs = Outputs(spark, tmp_path)
    table = open_bucketed_table(outputs, "weekly").overwrite(weekly_df)
    with crash_during_write("weekly", type(table)), pytest.raises(SimulatedCrash):
        table.overwrite(weekly_df.limit(1))
    assert_same_table(table.read(), weekly_df)
    assert_same_table(outputs.table("weekly").read(), weekly_df)
    with pytest.raises(ValueError, match="only be overwritten"):
        table.append(weekly_df)
