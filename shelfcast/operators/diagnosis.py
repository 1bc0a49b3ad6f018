"""Diagnostics for the ordering policy: market KPIs, loss-making pairs and stockouts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import sum_money, round_to_cents
from shelfcast.operators.catalogs import enrich_store
from shelfcast.operators.ledger import backtest_kpis, fifo_ledger, kpi_aggregates
from shelfcast.operators.ranking import with_running_totals
from shelfcast.operators.revenue import area_rollup
from shelfcast.schemas import PAIR_KEY


def kpis_by_market(ledger: DataFrame, stores: DataFrame) -> DataFrame:
    """Roll up ledger KPIs and store counts to market, region and chain level."""
    store_kpis = enrich_store(backtest_kpis(ledger, "store_id"), stores)
    return area_rollup(
        store_kpis, [], F.count("store_id").alias("stores"), *kpi_aggregates()
    )


def loss_making_pairs(ledger: DataFrame) -> DataFrame:
    """Return the pairs with negative profit, ranked within each product with the largest loss first."""
    totals = ledger.groupBy(*PAIR_KEY).agg(
        *[
            F.sum(name).alias(name)
            for name in ("order_units", "sold_units", "waste_units")
        ],
        sum_money("profit").alias("profit"),
        F.count_if(F.col("demand_units") <= 0).cast("int").alias("idle_weeks"),
    )
    sort_order = [F.asc("profit"), F.asc_nulls_last("store_id")]
    return with_running_totals(
        totals.filter(F.col("profit") < 0),
        sort_order,
        {"loss_rank": F.lit(1)},
        by=["sku_id"],
    )


def stockout_runs(grid: DataFrame) -> DataFrame:
    """Return each run of consecutive weeks with unmet demand, along with its lost margin."""
    lost_units = F.col("demand_units") - F.col("sold_units")
    stockouts = fifo_ledger(grid, "step", "price", "cost").filter(lost_units > 0)
    run_id = F.col("step") - F.row_number().over(
        Window.partitionBy(*PAIR_KEY).orderBy("step")
    )
    return (
        stockouts.withColumn("run", run_id)
        .groupBy(*PAIR_KEY, "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            F.count("*").cast("int").alias("short_weeks"),
            F.sum(lost_units).alias("lost_units"),
            round_to_cents(
                F.sum(lost_units) * F.max(F.col("price") - F.col("cost"))
            ).alias("lost_margin"),
        )
        .drop("run")
    )
