"""Plan transfers of expiring stock to stores in the same market that would otherwise order it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.numeric import all_not_null
from shelfcast.operators.catalogs import enrich_store
from shelfcast.operators.frames import union_by_name
from shelfcast.schemas import PAIR_KEY

_TRANSFER_GROUP_KEY = ("region", "market", "sku_id")


def transfer_plan(
    at_risk: DataFrame, orders: DataFrame, stores: DataFrame
) -> DataFrame:
    """Greedily match surplus from ``opening_stock_at_risk`` to demand from ``monday_orders``, largest first.

    Within a group, the cumulative sums of surplus and of demand define breakpoints. Each interval between
    consecutive breakpoints that has both a source and a destination store is one transfer. The matching
    therefore needs only running sums, over at most two rows per store in a market.
    """
    amounts = [
        df.select(*PAIR_KEY, F.lit(side).alias("side"), F.floor(column).alias("amount"))
        for side, df, column in (
            ("from", at_risk, "at_risk_units"),
            ("to", orders, "net_units"),
        )
    ]
    enriched = enrich_store(union_by_name(amounts).filter(F.col("amount") > 0), stores)
    # One shuffle co-locates both sides of a group, and all the windows below reuse that partitioning.
    enriched = enriched.filter(
        (F.col("region") != "") & (F.col("market") != "")
    ).repartition(*_TRANSFER_GROUP_KEY)
    cumulative_window = Window.partitionBy(*_TRANSFER_GROUP_KEY, "side").orderBy(
        F.desc("amount"), "store_id"
    )
    breakpoints = enriched.withColumn(
        "end", F.sum("amount").over(cumulative_window)
    ).groupBy(*_TRANSFER_GROUP_KEY, "end")
    store_columns = {
        f"{side}_store_id": F.max(F.when(F.col("side") == side, F.col("store_id")))
        for side in ("from", "to")
    }
    breakpoints = breakpoints.agg(
        *[store.alias(name) for name, store in store_columns.items()]
    )

    backfill_window = Window.partitionBy(*_TRANSFER_GROUP_KEY).orderBy(F.desc("end"))
    transfers = breakpoints.select(
        "sku_id",
        *[
            F.last(name, ignorenulls=True).over(backfill_window).alias(name)
            for name in store_columns
        ],
        "region",
        "market",
        (F.col("end") - F.lead("end", default=0).over(backfill_window)).alias("units"),
    )
    return transfers.filter(all_not_null(*store_columns))
