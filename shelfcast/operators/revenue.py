"""Revenue rollups by area and ABC classification by pair."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.calendar import week_monday
from shelfcast.functions.numeric import (
    finite_or_null,
    all_not_null,
    round_to_cents,
    total,
)
from shelfcast.operators.catalogs import enrich_sku, enrich_store
from shelfcast.operators.ranking import with_running_totals
from shelfcast.schemas import PAIR_KEY
from shelfcast.scratch import checkpoint

# Maximum price digits for which chain-wide revenue in cents fits Spark's maximum decimal precision.
_PRICE_DIGITS = 18


def area_rollup(df: DataFrame, by: Sequence[str], *aggregates: Column) -> DataFrame:
    """Aggregate each ``by`` group at the market, region and total levels, identified by ``area_level``."""
    level = (
        F.when(F.grouping("region") == 1, "total")
        .when(F.grouping("market") == 1, "region")
        .otherwise("market")
    )
    grouped = df.groupingSets(
        [[*by, "region", "market"], [*by, "region"], [*by]], *by, "region", "market"
    )
    totals = grouped.agg(level.alias("area_level"), *aggregates)
    key_cols = [*by, "area_level", "region", "market"]
    return totals.select(
        *key_cols, *[name for name in totals.columns if name not in key_cols]
    )


def region_market_rollup(
    daily: DataFrame, skus: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute weekly units, revenue and gross margin per area. ``unpriced_units`` counts units missing a price or cost."""
    enriched_df = enrich_store(daily.filter(all_not_null("sale_date")), stores)
    # Sum the integer units first, so that each price is applied once per market and week.
    grouped = enriched_df.groupBy(
        week_monday("sale_date").alias("week"), "region", "market", "sku_id"
    )
    price = finite_or_null(F.col("price"))
    cost = finite_or_null(F.col("cost"))
    units = F.col("units")
    has_price_and_cost = price.isNotNull() & cost.isNotNull()
    return area_rollup(
        enrich_sku(grouped.agg(total("units").alias("units")), skus),
        ["week"],
        total(units).alias("units"),
        round_to_cents(total(F.when(has_price_and_cost, units * price))).alias(
            "revenue"
        ),
        round_to_cents(total(units * (price - cost))).alias("gross_margin"),
        total(F.when(~has_price_and_cost, units)).alias("unpriced_units"),
    )


def pair_abc_classes(
    daily: DataFrame, skus: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Rank the pairs with positive revenue and assign ABC classes by the cumulative share of higher-ranked pairs.

    Amounts are exact to the cent, unless an extreme price requires scaling them down to avoid decimal overflow.
    """
    pair_units_df = (
        daily.filter(all_not_null(*PAIR_KEY))
        .groupBy(*PAIR_KEY)
        .agg(total("units").alias("units"))
    )
    price, units = F.col("price"), F.col("units")
    priced_df = enrich_sku(pair_units_df, skus).select(
        *PAIR_KEY, units, F.round(finite_or_null(price), 2).alias("price")
    )
    positive_revenue_df = checkpoint(
        priced_df.filter((price > 0) & (units > 0)), "pair-revenue"
    )
    max_price_digits = math.ceil(
        math.log10(positive_revenue_df.agg(F.max(price)).first()[0] or 1)
    )
    scale_factor = 10.0 ** max(max_price_digits - _PRICE_DIGITS, 0)
    amount = units * (price / scale_factor).cast(f"decimal({_PRICE_DIGITS + 3}, 2)")
    revenue = amount.cast("double") if scale_factor == 1 else units * price
    pairs = positive_revenue_df.select(
        *PAIR_KEY, amount.alias("amount"), revenue.alias("revenue")
    )

    order_by = [F.desc("amount"), F.desc("revenue"), F.asc("store_id"), F.asc("sku_id")]
    ranked_df = with_running_totals(
        pairs, order_by, {"revenue_rank": F.lit(1), "cumulative": F.col("amount")}
    )
    preceding_x100 = (F.col("cumulative") - F.col("amount")) * 100
    grand_total = F.col("overall")
    return ranked_df.withColumn("overall", pairs.agg(F.sum("amount")).scalar()).select(
        *PAIR_KEY,
        "revenue",
        "revenue_rank",
        (F.col("cumulative").cast("double") / grand_total.cast("double") * 100).alias(
            "cumulative_pct"
        ),
        F.when(preceding_x100 < grand_total * a_pct, "A")
        .when(preceding_x100 < grand_total * b_pct, "B")
        .otherwise("C")
        .alias("abc_class"),
    )
