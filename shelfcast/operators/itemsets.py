"""Closed frequent itemset mining, where a *basket* is one store's products in one week.

An itemset is closed if no superset occurs in exactly the same baskets. Enumerating all frequent
itemsets first, as FP-growth does, would produce 2^40 of them as soon as three stores lack the same
forty products. Instead, each closed itemset is generated from a single parent by prefix-preserving
closure extension (Uno et al., 2004), so the cost scales with the output size.

Each level of the search is one aggregation. Itemsets and baskets are bitmasks, so an itemset's closure
is the bitwise AND of its baskets, which is combined map-side no matter how frequent the itemset is.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import percent, all_not_null
from shelfcast.operators.frames import lookup, union_by_name
from shelfcast.operators.ranking import with_running_totals
from shelfcast.schemas import PAIR_WEEK_KEY
from shelfcast.scratch import checkpoint

# Minimum support: an itemset must meet both the absolute and the relative threshold to be reported.
MIN_BASKETS = 3
MIN_BASKET_SHARE = Fraction(1, 5000)

_WORD_BITS = 64


def _set_bit_indexes(mask: Column | str) -> Column:
    """Return the indexes of the set bits in an array of 64-bit words, in ascending order."""

    def word_bit_indexes(word: Column, word_index: Column) -> Column:
        bits = F.sequence(
            word_index * _WORD_BITS, word_index * _WORD_BITS + _WORD_BITS - 1
        )
        return F.when(
            word != 0,
            F.filter(bits, lambda bit: F.bit_get(word, bit % _WORD_BITS) == 1),
        )

    return F.flatten(F.array_compact(F.transform(mask, word_bit_indexes)))


def _frequent_products(rows: DataFrame, min_support: int) -> DataFrame:
    """Return ``sku_id, baskets, item``, indexed by ascending frequency to keep each search level small."""
    counts = (
        rows.groupBy("sku_id")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )
    ranked = with_running_totals(
        counts, [F.col("baskets"), F.col("sku_id")], {"item": F.lit(1)}
    )
    return checkpoint(
        ranked.withColumn("item", (F.col("item") - 1).cast("int")), "frequent-products"
    )


def _encode_baskets(rows: DataFrame, products: DataFrame, n_words: int) -> DataFrame:
    """Encode each store's distinct baskets of two or more frequent products as ``store_id, basket, items, weeks``."""
    item = F.col("item")
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), item % _WORD_BITS)
    words = [
        F.bit_or(F.when(F.floor(item / _WORD_BITS) == word_index, bit).otherwise(0))
        for word_index in range(n_words)
    ]
    by_store_week = (
        lookup(rows, products, "sku_id")
        .filter(all_not_null("item"))
        .groupBy("store_id", "week")
    )
    masks = by_store_week.agg(
        F.array(*words).alias("basket"), F.count("*").alias("size")
    ).filter(F.col("size") > 1)
    return (
        masks.groupBy("store_id", "basket")
        .agg(F.count("*").alias("weeks"))
        .withColumn("items", _set_bit_indexes("basket"))
    )


def _mine_closed_itemsets(
    baskets: DataFrame, min_support: int, n_words: int
) -> DataFrame:
    """Return ``closed, store_id, weeks``: one row per closed frequent itemset and basket that contains it."""
    occurrences = checkpoint(
        baskets.withColumns(
            {"closed": F.array().cast("array<int>"), "item": F.lit(-1)}
        ),
        "baskets",
    )
    common_items = _set_bit_indexes(
        F.array(
            *[F.bit_and(F.col("basket")[word_index]) for word_index in range(n_words)]
        )
    )
    levels = []
    while not (levels and occurrences.isEmpty()):
        extension_items = F.filter(
            F.array_except("items", "closed"), lambda item: item > F.col("item")
        )
        extended = occurrences.withColumn(
            "item", F.explode(extension_items)
        ).withColumnRenamed("closed", "parent")
        closures = extended.groupBy("parent", "item").agg(
            F.sum("weeks").alias("support"), common_items.alias("closed")
        )
        # Skip closures that add a lower-indexed item, since they are generated from another parent.
        preserves_prefix = F.array_min(F.array_except("closed", "parent")) == F.col(
            "item"
        )
        children = checkpoint(
            closures.filter((F.col("support") >= min_support) & preserves_prefix),
            "closed-sets",
        )
        occurrences = (
            lookup(extended, children.drop("support"), "parent", "item")
            .filter(all_not_null("closed"))
            .drop("parent")
        )
        levels.append(occurrences := checkpoint(occurrences, "set-holders"))
    return union_by_name(levels).select("closed", "store_id", "weeks")


def find_closed_itemsets(
    rows: DataFrame,
    min_baskets: int = MIN_BASKETS,
    min_share: Fraction | float = MIN_BASKET_SHARE,
) -> DataFrame:
    """Find the closed frequent itemsets of two or more products in ``rows`` of store, product and week.

    ``sku_ids`` lists an itemset's sorted ids. ``store_weeks`` counts its baskets and ``stores`` its distinct
    stores. ``together_pct`` is the percentage of its rarest product's baskets that contain the whole itemset.
    Input rows are deduplicated, and rows with a null key are ignored.
    """
    rows = checkpoint(
        rows.select(*PAIR_WEEK_KEY).filter(all_not_null(*PAIR_WEEK_KEY)).distinct(),
        "basket-rows",
    )
    min_support = max(
        min_baskets,
        math.ceil(rows.select("store_id", "week").distinct().count() * min_share),
    )
    products = _frequent_products(rows, min_support)
    n_words = max(math.ceil(products.count() / _WORD_BITS), 1)

    occurrences = _mine_closed_itemsets(
        _encode_baskets(rows, products, n_words), min_support, n_words
    ).filter(F.size("closed") > 1)
    itemsets = occurrences.groupBy("closed").agg(
        F.sum("weeks").alias("store_weeks"),
        F.count_distinct("store_id").alias("stores"),
    )
    by_itemset = lookup(
        itemsets.withColumn("item", F.explode("closed")), products, "item"
    ).groupBy(*itemsets.columns)
    decoded = by_itemset.agg(
        F.sort_array(F.collect_list("sku_id")).alias("ids"),
        F.min("baskets").alias("rarest"),
    )
    return decoded.select(
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("sku_ids"),
        F.size("ids").alias("products"),
        "store_weeks",
        "stores",
        percent(F.col("store_weeks"), "rarest").alias("together_pct"),
    )
