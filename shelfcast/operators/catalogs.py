"""Deduplication, lookups and default values for the product, store and inventory sheets."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast import defaults
from shelfcast.functions.numeric import (
    fill_missing,
    finite_or_null,
    non_negative,
    all_not_null,
    total,
)
from shelfcast.functions.stock import shelf_life_weeks
from shelfcast.operators.frames import latest_per_key, lookup
from shelfcast.operators.ranking import top_n_rows
from shelfcast.schemas import PAIR_KEY, SHEET_SPECS, SKU_CATALOG, STORE_CATALOG

# Output and intermediate column names reserved by the weekly tables, in addition to the sheet columns.
_WEEKLY_COLUMNS = ("week", "weekly_units", "slot", "total", "cap", "latest")


def rename_conflicting_columns(
    skus: DataFrame, stores: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Rename both sheets' extra columns to avoid name collisions in the joined weekly table.

    Conflicting names are prefixed with ``sku_`` or ``store_``. Dots and backticks are replaced with underscores.
    """
    used_names = {
        *_WEEKLY_COLUMNS,
        *[column for spec in SHEET_SPECS for column in spec.types],
    }

    def make_unique_name(name: str, prefix: str) -> str:
        name = re.sub("[.`]", "_", name)
        while name.lower() in used_names:
            name = prefix + name
        used_names.add(name.lower())
        return name

    return tuple(
        sheet.toDF(
            *[
                name if name in spec.types else make_unique_name(name, prefix)
                for name in sheet.columns
            ]
        )
        for sheet, spec, prefix in (
            (skus, SKU_CATALOG, "sku_"),
            (stores, STORE_CATALOG, "store_"),
        )
    )


def deduplicate_sheet(sheet: DataFrame, *key_cols: str) -> DataFrame:
    """Keep the latest row for each key, i.e. the one with the highest ``sheet_row``."""
    return latest_per_key(sheet, key_cols, ["sheet_row"]).drop("sheet_row")


def enrich_sku(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Left-join the product catalog columns unchanged; they are null for null or unmatched ids."""
    return lookup(df, deduplicate_sheet(skus, "sku_id"), "sku_id")


def enrich_store(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Left-join the store catalog columns unchanged; they are null for null or unmatched ids."""
    return lookup(df, deduplicate_sheet(stores, "store_id"), "store_id")


def enrich_inventory(df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Left-join each pair's ``opening_units`` unchanged; the value is null for null or unmatched ids."""
    return lookup(df, deduplicate_sheet(inventory, *PAIR_KEY), *PAIR_KEY)


def normalize_terms(
    price: Column, cost: Column, pack_size: Column
) -> dict[str, Column]:
    """Fill missing ordering terms: 0 for a missing price or cost, and the default for a null or zero pack size."""
    pack_size = F.when(pack_size != 0, pack_size).otherwise(defaults.PACK_SIZE)
    return {
        "price": fill_missing(price, 0.0),
        "cost": fill_missing(cost, 0.0),
        "pack_size": pack_size,
    }


def apply_policy_defaults(df: DataFrame) -> DataFrame:
    """Apply ordering defaults to the product attributes and add the shelf life as ``life_weeks``.

    A null or zero pack size or shelf life is replaced with its default; a missing price or cost becomes 0.
    """
    shelf_life_days = F.coalesce(
        F.nullifzero("shelf_life_days"), F.lit(defaults.SHELF_LIFE_DAYS)
    )
    return df.withColumns(
        {
            **normalize_terms(F.col("price"), F.col("cost"), F.col("pack_size")),
            "shelf_life_days": F.greatest(shelf_life_days, F.lit(1)),
            "life_weeks": shelf_life_weeks(shelf_life_days),
        }
    )


def _lookup_with_match_flag(
    df: DataFrame, sheet: DataFrame, key_cols: tuple[str, ...], flag_col: str
) -> DataFrame:
    joined_df = lookup(
        df, latest_per_key(sheet, key_cols, ["sheet_row"]), *key_cols, match_nulls=True
    )
    return joined_df.withColumn(flag_col, F.isnotnull("sheet_row")).drop("sheet_row")


def with_product_parameters(df: DataFrame, skus: DataFrame) -> DataFrame:
    """Add ``sku_listed`` and the product attributes after ``apply_policy_defaults``. The join is null-safe."""
    return apply_policy_defaults(
        _lookup_with_match_flag(df, skus, ("sku_id",), "sku_listed")
    )


def with_pair_parameters(
    df: DataFrame, skus: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Add the replay inputs: the ``with_product_parameters`` columns, ``opening_units`` and ``stock_listed``.

    Missing or negative opening stock is set to 0.
    """
    joined_df = _lookup_with_match_flag(df, inventory, PAIR_KEY, "stock_listed")
    return with_product_parameters(
        joined_df.withColumn("opening_units", non_negative("opening_units")), skus
    )


def with_sku_margin(skus: DataFrame) -> DataFrame:
    """Add ``margin_pct``, the gross margin as a percentage of the price; null when undefined."""
    return skus.withColumn(
        "margin_pct",
        finite_or_null(F.try_divide(F.col("price") - F.col("cost"), "price") * 100),
    )


def top_margin_skus(skus: DataFrame, count: int = 5) -> DataFrame:
    """Return the ``count`` sheet rows with the highest margin, ranked in ``margin_rank``."""
    sort_order = [
        F.desc_nulls_last("margin_pct"),
        F.asc_nulls_last("sku_id"),
        F.asc("sheet_row"),
    ]
    return top_n_rows(with_sku_margin(skus), sort_order, count, "margin_rank").drop(
        "sheet_row"
    )


def with_reject_reason(sheet: DataFrame, *key_cols: str) -> DataFrame:
    """Add ``reject_reason``: 'null_key', 'superseded', or null for the latest row of each key."""
    latest_df = sheet.groupBy(*key_cols).agg(F.max("sheet_row").alias("newest_row"))
    reason = F.when(~all_not_null(*key_cols), "null_key").when(
        F.col("sheet_row") < F.col("newest_row"), "superseded"
    )
    return (
        lookup(sheet, latest_df, *key_cols)
        .withColumn("reject_reason", reason)
        .drop("newest_row")
    )


def summarize_sheet_keys(sheet: DataFrame, *key_cols: str) -> DataFrame:
    """Return a one-row summary of source, null-key, kept and superseded rows, and of keys with conflicting rows."""
    duplicate_counts = sheet.groupBy(
        *[name for name in sheet.columns if name != "sheet_row"]
    ).count()
    key_stats = duplicate_counts.groupBy(*key_cols).agg(
        F.sum("count").alias("rows"), F.count("*").alias("variants")
    )
    has_key = all_not_null(*key_cols)
    row_count = F.col("rows")
    return key_stats.agg(
        total(row_count).alias("source_rows"),
        total(F.when(~has_key, row_count)).alias("null_key_rows"),
        F.count_if(has_key).alias("kept_rows"),
        total(F.when(has_key, row_count - 1)).alias("superseded_rows"),
        F.count_if(has_key & (F.col("variants") > 1)).alias("conflicting_keys"),
    )
