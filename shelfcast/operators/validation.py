"""Data quality checks for duplicate, incomplete and invalid input rows."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.numeric import (
    fill_missing,
    finite_or_null,
    all_not_null,
    total,
)
from shelfcast.operators.frames import lookup, repartition_by_row_count, union_by_name
from shelfcast.schemas import PAIR_KEY, PAIR_DAY_KEY, TableSpec
from shelfcast.scratch import checkpoint

# Target number of sales rows that each task checks for duplicates.
_ROWS_PER_TASK = 500_000


def quarantine_schema(table_spec: TableSpec) -> str:
    """Return the DDL schema of a table's ``incomplete_rows``."""
    return f"{table_spec.schema}, null_columns array<string>"


def incomplete_rows(df: DataFrame, *required_columns: str) -> DataFrame:
    """Return the rows with a null in any required column, listing those columns in ``null_columns``."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in required_columns])
    )
    return df.filter(~all_not_null(*required_columns)).withColumn(
        "null_columns", null_columns
    )


def _aggregate_daily_reports(daily: DataFrame) -> DataFrame:
    # Nearly every key is unique, so map-side aggregation would use memory without reducing the shuffle.
    repartitioned = repartition_by_row_count(daily, _ROWS_PER_TASK, *PAIR_DAY_KEY)
    value_counts = (
        repartitioned.filter(all_not_null(*PAIR_DAY_KEY))
        .groupBy(*PAIR_DAY_KEY, "units")
        .count()
    )
    return value_counts.groupBy(*PAIR_DAY_KEY).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("distinct_values"),
        F.min("units").alias("min_units"),
        F.max("units").alias("max_units"),
        total("units").alias("distinct_units"),
        total(F.col("units") * (F.col("count") - 1)).alias("surplus_units"),
    )


def validated_days(daily: DataFrame) -> DataFrame:
    """Drop incomplete rows and exact duplicates, then sum the units per store, product and day."""
    daily_totals = _aggregate_daily_reports(daily.filter(all_not_null("units")))
    return daily_totals.select(
        *PAIR_DAY_KEY,
        F.col("distinct_units").alias("units"),
        F.col("row_count").alias("source_rows"),
    )


def duplicate_days(daily: DataFrame) -> DataFrame:
    """Return the store-product-day keys with multiple rows; ``surplus_units`` is the excess from exact duplicates."""
    kind = (
        F.when(F.col("distinct_values") == 1, "identical")
        .otherwise("conflicting")
        .alias("kind")
    )
    duplicates = _aggregate_daily_reports(daily).filter(F.col("row_count") > 1)
    return duplicates.select(
        *PAIR_DAY_KEY,
        "row_count",
        "distinct_values",
        kind,
        "min_units",
        "max_units",
        "surplus_units",
    )


def _unit_rules(key_columns: tuple[str, ...], units_column: str) -> dict[str, Column]:
    return {
        "missing_key": ~all_not_null(*key_columns),
        "missing_units": F.isnull(units_column),
        "negative_units": F.col(units_column) < 0,
    }


def _product_rules() -> dict[str, Column]:
    columns = {
        "price": "price",
        "cost": "cost",
        "shelf_life": "shelf_life_days",
        "pack_size": "pack_size",
    }
    rules = {
        f"bad_{name}": fill_missing(F.col(column).cast("double"), -math.inf) <= 0
        for name, column in columns.items()
    }
    return {
        **rules,
        "no_margin": finite_or_null(F.col("cost")) >= finite_or_null(F.col("price")),
    }


def _store_rules() -> dict[str, Column]:
    region_is_blank, market_is_blank = (
        F.coalesce(F.trim(name), F.lit("")) == "" for name in ("region", "market")
    )
    return {"missing_place": region_is_blank | market_is_blank}


def _failure_counts(rules: dict[str, Column]) -> list[Column]:
    return [
        F.count("*").alias("checked_rows"),
        *[F.count_if(is_violated).alias(rule) for rule, is_violated in rules.items()],
    ]


def _unpivot_rule_counts(
    table_name: str, counts: DataFrame, sales_rows_by_rule: dict[str, Column]
) -> DataFrame:
    results = [
        F.struct(
            F.lit(rule).alias("rule"),
            total("checked_rows").alias("checked_rows"),
            total(rule).alias("failed_rows"),
            affected_rows.cast("bigint").alias("sales_rows"),
        )
        for rule, affected_rows in sales_rows_by_rule.items()
    ]
    return counts.agg(F.array(*results).alias("rules")).select(
        F.lit(table_name).alias("source_table"), F.inline("rules")
    )


def _row_check_results(
    table_name: str, counts: DataFrame, rules: dict[str, Column]
) -> DataFrame:
    return _unpivot_rule_counts(table_name, counts, dict.fromkeys(rules, F.lit(None)))


def _check_catalog(
    table_name: str,
    catalog: DataFrame,
    key: str,
    rules: dict[str, Column],
    sales_counts: DataFrame,
) -> DataFrame:
    sales_rows_per_key = sales_counts.groupBy(key).agg(
        F.sum("checked_rows").alias("count")
    )
    counts = lookup(
        catalog.groupBy(key).agg(*_failure_counts(rules)), sales_rows_per_key, key
    )
    return _unpivot_rule_counts(
        table_name,
        counts,
        {rule: total(F.when(F.col(rule) > 0, F.col("count"))) for rule in rules},
    )


def run_consistency_checks(
    daily: DataFrame, skus: DataFrame, stores: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return one row per table and rule, counting the sales rows affected by catalog violations. Sales are scanned once."""
    sales_rules = _unit_rules(PAIR_DAY_KEY, "units")
    inventory_rules = _unit_rules(PAIR_KEY, "opening_units")
    sales_counts = checkpoint(
        daily.groupBy(*PAIR_KEY).agg(*_failure_counts(sales_rules)), "pair-faults"
    )
    return union_by_name(
        [
            _row_check_results("daily_sales", sales_counts, sales_rules),
            _row_check_results(
                "opening_inventory",
                inventory.agg(*_failure_counts(inventory_rules)),
                inventory_rules,
            ),
            _check_catalog(
                "sku_catalog", skus, "sku_id", _product_rules(), sales_counts
            ),
            _check_catalog(
                "store_catalog", stores, "store_id", _store_rules(), sales_counts
            ),
        ]
    )


def _unmatched_sales(daily: DataFrame, catalog: DataFrame, id_kind: str) -> DataFrame:
    join_key = f"{id_kind}_id"
    by_key = daily.filter(all_not_null(join_key)).groupBy(join_key)
    sales_summary = by_key.agg(
        F.count("*").alias("sales_rows"),
        total("units").alias("units"),
        F.min("sale_date").alias("first_date"),
        F.max("sale_date").alias("last_date"),
    )
    unmatched = sales_summary.join(
        catalog.select(join_key).distinct(), join_key, "left_anti"
    )
    return unmatched.withColumnRenamed(join_key, "missing_id").select(
        F.lit(id_kind).alias("id_kind"), "*"
    )


def uncatalogued_sales(
    daily: DataFrame, skus: DataFrame, stores: DataFrame
) -> DataFrame:
    """Summarize the sales of products and stores that are missing from their catalog."""
    return union_by_name(
        [_unmatched_sales(daily, skus, "sku"), _unmatched_sales(daily, stores, "store")]
    )
