"""DuckDB SQL equivalents of the jobs in ``stages``."""

from shelfcast.plans.derived_sql import (
    BASELINE_LEDGER_CTES,
    CAPPED_WEEKLY_CTES,
    KPI_AGGREGATES,
    LEDGER_COLUMNS,
    PARAMETER_CTES,
    PAIR_JOIN_CONDITION,
    CATALOG_CTES,
    WEEKLY_CTES,
    capped_weekly_ctes,
    ledger,
    recorded_grid_ctes,
)

_WEEKLY_COLUMNS = "store_id, sku_id, week, weekly_units, price, cost, shelf_life_days, pack_size, region, market"
_CATALOG_JOINS = "LEFT JOIN skus USING (sku_id) LEFT JOIN stores USING (store_id)"

PREPARE_WEEKLY_SALES = f"WITH {WEEKLY_CTES}, {CATALOG_CTES} SELECT {_WEEKLY_COLUMNS} FROM weekly {_CATALOG_JOINS}"

PREPARE_WEEKLY_WITH_STOCK = f"""
WITH {WEEKLY_CTES}, {CATALOG_CTES}
SELECT {_WEEKLY_COLUMNS}, opening_units FROM weekly {_CATALOG_JOINS} LEFT JOIN stock USING (store_id, sku_id)"""

CLEAN_WEEKLY_SALES = f"WITH {CAPPED_WEEKLY_CTES}, {CATALOG_CTES} SELECT {_WEEKLY_COLUMNS} FROM clean {_CATALOG_JOINS}"

BASELINE_BACKTEST = (
    f"WITH RECURSIVE {BASELINE_LEDGER_CTES} SELECT {LEDGER_COLUMNS} FROM ledger"
)

RUN_ALL_STAGES = f"""
WITH RECURSIVE {BASELINE_LEDGER_CTES}
SELECT (SELECT count(*) FROM weekly) AS weekly_rows, (SELECT count(*) FROM clean) AS clean_rows,
       count(*) AS ledger_rows, {KPI_AGGREGATES}
FROM ledger"""


def _build_run_summary_sql(
    run_number: int, cap_quantile: float, window: int, horizon: int
) -> str:
    grid_ctes = recorded_grid_ctes(
        f"(SELECT *, 0 AS variant, {window} AS width, 1 AS safety FROM clean)", horizon
    )
    return f"""
WITH RECURSIVE {capped_weekly_ctes(cap_quantile)}, {PARAMETER_CTES}, {grid_ctes}, {ledger("recorded")},
extent AS (
    SELECT count(*) AS weekly_rows, min(week) AS first_week, max(week) AS last_week, avg(weekly_units) AS mean_units,
           count(*) FILTER (weekly_units > cap) AS outlier_rows, 100 * outlier_rows / nullif(count(*), 0) AS outlier_pct
    FROM weekly LEFT JOIN caps USING (sku_id)
),
coverage AS (
    SELECT count(*) AS pairs,
           count(*) FILTER (10 * weeks < (SELECT count(*) FROM (SELECT DISTINCT week FROM weekly))) AS low_pairs
    FROM (SELECT count(*) AS weeks FROM weekly GROUP BY store_id, sku_id)
)
SELECT {run_number} AS run_no, {cap_quantile}::DOUBLE AS cap_quantile, {window} AS window_weeks,
       {horizon} AS horizon_weeks, *
FROM extent POSITIONAL JOIN coverage POSITIONAL JOIN (SELECT count(*) AS ledger_rows, {KPI_AGGREGATES} FROM ledger)"""


RUN_HISTORY_REPORT = f"({_build_run_summary_sql(1, 0.995, 4, 12)}) UNION ALL ({_build_run_summary_sql(2, 0.99, 8, 6)})"


def build_priced_backtest_sql(sales_table: str) -> str:
    """Build the ledger query for a ``sales_table`` of daily sales that include price, cost and pack size."""
    latest_pricing_exprs = ", ".join(
        f"max((sale_date, b.{column})) FILTER (isfinite(b.{column}))[2] AS own_{column}"
        for column in ("price", "cost", "pack_size")
    )
    ledger_ctes = ledger(
        "priced",
        pack="coalesce(nullif(own_pack_size, 0), 1)::BIGINT",
        prices="coalesce(own_price, 0) AS price, coalesce(own_cost, 0) AS cost",
    )
    return f"""
WITH RECURSIVE {CAPPED_WEEKLY_CTES}, {PARAMETER_CTES}, {recorded_grid_ctes()},
priced AS (
    SELECT a.*, {latest_pricing_exprs} FROM recorded a LEFT JOIN {sales_table} b ON {PAIR_JOIN_CONDITION} AND sale_date < week + 7 GROUP BY ALL
),
{ledger_ctes}
SELECT {LEDGER_COLUMNS.replace("week,", "week, price, cost, pack AS pack_size,")} FROM ledger"""
