"""Common table expressions shared by the DuckDB reference queries.

Unlike the Spark code, they use one row per week and standard window functions, so the two
implementations are unlikely to share a bug.
"""

WEEK_START = "date_trunc('week', sale_date)::DATE"
KEYS_NOT_NULL = "store_id IS NOT NULL AND sku_id IS NOT NULL AND sale_date IS NOT NULL"
PAIR_JOIN_CONDITION = "a.store_id IS NOT DISTINCT FROM b.store_id AND a.sku_id IS NOT DISTINCT FROM b.sku_id"


def nearest(value_expr: str, quantile: float | str) -> str:
    """Return a SQL aggregate for the observed value nearest to ``quantile``, without interpolation."""
    return f"list_sort(list({value_expr}))[floor((count({value_expr}) - 1) * {quantile} + 0.5)::BIGINT + 1]"


CATALOG_CTES = """
skus AS (FROM sku_catalog QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY sheet_row DESC) = 1),
stores AS (FROM store_catalog QUALIFY row_number() OVER (PARTITION BY store_id ORDER BY sheet_row DESC) = 1),
stock AS (
    FROM opening_inventory QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY sheet_row DESC) = 1
)"""

WEEKLY_CTES = f"""
weekly AS (
    SELECT store_id, sku_id, {WEEK_START} AS week, coalesce(sum(units), 0)::BIGINT AS weekly_units
    FROM daily_sales GROUP BY ALL
),
keyed_weekly AS (FROM weekly WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND week IS NOT NULL)"""


def capped_weekly_ctes(quantile: float) -> str:
    """Build the CTEs for ``weekly`` and ``clean``, which caps weekly units at each product's ``quantile``."""
    return f"""{WEEKLY_CTES},
caps AS (
    SELECT sku_id, {nearest("weekly_units", quantile)} AS cap FROM weekly WHERE sku_id IS NOT NULL GROUP BY sku_id
),
clean AS (
    SELECT store_id, sku_id, week, least(weekly_units, cap)::DOUBLE AS weekly_units
    FROM weekly LEFT JOIN caps USING (sku_id)
)"""


CAPPED_WEEKLY_CTES = capped_weekly_ctes(0.995)

SERIES_CTES = f"""{CAPPED_WEEKLY_CTES},
series_weeks AS (
    SELECT store_id, sku_id,
           unnest(generate_series(min(week), (SELECT max(week) FROM keyed_weekly), INTERVAL 7 DAY))::DATE AS week
    FROM keyed_weekly GROUP BY store_id, sku_id
),
series AS (
    SELECT store_id, sku_id, week, coalesce(weekly_units, 0) AS units, weekly_units IS NULL AS filled,
           row_number() OVER (PARTITION BY store_id, sku_id ORDER BY week) - 1 AS earlier,
           row_number() OVER (PARTITION BY store_id, sku_id ORDER BY week DESC) - 1 AS later
    FROM series_weeks LEFT JOIN clean USING (store_id, sku_id, week)
)"""

NEXT_FORECAST_CTES = f"""{SERIES_CTES},
next_forecast AS (
    SELECT store_id, sku_id, max(week) + 7 AS week, 1 + sum(units) / 4 AS forecast
    FROM series WHERE later < 4 GROUP BY store_id, sku_id
)"""

LATEST_FEED_CTE = f"""
figures AS (
    SELECT * REPLACE (coalesce(units, 0) AS units) FROM sales_feed WHERE {KEYS_NOT_NULL}
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, sale_date ORDER BY received_at DESC, message_id DESC) = 1
),
feed_weekly AS (
    SELECT store_id, sku_id, {WEEK_START} AS week, sum(units)::BIGINT AS weekly_units FROM figures GROUP BY ALL
)"""

PARAMETER_CTES = f"""{CATALOG_CTES},
parameters AS (
    SELECT a.store_id, a.sku_id, k.sheet_row IS NOT NULL AS sku_listed, b.sheet_row IS NOT NULL AS stock_listed,
           coalesce(nullif(pack_size, 0), 1) AS pack_size,
           greatest(1, ceil(shelf_life_days / 7))::INTEGER AS life_weeks,
           greatest(1, coalesce(nullif(shelf_life_days, 0), 7)) AS life_days,
           if(isfinite(price), price, 0) AS price, if(isfinite(k.cost), k.cost, 0) AS cost,
           greatest(opening_units, 0) AS opening_units
    FROM (SELECT DISTINCT store_id, sku_id FROM daily_sales) a
    LEFT JOIN skus k ON a.sku_id IS NOT DISTINCT FROM k.sku_id
    LEFT JOIN stock b ON {PAIR_JOIN_CONDITION}
)"""


def recorded_grid_ctes(
    source: str = "(SELECT *, 0 AS variant, 4 AS width, 1 AS safety FROM clean)",
    horizon: int = 12,
) -> str:
    """Build the ``recorded`` baseline grid from weekly rows with ``variant``, ``width`` and ``safety`` columns."""
    return f"""
replay_weeks AS (SELECT DISTINCT week FROM weekly WHERE week IS NOT NULL ORDER BY week DESC LIMIT {horizon}),
recorded_rows AS (
    SELECT *, if(count(*) OVER earlier = width, avg(weekly_units) OVER earlier, 0) AS mean FROM {source}
    WINDOW earlier AS (
        PARTITION BY variant, store_id, sku_id ORDER BY week NULLS FIRST ROWS BETWEEN width PRECEDING AND 1 PRECEDING
    )
),
recorded AS (
    SELECT a.* EXCLUDE (safety), a.safety + coalesce(mean, 0) AS forecast, coalesce(weekly_units, 0) AS demand_units
    FROM (
        SELECT *, unnest((SELECT list(week) FROM replay_weeks)) AS week
        FROM (SELECT DISTINCT variant, store_id, sku_id, safety FROM recorded_rows)
    ) a
    LEFT JOIN recorded_rows b ON {PAIR_JOIN_CONDITION} AND a.variant = b.variant AND a.week = b.week
)"""


def ledger(
    grid: str,
    pack: str = "pack_size",
    life: str = "life_weeks",
    prices: str = "price, b.cost",
) -> str:
    """Build the ``ledger`` CTE, a FIFO simulation over a grid of variant, pair, week, forecast and demand rows.

    The stock remaining after each step is the newest, so it cannot exceed the unexpired receipts.
    """
    return f"""
steps AS MATERIALIZED (
    SELECT a.* REPLACE (forecast::DOUBLE AS forecast, demand_units::DOUBLE AS demand_units),
           {pack} AS pack, {life} AS life, {prices}, opening_units,
           dense_rank() OVER (ORDER BY variant, a.store_id, a.sku_id) AS shelf,
           row_number() OVER (PARTITION BY variant, a.store_id, a.sku_id ORDER BY week) AS step
    FROM {grid} a JOIN parameters b ON {PAIR_JOIN_CONDITION}
),
flow(shelf, step, receipts, order_units, sold_units, unsold, closing_units) AS (
    SELECT shelf, 0::BIGINT, []::DOUBLE[], 0::DOUBLE, 0::DOUBLE, 0::DOUBLE, opening_units::DOUBLE FROM steps
    WHERE step = 1
    UNION ALL
    SELECT shelf, step, received, ordered, served, available - served,
           least(available - served, coalesce(list_sum(received[1:life - 1]), 0))
    FROM (
        SELECT s.shelf, s.step, life, ceil(greatest(forecast - closing_units, 0) / pack) * pack AS ordered,
               closing_units + ordered AS available, least(greatest(demand_units, 0), available) AS served,
               list_prepend(if(s.step = 1, available, ordered), receipts) AS received
        FROM flow f JOIN steps s ON s.shelf = f.shelf AND s.step = f.step + 1
    )
),
ledger AS (
    SELECT *, unsold - closing_units AS waste_units,
           round(sold_units * (price - cost) - waste_units * cost, 2) AS profit
    FROM steps JOIN flow USING (shelf, step)
)"""


BASELINE_LEDGER_CTES = f"{CAPPED_WEEKLY_CTES}, {PARAMETER_CTES}, {recorded_grid_ctes()}, {ledger('recorded')}"

LEDGER_COLUMNS = "store_id, sku_id, week, forecast, order_units, demand_units, sold_units, waste_units, closing_units, profit"

KPI_AGGREGATES = """
    coalesce(sum(demand_units), 0) AS demand_units, coalesce(sum(sold_units), 0) AS sold_units,
    coalesce(sum(waste_units), 0) AS waste_units, round(coalesce(sum(profit), 0), 2) AS profit,
    100 * coalesce(sum(sold_units), 0) / greatest(1, sum(demand_units)) AS fill_rate_pct"""

AREA_LEVEL = "CASE grouping(region, market) WHEN 0 THEN 'market' WHEN 1 THEN 'region' ELSE 'total' END AS area_level"
