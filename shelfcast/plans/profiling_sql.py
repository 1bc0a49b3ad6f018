"""DuckDB SQL equivalents of the exact (non-approximate) ``profiling`` queries."""

from shelfcast.plans.derived_sql import (
    AREA_LEVEL,
    WEEK_START,
    CATALOG_CTES,
    WEEKLY_CTES,
    nearest,
)

STOCK_WITHOUT_SALES = "SELECT DISTINCT store_id, sku_id FROM opening_inventory ANTI JOIN daily_sales USING (store_id, sku_id)"

PROFILE_INPUTS = f"""
WITH sections(section, numbers) AS (
    SELECT 'daily_sales', MAP {{
        'rows': count(*), 'stores': count(DISTINCT [store_id]), 'skus': count(DISTINCT [sku_id]),
        'pairs': count(DISTINCT [store_id, sku_id]),
        'null_store_id': count(*) - count(store_id), 'null_sku_id': count(*) - count(sku_id),
        'null_sale_date': count(*) - count(sale_date), 'null_units': count(*) - count(units)
    }}::MAP(VARCHAR, DOUBLE) FROM daily_sales
    UNION ALL
    SELECT 'units', MAP {{
        'mean': avg(units), 'median': median(units), 'std': stddev_samp(units), 'min': min(units), 'max': max(units),
        'p95': {nearest("units", 0.95)}, 'p99': {nearest("units", 0.99)}
    }} FROM daily_sales
    UNION ALL SELECT 'sku_catalog', MAP {{'rows': count(*), 'columns': 5}} FROM sku_catalog
    UNION ALL SELECT 'store_catalog', MAP {{'rows': count(*), 'columns': 3}} FROM store_catalog
    UNION ALL
    SELECT 'opening_inventory', MAP {{
        'rows': count(*), 'columns': 3, 'pairs': count(DISTINCT [store_id, sku_id]),
        'pairs_without_sales': (SELECT count(*) FROM ({STOCK_WITHOUT_SALES})), 'possible_pairs': 1000000
    }} FROM opening_inventory
)
SELECT section, unnest(map_keys(numbers)) AS metric, unnest(map_values(numbers)) AS number_value,
       NULL::DATE AS date_value
FROM sections
UNION ALL SELECT 'daily_sales', 'first_date', NULL, min(sale_date) FROM daily_sales
UNION ALL SELECT 'daily_sales', 'last_date', NULL, max(sale_date) FROM daily_sales"""

WEEKLY_SALES = f"WITH {WEEKLY_CTES} FROM weekly"

WEEKLY_SALES_PRIOR_SUNDAY = """
SELECT store_id, sku_id, sale_date - isodow(sale_date)::INTEGER AS week, coalesce(sum(units), 0)::BIGINT AS weekly_units
FROM daily_sales GROUP BY ALL"""

WEEKLY_PREVIEW = f"""
WITH {WEEKLY_CTES}
SELECT (row_number() OVER (ORDER BY store_id NULLS FIRST, sku_id NULLS FIRST, week NULLS FIRST))::INTEGER AS row_no, *
FROM weekly QUALIFY row_no <= 10"""

WEEKLY_UNITS_SUMMARY = f"""
WITH {WEEKLY_CTES}
SELECT count(*) AS row_count, count(*) - count(weekly_units) AS null_count, min(week) AS first_week,
       max(week) AS last_week,
       count(DISTINCT [week]) AS weeks, count(DISTINCT [store_id]) AS stores, count(DISTINCT [sku_id]) AS skus,
       avg(weekly_units) AS mean_units, stddev_samp(weekly_units) AS std_units, min(weekly_units) AS min_units,
       {nearest("weekly_units", 0.25)} AS p25, {nearest("weekly_units", 0.5)} AS p50,
       {nearest("weekly_units", 0.75)} AS p75, max(weekly_units) AS max_units
FROM weekly"""

TOP_MARGIN_SKUS = """
WITH margins AS (
    SELECT *, if(isfinite((price - cost) / price * 100), (price - cost) / price * 100, NULL) AS margin_pct
    FROM sku_catalog
)
SELECT (row_number() OVER (ORDER BY margin_pct DESC NULLS LAST, sku_id NULLS LAST, sheet_row))::INTEGER AS margin_rank,
       * EXCLUDE (sheet_row)
FROM margins QUALIFY margin_rank <= 5"""

CATALOG_VALUE_COUNTS = """
SELECT 'shelf_life_days' AS attribute, shelf_life_days AS attribute_value, count(*) AS row_count FROM sku_catalog
GROUP BY 2
UNION ALL SELECT 'pack_size', pack_size, count(*) FROM sku_catalog GROUP BY 2"""

REGION_MARKET_ROLLUP = f"""
WITH {CATALOG_CTES},
sales AS (
    SELECT {WEEK_START} AS week, region, market, coalesce(units, 0) AS units, price, cost,
           coalesce(isfinite(price) AND isfinite(cost), false) AS priced
    FROM daily_sales LEFT JOIN skus USING (sku_id) LEFT JOIN stores USING (store_id) WHERE sale_date IS NOT NULL
)
SELECT week, {AREA_LEVEL}, region, market, sum(units)::BIGINT AS units,
       round(sum(if(priced, units * price, 0)), 2) AS revenue,
       round(sum(if(priced, units * (price - cost), 0)), 2) AS gross_margin,
       sum(if(priced, 0, units))::BIGINT AS unpriced_units
FROM sales GROUP BY week, ROLLUP (region, market)"""

PAIR_ABC_CLASSES = f"""
WITH {CATALOG_CTES},
pairs AS (
    SELECT store_id, sku_id, sum(units) * (any_value(price)::VARCHAR::DECIMAL(18, 2) * 100)::HUGEINT AS cents
    FROM daily_sales JOIN skus USING (sku_id) WHERE store_id IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY store_id, sku_id
),
ranked AS (
    SELECT *, row_number() OVER ranking AS revenue_rank, sum(cents) OVER ranking AS running,
           sum(cents) OVER () AS overall
    FROM pairs WHERE cents > 0 WINDOW ranking AS (ORDER BY cents DESC, store_id, sku_id)
)
SELECT store_id, sku_id, cents / 100 AS revenue, revenue_rank, 100 * running / overall AS cumulative_pct,
       CASE WHEN 100 * (running - cents) < 80 * overall THEN 'A'
            WHEN 100 * (running - cents) < 95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""
