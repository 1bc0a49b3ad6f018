"""DuckDB SQL equivalents of the ``maintenance`` jobs."""

from shelfcast.plans.derived_sql import (
    LATEST_FEED_CTE,
    KEYS_NOT_NULL,
    WEEK_START,
    CATALOG_CTES,
    WEEKLY_CTES,
)
from shelfcast.plans.loading_sql import VALIDATED_LINES_CTES

UPSERT_DAILY_SALES = f"""
WITH {LATEST_FEED_CTE},
history AS (
    SELECT store_id, sku_id, sale_date, coalesce(sum(units), 0) AS stored FROM daily_sales WHERE {KEYS_NOT_NULL} GROUP BY ALL
)
SELECT store_id, sku_id, sale_date, coalesce(units, stored)::BIGINT AS units,
       CASE WHEN message_id IS NULL THEN 'history' WHEN stored IS NULL THEN 'inserted' ELSE 'updated' END AS origin,
       message_id
FROM history FULL JOIN figures USING (store_id, sku_id, sale_date)"""

REFRESH_WEEKLY_SALES = f"""
WITH {WEEKLY_CTES},
rebuilt AS (
    SELECT store_id, sku_id, {WEEK_START} AS week, sum(units)::BIGINT AS new_units FROM ({UPSERT_DAILY_SALES}) GROUP BY ALL
)
SELECT store_id, sku_id, week, weekly_units AS old_units, new_units
FROM rebuilt LEFT JOIN weekly USING (store_id, sku_id, week) WHERE weekly_units IS DISTINCT FROM new_units"""

BACKFILL_WEEKLY_FROM_TEXT = f"""
WITH {WEEKLY_CTES}, {VALIDATED_LINES_CTES},
added AS (
    SELECT store_id, sku_id, {WEEK_START} AS week, count(DISTINCT sale_date)::INTEGER AS added_days,
           coalesce(sum(units), 0)::BIGINT AS added_units
    FROM (SELECT DISTINCT store_id, sku_id, sale_date, units FROM judged WHERE {KEYS_NOT_NULL})
    ANTI JOIN daily_sales USING (store_id, sku_id, sale_date) GROUP BY ALL
)
SELECT added.*, added_units + coalesce(weekly_units, 0) AS weekly_units FROM added
LEFT JOIN weekly USING (store_id, sku_id, week)"""

CHUNKED_WEEKLY_REBUILD = f"""
SELECT store_id, sku_id, {WEEK_START} AS week, coalesce(sum(units), 0)::BIGINT AS weekly_units, count(*) AS source_rows
FROM daily_sales GROUP BY ALL"""

MERGE_STOCK_COUNTS = f"""
WITH {CATALOG_CTES},
counted AS (
    FROM stock_counts WHERE units_on_hand IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY counted_at DESC, count_id DESC) = 1
)
SELECT store_id, sku_id, greatest(coalesce(units_on_hand, opening_units), 0) AS units_on_hand,
       make_timestamp(epoch_us(counted_at)) AS counted_at,
       CASE WHEN count_id IS NULL THEN 'opening' WHEN sheet_row IS NULL THEN 'inserted' ELSE 'updated' END AS origin
FROM stock FULL JOIN counted USING (store_id, sku_id) WHERE store_id IS NOT NULL AND sku_id IS NOT NULL"""
