"""DuckDB reference query for the final result of the ``silence`` streaming job."""

SILENT_STORE_ALARMS = """
WITH heard AS (SELECT DISTINCT store_id, make_timestamp(epoch_us(received_at)) AS last_heard_at FROM sales_feed)
SELECT *, last_heard_at + INTERVAL 48 HOUR AS alarm_at,
       lead(last_heard_at) OVER (PARTITION BY store_id ORDER BY last_heard_at) AS resumed_at
FROM heard WHERE store_id IS NOT NULL
QUALIFY coalesce(resumed_at, (SELECT max(last_heard_at) FROM heard)) > alarm_at"""
