"""DuckDB reference queries for the ``cycle`` job."""

from shelfcast.plans.derived_sql import BASELINE_LEDGER_CTES
from shelfcast.plans.planning_sql import MONDAY_ORDER_PLAN

STAGE_RESULTS = f"""
WITH RECURSIVE {BASELINE_LEDGER_CTES},
stored(stage, row_count, last_week, total_units) AS (
    SELECT 'prepare', count(*), max(week), sum(weekly_units)::DOUBLE FROM weekly
    UNION ALL SELECT 'clean', count(*), max(week), sum(weekly_units) FROM clean
    UNION ALL SELECT 'backtest', count(*), max(week), sum(sold_units) FROM ledger
    UNION ALL SELECT 'orders', count(*), max(week), sum(order_units) FROM ({MONDAY_ORDER_PLAN})
)
SELECT * REPLACE (coalesce(total_units, 0) AS total_units) FROM stored"""

# Expected run log after an initial run with no ``as_of`` cutoff.
MONDAY_CYCLE_RUN = f"""
SELECT 1 AS run_no, stage, NULL::DATE AS as_of, 'built' AS action, row_count, last_week, total_units,
       0::BIGINT AS quarantined_rows
FROM ({STAGE_RESULTS})"""
