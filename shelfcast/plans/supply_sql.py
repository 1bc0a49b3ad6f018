"""DuckDB SQL equivalents of the jobs in ``supply``."""

from shelfcast.plans.derived_sql import KEYS_NOT_NULL


def _build_latest_audits_cte(period: str) -> str:
    return f"""
audits AS (
    SELECT *, date_trunc('{period}', make_timestamp(epoch_us(counted_at)))::DATE AS day FROM shelf_audits
    WHERE COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store_id, sku_id, day ORDER BY counted_at DESC, audit_id DESC) = 1
)"""


SUPPLY_FAILURE_SPELLS = f"""
WITH {_build_latest_audits_cte("day")},
known AS (
    SELECT store_id, sku_id, day, max(units) > 0 AS stocked FROM (
        SELECT store_id, sku_id, day, units_on_hand AS units FROM audits
        UNION ALL SELECT store_id, sku_id, sale_date, units FROM daily_sales WHERE {KEYS_NOT_NULL} AND units > 0
    ) GROUP BY ALL
),
starts AS (
    SELECT *, min(day) FILTER (stocked) OVER onward AS refill, max(day) OVER onward AS last_known FROM known
    WINDOW pair AS (PARTITION BY store_id, sku_id ORDER BY day),
           onward AS (PARTITION BY store_id, sku_id ORDER BY day DESC)
    QUALIFY NOT stocked AND lag(stocked, 1, true) OVER pair
)
SELECT store_id, sku_id, day AS first_day, (coalesce(refill, last_known) - day)::INT AS days,
       refill IS NOT NULL AS ended
FROM starts"""

SUPPLY_FAILURE_DURATIONS = f"""
WITH lengths AS (
    SELECT sku_id, days, count(*) FILTER (refilled) AS ended, count(*) FILTER (NOT refilled) AS censored
    FROM (SELECT unnest([sku_id, NULL]) AS sku_id, days, ended AS refilled FROM ({SUPPLY_FAILURE_SPELLS}))
    GROUP BY ALL
),
risks AS (
    SELECT *, (sum(ended + censored) OVER (PARTITION BY sku_id ORDER BY days DESC))::BIGINT AS at_risk FROM lengths
)
SELECT sku_id, days, at_risk, ended, censored,
       product(1 - ended / at_risk) OVER (PARTITION BY sku_id ORDER BY days) AS still_empty_share
FROM risks"""

_OUTLOOK_CTES = f"""
curves AS (SELECT *, coalesce(sku_id::VARCHAR, '') AS curve FROM ({SUPPLY_FAILURE_DURATIONS})),
coming_days AS (
    SELECT a.sku_id, a.days, a.precedents, a.day - a.days AS ahead, b.still_empty_share / a.still_empty_share AS empty
    FROM (
        SELECT *, at_risk - ended - censored AS precedents, unnest(range(days + 1, days + 29)) AS day FROM curves
        WHERE at_risk > ended + censored
    ) a ASOF JOIN curves b ON a.curve = b.curve AND a.day >= b.days
),
outlooks AS (
    SELECT sku_id, days, if(sku_id IS NULL, 'all products', 'product') AS basis, precedents,
           1 - min(empty) FILTER (ahead <= 7) AS refill_week_chance, 1 - min(empty) AS refill_chance,
           sum(empty) AS expected_empty_days
    FROM coming_days WHERE sku_id IS NULL OR precedents >= 20 GROUP BY ALL
)"""

OPEN_FAILURE_OUTLOOK = f"""
WITH {_OUTLOOK_CTES}
SELECT a.* EXCLUDE (ended), b.* EXCLUDE (sku_id, days)
FROM ({SUPPLY_FAILURE_SPELLS}) a LEFT JOIN outlooks b ON a.days = b.days AND a.sku_id = coalesce(b.sku_id, a.sku_id)
WHERE NOT ended QUALIFY row_number() OVER (PARTITION BY store_id, a.sku_id ORDER BY b.sku_id NULLS LAST) = 1"""

_AUDIT_DAY = "make_timestamp(epoch_us(counted_at))::DATE"
_LAST_AUDIT_DAY = (
    f"(SELECT max({_AUDIT_DAY}) FROM main.shelf_audits WHERE COLUMNS(*) IS NOT NULL)"
)

REFILL_OUTLOOK_ERRORS = f"""
WITH learned AS (
    WITH shelf_audits AS (FROM main.shelf_audits WHERE {_AUDIT_DAY} <= {_LAST_AUDIT_DAY} - 182),
         daily_sales AS (FROM main.daily_sales WHERE sale_date <= {_LAST_AUDIT_DAY} - 182), {_OUTLOOK_CTES}
    FROM outlooks
),
ages AS (
    SELECT *, unnest(range(0, days + (NOT ended)::INT, 7))::INT AS age FROM ({SUPPLY_FAILURE_SPELLS})
    WHERE first_day > {_LAST_AUDIT_DAY} - 182
),
judged AS (
    SELECT {_LAST_AUDIT_DAY} - (first_day + age) AS room, a.days - age AS wait, ended, refill_week_chance, refill_chance
    FROM ages a LEFT JOIN learned b ON age = b.days AND a.sku_id = coalesce(b.sku_id, a.sku_id)
    QUALIFY row_number() OVER (PARTITION BY store_id, a.sku_id, first_day, age ORDER BY b.sku_id NULLS LAST) = 1
),
outcomes AS (
    SELECT horizon_days, room, if(horizon_days = 7, refill_week_chance, refill_chance) AS chance,
           (ended AND wait <= horizon_days)::INT AS refilled,
           chance IS NOT NULL AND (ended OR wait >= horizon_days) AS known
    FROM (VALUES (7), (28)) horizons(horizon_days) LEFT JOIN judged ON horizon_days <= room
)
SELECT horizon_days, count(room) AS forecasts, count(*) FILTER (known) AS scored,
       avg(chance) FILTER (known) AS mean_chance, avg(refilled) FILTER (known) AS refilled_share,
       avg((chance - refilled) ** 2) FILTER (known) AS squared_error,
       refilled_share * (1 - refilled_share) AS constant_error
FROM outcomes GROUP BY horizon_days"""

# This enumerates every subset of every basket, so it is only practical for small baskets.
JOINT_STOCKOUT_SETS = f"""
WITH RECURSIVE {_build_latest_audits_cte("week")},
shelves AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS own FROM audits WHERE units_on_hand <= 0),
subsets AS (
    SELECT store_id, day, [sku_id] AS ids, own AS rarest FROM shelves
    UNION ALL
    SELECT store_id, day, list_append(ids, sku_id), least(rarest, own)
    FROM subsets JOIN shelves USING (store_id, day) WHERE sku_id > ids[-1]
),
frequent AS (
    SELECT ids, rarest, count(*) AS store_weeks, count(DISTINCT store_id) AS stores FROM subsets GROUP BY ALL
    HAVING store_weeks >= 3 AND store_weeks * 5000 >= (SELECT count(DISTINCT (store_id, day)) FROM shelves)
)
SELECT array_to_string(ids, ',') AS sku_ids, len(ids)::INT AS products, store_weeks, stores,
       100 * store_weeks / rarest AS together_pct
FROM frequent a
WHERE len(ids) > 1 AND NOT EXISTS (
    FROM frequent b WHERE b.store_weeks = a.store_weeks AND len(b.ids) > len(a.ids) AND list_has_all(b.ids, a.ids)
)"""
