"""DuckDB SQL equivalents of the ``quality`` queries."""

from shelfcast.plans.derived_sql import (
    CAPPED_WEEKLY_CTES,
    KEYS_NOT_NULL,
    SERIES_CTES,
    WEEKLY_CTES,
    nearest,
)

SKU_OUTLIER_CAPS = f"""
WITH {CAPPED_WEEKLY_CTES}
SELECT sku_id, count(*) AS weekly_rows, cap, count(*) FILTER (weekly_units > cap) AS rows_above,
       sum(greatest(weekly_units - cap, 0))::BIGINT AS units_removed
FROM weekly JOIN caps USING (sku_id) GROUP BY ALL"""

OUTLIER_REPORT = f"""
WITH {CAPPED_WEEKLY_CTES}
SELECT count(*) AS weekly_rows, count(*) FILTER (weekly_units > cap) AS outlier_rows,
       100 * outlier_rows / nullif(weekly_rows, 0) AS outlier_pct
FROM weekly LEFT JOIN caps USING (sku_id)"""

IQR_OUTLIER_WEEKS = f"""
WITH {WEEKLY_CTES},
quartiles AS (
    SELECT sku_id, {nearest("weekly_units", 0.25)}::DOUBLE AS q1, {nearest("weekly_units", 0.75)}::DOUBLE AS q3
    FROM keyed_weekly GROUP BY sku_id
)
SELECT store_id, sku_id, week, weekly_units, q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
       if(weekly_units < low_fence, 'low', 'high') AS side
FROM keyed_weekly JOIN quartiles USING (sku_id) WHERE weekly_units NOT BETWEEN low_fence AND high_fence"""

PAIR_COVERAGE = f"""
WITH {WEEKLY_CTES},
pairs AS (
    SELECT store_id, sku_id, count(*) AS weeks_present, (SELECT count(DISTINCT [week]) FROM weekly) AS total_weeks
    FROM weekly GROUP BY store_id, sku_id
)
SELECT *, 100 * weeks_present / total_weeks AS coverage_pct FROM pairs"""

COVERAGE_REPORT = f"""
SELECT count(*) AS pairs, avg(coverage_pct) AS mean_pct, stddev_samp(coverage_pct) AS std_pct,
       min(coverage_pct) AS min_pct,
       {nearest("coverage_pct", 0.25)} AS p25, {nearest("coverage_pct", 0.5)} AS p50,
       {nearest("coverage_pct", 0.75)} AS p75, max(coverage_pct) AS max_pct,
       count(*) FILTER (10 * weeks_present < total_weeks) AS low_pairs
FROM ({PAIR_COVERAGE})"""

MISSING_WEEK_GAPS = f"""
WITH {SERIES_CTES},
absent AS (
    SELECT *, earlier - row_number() OVER (PARTITION BY store_id, sku_id ORDER BY week) AS run FROM series WHERE filled
)
SELECT store_id, sku_id, min(week) AS gap_start, max(week) AS gap_end, count(*)::INTEGER AS gap_weeks,
       min(later) = 0 AS still_open
FROM absent GROUP BY store_id, sku_id, run"""

SILENT_STORE_SPELLS = """
WITH calendar AS (
    SELECT store_id, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM daily_sales WHERE store_id IS NOT NULL GROUP BY store_id
),
silent AS (
    SELECT *, sale_date - (row_number() OVER (PARTITION BY store_id ORDER BY sale_date))::INTEGER AS run
    FROM calendar ANTI JOIN daily_sales USING (store_id, sale_date)
)
SELECT store_id, min(sale_date) AS first_day, max(sale_date) AS last_day, count(*)::INTEGER AS silent_days
FROM silent GROUP BY store_id, run"""

VALIDATE_DAILY_SALES = f"""
SELECT store_id, sku_id, sale_date, sum(DISTINCT units)::BIGINT AS units, count(*) AS source_rows
FROM daily_sales WHERE {KEYS_NOT_NULL} AND daily_sales.units IS NOT NULL GROUP BY ALL"""

DUPLICATE_DAY_REPORT = f"""
SELECT store_id, sku_id, sale_date, count(*) AS row_count, count(DISTINCT [units]) AS distinct_values,
       if(distinct_values = 1, 'identical', 'conflicting') AS kind, min(units) AS min_units, max(units) AS max_units,
       coalesce(sum(units) - sum(DISTINCT units), 0)::BIGINT AS surplus_units
FROM daily_sales WHERE {KEYS_NOT_NULL} GROUP BY store_id, sku_id, sale_date HAVING count(*) > 1"""


def _build_check_sql(
    table: str, rule: str, failure_condition: str, join_key: str | None = None
) -> str:
    affected_sales_sql = f"(SELECT count(*) FROM daily_sales WHERE {join_key} IN (SELECT {join_key} FROM {table} WHERE {failure_condition}))"
    return f"""
SELECT '{table}' AS source_table, '{rule}' AS rule, count(*) AS checked_rows, count(*) FILTER ({failure_condition}) AS failed_rows,
       {affected_sales_sql if join_key else "NULL::BIGINT"} AS sales_rows
FROM {table}
"""


def _not_positive_sql(column: str) -> str:
    return f"{column} IS NULL OR NOT isfinite({column}) OR {column} <= 0"


def _is_blank_sql(column: str) -> str:
    return f"coalesce(replace({column}, ' ', ''), '') = ''"


CONSISTENCY_CHECKS = "UNION ALL".join(
    [
        _build_check_sql("daily_sales", "missing_key", f"NOT ({KEYS_NOT_NULL})"),
        _build_check_sql("daily_sales", "missing_units", "units IS NULL"),
        _build_check_sql("daily_sales", "negative_units", "units < 0"),
        _build_check_sql(
            "opening_inventory", "missing_key", "store_id IS NULL OR sku_id IS NULL"
        ),
        _build_check_sql("opening_inventory", "missing_units", "opening_units IS NULL"),
        _build_check_sql("opening_inventory", "negative_units", "opening_units < 0"),
        _build_check_sql(
            "sku_catalog", "bad_price", _not_positive_sql("price"), "sku_id"
        ),
        _build_check_sql(
            "sku_catalog", "bad_cost", _not_positive_sql("cost"), "sku_id"
        ),
        _build_check_sql(
            "sku_catalog",
            "bad_shelf_life",
            _not_positive_sql("shelf_life_days"),
            "sku_id",
        ),
        _build_check_sql(
            "sku_catalog", "bad_pack_size", _not_positive_sql("pack_size"), "sku_id"
        ),
        _build_check_sql(
            "sku_catalog",
            "no_margin",
            "isfinite(price) AND isfinite(cost) AND cost >= price",
            "sku_id",
        ),
        _build_check_sql(
            "store_catalog",
            "missing_place",
            f"{_is_blank_sql('region')} OR {_is_blank_sql('market')}",
            "store_id",
        ),
    ]
)

_SALES_AGGREGATES = """count(*) AS sales_rows, coalesce(sum(units), 0)::BIGINT AS units,
       min(sale_date) AS first_date, max(sale_date) AS last_date"""

UNCATALOGUED_SALES = f"""
SELECT 'sku' AS id_kind, sku_id AS missing_id, {_SALES_AGGREGATES}
FROM daily_sales ANTI JOIN sku_catalog USING (sku_id) WHERE sku_id IS NOT NULL GROUP BY sku_id
UNION ALL
SELECT 'store', store_id, {_SALES_AGGREGATES}
FROM daily_sales ANTI JOIN store_catalog USING (store_id) WHERE store_id IS NOT NULL GROUP BY store_id"""

# DuckDB's built-in edit distance counts bytes, not characters, so check for a single edit at each character position.
MARKET_NAME_REPAIRS = """
WITH names AS (
    SELECT market, count(sheet_row) AS store_rows, count(offer_id) AS offer_rows, count(*) AS uses,
           lower(trim(split_part(market, '(', 1), ' ')) AS plain
    FROM (FROM store_catalog UNION ALL BY NAME FROM offer_calendar) WHERE market IS NOT NULL GROUP BY market
),
suggestions AS (
    SELECT a.market, b.market AS suggested_market, (a.plain <> b.plain)::INTEGER AS edits
    FROM names a JOIN names b ON b.uses > a.uses
    WHERE a.plain <> '' AND b.plain <> '' AND list_bool_or([
        left(a.plain, i) = left(b.plain, i) AND list_has_any(
            [substr(a.plain, i + 1), substr(a.plain, i + 2)], [substr(b.plain, i + 1), substr(b.plain, i + 2)]
        ) FOR i IN range(length(a.plain) + 1)
    ])
    QUALIFY row_number() OVER (PARTITION BY a.market ORDER BY b.uses DESC, b.market) = 1
)
SELECT market, store_rows, offer_rows, suggested_market, edits FROM names LEFT JOIN suggestions USING (market)"""
