"""DuckDB SQL equivalents of the ``forecasting`` jobs that can be expressed in SQL."""

from shelfcast.plans.derived_sql import (
    CAPPED_WEEKLY_CTES,
    SERIES_CTES,
    recorded_grid_ctes,
)

_ERROR_METRICS = "count(miss) AS scored_rows, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(miss) AS bias"
_PRECEDING_FOUR_ROWS_WINDOW = "(PARTITION BY store_id, sku_id ORDER BY week NULLS FIRST ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING)"

DENSE_WEEKLY_SERIES = (
    f"WITH {SERIES_CTES} SELECT store_id, sku_id, week, units, filled FROM series"
)

DEMAND_PATTERN_CLASSES = f"""
WITH {SERIES_CTES},
pairs AS (
    SELECT store_id, sku_id, count(*) AS series_weeks, count(size) AS demand_weeks,
           var_pop(size) / avg(size) ** 2 AS size_cv2, 100 * series_weeks < 132 * demand_weeks AS frequent,
           100 * demand_weeks * sum(size * size) < 149 * sum(size) * sum(size) AS steady
    FROM (SELECT *, if(units > 0, units::HUGEINT, NULL) AS size FROM series) GROUP BY store_id, sku_id
)
SELECT store_id, sku_id, series_weeks, demand_weeks, series_weeks / nullif(demand_weeks, 0) AS mean_interval, size_cv2,
       CASE WHEN demand_weeks = 0 THEN 'none' WHEN frequent THEN if(steady, 'smooth', 'erratic')
            ELSE if(steady, 'intermittent', 'lumpy') END AS pattern
FROM pairs"""

SEASONAL_WEEK_INDEX = f"""
WITH {SERIES_CTES}, products AS (SELECT sku_id, avg(units) AS overall FROM series GROUP BY sku_id)
SELECT sku_id, weekofyear(week)::INTEGER AS week_of_year, count(*) AS series_rows, avg(units) AS mean_units,
       if(overall > 0, mean_units / overall, NULL) AS season_index
FROM series JOIN products USING (sku_id) GROUP BY sku_id, week_of_year, overall"""

BASELINE_FORECAST = f"""
WITH {CAPPED_WEEKLY_CTES}
SELECT *, 1 + if(count(*) OVER four = 4, avg(weekly_units) OVER four, 0) AS forecast
FROM clean WINDOW four AS {_PRECEDING_FOUR_ROWS_WINDOW}"""

CALENDAR_WEEK_FORECAST = f"""
WITH {SERIES_CTES}
SELECT store_id, sku_id, week, units, 1 + if(earlier >= 4, avg(units) OVER {_PRECEDING_FOUR_ROWS_WINDOW}, 0) AS forecast FROM series"""

FORECAST_ERROR_BY_SKU = f"""
WITH {CAPPED_WEEKLY_CTES}, {recorded_grid_ctes()}
SELECT sku_id, {_ERROR_METRICS}, 100 * sum(abs(miss)) / nullif(sum(abs(demand_units)), 0) AS wape_pct
FROM (SELECT *, forecast - demand_units AS miss FROM recorded) GROUP BY sku_id"""


def _window_sums_cte(window_sizes: list[int]) -> str:
    return f"""
windows AS (
    SELECT *, coalesce(sum(units) OVER (
        PARTITION BY store_id, sku_id, window_weeks ORDER BY week ROWS BETWEEN window_weeks PRECEDING AND 1 PRECEDING
    ), 0) AS window_units
    FROM (SELECT *, unnest({window_sizes}) AS window_weeks FROM series)
)"""


FORECAST_SENSITIVITY = f"""
WITH {SERIES_CTES}, {_window_sums_cte([2, 4, 8, 13])},
variants AS (SELECT *, unnest([0, 1, 2]) AS safety_units FROM (SELECT unnest([2, 4, 8, 13]) AS window_weeks)),
misses AS (
    SELECT window_weeks, safety_units, safety_units + window_units / window_weeks - units AS miss
    FROM variants LEFT JOIN (FROM windows WHERE later < 12 AND earlier >= 13) USING (window_weeks)
)
SELECT window_weeks, safety_units, {_ERROR_METRICS} FROM misses GROUP BY ALL"""

ROLLING_ORIGIN_ERRORS = f"""
WITH {SERIES_CTES},
origins AS (SELECT *, 1 + avg(units) OVER {_PRECEDING_FOUR_ROWS_WINDOW} AS forecast FROM series QUALIFY earlier >= 4),
leads AS (SELECT *, unnest(range(1, 13))::INTEGER AS lead_weeks FROM origins)
SELECT a.sku_id, lead_weeks, count(*) AS comparisons, avg(abs(forecast - b.units)) AS mae,
       avg(forecast - b.units) AS bias
FROM leads a JOIN series b ON a.store_id = b.store_id AND a.sku_id = b.sku_id AND b.week = a.week + 7 * (lead_weeks - 1)
GROUP BY ALL"""

BEST_WINDOW_PER_PAIR = f"""
WITH {SERIES_CTES}, {_window_sums_cte([2, 4, 8, 13, 26])},
scores AS (
    SELECT store_id, sku_id, window_weeks,
           sum(abs(window_units - window_weeks * units)) FILTER (later < 12) / (12 * window_weeks) AS mae,
           greatest(sum(units) FILTER (later < window_weeks) / window_weeks, 0) AS next_forecast
    FROM windows GROUP BY store_id, sku_id, window_weeks
)
FROM scores QUALIFY row_number() OVER (PARTITION BY store_id, sku_id ORDER BY mae, window_weeks) = 1"""

DAMPED_TREND_FORECAST = f"""
WITH RECURSIVE {SERIES_CTES},
smoothed AS (
    SELECT store_id, sku_id, week, later, units AS level, 0::DOUBLE AS trend FROM series WHERE earlier = 0
    UNION ALL
    SELECT b.store_id, b.sku_id, b.week, b.later, 0.3 * units + 0.7 * (level + 0.9 * trend) AS new_level,
           0.1 * (new_level - level) + 0.81 * trend
    FROM smoothed a JOIN series b ON a.store_id = b.store_id AND a.sku_id = b.sku_id AND b.week = a.week + 7
),
leads AS (SELECT *, unnest(range(1, 13))::INTEGER AS lead_weeks FROM smoothed WHERE later = 0)
SELECT store_id, sku_id, week + 7 * lead_weeks AS week, lead_weeks, if(value < 0.001, 0, value) AS forecast
FROM (SELECT *, level + trend * 9 * (1 - 0.9 ** lead_weeks) AS value FROM leads)"""

INTERMITTENT_FORECAST = f"""
WITH {SERIES_CTES},
demands AS (
    SELECT *, coalesce(earlier - lag(earlier) OVER (PARTITION BY store_id, sku_id ORDER BY week), 1)::DOUBLE AS waited
    FROM series WHERE units > 0
),
smoothed AS (
    SELECT store_id, sku_id, count(*) AS weeks,
           list_reduce(list(units ORDER BY week), lambda mean, value: 0.9 * mean + 0.1 * value) AS demand_size,
           list_reduce(list(waited ORDER BY week), lambda mean, value: 0.9 * mean + 0.1 * value) AS demand_interval
    FROM demands GROUP BY store_id, sku_id
)
SELECT store_id, sku_id, coalesce(weeks, 0) AS demand_weeks, demand_size, demand_interval,
       coalesce(demand_size / demand_interval, 0) AS forecast
FROM (FROM series WHERE later = 0) LEFT JOIN smoothed USING (store_id, sku_id)"""
