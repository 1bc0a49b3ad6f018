"""DuckDB SQL equivalents of the ``planning`` queries."""

from shelfcast.plans.derived_sql import (
    LATEST_FEED_CTE,
    KPI_AGGREGATES,
    NEXT_FORECAST_CTES,
    PARAMETER_CTES,
    SERIES_CTES,
    CATALOG_CTES,
    WEEKLY_CTES,
    ledger,
    nearest,
)

MONDAY_ORDER_PLAN = f"""
WITH {NEXT_FORECAST_CTES}, {PARAMETER_CTES}
SELECT store_id, sku_id, week, forecast, opening_units AS on_hand, pack_size,
       greatest(forecast - on_hand, 0) AS net_units,
       (ceil(net_units / pack_size) * pack_size)::BIGINT AS order_units
FROM next_forecast JOIN parameters USING (store_id, sku_id)"""

OPENING_STOCK_AT_RISK = f"""
WITH {NEXT_FORECAST_CTES}, {CATALOG_CTES}
SELECT store_id, sku_id, opening_units, greatest(forecast - 1, 0) AS weekly_rate,
       greatest(1, ceil(shelf_life_days / 7))::INTEGER AS life_weeks,
       opening_units / nullif(weekly_rate, 0) AS cover_weeks,
       greatest(opening_units - weekly_rate * life_weeks, 0) AS at_risk_units,
       at_risk_units * if(isfinite(cost), cost, 0) AS at_risk_cost
FROM stock LEFT JOIN next_forecast USING (store_id, sku_id) LEFT JOIN skus USING (sku_id)
WHERE store_id IS NOT NULL AND sku_id IS NOT NULL AND opening_units > 0"""

BUCKETED_STOCK_COVER = f"""
WITH {WEEKLY_CTES}, {CATALOG_CTES},
rated AS (
    SELECT store_id, sku_id, a.week, a.weekly_units, sum(b.weekly_units) / 4 AS weekly_rate
    FROM keyed_weekly a JOIN keyed_weekly b USING (store_id, sku_id) WHERE a.week - b.week BETWEEN 0 AND 21 GROUP BY ALL
)
SELECT store_id, sku_id, week, weekly_units, opening_units, weekly_rate,
       greatest(opening_units, 0) / if(weekly_rate > 0, weekly_rate, NULL) AS cover_weeks
FROM rated LEFT JOIN stock USING (store_id, sku_id)"""

PROJECTED_MARKET_ORDERS = f"""
WITH RECURSIVE {NEXT_FORECAST_CTES}, {PARAMETER_CTES},
projection AS (
    SELECT 0 AS variant, store_id, sku_id, week + 7 * unnest(range(12))::INTEGER AS week, forecast,
           greatest(forecast - 1, 0) AS demand_units
    FROM next_forecast
),
{ledger("projection")}
SELECT region, market, sku_id, week, count(*) AS stores, count(*) FILTER (order_units > 0) AS ordering_stores,
       sum(order_units) AS order_units, sum(waste_units) AS waste_units, sum(closing_units) AS closing_units
FROM ledger LEFT JOIN stores USING (store_id) GROUP BY ALL"""

_PLAN_CTES = f"""{NEXT_FORECAST_CTES},
levels AS (
    SELECT store_id, sku_id, max(week) + 7 * unnest(range(1, 13))::INTEGER AS week,
           greatest(sum(units), 0)::BIGINT AS recent_units
    FROM series WHERE later < 13 GROUP BY store_id, sku_id
),
bases AS (SELECT sku_id, sum(units)::BIGINT AS base FROM series WHERE later BETWEEN 52 AND 64 GROUP BY sku_id),
seasons AS (SELECT sku_id, week + 364 AS week, sum(units)::BIGINT AS season FROM series GROUP BY ALL),
plan AS (
    SELECT store_id, sku_id, week, recent_units, coalesce(base, 0) AS base_units, coalesce(season, 0) AS season_units,
           if(base > 0 AND season > 0, recent_units::HUGEINT * season / base, recent_units / 13) AS forecast,
           ceil(forecast)::BIGINT AS target_units
    FROM levels LEFT JOIN bases USING (sku_id) LEFT JOIN seasons USING (sku_id, week)
)"""

TARGET_STOCK_PLAN = f"WITH {_PLAN_CTES} FROM plan"

_WEEK_COLUMNS = ", ".join(
    f"list(target_units ORDER BY week)[{week}] AS week_{week:02d}"
    for week in range(1, 13)
)

TARGET_STOCK_SHEET = f"""
WITH {_PLAN_CTES}, {CATALOG_CTES}
SELECT store_id, sku_id, region, market, min(week) AS first_week, {_WEEK_COLUMNS}
FROM plan LEFT JOIN stores USING (store_id) GROUP BY store_id, sku_id, region, market"""

FORWARD_TEST = f"""
WITH RECURSIVE {_PLAN_CTES}, {PARAMETER_CTES}, {LATEST_FEED_CTE},
policies AS (
    SELECT unnest(['plan', 'baseline']) AS variant, store_id, sku_id, plan.week,
           unnest([target_units, next_forecast.forecast]) AS forecast, coalesce(weekly_units, 0) AS demand_units
    FROM plan LEFT JOIN feed_weekly USING (store_id, sku_id, week) JOIN next_forecast USING (store_id, sku_id)
),
{ledger("policies")}
SELECT variant AS policy, sku_id, {KPI_AGGREGATES} FROM ledger GROUP BY ALL"""

STORE_TRANSFER_PLAN = f"""
WITH {CATALOG_CTES},
amounts AS (
    SELECT store_id, sku_id, true AS gives, floor(at_risk_units)::BIGINT AS amount FROM ({OPENING_STOCK_AT_RISK})
    UNION ALL SELECT store_id, sku_id, false, floor(net_units)::BIGINT FROM ({MONDAY_ORDER_PLAN})
),
queues AS (
    SELECT *, sum(amount) OVER (PARTITION BY region, market, sku_id, gives ORDER BY amount DESC, store_id) AS stop
    FROM amounts JOIN stores USING (store_id) WHERE amount > 0 AND region <> '' AND market <> ''
)
SELECT sku_id, a.store_id AS from_store_id, b.store_id AS to_store_id, region, market,
       (least(a.stop, b.stop) - greatest(a.stop - a.amount, b.stop - b.amount))::BIGINT AS units
FROM queues a JOIN queues b USING (region, market, sku_id) WHERE a.gives AND NOT b.gives AND units > 0"""

OFFER_UPLIFT = f"""
WITH {SERIES_CTES}, {CATALOG_CTES},
offers AS (
    SELECT DISTINCT sku_id, market, date_trunc('week', offer_date)::DATE AS week, 1 AS offer FROM offer_calendar
),
compared AS (
    SELECT sku_id, offer, coalesce(weekly_units, 0) AS sold, avg(coalesce(weekly_units, 0)) FILTER (offer IS NULL)
           OVER (PARTITION BY store_id, sku_id ORDER BY week ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING) AS usual
    FROM series LEFT JOIN weekly USING (store_id, sku_id, week) LEFT JOIN stores USING (store_id)
    LEFT JOIN offers USING (sku_id, market, week)
)
SELECT sku_id, count(*) AS offer_weeks, sum(sold)::BIGINT AS offer_units, sum(usual) AS usual_units,
       if(usual_units >= 0.001, 100 * (offer_units / usual_units - 1), NULL) AS uplift_pct
FROM compared WHERE offer = 1 AND usual IS NOT NULL GROUP BY sku_id"""

TUNED_ORDER_PLAN = f"""
WITH RECURSIVE {WEEKLY_CTES}, {PARAMETER_CTES},
aged AS (SELECT *, ((SELECT max(week) FROM keyed_weekly) - week) // 7 AS age FROM keyed_weekly),
candidates AS (
    SELECT *, 100 * cap_permille + window_weeks AS variant
    FROM (SELECT *, unnest([2, 4, 8, 16]) AS window_weeks FROM (SELECT unnest([950, 995, 1000]) AS cap_permille))
),
tried AS (SELECT *, unnest((SELECT list(variant) FROM candidates)) AS variant FROM aged),
caps AS (
    SELECT variant, sku_id, {nearest("weekly_units", "(variant // 100 / 1000)")} AS cap
    FROM tried WHERE age >= 8 GROUP BY variant, sku_id
),
trials AS (
    SELECT variant, store_id, sku_id, -replayed AS week, sum(if(age = replayed, weekly_units, 0)) AS demand_units,
           1 + sum(if(age - replayed BETWEEN 1 AND variant % 100, least(weekly_units, cap), 0)) / (variant % 100)
           AS forecast
    FROM (SELECT *, unnest(range(8)) AS replayed FROM tried JOIN caps USING (variant, sku_id))
    GROUP BY variant, store_id, sku_id, replayed HAVING max(age) >= 8
),
{ledger("trials")},
winner AS (
    SELECT variant, cap_permille, window_weeks, round(coalesce(sum(profit), 0), 2) AS backtest_profit
    FROM candidates LEFT JOIN ledger USING (variant) GROUP BY variant, cap_permille, window_weeks
    ORDER BY backtest_profit DESC, window_weeks, cap_permille LIMIT 1
),
chosen AS (FROM tried JOIN winner USING (variant)),
final_caps AS (
    SELECT sku_id, {nearest("weekly_units", "(cap_permille / 1000)")} AS cap
    FROM (SELECT *, (SELECT cap_permille FROM winner) AS cap_permille FROM weekly) GROUP BY sku_id, cap_permille
),
forecasts AS (
    SELECT store_id, sku_id, max(week + 7 * (age + 1)::INTEGER) AS week, cap_permille, window_weeks, backtest_profit,
           1 + sum(if(age < window_weeks, least(weekly_units, cap), 0)) / window_weeks AS forecast
    FROM chosen JOIN final_caps USING (sku_id) GROUP BY store_id, sku_id, cap_permille, window_weeks, backtest_profit
)
SELECT forecasts.*, opening_units AS on_hand, pack_size,
       (ceil(greatest(forecast - on_hand, 0) / pack_size) * pack_size)::BIGINT AS order_units
FROM forecasts JOIN parameters USING (store_id, sku_id)"""

# Marginal profit of each planned pack, per store-SKU pair.
_PACK_GAINS_CTES = f"""
{NEXT_FORECAST_CTES}, {PARAMETER_CTES},
plans AS (
    SELECT store_id, sku_id, week, opening_units AS on_hand, pack_size, life_weeks,
           ceil(greatest(forecast - opening_units, 0) / pack_size)::BIGINT AS planned,
           round(price::DECIMAL(30, 8) * 100)::DOUBLE AS price_cents,
           round(p.cost::DECIMAL(30, 8) * 100)::DOUBLE AS cost_cents
    FROM next_forecast JOIN parameters p USING (store_id, sku_id) WHERE pack_size > 0 AND p.cost >= 0
),
demands AS (
    SELECT store_id, sku_id, greatest(units, 0) AS demand
    FROM (SELECT store_id, sku_id, unnest(range(13)) AS later FROM plans)
    LEFT JOIN series USING (store_id, sku_id, later)
),
earnings AS (
    SELECT store_id, sku_id, packs, sum(
        least(on_hand + packs * pack_size, demand) * (price_cents - cost_cents)
        - greatest(on_hand + packs * pack_size - demand * life_weeks, 0) * cost_cents
    ) AS cents
    FROM (SELECT *, unnest(range(planned + 1)) AS packs FROM plans) JOIN demands USING (store_id, sku_id) GROUP BY ALL
),
gains AS (SELECT *, cents - lag(cents) OVER (PARTITION BY store_id, sku_id ORDER BY packs) AS gain FROM earnings)
"""

POOLED_BUDGET_PLAN = f"""
WITH {_PACK_GAINS_CTES},
ranked AS (
    SELECT *, (SELECT floor(sum(planned * pack_size * cost_cents) * 40 / 100) FROM plans)
              - sum(pack_cents) OVER (ORDER BY pack_cents / gain, store_id, sku_id, packs) AS money_left
    FROM gains JOIN (SELECT store_id, sku_id, pack_size * cost_cents AS pack_cents FROM plans) USING (store_id, sku_id)
    WHERE gain > 0
),
orders AS (
    SELECT store_id, sku_id, count(*) FILTER (money_left >= 0) AS packs,
           sum(gain * greatest(money_left + pack_cents, 0) / pack_cents) FILTER (money_left < 0) AS missed
    FROM plans LEFT JOIN ranked USING (store_id, sku_id) GROUP BY ALL
)
SELECT store_id, sku_id, week, on_hand, planned * pack_size AS planned_units, packs * pack_size AS order_units,
       packs * pack_size * cost_cents / 100 AS order_cost, cents / 1300 AS expected_profit,
       sum(packs * pack_size * cost_cents) OVER (PARTITION BY store_id) / 100 AS store_budget,
       coalesce(missed, 0) / 1300 AS missed_profit
FROM plans JOIN orders USING (store_id, sku_id) JOIN earnings USING (store_id, sku_id, packs)"""

SHORT_SUPPLY_ALLOCATION = f"""
WITH {_PACK_GAINS_CTES},
supplies AS (SELECT sku_id, (sum(planned) // 2)::BIGINT AS supply FROM plans GROUP BY sku_id),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY gain DESC, store_id, packs) <= supply AS filled
    FROM gains JOIN supplies USING (sku_id) WHERE gain > 0
),
orders AS (
    SELECT store_id, sku_id, count(*) FILTER (filled) AS packs FROM plans LEFT JOIN ranked USING (store_id, sku_id)
    GROUP BY ALL
),
margins AS (SELECT sku_id, max(gain) AS gain FROM ranked WHERE NOT filled GROUP BY sku_id)
SELECT store_id, sku_id, week, on_hand, planned * pack_size AS planned_units, packs * pack_size AS order_units,
       cents / 1300 AS expected_profit, supply * pack_size AS supply_units, coalesce(gain, 0) / 1300 AS next_pack_profit
FROM plans JOIN orders USING (store_id, sku_id) JOIN earnings USING (store_id, sku_id, packs)
JOIN supplies USING (sku_id) LEFT JOIN margins USING (sku_id)"""
