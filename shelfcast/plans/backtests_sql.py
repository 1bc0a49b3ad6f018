"""DuckDB reference queries for the ``backtests`` jobs that can be expressed in SQL."""

from shelfcast.plans.derived_sql import (
    AREA_LEVEL,
    BASELINE_LEDGER_CTES,
    CAPPED_WEEKLY_CTES,
    KPI_AGGREGATES,
    LEDGER_COLUMNS,
    PARAMETER_CTES,
    WEEKLY_CTES,
    ledger,
    nearest,
    recorded_grid_ctes,
)

PAIR_PARAMETERS = f"WITH {PARAMETER_CTES} SELECT * EXCLUDE (life_days) FROM parameters"

REPLAY_WEEK_SALES = f"WITH {CAPPED_WEEKLY_CTES}, {recorded_grid_ctes()} FROM clean SEMI JOIN replay_weeks USING (week)"

BACKTEST_KPIS = (
    f"WITH RECURSIVE {BASELINE_LEDGER_CTES} SELECT {KPI_AGGREGATES} FROM ledger"
)

BACKTEST_KPIS_BY_MARKET = f"""
WITH RECURSIVE {BASELINE_LEDGER_CTES}
SELECT {AREA_LEVEL}, region, market, count(DISTINCT store_id) AS stores, {KPI_AGGREGATES}
FROM ledger LEFT JOIN stores USING (store_id) GROUP BY ROLLUP (region, market) HAVING count(*) > 0"""

FIFO_LOT_TRACE = f"""
WITH RECURSIVE {BASELINE_LEDGER_CTES},
placed AS (
    SELECT *, opening_units + sum(order_units) OVER (PARTITION BY shelf ORDER BY step) AS received,
           received - closing_units - waste_units AS sales_end
    FROM ledger
),
lots AS (
    SELECT shelf, week AS arrival_week, 'order' AS lot_source, received - order_units AS low, received AS high
    FROM placed
    UNION ALL SELECT shelf, week, 'opening', 0, opening_units FROM placed WHERE step = 1
),
shares AS (
    SELECT *, greatest(least(high, sales_end) - greatest(low, sales_end - sold_units), 0) AS sold,
           greatest(least(high, sales_end + waste_units) - greatest(low, sales_end), 0) AS wasted
    FROM lots JOIN placed USING (shelf) WHERE high > low
)
SELECT store_id, sku_id, arrival_week, lot_source, high - low AS received_units, sum(sold) AS sold_units,
       sum(wasted) AS waste_units, high - low - sum(sold + wasted) AS left_units,
       max(week) FILTER (sold > 0) AS last_sale_week, max(week) FILTER (wasted > 0) AS waste_week
FROM shares GROUP BY store_id, sku_id, arrival_week, lot_source, low, high"""

LOSS_MAKING_PAIRS = f"""
WITH RECURSIVE {BASELINE_LEDGER_CTES},
pairs AS (
    SELECT store_id, sku_id, sum(order_units) AS order_units, sum(sold_units) AS sold_units,
           sum(waste_units) AS waste_units,
           round(sum(profit), 2) AS profit, (count(*) FILTER (demand_units <= 0))::INTEGER AS idle_weeks
    FROM ledger GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY profit, store_id NULLS LAST) AS loss_rank FROM pairs
WHERE profit < 0"""

STOCKOUT_RUNS = f"""
WITH RECURSIVE {BASELINE_LEDGER_CTES},
runs AS (
    SELECT *, count(*) FILTER (demand_units <= sold_units) OVER (PARTITION BY shelf ORDER BY step) AS run FROM ledger
)
SELECT store_id, sku_id, min(week) AS first_week, max(week) AS last_week, count(*)::INTEGER AS short_weeks,
       sum(demand_units - sold_units) AS lost_units, round(lost_units * (price - cost), 2) AS lost_margin
FROM runs WHERE demand_units > sold_units GROUP BY store_id, sku_id, run, price, cost"""

POLICY_SENSITIVITY = f"""
WITH RECURSIVE {CAPPED_WEEKLY_CTES}, {PARAMETER_CTES},
variants AS (
    SELECT range AS variant, [2, 4, 8][variant // 3 + 1] AS width, (variant % 3)::INTEGER AS safety FROM range(9)
),
{recorded_grid_ctes("(SELECT *, unnest(range(9)) AS variant FROM clean) JOIN variants USING (variant)")},
    {ledger("recorded")}
SELECT width AS window_weeks, safety AS safety_units, {KPI_AGGREGATES} FROM variants LEFT JOIN ledger USING (variant)
GROUP BY ALL"""

CAP_SENSITIVITY = f"""
WITH RECURSIVE {WEEKLY_CTES}, {PARAMETER_CTES},
variants AS (SELECT unnest([950, 990, 995, 1000]) AS variant),
repeated AS (SELECT *, unnest((SELECT list(variant) FROM variants)) AS variant FROM weekly),
caps AS (
    SELECT variant, sku_id, {nearest("weekly_units", "variant / 1000")} AS cap FROM repeated GROUP BY variant, sku_id
),
capped AS (
    SELECT * REPLACE (least(weekly_units, cap) AS weekly_units), weekly_units > cap AS lowered, 4 AS width, 1 AS safety
    FROM repeated LEFT JOIN caps USING (variant, sku_id)
),
{recorded_grid_ctes("capped")}, {ledger("recorded")}
SELECT variant AS cap_permille, (SELECT count(*) FROM capped c WHERE lowered AND c.variant = v.variant) AS capped_rows,
       {KPI_AGGREGATES}
FROM variants v LEFT JOIN ledger USING (variant) GROUP BY v.variant"""

_SUPPLY_SCENARIOS = ["current", "single_units", "half_pack", "extra_week"]

_SCENARIO_LEDGER = ledger(
    "scenarios",
    pack="""CASE variant WHEN 'single_units' THEN 1 WHEN 'half_pack' THEN greatest(1, ceil(pack_size / 2))
            ELSE pack_size END""",
    life="life_weeks + if(variant = 'extra_week', 1, 0)",
)

_SCENARIO_GAINS = f"""{_SCENARIO_LEDGER},
totals AS (SELECT variant AS scenario, sku_id, {KPI_AGGREGATES} FROM ledger GROUP BY ALL),
gains AS (
    SELECT a.*, round(a.profit - b.profit, 2) AS profit_gain
    FROM totals a JOIN totals b ON a.sku_id IS NOT DISTINCT FROM b.sku_id AND b.scenario = 'current'
)"""

PACK_AND_LIFE_WHAT_IF = f"""
WITH RECURSIVE {CAPPED_WEEKLY_CTES}, {PARAMETER_CTES}, {recorded_grid_ctes()},
scenarios AS (SELECT * EXCLUDE (variant), unnest({_SUPPLY_SCENARIOS}) AS variant FROM recorded),
{_SCENARIO_GAINS}
FROM gains"""

_LEAK_FREE_CTES = f"""{WEEKLY_CTES}, {PARAMETER_CTES},
past AS (FROM keyed_weekly WHERE week < (SELECT max(week) - 77 FROM keyed_weekly)),
caps AS (SELECT sku_id, {nearest("weekly_units", 0.995)} AS cap FROM past GROUP BY sku_id),
calendar AS (
    SELECT *, (SELECT max(week) FROM keyed_weekly) - 7 * later AS week
    FROM (SELECT *, unnest(range(25))::INTEGER AS later FROM (SELECT DISTINCT store_id, sku_id FROM past))
),
leak_free AS (
    SELECT 'baseline' AS variant, store_id, sku_id, week, coalesce(weekly_units, 0) AS demand_units,
           list(if(weekly_units IS NULL, 0, least(weekly_units, cap)))
               OVER (PARTITION BY store_id, sku_id ORDER BY week ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS lookback,
           1 + list_avg(lookback[10:13]) AS forecast
    FROM calendar JOIN caps USING (sku_id) LEFT JOIN keyed_weekly USING (store_id, sku_id, week) QUALIFY later < 12
)"""

LEAK_FREE_BACKTEST = f"WITH RECURSIVE {_LEAK_FREE_CTES}, {ledger('leak_free')} SELECT {LEDGER_COLUMNS} FROM ledger"

DAILY_EXPIRY_BACKTEST = f"""
WITH RECURSIVE {_LEAK_FREE_CTES},
day_totals AS (SELECT store_id, sku_id, sale_date, sum(units) AS units FROM daily_sales GROUP BY ALL),
days AS (
    SELECT variant, store_id, sku_id, a.week AS monday, sale_date AS week,
           if(sale_date = a.week, forecast, 0) AS forecast,
           greatest(units, 0) AS demand_units
    FROM (SELECT *, week + unnest(range(7))::INTEGER AS sale_date FROM leak_free) a
    LEFT JOIN day_totals USING (store_id, sku_id, sale_date)
),
{ledger("days", life="life_days")}
SELECT store_id, sku_id, monday AS week, sum(forecast) AS forecast, sum(order_units) AS order_units,
       sum(demand_units) AS demand_units, sum(sold_units) AS sold_units, sum(waste_units) AS waste_units,
       arg_max(closing_units, step) AS closing_units,
       round(sum(sold_units * (price - cost) - waste_units * cost), 2) AS profit
FROM ledger GROUP BY store_id, sku_id, monday"""

_MARGIN_RATIO = "if(price > 0, least(greatest((price - cost) / price, 0), 1), 0)"
_NEWSVENDOR_FORECAST = (
    f"list_sort(lookback)[floor(12 * {_MARGIN_RATIO} + 0.5)::BIGINT + 1]"
)


def _policy_comparison_sql(group_col: str) -> str:
    return f"""
WITH RECURSIVE {_LEAK_FREE_CTES},
policies AS (
    FROM leak_free
    UNION ALL BY NAME
    SELECT a.* REPLACE ('proposal' AS variant, {_NEWSVENDOR_FORECAST} AS forecast)
    FROM leak_free a JOIN parameters USING (store_id, sku_id)
),
{ledger("policies")},
totals AS (SELECT variant, {group_col}, {KPI_AGGREGATES} FROM ledger GROUP BY ALL)
SELECT {group_col}, a.demand_units, a.sold_units AS baseline_sold, a.waste_units AS baseline_waste,
       a.profit AS baseline_profit,
       b.sold_units AS proposal_sold, b.waste_units AS proposal_waste, b.profit AS proposal_profit,
       round(b.profit - a.profit, 2) AS profit_gain
FROM totals a JOIN totals b USING ({group_col}) WHERE a.variant = 'baseline' AND b.variant = 'proposal'"""


POLICY_COMPARISON = _policy_comparison_sql("sku_id")
POLICY_COMPARISON_BY_STORE = _policy_comparison_sql("store_id")

PROFIT_LEVERS = f"""
WITH RECURSIVE {_LEAK_FREE_CTES},
scenarios AS (
    SELECT store_id, sku_id, week, demand_units,
           unnest({_SUPPLY_SCENARIOS} || ['no_safety_unit', 'pause_when_idle', 'stock_by_margin']) AS variant,
           unnest(repeat([forecast], 4) || [forecast - 1, if(forecast > 1, forecast, 0), {_NEWSVENDOR_FORECAST}]) AS forecast
    FROM leak_free JOIN parameters USING (store_id, sku_id)
),
{_SCENARIO_GAINS}
SELECT *, (row_number() OVER by_gain)::INTEGER AS lever_rank FROM gains
WINDOW by_gain AS (PARTITION BY sku_id ORDER BY profit_gain DESC, scenario <> 'current', scenario)"""
