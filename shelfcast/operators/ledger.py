"""Inventory simulation of the Monday ordering policy with FIFO sales and expiry.

A *grid* has one row per pair, with equal-length arrays ``weeks``, ``forecasts`` and ``demands``
and the columns of ``catalogs.with_pair_parameters``. Each week depends on the previous one, so the
policy is a fold over the arrays; pairs are independent and need no shuffle. If the grid also has a
``terms`` array, each week's price, cost and pack size apply to its order and to all of its profit.

The fold needs no queue of lots. A pair's units leave in the order they arrive, whether sold or
wasted, so stock on hand follows from two cumulative totals: units ``received`` and units ``gone``.
All lots of a pair have the same shelf life, so expiry just raises ``gone`` to the total received
one shelf life earlier. Each element of ``marks`` is an end-of-week snapshot of these totals, along
with the units ``sold`` that week.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import let, evaluate_once
from shelfcast.functions.numeric import clamp, sum_money, non_negative, total
from shelfcast.functions.stock import (
    fill_rate_pct,
    net_requirement,
    profit,
    round_to_pack,
)
from shelfcast.schemas import PAIR_KEY, PAIR_WEEK_KEY, PRICING_COLUMNS

LEDGER_COLUMNS = (
    *PAIR_WEEK_KEY,
    "forecast",
    "order_units",
    "demand_units",
    "sold_units",
    "waste_units",
    "closing_units",
    "profit",
)


def _cumulative_totals_struct(
    received: Column, outflow: Column, sold: Column
) -> Column:
    return F.struct(
        received.alias("received"), outflow.alias("gone"), sold.alias("sold")
    )


def initial_replay_state() -> Column:
    """Return the state before the first week. Opening stock expires together with that week's order."""
    return F.array(
        _cumulative_totals_struct(
            F.col("opening_units").cast("double"), F.lit(0.0), F.lit(0.0)
        )
    )


def replay(grid: DataFrame, start: Column | None = None) -> DataFrame:
    """Add ``marks``: the snapshots in ``start`` (the opening stock by default), then one per grid week.

    To resume an earlier replay, pass its ``marks`` as ``start``. If the grid has a ``late_demands``
    array, that part of each week's demand is served after the week's expired stock is removed.
    """
    shelf_life = F.col("life_weeks")

    def simulate_week(snapshots: Column, step: Column) -> Column:
        previous = F.element_at(snapshots, -1)
        required_units = net_requirement(
            F.get("forecasts", step), previous["received"] - previous["gone"]
        )

        def close_week(received: Column, sold: Column) -> Column:
            expired = F.when(shelf_life == 1, received).when(
                F.size(snapshots) >= shelf_life,
                F.element_at(snapshots, 1 - shelf_life)["received"],
            )
            outflow = F.greatest(previous["gone"] + sold, expired)
            if "late_demands" not in grid.columns:
                return _cumulative_totals_struct(received, outflow, sold)
            sold_late = F.least(F.get("late_demands", step), received - outflow)
            return _cumulative_totals_struct(
                received, outflow + sold_late, sold + sold_late
            )

        def fulfill_demand(received: Column) -> Column:
            return let(
                clamp(F.get("demands", step), 0.0, received - previous["gone"]),
                lambda sold: close_week(received, sold),
            )

        pack_size = (
            F.get("terms", step).pack_size
            if "terms" in grid.columns
            else F.col("pack_size")
        )
        return F.array_append(
            snapshots,
            let(
                previous["received"] + round_to_pack(required_units, pack_size),
                fulfill_demand,
            ),
        )

    steps = F.transform("weeks", lambda _, step: step)
    return grid.withColumn(
        "marks",
        evaluate_once(
            F.aggregate(
                steps, initial_replay_state() if start is None else start, simulate_week
            )
        ),
    )


def explode_grid(grid: DataFrame) -> DataFrame:
    """Explode to one row per pair and week, adding a zero-based ``step``, ``week``, ``forecast`` and ``demand_units``."""
    rows = grid.select("*", F.posexplode("weeks").alias("step", "week"))
    demand = F.get("demands", "step")
    if "late_demands" in grid.columns:
        demand += F.get("late_demands", "step")
    if "terms" in grid.columns:
        rows = rows.withColumns(
            {name: F.get("terms", "step")[name] for name in PRICING_COLUMNS}
        )
    return rows.withColumns(
        {"forecast": F.get("forecasts", "step"), "demand_units": demand}
    )


def ledger_rows(replayed: DataFrame) -> DataFrame:
    """Apply ``explode_grid`` to a replayed grid and add each week's stock movements and profit.

    ``mark_index`` is the index of the week's snapshot in ``marks``. ``expiring_units`` is the stock in
    its last week of shelf life, measured after Monday's order has arrived.
    """
    index = F.col("mark_index")
    before = F.get("marks", index - 1)
    after = F.get("marks", index)
    oldest_lot_index = index - F.col("life_weeks") + 1
    waste = after["gone"] - before["gone"] - after["sold"]
    rows = explode_grid(replayed).withColumn(
        "mark_index", F.size("marks") - F.size("weeks") + F.col("step")
    )
    return rows.withColumns(
        {
            "order_units": after["received"] - before["received"],
            "expiring_units": non_negative(
                F.when(
                    oldest_lot_index > 0,
                    F.get("marks", oldest_lot_index)["received"] - before["gone"],
                )
            ),
            "sold_units": after["sold"],
            "waste_units": waste,
            "closing_units": after["received"] - after["gone"],
            "profit": profit(after["sold"], waste, F.col("price"), F.col("cost")),
        }
    )


def carryover_replay_state() -> Column:
    """Return the snapshots needed to resume a replay after a row of ``ledger_rows``: up to one shelf life's worth."""
    count = F.least(F.col("mark_index") + 1, "life_weeks")
    return F.slice("marks", F.col("mark_index") + 2 - count, count)


def fifo_ledger(grid: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the ledger: one row per pair and week, with ``LEDGER_COLUMNS`` and any ``extra_columns``."""
    return ledger_rows(replay(grid)).select(*LEDGER_COLUMNS, *extra_columns)


def kpi_aggregates() -> list[Column]:
    """Return aggregates for demand, sales, waste, profit and fill rate, over raw or pre-aggregated ledger rows."""
    return [
        *[
            total(name).alias(name)
            for name in ("demand_units", "sold_units", "waste_units")
        ],
        sum_money("profit").alias("profit"),
        fill_rate_pct(total("sold_units"), total("demand_units")).alias(
            "fill_rate_pct"
        ),
    ]


def backtest_kpis(ledger: DataFrame, *group_columns: str) -> DataFrame:
    """Compute ``kpi_aggregates`` per group, or as one row for the whole ledger."""
    return ledger.groupBy(*group_columns).agg(*kpi_aggregates())


def trace_lots(grid: DataFrame) -> DataFrame:
    """Return one row per lot (opening stock or order) with its sold, wasted and remaining units and their timing."""
    lots = replay(grid.filter(F.size("weeks") > 0)).select(
        "*", F.posexplode("marks.received").alias("index", "end")
    )
    # A lot covers the range (lot_start, lot_end] of the pair's cumulative received units.
    lot_start = F.zeroifnull(F.get("marks", F.col("index") - 1)["received"])
    lot_end = F.col("end")
    arrival_step = non_negative(F.col("index") - 1)
    expiry_step = arrival_step + F.col("life_weeks") - 1
    outflow_before_expiry = (
        F.get("marks", expiry_step)["gone"] + F.get("marks", expiry_step + 1)["sold"]
    )
    lot_balances = lots.filter(lot_end > lot_start).withColumns(
        {
            "received_units": lot_end - lot_start,
            "waste_units": clamp(
                lot_end - outflow_before_expiry, 0.0, lot_end - lot_start
            ),
            "left_units": clamp(
                lot_end - F.element_at("marks", -1)["gone"], 0.0, lot_end - lot_start
            ),
        }
    )
    sold = F.col("received_units") - F.col("waste_units") - F.col("left_units")
    last_sale_step = (
        F.size(F.filter("marks.gone", lambda outflow: outflow < lot_start + sold)) - 1
    )
    return lot_balances.select(
        *PAIR_KEY,
        F.get("weeks", arrival_step).alias("arrival_week"),
        F.when(F.col("index") == 0, "opening").otherwise("order").alias("lot_source"),
        "received_units",
        sold.alias("sold_units"),
        "waste_units",
        "left_units",
        F.when(sold > 0, F.get("weeks", last_sale_step)).alias("last_sale_week"),
        F.when(F.col("waste_units") > 0, F.get("weeks", expiry_step)).alias(
            "waste_week"
        ),
    )
