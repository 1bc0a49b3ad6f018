"""Hierarchical forecast reconciliation across stores, markets, regions and the chain.

Each product and week has a *hierarchy*: stores roll up to markets, regions and the total. Its nodes
are forecast independently and then adjusted by weighted least squares, with each node weighted by the
inverse of its pair count, so that every parent equals the sum of its children and none is negative.

At the optimum, all stores in a market are adjusted by the same ``shift``, except those clipped at zero.
Given the active stores (those still above zero), the shifts follow from one bottom-up and one top-down
sweep, which need only a count and a sum per market. Shifts never decrease between iterations, so the
set of active stores can only shrink, and a hierarchy is solved exactly once that set stops changing.
Store rows are aggregated map-side and never have to fit in a single task.
"""

import math

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shelfcast.defaults import HORIZON
from shelfcast.functions.calendar import add_weeks
from shelfcast.functions.numeric import non_negative, all_not_null
from shelfcast.operators.catalogs import enrich_store
from shelfcast.operators.frames import lookup, union_by_name
from shelfcast.operators.planning import (
    recent_units,
    seasonal_aggregates,
    seasonal_target,
)
from shelfcast.operators.series import split_holdout, series_rows
from shelfcast.operators.smoothing import damped_trend_forecast
from shelfcast.schemas import PAIR_WEEK_KEY
from shelfcast.scratch import checkpoint

NEGLIGIBLE_UNITS = 1e-6

HIERARCHY_KEY = ("sku_id", "week")
# Hierarchy levels above the stores, in bottom-up order, mapped to the key columns of their nodes.
AREA_LEVELS = {"market": ("region", "market"), "region": ("region",), "total": ()}
NODE_KEY = ("area_level", "region", "market", "store_id", *HIERARCHY_KEY)

_MARKET_KEY = (*AREA_LEVELS["market"], *HIERARCHY_KEY)


def _group_by_area(df: DataFrame, *key: str) -> GroupedData:
    return df.groupingSets(
        [(*key, *area_key) for area_key in AREA_LEVELS.values()],
        *key,
        *AREA_LEVELS["market"],
    )


def _area_level() -> Column:
    return F.lit(list(AREA_LEVELS))[
        (F.grouping("region") + F.grouping("market")).cast("int")
    ].alias("area_level")


def base_forecasts(
    series: DataFrame, stores: DataFrame, horizon: int = HORIZON
) -> tuple[DataFrame, DataFrame]:
    """Return the ``base_forecast`` of future weeks for stores, and for areas along with their ``pairs`` count.

    Stores use a damped trend forecast. Areas have enough volume to estimate seasonality, so they scale their
    recent level by their own prior-year sales. Area names are matched exactly, and null forms its own group.
    """
    series = checkpoint(series.drop("recorded"), "series")
    store_forecasts = damped_trend_forecast(series, horizon=horizon).select(
        *PAIR_WEEK_KEY, F.col("forecast").alias("base_forecast")
    )
    area_totals = _group_by_area(
        enrich_store(series, stores), "sku_id", "last_week"
    ).agg(
        _area_level(),
        F.count("*").alias("pairs"),
        non_negative(F.sum(recent_units())).alias("recent_units"),
        *seasonal_aggregates(horizon),
    )
    area_forecasts = area_totals.select(
        "*", F.posexplode("seasons").alias("step", "season_units")
    ).select(
        "area_level",
        *AREA_LEVELS["market"],
        "sku_id",
        add_weeks("last_week", F.col("step") + 1).alias("week"),
        "pairs",
        seasonal_target(F.col("season_units")).forecast.alias("base_forecast"),
    )
    return enrich_store(store_forecasts, stores), area_forecasts


def _markets_with_ancestors(area_forecasts: DataFrame) -> DataFrame:
    """Return each market with a ``line`` struct holding its own and its ancestors' ``pairs`` and ``base_forecast``."""

    def get_node(level: str) -> Column:
        node = F.when(F.col("area_level") == level, F.struct("pairs", "base_forecast"))
        return (
            F.max(node)
            .over(Window.partitionBy(*HIERARCHY_KEY, *AREA_LEVELS[level]))
            .alias(level)
        )

    with_ancestors_df = area_forecasts.repartition(*HIERARCHY_KEY).withColumn(
        "line", F.struct(*map(get_node, AREA_LEVELS))
    )
    return with_ancestors_df.filter(F.col("area_level") == "market").select(
        *_MARKET_KEY, "line"
    )


def _run_solver_pass(markets: DataFrame) -> DataFrame:
    """Solve for each market's ``shift``, given its active store count (``moving``) and their base forecast sum (``units``).

    The bottom-up sweep expresses a node's forecast as ``units - slope * s``, where ``s`` is its parent's shift.
    """
    units, slope = F.col("units"), F.col("moving")
    for level, area_key in AREA_LEVELS.items():
        node = F.col("line")[level]
        node_window = Window.partitionBy(*HIERARCHY_KEY, *area_key)
        units = F.sum(units).over(node_window)
        slope = F.sum(slope).over(node_window)
        markets = markets.withColumns(
            {
                f"{level}_units": (node.pairs * units + slope * node.base_forecast)
                / (node.pairs + slope),
                f"{level}_slope": node.pairs * slope / (node.pairs + slope),
                "copies": F.count("*").over(node_window),
            }
        )
        # A node's values are repeated on each of its market rows, so divide to avoid double counting.
        units = F.col(f"{level}_units") / F.col("copies")
        slope = F.col(f"{level}_slope") / F.col("copies")

    shift = F.lit(0.0)
    for level in reversed(AREA_LEVELS):
        node = F.col("line")[level]
        shift += (
            F.col(f"{level}_units")
            - F.col(f"{level}_slope") * shift
            - node.base_forecast
        ) / node.pairs
    # Keep shifts non-decreasing, or rounding error could reactivate a store and prevent convergence.
    return markets.withColumn("shift", F.greatest(shift, "shift"))


def _solve_market_shifts(
    store_forecasts: DataFrame, area_forecasts: DataFrame
) -> DataFrame:
    """Compute each market's final ``shift``, checkpointing every iteration and repeating only unconverged hierarchies."""
    pending_df = _markets_with_ancestors(area_forecasts).withColumns(
        {"shift": F.lit(-math.inf), "moved": F.lit(-1)}
    )
    converged_dfs = []
    is_active = F.col("base_forecast") > F.col("shift")
    while not (converged_dfs and pending_df.isEmpty()):
        joined_df = lookup(
            store_forecasts, pending_df, *_MARKET_KEY, match_nulls=True
        ).filter(all_not_null("shift"))
        markets = joined_df.groupBy(*pending_df.columns).agg(
            F.count_if(is_active).alias("moving"),
            F.sum(F.when(is_active, F.col("base_forecast")).otherwise(0)).alias(
                "units"
            ),
        )
        has_converged = F.bool_and(F.col("moving") == F.col("moved")).over(
            Window.partitionBy(*HIERARCHY_KEY)
        )
        shifts_df = _run_solver_pass(markets.repartition(*HIERARCHY_KEY)).select(
            *_MARKET_KEY,
            "line",
            "shift",
            F.col("moving").alias("moved"),
            has_converged.alias("solved"),
        )
        shifts_df = checkpoint(shifts_df, "market-shifts")
        converged_dfs.append(shifts_df.filter("solved"))
        pending_df = shifts_df.filter(~F.col("solved")).drop("solved")
    return union_by_name(converged_dfs).select(*_MARKET_KEY, "shift")


def _union_with_area_sums(
    store_forecasts: DataFrame, area_forecasts: DataFrame, *sum_cols: str
) -> DataFrame:
    """Union the store and area rows, rolling up the stores' ``sum_cols`` to each area."""
    area_sums = _group_by_area(store_forecasts, *HIERARCHY_KEY).agg(
        _area_level(), *[F.sum(name).alias(name) for name in sum_cols]
    )
    store_nodes = store_forecasts.withColumns(
        {"area_level": F.lit("store"), "pairs": F.lit(1)}
    )
    return union_by_name(
        [
            store_nodes,
            lookup(
                area_forecasts, area_sums, "area_level", *_MARKET_KEY, match_nulls=True
            ),
        ]
    )


def _reconcile_stores(
    store_forecasts: DataFrame, area_forecasts: DataFrame
) -> DataFrame:
    store_forecasts = checkpoint(store_forecasts, "store-forecasts")
    with_shift_df = lookup(
        store_forecasts,
        _solve_market_shifts(store_forecasts, area_forecasts),
        *_MARKET_KEY,
        match_nulls=True,
    )
    return with_shift_df.withColumn(
        "forecast", non_negative(F.col("base_forecast") - F.col("shift"))
    ).drop("shift")


def reconcile(store_forecasts: DataFrame, area_forecasts: DataFrame) -> DataFrame:
    """Return one row per node with its ``pairs``, ``base_forecast`` and reconciled ``forecast``.

    The inputs must match the output schemas of ``base_forecasts``, but may come from any forecasting
    method. Forecasts that are already coherent and non-negative are unchanged.
    """
    area_forecasts = checkpoint(area_forecasts, "area-forecasts")
    nodes = _union_with_area_sums(
        _reconcile_stores(store_forecasts, area_forecasts), area_forecasts, "forecast"
    )
    forecast = F.when(
        F.col("forecast") >= NEGLIGIBLE_UNITS, F.col("forecast")
    ).otherwise(0.0)
    return nodes.select(*NODE_KEY, "pairs", "base_forecast", forecast.alias("forecast"))


def held_out_errors(
    series: DataFrame, stores: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Compute the mean absolute error per hierarchy level on a holdout of the last ``horizon`` weeks.

    Errors are reported for the base forecasts, the bottom-up sums of store forecasts, and the reconciled forecasts.
    """
    store_forecasts, area_forecasts = base_forecasts(
        split_holdout(series, horizon), stores, horizon
    )
    area_forecasts = checkpoint(area_forecasts, "area-forecasts")
    with_actuals_df = lookup(
        _reconcile_stores(store_forecasts, area_forecasts),
        series_rows(series).drop("filled"),
        *PAIR_WEEK_KEY,
    )
    nodes = _union_with_area_sums(
        with_actuals_df.withColumn("summed", F.col("base_forecast")),
        area_forecasts,
        "summed",
        "forecast",
        "units",
    )
    methods = {"base": "base_forecast", "summed": "summed", "reconciled": "forecast"}
    return nodes.groupBy("area_level").agg(
        F.count("*").alias("forecasts"),
        F.avg("units").alias("mean_units"),
        *[
            F.avg(F.abs(F.col(column) - F.col("units"))).alias(f"{name}_error")
            for name, column in methods.items()
        ],
    )
