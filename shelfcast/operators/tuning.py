"""Out-of-sample grid search over cap quantiles and forecast windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum, last_indexes, evaluate_once
from shelfcast.functions.calendar import add_weeks, weeks_from
from shelfcast.operators.frames import (
    aggregate_variants,
    expand_variants,
    lookup_aggregate,
)
from shelfcast.operators.grids import rows_before_replay
from shelfcast.operators.ledger import fifo_ledger, kpi_aggregates
from shelfcast.operators.outliers import product_statistics
from shelfcast.operators.quantiles import quantile
from shelfcast.operators.series import cap_and_fill, recent_weeks
from shelfcast.settings import Settings


def grid_search_settings(
    pairs: DataFrame,
    cap_permilles: Sequence[int],
    windows: Sequence[int],
    settings: Settings,
) -> DataFrame:
    """Compute the KPIs of ``grids.leak_free_grid`` for each combination of ``cap_permille`` and ``window_weeks``.

    ``pairs`` holds uncapped histories with their parameters, and ``settings`` provides the horizon and the
    safety units. All candidates share one histogram and one pass over the most recent weeks of each pair.
    """
    horizon, permilles, windows = (
        settings.horizon,
        sorted(set(cap_permilles)),
        sorted(set(windows)),
    )
    if not permilles or min(windows, default=0) < 1:
        raise ValueError(
            "Give at least one cap quantile and one window, and no window below one week."
        )
    caps = F.map_from_arrays(
        F.lit(permilles),
        F.array(*[quantile(permille / 1000) for permille in permilles]),
    )
    caps = product_statistics(rows_before_replay(pairs, horizon), caps=caps)
    backtest_start = add_weeks("last_week", 1 - horizon)
    backtest_pairs = (
        lookup_aggregate(recent_weeks(pairs, horizon + windows[-1]), caps, "sku_id")
        .filter(F.col("first_week") < backtest_start)
        .withColumn("weeks", evaluate_once(weeks_from(backtest_start, horizon)))
        .withColumn(
            "demands",
            evaluate_once(
                F.transform(F.slice("recorded", -horizon, horizon), F.zeroifnull)
            ),
        )
    )
    capped = backtest_pairs.select(
        "*", F.explode("caps").alias("cap_permille", "cap")
    ).transform(cap_and_fill)
    window = F.col("window_weeks")

    def forecast_at(index: Column) -> Column:
        return (
            array_sum(F.slice("units", index - window + 1, window)) / window
            + settings.safety_units
        )

    grid = expand_variants(capped, [{"window_weeks": weeks} for weeks in windows])
    grid = grid.withColumn(
        "forecasts",
        evaluate_once(F.transform(last_indexes("units", horizon), forecast_at)),
    )
    variants = [
        {"cap_permille": permille, "window_weeks": weeks}
        for permille in permilles
        for weeks in windows
    ]
    return aggregate_variants(
        fifo_ledger(grid, *variants[0]), variants, *kpi_aggregates()
    )
