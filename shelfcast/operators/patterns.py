"""Demand pattern analysis: intermittency, seasonality and trend."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum, evaluate_once
from shelfcast.functions.calendar import WEEKS_PER_YEAR
from shelfcast.operators.series import series_rows
from shelfcast.schemas import PAIR_KEY

# Classification thresholds from Syntetos, Boylan and Croston (2005).
ADI_THRESHOLD = 1.32
CV2_THRESHOLD = 0.49

FIT_COLUMNS = ("intercept", "slope", "sine_weight", "cosine_weight", "rmse")
FIT_TOLERANCE = 1e-6


def classify_demand_patterns(series: DataFrame) -> DataFrame:
    """Classify each pair by average demand interval (ADI) and squared coefficient of variation (CV2) of demand size."""
    sizes = F.col("sizes")
    count = F.size(sizes)
    squared_sum = F.pow(array_sum(sizes), 2)
    sum_of_squares = array_sum(F.transform(sizes, lambda size: size * size))
    metrics = F.struct(
        F.size("units").cast("bigint").alias("series_weeks"),
        count.cast("bigint").alias("demand_weeks"),
        F.try_divide(F.size("units"), count).alias("mean_interval"),
        F.try_divide(sum_of_squares * count - squared_sum, squared_sum).alias(
            "size_cv2"
        ),
    )
    is_frequent = F.col("mean_interval") < ADI_THRESHOLD
    is_stable = F.col("size_cv2") < CV2_THRESHOLD
    pattern = (
        F.when(F.col("demand_weeks") == 0, "none")
        .when(is_frequent & is_stable, "smooth")
        .when(is_frequent, "erratic")
        .when(is_stable, "intermittent")
        .otherwise("lumpy")
    )
    return (
        series.withColumn(
            "sizes", evaluate_once(F.filter("units", lambda units: units > 0))
        )
        .select(*PAIR_KEY, F.inline(F.array(metrics)))
        .withColumn("pattern", pattern)
    )


def seasonal_week_index(series: DataFrame) -> DataFrame:
    """Compute each product's seasonal index: mean units per store by ISO week number, divided by its overall mean."""
    weekly_totals = (
        series_rows(series)
        .groupBy("sku_id", "week")
        .agg(F.count("*").alias("rows"), F.sum("units").alias("units"))
    )
    by_week_of_year = weekly_totals.groupBy(
        "sku_id", F.weekofyear("week").alias("week_of_year")
    )
    totals = by_week_of_year.agg(
        F.sum("rows").alias("series_rows"), F.sum("units").alias("units")
    )
    product_window = Window.partitionBy("sku_id")
    overall_mean = F.sum("units").over(product_window) / F.sum("series_rows").over(
        product_window
    )
    week_mean = F.col("units") / F.col("series_rows")
    return totals.withColumns(
        {
            "mean_units": week_mean,
            "season_index": F.when(overall_mean > 0, week_mean / overall_mean),
        }
    ).drop("units")


def fit_trend_and_seasonality(
    series: DataFrame, period: int = WEEKS_PER_YEAR
) -> DataFrame:
    """Fit a linear trend and one seasonal harmonic by least squares to every series that spans a full ``period``."""

    @F.pandas_udf(", ".join(f"{name} double" for name in FIT_COLUMNS))
    def fit(units: pd.Series) -> pd.DataFrame:
        fits = np.zeros((len(units), len(FIT_COLUMNS)))
        # Series of equal length share their design matrix and are solved together.
        for length, row_indexes in units.groupby(units.map(len)).indices.items():
            time = np.arange(length)
            angle = 2 * np.pi * time / period
            design = np.column_stack(
                [np.ones(length), time, np.sin(angle), np.cos(angle)]
            )
            observed = np.stack(units.iloc[row_indexes].to_numpy())
            weights = observed @ np.linalg.pinv(design).T
            residuals = observed - weights @ design.T
            fits[row_indexes] = np.column_stack(
                [weights, np.sqrt(np.mean(residuals**2, axis=1))]
            )
        return pd.DataFrame(
            np.where(np.abs(fits) < FIT_TOLERANCE, 0.0, fits), columns=FIT_COLUMNS
        )

    n_weeks = F.size("units").cast("bigint")
    fitted = series.where(n_weeks >= period).select(
        *PAIR_KEY, n_weeks.alias("series_weeks"), fit("units").alias("fit")
    )
    return fitted.select(*PAIR_KEY, "series_weeks", "fit.*")
