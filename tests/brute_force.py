"""Unit-by-unit reference implementation of the ordering rule, used to validate the Spark code."""

import math
from dataclasses import dataclass
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tests.tables import monday


@dataclass(frozen=True)
class Shelf:
    """Parameters, forecasts and demands for one store-SKU pair."""

    forecasts: list[float]
    demands: list[int]
    pack_size: int = 1
    life_weeks: int = 1
    opening_units: int = 0
    price: float = 10.0
    cost: float = 6.0

    def weeks(
        self, packs: tuple[int, ...] | None = None
    ) -> list[tuple[int, int, int, int]]:
        """Return (order, sales, waste, closing stock) per week. If given, ``packs`` overrides the ordering rule."""
        expiry_weeks = [self.life_weeks - 1] * self.opening_units
        results = []
        for week, (forecast, demand) in enumerate(
            zip(self.forecasts, self.demands, strict=True)
        ):
            packs_needed = math.ceil(
                max(forecast - len(expiry_weeks), 0) / self.pack_size
            )
            order = self.pack_size * (packs[week] if packs else packs_needed)
            available = sorted([*expiry_weeks, *[week + self.life_weeks - 1] * order])
            unsold = available[max(demand, 0) :]
            expiry_weeks = [expiry for expiry in unsold if expiry > week]
            results.append(
                (
                    order,
                    len(available) - len(unsold),
                    len(unsold) - len(expiry_weeks),
                    len(expiry_weeks),
                )
            )
        return results

    def profit(self, packs: tuple[int, ...] | None = None) -> float:
        return sum(
            sold * (self.price - self.cost) - waste * self.cost
            for _, sold, waste, _ in self.weeks(packs)
        )

    def best_profit(self) -> float:
        total_demand_packs = math.ceil(
            sum(max(demand, 0) for demand in self.demands) / self.pack_size
        )
        plans = product(range(total_demand_packs + 1), repeat=len(self.demands))
        return max(
            self.profit(packs)
            for packs in plans
            if sum(packs) <= total_demand_packs + len(self.demands)
        )


def make_grid(
    spark: SparkSession, scenarios: list[Shelf], products: int = 1
) -> DataFrame:
    """Build a grid with one store per scenario, numbering stores from 0 and assigning SKUs round-robin."""
    rows = [
        {
            **vars(scenario),
            "store_id": store_id,
            "sku_id": store_id % products,
            "weeks": [monday(week) for week in range(len(scenario.demands))],
            "forecasts": [float(units) for units in scenario.forecasts],
            "demands": [float(units) for units in scenario.demands],
        }
        for store_id, scenario in enumerate(scenarios)
    ]
    grid_df = spark.createDataFrame(pa.Table.from_pylist(rows))
    return grid_df.withColumns(
        {
            name: grid_df[name].cast("int")
            for name in ("pack_size", "life_weeks", "opening_units")
        }
    )
