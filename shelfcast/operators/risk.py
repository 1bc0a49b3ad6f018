"""What the Monday ordering rule may earn and waste in the coming weeks, over scenarios of demand."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.frames import lookup, repartition_by_row_count
from shelfcast.schemas import PAIR_KEY
from shelfcast.scratch import checkpoint
from shelfcast.settings import DEFAULT_SETTINGS, Settings

# A scenario draws each coming week from this many last weeks.
SOURCE_WEEKS = 13

# So many pairs are replayed at once that their arrays stay in the processor's cache.
_PAIRS_PER_BATCH = 64
# A lost task repeats the scenarios of about this many pairs at most.
_PAIRS_PER_TASK = 100_000


def _simulate_scenario_totals(
    pairs: DataFrame, draws: np.ndarray, settings: Settings
) -> DataFrame:
    """``cents`` of profit and ``waste`` per product and scenario, by the running totals of ``operators.ledger``.

    The fold there is interpreted. Hundreds of scenarios per pair call for arrays instead.
    """
    window = settings.window
    safety_units = settings.safety_units

    def replay(batch: pa.RecordBatch) -> np.ndarray:
        pack, life, price, cost, received = (
            batch[name].to_numpy()[:, None]
            for name in ("pack_size", "life_weeks", "price", "cost", "opening_units")
        )
        history = batch["units"].flatten().to_numpy().reshape(len(batch), -1)
        demands = [history[:, [week]] for week in range(-window, 0)]
        receipts = np.zeros((len(draws) + 1, len(batch), draws.shape[1]))
        gone = 0.0
        totals = np.zeros((2, *receipts.shape[1:]))
        for step, drawn in enumerate(draws, 1):
            needed = np.maximum(
                sum(demands[-window:]) / window + safety_units - (received - gone), 0
            )
            receipts[step] = received = received + np.ceil(needed / pack) * pack
            demands.append(history[:, drawn])
            sold = np.minimum(np.maximum(demands[-1], 0), received - gone)
            expired = receipts[
                np.maximum(step + 1 - life[:, 0], 0), np.arange(len(batch))
            ]
            waste = np.maximum(expired - gone - sold, 0)
            gone = gone + sold + waste
            totals += [np.rint((sold * (price - cost) - waste * cost) * 100), waste]
        return totals

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            products = batch["sku_id"].dictionary_encode()
            totals = np.zeros((2, len(products.dictionary), draws.shape[1]))
            for rows in (
                slice(start, start + _PAIRS_PER_BATCH)
                for start in range(0, len(batch), _PAIRS_PER_BATCH)
            ):
                np.add.at(
                    totals,
                    (slice(None), products.indices[rows].to_numpy()),
                    replay(batch[rows]),
                )
            product, scenario = np.indices(totals.shape[1:]).reshape(2, -1)
            columns = [
                products.dictionary.take(product),
                scenario,
                *totals.reshape(2, -1),
            ]
            yield pa.record_batch(columns, ["sku_id", "scenario", "cents", "waste"])

    dealt = repartition_by_row_count(pairs, _PAIRS_PER_TASK, *PAIR_KEY)
    id_type = pairs.schema["sku_id"].dataType.simpleString()
    parts = dealt.mapInArrow(
        add_up, f"sku_id {id_type}, scenario bigint, cents double, waste double"
    )
    return parts.groupBy("sku_id", "scenario").agg(
        F.sum("cents").alias("cents"), F.sum("waste").alias("waste")
    )


def simulate_profit_risk(
    pairs: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    repeats: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Per product: its stores, the mean profit and waste, and the 10th and 90th percentile of profit.

    ``pairs`` holds the ends of series with their parameters, at least ``SOURCE_WEEKS`` and a forecast
    window long. In a scenario all pairs repeat the same past week, so good and bad weeks hit them
    together. Each past week is drawn exactly ``repeats`` times for each coming one, which steadies the means.
    """
    deck = np.tile(np.arange(-SOURCE_WEEKS, 0), (settings.horizon, repeats))
    pairs = checkpoint(pairs.drop("first_week", "last_week"), "recent-pairs")
    scenarios = _simulate_scenario_totals(
        pairs, np.random.default_rng(seed).permuted(deck, axis=1), settings
    )
    outcomes = scenarios.groupBy("sku_id").agg(
        (F.avg("cents") / 100).alias("mean_profit"),
        F.avg("waste").alias("mean_waste_units"),
        (F.percentile("cents", 0.1) / 100).alias("profit_low"),
        (F.percentile("cents", 0.9) / 100).alias("profit_high"),
    )
    return lookup(
        pairs.groupBy("sku_id").agg(F.count("*").alias("stores")), outcomes, "sku_id"
    )
