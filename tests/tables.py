"""Synthetic input tables for the tests."""

import math
import random
from datetime import UTC, date, datetime, timedelta
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.schemas import TABLE_SPECS, TableSpec

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
DIRTY_DATA_WEEKS = 70
STORE_IDS = [-4, 0, 1, 2, 3, 2**40, None]
SKU_IDS = [0, *range(10, 21), None]
PRODUCTS = [
    (0, 4.0, 1.0, 1, 1),
    (10, 1.0, 9.0, 3, 50),
    (10, 10.0, 6.0, 14, 6),
    (11, 10.0, 6.0, 15, -4),
    (12, math.nan, 2.5, 0, 0),
    (12, math.nan, 2.5, 0, 0),
    (13, 8.25, math.inf, None, None),
    (14, 3.0, 4.5, 10, 3),
    (15, 0.0, 1.0, -5, 2),
    (16, 19.99, -1.5, 2**31 - 1, 12),
    (17, -2.0, None, 28, 24),
    (18, 7.5, 0.0, 84, 5),
    (99, 5.0, 3.0, 7, 1),
    (None, 6.0, 2.0, 21, 2),
]

# Synthetic place names that cover CSV round-trip edge cases.
PLACE_NAMES = [
    "Ñorte",
    "ñorte",
    " Ñorte ",
    "",
    "  ",
    None,
    'a "b", c|d',
    "two\nlines",
    "cr\rlf\r\n",
    "back\\slash",
    "#1",
    "null",
]

# Synthetic export files, deliberately malformed.
EXPORT_FILES = {
    "plain.txt": [
        "Loc|Sku|Fecha|Uni",
        "1|10|2019-12-30|3",
        "1|10|2019-12-30|3",
        "",
        "1|10|2019-12-31|",
        "|||",
        "2|11|2020-01-06|4",
    ],
    "resent.txt": [
        "Loc|Sku|Fecha|Uni",
        "1|10|2019-12-30|3",
        "1|10|2019-12-30|5",
        "-0|007|0001-01-01|-2147483648",
    ],
    "windows.txt": [
        "\ufeffUni|Caja|Fecha|Sku|Loc\r",
        "2|x|2020-01-07|10|1\r",
        "\r",
        "2|x|2020-01-03|10|1\r\r",
        "9||2020-01-02|12|3\r",
    ],
    "values.txt": [
        "Loc|Sku|Fecha|Uni",
        *[
            f"1|10|2019-12-01|{units}"
            for units in (
                "+1",
                " 1",
                "1 ",
                "1.0",
                "1e3",
                "-",
                "٣",
                "2147483648",
                "2147483647",
            )
        ],
        *[
            f"1|10|{day}|1"
            for day in (
                "2019-02-29",
                "2020-02-29",
                "0000-01-01",
                "2019-1-01",
                "2019-13-01",
                "2019-12-01T00",
            )
        ],
        "9223372036854775808|10|2019-12-01|1",
        "9223372036854775807|10|2019-12-01|1",
        "Loc|Sku|Fecha|Uni",
        "1|10|2019-12-01",
        "1|10|2019-12-01|1|",
        "x" * 5000,
    ],
    "twice.txt": ["Loc|Sku|Fecha|Uni|Uni", "1|10|2019-12-01|1|1"],
    "lower.txt": ["loc|Sku|Fecha|Uni", "1|10|2019-12-01|1", "short"],
    "headless.txt": ["", "Loc|Sku|Fecha|Uni", "1|10|2019-12-01|1"],
    "header only.txt": ["Loc|Sku|Fecha|Uni"],
}


def monday(week: int) -> date:
    """Return the Monday of the given test week; week 0 starts on 2020-01-06."""
    return date(2020, 1, 6) + timedelta(weeks=week)


def make_utc_timestamp(day: date, hours: float = 0) -> datetime:
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(hours=hours)


def make_arrow_table(spec: TableSpec, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        [(name, ARROW_TYPES[data_type]) for name, data_type in spec.types.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(spec.types, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, spec: TableSpec, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(spec, rows))


def write_tables(folder: Path, **rows: list[tuple]) -> str:
    """Write all input tables as Parquet files; tables not passed in ``rows`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for spec in TABLE_SPECS:
        pq.write_table(
            make_arrow_table(spec, rows.get(spec.name, [])),
            folder / f"{spec.name}.parquet",
        )
    return str(folder)


def weekly_rows(
    weekly_units: list[int | None], store_id: int = 1, sku_id: int = 10
) -> list[tuple]:
    """Build daily sales rows for a store-SKU pair from weekly totals starting at week 0; None skips a week."""
    return [
        (store_id, sku_id, monday(week), units)
        for week, units in enumerate(weekly_units)
        if units is not None
    ]


def _inject_nulls(rng: random.Random, *values) -> tuple:
    return tuple(None if rng.random() < 0.03 else value for value in values)


def _duplicate_and_shuffle(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _add_sheet_row_numbers(rows: list[tuple]) -> list[tuple]:
    return [(2 + 3 * i, *row) for i, row in enumerate(rows)]


def _make_dirty_sales(rng: random.Random) -> list[tuple]:
    daily_rows = []
    for store, sku in product(STORE_IDS, SKU_IDS):
        first_week, density = rng.choice([0, 0, 0, 15, 56, 59, 67]), rng.choice(
            [0.02, 0.1, 0.4, 0.8]
        )
        weeks = [
            week
            for week in range(first_week, rng.choice([40, *[DIRTY_DATA_WEEKS] * 4]))
            if week not in (30, 64)
        ]
        days = [
            monday(week) + timedelta(day)
            for week in weeks
            for day in range(7)
            if rng.random() < density
        ]
        units = [-3, -1] if sku == 20 else [-9, -1, 0, 1, 1, 2, 2, 3, 5, 8, 13]
        daily_rows += [
            _inject_nulls(
                rng,
                store,
                sku,
                day,
                9999 if rng.random() < 0.002 else rng.choice(units),
            )
            for day in days
        ]
    isolated_null_rows = [
        (None, 10, monday(DIRTY_DATA_WEEKS + 1), 5),
        (5, 10, None, 7),
        (1, 21, monday(3), None),
    ]
    mistyped_year_rows = [(2, 13, date(2002, 3, 4), 6), (2, None, date(2002, 3, 5), 1)]
    int_overflow_rows = [(1, 12, monday(66), 2**31 - 1)] * 2
    return daily_rows + isolated_null_rows + mistyped_year_rows + int_overflow_rows


def _make_dirty_message(rng: random.Random, message_id: int) -> tuple:
    day = monday(DIRTY_DATA_WEEKS) + timedelta(rng.randrange(-20, 90))
    hours_to_week_close = 24 * (7 - day.weekday()) + 12
    received_at = make_utc_timestamp(
        day, rng.choice([20, 23.9, 30, 30, 47.9, 48, hours_to_week_close, 700])
    )
    sales_fields = _inject_nulls(
        rng,
        rng.choice([*STORE_IDS, 88]),
        rng.choice(SKU_IDS),
        day,
        rng.randrange(-2, 30),
    )
    return (message_id, received_at, *sales_fields)


def _make_dirty_stock_count(rng: random.Random, count_id: int) -> tuple:
    counted_at = make_utc_timestamp(
        monday(DIRTY_DATA_WEEKS), 12 * rng.randrange(170) + rng.choice([0, 11])
    )
    return (
        count_id,
        counted_at,
        *_inject_nulls(
            rng, rng.choice(STORE_IDS), rng.choice(SKU_IDS), rng.randrange(-3, 30)
        ),
    )


def _make_dirty_audit(rng: random.Random, audit_id: int) -> tuple:
    counted_at = make_utc_timestamp(monday(rng.randrange(-2, DIRTY_DATA_WEEKS)), 7)
    return (
        audit_id,
        counted_at,
        *_inject_nulls(
            rng, rng.choice(STORE_IDS), rng.choice(SKU_IDS), rng.randrange(-3, 9)
        ),
    )


def _make_dirty_offer(rng: random.Random, offer_id: int) -> tuple:
    day = monday(0) + timedelta(rng.randrange(-30, 7 * DIRTY_DATA_WEEKS + 100))
    return (
        offer_id,
        *_inject_nulls(rng, rng.choice(SKU_IDS), rng.choice(PLACE_NAMES), day),
    )


def make_dirty_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate tables for a small retail chain with nulls, duplicates, returns, gaps, ties and invalid values."""
    rng = random.Random(seed)
    sales_rows = _make_dirty_sales(rng)
    catalog_store_ids = [-4, 0, 1, 1, 2, 2, 2**40, 77, None, None]
    quantities = [None, -5, 0, 3, 17, 400]
    store_rows = [
        (store, rng.choice(PLACE_NAMES), rng.choice(PLACE_NAMES))
        for store in catalog_store_ids
    ]
    inventory_rows = [
        (
            rng.choice([*STORE_IDS, 77]),
            rng.choice([*SKU_IDS, 99]),
            rng.choice(quantities),
        )
        for _ in range(110)
    ]
    feed_rows = [
        _make_dirty_message(rng, message_id)
        for message_id in rng.sample(range(10_000), 2500)
    ]
    stock_count_rows = [
        _make_dirty_stock_count(rng, count_id)
        for count_id in rng.sample(range(10_000), 500)
    ]
    export_rows = [
        (name, 5 + 2 * i, line)
        for name, lines in EXPORT_FILES.items()
        for i, line in enumerate(lines)
    ]
    return {
        "daily_sales": _duplicate_and_shuffle(rng, sales_rows),
        "sku_catalog": _add_sheet_row_numbers(PRODUCTS),
        "store_catalog": _add_sheet_row_numbers(store_rows),
        "opening_inventory": _add_sheet_row_numbers(inventory_rows),
        "sales_text": export_rows[::-1],
        "sales_feed": _duplicate_and_shuffle(rng, feed_rows),
        "stock_counts": _duplicate_and_shuffle(rng, stock_count_rows),
        "shelf_audits": _duplicate_and_shuffle(
            rng, [_make_dirty_audit(rng, audit_id) for audit_id in range(400)]
        ),
        "offer_calendar": [
            _make_dirty_offer(rng, offer_id) for offer_id in range(3000)
        ],
    }
