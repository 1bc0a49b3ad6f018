"""Small text tables for the tests. All text is synthetic."""

import hashlib
import os
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.tokenizer import DEFAULT_FILE

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' own columns, plus two that require backtick quoting.
CONFLICTING_COLUMN_NAMES = [
    *(
        "size",
        "count",
        "row",
        "row_key",
        "digest",
        "lines",
        "words",
        "quality",
        "host",
        "path",
        "first",
        "block",
    ),
    *(
        "start",
        "mix",
        "contamination",
        "n_tokens",
        "joined_source",
        "turns",
        "payload",
        "a.b",
        "two words",
    ),
]

# Edge cases for splitting, lowercasing and offset calculation.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "\n\n",
    "one",
    "ONE  two",
    " one two\n",
    "Éclair İstanbul STRASSE ẞ \u212a",
    "éclair İstanbul strasse ẞ \u212a",
    "no\u00a0break\u2003wide\u0085next\x1fend",
    "🙂 a\x00b 日本語 🙂 a\x00b 日本語 🙂",
    "it's <|endoftext|> 'll  x\r\n\r\n  y",
]


def make_random_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(chr(97 + int(digit)) for digit in str(rng.randrange(vocab_size)))
        for _ in range(n_words)
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows covering null texts, a very long text, a duplicate row, a duplicate id and null ids."""
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                make_random_text(0, 60_000),
                make_random_text(1, 80),
                make_random_text(1, 80),
            ],
            -3,
        )
    ]
    return [
        *rows,
        rows[-1],
        (rows[-1][0], make_random_text(2, 70)),
        (None, make_random_text(1, 80)),
        (None, make_random_text(3, 90)),
        (None, None),
    ]


def _rows_to_arrow(schema: dict | pa.Schema, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def table(
    spark: SparkSession, schema: dict | pa.Schema, rows: list[tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows``, filling missing trailing columns with nulls."""
    return spark.createDataFrame(_rows_to_arrow(schema, rows))


def write_table(
    data_dir: Path, name: str, schema: dict | pa.Schema, rows: list[tuple]
) -> Path:
    pq.write_table(_rows_to_arrow(schema, rows), data_dir / f"{name}.parquet")
    return data_dir


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return add_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def sort_rows(rows) -> list:
    """Sort rows with nulls first, matching the order of ``tests.compare.values``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_text_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def tokenizer_path(name: str = DEFAULT_FILE) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
