"""Detect benchmark contamination in training text with a single Aho-Corasick automaton.

Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased, so matching ignores
differences in punctuation, spacing and case. The automaton contains every word n-gram of the benchmark's
questions and answers. Each normalised text is scanned once, regardless of the number of n-grams, and
matches are mapped back to offsets in the original. Document text is never shuffled or materialised.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfcast.llm.automaton import STATE_BYTES, Automaton
from shelfcast.llm.batches import (
    WORD_NORMALIZATION_TABLE,
    pack_binaries,
    flatten_bytes,
    offsets_of,
    sorted_distinct,
    text_slices,
)
from shelfcast.llm.rows import spare_name
from shelfcast.llm.text import null_to_empty

WINDOW_WORDS = 10

# Per-worker memory limit for the automaton. Enough for a benchmark of three million words.
MAX_AUTOMATON_BYTES = 512 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_CONTAMINATION_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
    }
)


class _NormalizedWords:
    """A flat array of the normalised words in a batch of texts, with each word's byte offsets in the original data."""

    def __init__(self, texts: pa.Array):
        # Append a space to each text so its last word does not merge with the first word of the next.
        self.data, self.text_starts = flatten_bytes(
            pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
        )
        normalized = self.data.tobytes().translate(WORD_NORMALIZATION_TABLE)
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
        )
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.values = pack_binaries(
            np.frombuffer(normalized.translate(None, b" "), np.uint8),
            offsets_of(self.ends - self.starts),
        )
        self.offsets = self.starts.searchsorted(self.text_starts)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return self.offsets.searchsorted(word_indices, "right") - 1

    def spans(self, first_words: np.ndarray, last_words: np.ndarray) -> pa.Array:
        """Convert inclusive word index ranges to code point spans relative to the start of their text."""
        byte_offsets = np.array(
            [
                self.starts[first_words],
                self.ends[last_words],
                self.text_starts[self.text_of(first_words)],
            ]
        )
        start, end, text_start = byte_offsets - np.flatnonzero(
            self.data & 0xC0 == 0x80
        ).searchsorted(byte_offsets)
        return pa.StructArray.from_arrays(
            [start - text_start, end - text_start], fields=list(_SPAN_TYPE)
        )


def _group_into_lists(
    group_ids: np.ndarray, values: pa.Array | np.ndarray, n_groups: int
) -> pa.Array:
    """Collect values into one list per group. The input must be sorted by group id."""
    return pa.ListArray.from_arrays(
        group_ids.searchsorted(np.arange(n_groups + 1)).astype(np.int32), values
    )


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(sorted_distinct(left.astype(np.int64) << 32 | right), 1 << 32)


def build_benchmark_automaton(
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    id_col: str = "item_id",
    text_cols: Sequence[str] = ("text",),
    max_bytes: int = MAX_AUTOMATON_BYTES,
) -> Broadcast:
    """Build and broadcast an automaton of all ``width``-word n-grams in the benchmark's text columns.

    A shorter text becomes a single pattern; a text that is null or has no words is skipped. The automaton's
    size is estimated before the benchmark is collected, and ``ValueError`` is raised if it could exceed
    ``max_bytes``. The broadcast is reusable; call ``destroy`` after the last scan to free its memory immediately.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")
    item_id = F.col(id_col).cast("string").alias("item_id")
    items = (
        benchmark.select(item_id, F.explode(F.array(*text_cols)).alias("text"))
        .dropna(subset="text")
        .distinct()
    )
    max_states = F.regexp_count("text", F.lit(_WORD_PATTERN)).cast("bigint") * width
    size = items.agg(
        F.sum(
            max_states * STATE_BYTES
            + F.octet_length(F.concat_ws("", "item_id", "text"))
        )
    ).first()[0]
    if (size or 0) > max_bytes:
        raise ValueError(
            f"The benchmark's automaton may take {size} bytes in each worker; max_bytes is {max_bytes}."
        )

    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    words = _NormalizedWords(texts)
    distinct_ids = item_ids.drop_null().unique().sort()
    encoded = words.values.dictionary_encode()
    n_words = np.diff(words.offsets)
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    lengths = np.minimum(n_words, width)[text_indices]
    starts = np.flatnonzero(
        np.arange(len(text_indices)) + lengths <= words.offsets[text_indices + 1]
    )
    automaton, ngram_states = Automaton.build(
        encoded.indices.to_numpy(), starts, lengths[starts], len(encoded.dictionary)
    )

    end_states = sorted_distinct(ngram_states)
    ngram_items = (
        pc.index_in(item_ids, distinct_ids)
        .fill_null(-1)
        .to_numpy()[text_indices[starts]]
    )
    has_id = ngram_items >= 0
    items_by_state = _group_into_lists(
        *_distinct_pairs(
            end_states.searchsorted(ngram_states[has_id]), ngram_items[has_id]
        ),
        len(end_states),
    )
    # Broadcast plain arrays, since this package's classes may not be available on the executors.
    payload = (
        vars(automaton),
        encoded.dictionary,
        end_states,
        items_by_state,
        distinct_ids.cast(pa.string()),
    )
    return benchmark.sparkSession.sparkContext.broadcast(payload)


def _scan_texts(
    texts: pa.Array,
    automaton_fields: dict,
    vocabulary: pa.Array,
    end_states: np.ndarray,
    items_by_state: pa.Array,
    item_ids: pa.Array,
) -> pa.Array:
    words = _NormalizedWords(texts)
    starts, stops, match_states = Automaton(**automaton_fields).matches(
        pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
    )
    within_text = words.text_of(starts) == words.text_of(stops - 1)
    starts = starts[within_text]
    stops = stops[within_text]
    match_states = match_states[within_text]

    rows, ngram_indices = _distinct_pairs(
        words.text_of(starts), end_states.searchsorted(match_states)
    )
    ngram_items = items_by_state.take(ngram_indices)
    rows, item_indices = _distinct_pairs(
        rows[ngram_items.value_parent_indices().to_numpy()],
        ngram_items.flatten().to_numpy(),
    )

    # Merge intervals: with starts and stops sorted independently, a span ends where the next start exceeds a stop.
    starts, stops = np.sort(starts), np.sort(stops)
    breaks = np.flatnonzero(
        (starts[1:] > stops[:-1])
        | (words.text_of(starts[1:]) != words.text_of(starts[:-1]))
    )
    starts = np.append(starts[:1], starts[breaks + 1])
    stops = np.append(stops[breaks], stops[-1:])
    n_hit = np.bincount(words.text_of(starts), stops - starts, len(texts)).astype(
        np.int64
    )
    spans = _group_into_lists(
        words.text_of(starts), words.spans(starts, stops - 1), len(texts)
    )
    columns = [
        np.diff(words.offsets),
        n_hit,
        _group_into_lists(rows, item_ids.take(item_indices), len(texts)),
        spans,
    ]
    return pa.StructArray.from_arrays(columns, fields=list(_CONTAMINATION_TYPE))


def mark_contamination(
    docs: DataFrame,
    automaton: Broadcast,
    output_col: str = "contamination",
    text_col: str = "text",
) -> DataFrame:
    """Add a struct column ``output_col`` with each text's matches against a ``build_benchmark_automaton`` result.

    Its fields are ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (sorted strings)
    and ``spans`` (runs of matched words, as zero-based, end-exclusive code point offsets in the
    original text). Rows are scanned independently and all are kept, including duplicates; empty input
    gives empty output. A null text has no words, and texts are never truncated. An item with a null id
    produces matches but is omitted from ``item_ids``, and an empty benchmark matches nothing. An
    existing ``output_col`` is overwritten; other columns are preserved.
    """

    @F.arrow_udf(from_arrow_type(_CONTAMINATION_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_scan_texts(texts[rows], *automaton.value) for rows in text_slices(texts)]
        )

    return docs.withColumn(output_col, scan(null_to_empty(text_col).cast("binary")))


def drop_contaminated(
    docs: DataFrame, automaton: Broadcast, text_col: str = "text"
) -> DataFrame:
    """Drop rows whose text contains a benchmark n-gram, preserving all columns. Null and empty texts are kept."""
    temp_col = spare_name("contamination")
    return (
        mark_contamination(docs, automaton, temp_col, text_col)
        .where(F.col(temp_col)["n_hit"] == 0)
        .drop(temp_col)
    )
