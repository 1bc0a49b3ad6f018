"""Helpers for converting between Arrow batches and NumPy arrays inside a task."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Approximate number of text bytes a task processes at a time, which bounds memory usage.
SLICE_BYTES = 2 << 20

# Byte translation table that lowercases A-Z and replaces non-alphanumeric ASCII with spaces.
WORD_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def offsets_of(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> list[slice]:
    """Split items into contiguous slices, each exceeding ``limit`` by at most the size of its last item."""
    starts = np.flatnonzero(
        np.diff(offsets_of(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    return slices(pc.binary_length(texts).to_numpy(), limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, which must not contain nulls."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], limit):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unpack_binaries(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Decode a binary array into flat ``dtype`` values and their offsets. Inverse of ``pack_binaries``."""
    data, offsets = flatten_bytes(packed)
    return data.view(dtype), offsets // dtype.itemsize


def pack_binaries(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack ``values`` into a binary array with one element per pair of consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the 64-bit word hashes with each text's offset into them."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.values.cast(pa.binary()).dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    codes = words.indices.to_numpy()
    # Leading or trailing whitespace produces empty words, which must be filtered out.
    is_non_empty = (pc.binary_length(words.dictionary).to_numpy() > 0)[codes]
    return (
        vocab_hashes[codes[is_non_empty]],
        offsets_of(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on short arrays of hashes."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]
