"""Text tokenization using a pretrained tokenizer file."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from importlib import metadata
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.llm.batches import pack_binaries, flatten_bytes
from shelfcast.llm.text import null_to_empty

DEFAULT_FILE = "byte_bpe_50k.json"

# Each task caches token IDs for roughly this many bytes of distinct text before clearing the cache.
_MEMO_BYTES = 16 << 20
_ID_LIST_TYPE = pa.list_(pa.int32())

# Matches a run of common Latin, Greek or Cyrillic letters, which the byte-level pre-tokenizer never splits.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+$"
# A byte-level vocabulary maps printable bytes to their Latin-1 code points, and the rest sequentially from U+0100.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
BYTE_TO_CODEPOINT = [
    256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]

Encoder = Callable[[pa.Array], pa.ListArray]


def sanitize_text(text: Column | str) -> Column:
    """Prepare text for tokenization: convert null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(null_to_empty(text))


def _piece_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets, including the end offset, where the byte-level pre-tokenizer always splits.

    Its regex never matches across a transition from alphanumeric to other ASCII, or from a printable character
    to a space. A line feed followed by an alphanumeric character is always a separate match.
    """
    start_mask = np.zeros(len(data) + 1, bool)
    is_printable = (data > 32) & (data < 127)
    # Two-byte UTF-8 characters from U+00C0 upward are never whitespace.
    is_printable[1:] |= (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)
    # Unsigned subtraction wraps around below the range, so one comparison checks both bounds.
    is_alnum = ((data | 32) - ord("a") < 26) | (data - ord("0") < 10)
    newline_before_alnum = (data[:-1] == 10) & is_alnum[1:]
    start_mask[1:-1] = (
        is_alnum[:-1] & ~is_alnum[1:] & (data[1:] < 128)
        | is_printable[:-1] & (data[1:] == 32)
        | newline_before_alnum
    )
    start_mask[:-2] |= newline_before_alnum
    return start_mask


class PieceCache:
    """Token ID cache for tokenizers that never merge across piece boundaries.

    A text's IDs are the concatenated IDs of its pieces, so ``encode`` only receives distinct, uncached pieces.
    Most pieces repeat, and a cache lookup is much faster than encoding.
    """

    def __init__(self, encode: Encoder):
        self.encode = encode
        self._forget()

    def _forget(self) -> None:
        self.pieces, self.ids = pa.array([], pa.binary()), pa.array([], _ID_LIST_TYPE)

    def __call__(
        self, data: np.ndarray, text_offsets: np.ndarray, start_mask: np.ndarray
    ) -> pa.ListArray:
        """Encode the texts in ``data``. ``start_mask`` flags piece starts, with one entry per byte plus the end."""
        start_mask[text_offsets] = True
        piece_offsets = np.flatnonzero(start_mask)
        pieces = pack_binaries(data, piece_offsets).dictionary_encode()

        if self.pieces.nbytes > _MEMO_BYTES:
            self._forget()
        # Build the hash table from the batch, the smaller side. The extra last slot absorbs unmatched cache entries.
        cache_indices = np.full(len(pieces.dictionary) + 1, -1)
        cache_indices[
            pc.index_in(self.pieces, pieces.dictionary).fill_null(-1).to_numpy()
        ] = np.arange(len(self.pieces))
        cache_indices = cache_indices[:-1]
        miss_indices = np.flatnonzero(cache_indices < 0)
        cache_indices[miss_indices] = len(self.pieces) + np.arange(len(miss_indices))
        uncached_pieces = pieces.dictionary.take(miss_indices)
        self.pieces = pa.concat_arrays([self.pieces, uncached_pieces])
        self.ids = pa.concat_arrays([self.ids, self.encode(uncached_pieces)])

        ids = self.ids.take(cache_indices).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(piece_offsets, text_offsets)), ids.values
        )


class _PieceEncoder:
    """Piece-wise encoder for byte-level BPE, which never merges across pre-tokenizer boundaries."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        self.tokenizer = tokenizer
        self.special_strings = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]

    @staticmethod
    def suits(tokenizer: tokenizers.Tokenizer) -> bool:
        pre_tokenizer = tokenizer.pre_tokenizer
        is_byte_level = isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
        return (
            is_byte_level
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
        )

    def _holds_special(self, texts: pa.Array) -> np.ndarray:
        has_special_token = np.zeros(len(texts), bool)
        for special_token in self.special_strings:
            has_special_token |= pc.match_substring(texts, special_token).to_numpy(
                zero_copy_only=False
            )
        return has_special_token

    def encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. Plain words skip pre-tokenization and go directly to the model, which is 3x faster."""
        texts = pieces.cast(pa.string())
        tokenize = self.tokenizer.model.tokenize
        plain_mask = pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        plain_mask &= ~self._holds_special(texts)
        data, piece_offsets = flatten_bytes(pieces)
        byte_level_text = (
            np.array(BYTE_TO_CODEPOINT, "<u2")[data].tobytes().decode("utf-16-le")
        )
        ids = []
        id_offsets = [0]
        for (start, end), is_plain in zip(
            pairwise(piece_offsets.tolist()), plain_mask.tolist(), strict=True
        ):
            if is_plain:
                ids += [token.id for token in tokenize(byte_level_text[start:end])]
            else:
                ids += self.tokenizer.encode(
                    data[start:end].tobytes().decode(), add_special_tokens=False
                ).ids
            id_offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            np.array(id_offsets, np.int32), np.array(ids, np.int32)
        )

    def cut(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        start_mask = _piece_starts(data)
        # A trailing line feed must not be split off just because the next text starts with a letter or digit.
        start_mask[text_offsets[1:] - 1] = False
        # The library matches special tokens before pre-tokenizing, so texts that contain one are left unsplit.
        for row in np.flatnonzero(self._holds_special(texts)):
            start_mask[text_offsets[row] : text_offsets[row + 1]] = False
        return data, text_offsets, start_mask


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer file, serialized with each task so that executors need no local copy."""

    library: str
    content: bytes = field(repr=False)

    @classmethod
    def load(
        cls, path: str | None = None, default_file: str = DEFAULT_FILE
    ) -> "TokenizerFile":
        """Load a ``tokenizers`` ``.json`` file or a ``sentencepiece`` ``.model`` file.

        If ``path`` is omitted, load ``default_file`` from the directory set in ``TOKENIZER_DIR``.
        """
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError("Pass the path of a tokenizer file, or set TOKENIZER_DIR.")
        file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_file)
        library_by_suffix = {".json": "tokenizers", ".model": "sentencepiece"}
        if file.suffix not in library_by_suffix:
            raise ValueError(f"{file} is neither a .json nor a .model tokenizer file.")
        return cls(library_by_suffix[file.suffix], file.read_bytes())

    @property
    def version(self) -> str:
        """A hash of everything that determines the token IDs: the file contents and the library version."""
        return hashlib.sha256(
            f"{self.library} {metadata.version(self.library)}\n".encode() + self.content
        ).hexdigest()

    def encoder(self) -> Encoder:
        """Return a function that encodes ``sanitize_text`` output to untruncated token ID lists. Create one per task.

        No special tokens are added. Those already present in a text get the library's default handling.
        """
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: pa.array(
                processor.encode(texts.to_pylist(), num_threads=1), _ID_LIST_TYPE
            )
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Disable the library's word cache: it outlives the model, so a reused worker would leak memory on every task.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(0)
        if _PieceEncoder.suits(tokenizer):
            piece_encoder = _PieceEncoder(tokenizer)
            cache = PieceCache(piece_encoder.encode_pieces)
            return lambda texts: cache(*piece_encoder.cut(texts))
        return lambda texts: pa.array(
            [
                tokenizer.encode(text, add_special_tokens=False).ids
                for text in texts.to_pylist()
            ],
            _ID_LIST_TYPE,
        )
