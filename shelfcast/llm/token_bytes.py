"""Tokenizers whose tokens map to known byte sequences of the text."""

import json
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from shelfcast.llm.batches import pack_binaries, flatten_bytes
from shelfcast.llm.tokenizer import (
    BYTE_TO_CODEPOINT,
    Encoder,
    PieceCache,
    TokenizerFile,
)

# The character SentencePiece uses to represent a space.
_SPACE_MARKER = "▁"


def _piece_bytes(
    processor: sentencepiece.SentencePieceProcessor, token_id: int
) -> bytes:
    piece = processor.id_to_piece(token_id)
    return (
        bytes.fromhex(piece[3:5])
        if processor.is_byte(token_id)
        else piece.replace(_SPACE_MARKER, " ").encode()
    )


def _with_word_cache(encode: Encoder) -> Encoder:
    """Cache ``encode`` per distinct word. Requires that no token has a space after a non-space character."""
    cache = PieceCache(lambda words: encode(words.cast(pa.string())))

    def encode_words(texts: pa.Array) -> pa.ListArray:
        data, text_offsets = flatten_bytes(texts)
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == 32) & (data[:-1] != 32)
        # Don't split off a single trailing space, which would be treated as an empty text.
        is_word_start[text_offsets[1:] - 1] = False
        return cache(data, text_offsets, is_word_start)

    return encode_words


@dataclass(frozen=True)
class ByteTokenizer:
    """A byte-level BPE or SentencePiece model, with the byte sequence of each token id."""

    file: TokenizerFile
    token_bytes: pa.Array
    adds_space: bool = False
    by_words: bool = False

    @classmethod
    def of(cls, file: TokenizerFile) -> "ByteTokenizer":
        """Load the tokenizer in ``file`` without its special tokens, so their strings encode as plain text."""
        if file.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(model_proto=file.content)
            pieces = [
                _piece_bytes(processor, token_id) for token_id in range(len(processor))
            ]
            adds_space = processor.normalize("a") != "a"
            preserves_spaces = (
                processor.normalize(" a  a ").count(_SPACE_MARKER) == 4 + adds_space
            )
            by_words = preserves_spaces and not any(
                b" " in piece.lstrip(b" ") for piece in pieces
            )
            return cls(file, pa.array(pieces), adds_space, by_words)

        config = json.loads(file.content)
        if (config["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "Only the tokens of a byte-level vocabulary stand for known bytes."
            )
        config["added_tokens"] = [
            token for token in config["added_tokens"] if not token["special"]
        ]
        codepoint_to_byte = {
            codepoint: byte for byte, codepoint in enumerate(BYTE_TO_CODEPOINT)
        }
        vocab = config["model"]["vocab"]
        bytes_by_id = {
            token_id: token.translate(codepoint_to_byte).encode("latin-1")
            for token, token_id in vocab.items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        return cls(
            replace(file, content=json.dumps(config).encode()), pa.array(token_bytes)
        )

    @cached_property
    def lengths(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).to_numpy()

    @property
    def id_type(self) -> np.dtype:
        """The dtype of packed ids: little-endian uint16 if the vocabulary fits, otherwise uint32."""
        return np.dtype("<u2" if len(self.token_bytes) <= 1 << 16 else "<u4")

    def pack(self, ids: np.ndarray) -> bytes:
        return ids.astype(self.id_type).tobytes()

    def encoder(self) -> Encoder:
        """Return an encoder for non-empty texts that have been prefixed with a space. Create one per task."""
        encode = self.file.encoder()

        def encode_space_prefixed(texts: pa.Array) -> pa.ListArray:
            return encode(
                pc.utf8_slice_codeunits(texts, 1) if self.adds_space else texts
            )

        return (
            _with_word_cache(encode_space_prefixed)
            if self.by_words
            else encode_space_prefixed
        )

    def spells(self, ids: pa.ListArray, texts: pa.Array) -> np.ndarray:
        """Return whether each list of ids decodes to exactly the bytes of its text."""
        data, token_offsets = flatten_bytes(self.token_bytes.take(ids.values))
        decoded = pack_binaries(data, token_offsets[ids.offsets.to_numpy()])
        return pc.equal(decoded, texts.cast(pa.binary())).to_numpy(zero_copy_only=False)
