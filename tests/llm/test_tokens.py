"""Tests for encoding, the token count cache and record files, using the tokenizer libraries as the reference."""

import struct
import zlib
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from shelfcast.llm import jobs
from shelfcast.llm.crc32c import crc32c
from shelfcast.llm.record_format import (
    INDEX_ENTRY_DTYPE,
    CorruptRecordError,
    deserialize,
    frame_records,
    serialize,
    unframe_records,
)
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_records import (
    read_shuffled,
    read_token_records,
    write_token_records,
)
from shelfcast.llm.tokenizer import TokenizerFile
from shelfcast.sources.tables import Table
from tests.compare import records, values
from tests.failures import get_file_mtimes
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    sort_rows,
    make_random_text,
    read_rows,
    tokenizer_path,
)

FRAGMENTS = [*"aZ7'.!<|> \n\t\r\x0b\x1c\x00é×٣日🙂\u00a0\u0085\u2003\u3000\u0301"]
FRAGMENTS += ["'s", "'ll", "  ", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.load(tokenizer_path())


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return tokenizer.encoder()


@pytest.fixture(scope="module")
def ids_of():
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


def bitwise_crc32c(data: bytes) -> int:
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ 0x82F63B78 * (crc & 1)
    return crc ^ 0xFFFFFFFF


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_piecewise_encoding_matches_reference(encoder, ids_of, texts):
    assert encoder(pa.array(["skipped", *texts])[1:]).to_pylist() == [
        ids_of(text) for text in texts
    ]


def test_encoding_matches_reference_for_low_code_points(encoder, ids_of):
    texts = [
        f"a{character}b {character} {character}{character}e\n"
        for character in map(chr, range(0x900))
    ]
    assert encoder(pa.array(texts)).to_pylist() == [ids_of(text) for text in texts]


def test_encoding_matches_reference_when_memo_cache_is_full(
    encoder, ids_of, monkeypatch
):
    monkeypatch.setattr("shelfcast.llm.tokenizer._MEMO_BYTES", 100)
    for text in (make_random_text(seed, 50) for seed in range(3)):
        assert encoder(pa.array([text])).to_pylist() == [ids_of(text)]


def test_word_bpe_and_sentencepiece_tokenizers_match_reference():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    bpe_path = tokenizer_path("word_bpe_49k.json")
    spm_path = tokenizer_path("piece_bpe_32k.model")
    expected = {
        bpe_path: [
            encoded.ids
            for encoded in Tokenizer.from_file(bpe_path).encode_batch(
                texts, add_special_tokens=False
            )
        ],
        spm_path: sentencepiece.SentencePieceProcessor(model_file=spm_path).encode(
            texts
        ),
    }
    for path, ids in expected.items():
        assert TokenizerFile.load(path).encoder()(pa.array(texts)).to_pylist() == ids


def test_counts_are_cached_once_per_text_and_tokenizer(
    spark, tokenizer, ids_of, tmp_path
):
    rows = make_edge_case_documents()
    cache = Table(spark, str(tmp_path))
    expected = sort_rows(
        (doc_id, len((text or "").encode()), len(ids_of(text))) for doc_id, text in rows
    )
    distinct_count = len({text or "" for _, text in rows})
    assert values(count_tokens(documents(spark, rows), tokenizer, tmp_path)) == expected
    assert cache.read().count() == distinct_count

    mtimes_before = get_file_mtimes(tmp_path)
    assert values(count_tokens(documents(spark, rows), tokenizer, tmp_path)) == expected
    assert get_file_mtimes(tmp_path) == mtimes_before

    new_docs_df = documents(spark, [(1, "ONE  two"), (2, "a new text")])
    assert values(count_tokens(new_docs_df, tokenizer, tmp_path), "n_tokens") == [3, 3]
    assert cache.read().count() == distinct_count + 1
    other_tokenizer = TokenizerFile.load(tokenizer_path("word_bpe_49k.json"))
    assert values(count_tokens(new_docs_df, other_tokenizer, tmp_path), "n_tokens") == [
        2,
        3,
    ]


def test_invalid_utf8_is_replaced(spark, tokenizer, ids_of, tmp_path):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF62' AS string) AS text")
    assert values(count_tokens(docs_df, tokenizer, tmp_path), "n_tokens") == [
        len(ids_of("a\ufffdb"))
    ]


def test_crc32c_matches_bitwise_reference():
    messages = [
        np.random.default_rng(size).bytes(size)
        for size in (4, 5, 127, 128, 129, 130, 256, 1000, 5000)
    ]
    assert crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(bitwise_crc32c, messages),
    ]


def test_record_layout_matches_spec_and_corruption_is_detected():
    def masked_crc(data: bytes) -> bytes:
        crc = bitwise_crc32c(data)
        return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)

    payload = serialize(-7, np.array([1, 70_000]))
    length = struct.pack("<Q", 18)
    (record,) = frame_records([payload])
    assert record == length + masked_crc(length) + struct.pack(
        "<q?BII", -7, True, 4, 1, 70_000
    ) + masked_crc(payload)
    doc_id, ids = deserialize(*unframe_records([record]))
    assert (doc_id, ids.tolist()) == (-7, [1, 70_000])
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(CorruptRecordError):
                unframe_records([corrupted])


def test_records_round_trip_in_id_order_and_shuffle_deterministically(
    spark, tokenizer, ids_of, tmp_path, configured
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = make_edge_case_documents()[::-1]
    output_dir = tmp_path / "with space é"
    manifest_df = write_token_records(
        documents(spark, rows), output_dir, tokenizer, file_bytes=100
    )
    assert manifest_df.count() == len(list(output_dir.glob("*.records"))) > 8
    # Simulate an orphaned partial file from a lost executor.
    (output_dir / "part-00000000-lost-00000000.records").write_bytes(b"half a record")

    actual = sorted(
        records(read_token_records(spark, output_dir)), key=lambda row: row["record"]
    )
    expected = sort_rows((doc_id, [*ids_of(text), 0]) for doc_id, text in rows)
    assert sort_rows((row["doc_id"], row["ids"]) for row in actual) == expected
    assert [row["doc_id"] for row in actual] == sorted(
        (doc_id for doc_id, _ in rows), key=lambda x: (x is None, x)
    )
    assert [row["record"] for row in actual] == list(range(len(rows)))
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(len(row["ids"]) for row in actual[:-1]),
    ]

    shuffled, same_seed_rows, other_seed_rows = (
        records(read_shuffled(spark, output_dir, seed)) for seed in (1, 1, 2)
    )
    assert actual != shuffled == same_seed_rows != other_seed_rows
    assert sorted(shuffled, key=lambda row: row["record"]) == actual


def test_task_retry_does_not_duplicate_records(spark, tokenizer, tmp_path, configured):
    class FailOnceTokenizer(TokenizerFile):
        def encoder(self):
            encode = super().encoder()

            def encode_or_fail(texts):
                if "30" in texts.to_pylist() and TaskContext.get().attemptNumber() == 0:
                    raise OSError("stands for a lost executor")
                return encode(texts)

            return encode_or_fail

    configured({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    docs_df = documents(spark, [(doc_id, str(doc_id)) for doc_id in range(40)])
    manifest_df = write_token_records(
        docs_df, tmp_path, FailOnceTokenizer(**vars(tokenizer)), file_bytes=100
    )
    assert len(list(tmp_path.glob("*.records"))) > manifest_df.count()
    assert values(read_token_records(spark, tmp_path), "doc_id", "start") == [
        (i, 2 * i) for i in range(40)
    ]


def test_reading_corrupt_file_raises(spark, tokenizer, tmp_path):
    write_token_records(
        documents(spark, [(1, "first text"), (2, "second text")]), tmp_path, tokenizer
    )
    file = min(tmp_path.glob("*.records"))
    data = bytearray(file.read_bytes())
    assert np.fromfile(file.with_suffix(".index"), INDEX_ENTRY_DTYPE)[
        "size"
    ].sum() == len(data)
    data[-6] ^= 1
    file.write_bytes(data)
    with pytest.raises(PythonException, match="CorruptRecordError"):
        read_token_records(spark, tmp_path).collect()


def test_empty_table(spark, tokenizer, tmp_path):
    assert count_tokens(documents(spark, []), tokenizer, tmp_path / "cache").isEmpty()
    assert write_token_records(documents(spark, []), tmp_path, tokenizer).isEmpty()
    assert read_token_records(spark, tmp_path).isEmpty()


def test_jobs_match_reference_on_sample_data(spark, sample_dir, ids_of):
    rows = sorted(
        (row["doc_id"], row["text"], ids_of(row["text"]))
        for row in read_rows(sample_dir, "documents")
    )
    expected_counts = [
        (doc_id, len(text.encode()), len(ids), len(ids) > 1024)
        for doc_id, text, ids in rows
    ]
    assert values(jobs.token_counts(spark, sample_dir)) == expected_counts
    start_offsets = accumulate((len(ids) + 1 for _, _, ids in rows), initial=0)
    assert values(jobs.token_records(spark, sample_dir)) == [
        (
            doc_id,
            next(start_offsets),
            len(ids) + 1,
            zlib.crc32(np.array([*ids, 0], "<u4")),
        )
        for doc_id, _, ids in rows
    ]


def test_short_texts_match_reference_regardless_of_next_text_in_batch():
    characters = ["\n", " ", "s", "'", "1", " ", "é", "\r"]
    texts = [
        "".join(text)
        for length in range(6)
        for text in product(characters, repeat=length)
    ]
    expected = Tokenizer.from_file(tokenizer_path()).encode_batch(
        texts, add_special_tokens=False
    )
    assert TokenizerFile.load().encoder()(pa.array(texts)).to_pylist() == [
        encoded.ids for encoded in expected
    ]
