"""Test token alignment against the tokenizer libraries' full-text encodings and a byte-by-byte reference."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import record_batch

from shelfcast.llm import jobs
from shelfcast.llm.alignment import (
    Fragment,
    TokenizerPair,
    align_tokens,
    unpack_alignments,
)
from shelfcast.llm.token_bytes import ByteTokenizer
from shelfcast.llm.token_links import alignment_report
from shelfcast.llm.tokenizer import BYTE_TO_CODEPOINT, TokenizerFile
from tests.compare import values
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_documents,
    sort_rows,
    make_random_text,
    read_rows,
    sha256,
    tokenizer_path,
    write_table,
)

# SentencePiece treats U+2581 as a space, and the repeated letters form an alignment group far longer than a small chunk.
EDGE_CASE_TOKENIZER_TEXTS = [
    " ",
    "  ",
    "a ",
    "a  b  ",
    "a▁b",
    "<s></s><unk><0x41>",
    "12345 ﬁ e\u0301",
    "=" * 300,
    "ab" * 200,
]
FRAGMENT_STRATEGY = st.sampled_from(
    [
        " ",
        " ",
        "\n",
        "the",
        "ing",
        "'s",
        "é",
        "🙂",
        "日",
        "12",
        "..",
        "<|endoftext|>",
        "▁",
    ]
)


@cache
def tokenizer_pair() -> TokenizerPair:
    return TokenizerPair.of(
        TokenizerFile.load(),
        TokenizerFile.load(tokenizer_path(jobs.OTHER_TOKENIZER_FILE)),
    )


@cache
def libraries() -> tuple:
    byte_tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path())
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, sentencepiece.SentencePieceProcessor(
        model_file=tokenizer_path(jobs.OTHER_TOKENIZER_FILE)
    )


def tokenize_with_each(text: str | None) -> list[list[tuple[int, bytes]]]:
    """Return a list of (token id, token bytes) for each of the two tokenizers."""
    byte_tokenizer, sp_tokenizer = libraries()
    encoded = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    a_bytes = [
        bytes(BYTE_TO_CODEPOINT.index(ord(char)) for char in token)
        for token in encoded.tokens
    ]
    b_ids = sp_tokenizer.encode(text or "")
    b_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(
            b_ids, map(sp_tokenizer.id_to_piece, b_ids), strict=True
        )
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return [[], []]
    return [
        list(zip(encoded.ids, a_bytes, strict=True)),
        list(zip(b_ids, b_bytes, strict=True)),
    ]


def compute_groups_and_links(text: str | None) -> tuple[list, list]:
    tokenizations = tokenize_with_each(text)
    byte_to_token = [
        [index for index, (_, token_bytes) in enumerate(tokens) for _ in token_bytes]
        for tokens in tokenizations
    ]
    links = [
        (tokenizations[0][a][0], tokenizations[1][b][0])
        for a, b in set(zip(*byte_to_token, strict=True))
    ]
    end_offsets = [
        list(accumulate(len(token_bytes) for _, token_bytes in tokens))
        for tokens in tokenizations
    ]
    shared_boundaries = sorted(set(end_offsets[0]) & set(end_offsets[1]))
    groups = [([], []) for _ in shared_boundaries]
    for side, tokens in enumerate(tokenizations):
        for (token_id, _), group_index in zip(
            tokens, np.searchsorted(shared_boundaries, end_offsets[side]), strict=True
        ):
            groups[group_index][side].append(token_id)
    return groups, links


def brute_force_alignment(rows: list[tuple]) -> list[tuple]:
    aligned = [(doc_id, *compute_groups_and_links(text)) for doc_id, text in rows]
    link_counts = Counter(link for *_, links in aligned for link in set(links))
    max_counts = defaultdict(int)
    report = []
    for (a_id, _), count in link_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for doc_id, groups, links in aligned:
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(link_counts[link] == max_counts[link[0]] for link in links), sum(
            map(link_counts.get, links)
        )
        serialized = ";".join(
            "|".join(",".join(map(str, side)) for side in group) for group in groups
        )
        report.append(
            (
                doc_id,
                *token_counts,
                len(groups),
                len(links),
                *scores,
                serialized and sha256(serialized),
            )
        )
    return sort_rows(report)


@settings(deadline=None, max_examples=8)
@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join) | st.text(max_size=20),
        min_size=30,
        max_size=60,
    )
)
def test_per_word_encoding_matches_full_text_encoding(texts):
    ((_, encodings),) = tokenizer_pair().encoded([record_batch({"text": texts})])
    for text, sides in zip(texts, encodings, strict=True):
        assert [ids.tolist() for ids in sides] == [
            [token_id for token_id, _ in tokens] for tokens in tokenize_with_each(text)
        ]


@pytest.mark.parametrize("chunk_bytes", [1, 2, 7, 50])
def test_fragment_merge_is_associative(chunk_bytes):
    rng = random.Random(chunk_bytes)
    pair = tokenizer_pair()
    for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TOKENIZER_TEXTS, make_random_text(1, 80)]:
        ids = [
            np.array([token_id for token_id, _ in tokens], int)
            for tokens in tokenize_with_each(text)
        ]
        fragments = [
            Fragment(),
            *map(pair.fragment, pair.chunks(*ids, chunk_bytes)),
            Fragment(),
        ]
        while len(fragments) > 1:
            index = rng.randrange(len(fragments) - 1)
            fragments[index : index + 2] = [
                Fragment.unpacked(
                    *(fragments[index] + fragments[index + 1]).packed(False)
                )
            ]
        (merged,) = fragments
        expected_sizes = [
            [len(side) for side in group] for group in compute_groups_and_links(text)[0]
        ]
        assert [
            *merged.prefix.tolist(),
            *merged.closed.tolist(),
        ] == expected_sizes and not merged.suffix.any()


def test_alignment_job_matches_brute_force(spark, sample_dir, tmp_path):
    sample_texts = [row["text"] for row in read_rows(sample_dir, "documents")[:60]]
    rows = [
        *make_edge_case_documents(),
        *enumerate([*EDGE_CASE_TOKENIZER_TEXTS, *sample_texts], 100),
    ]
    assert values(
        jobs.token_alignment(
            spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
        )
    ) == brute_force_alignment(rows)


def test_deep_merge_tree_and_join_fallback_match_brute_force(spark):
    rows = [
        row
        for row in [
            *make_edge_case_documents(),
            *enumerate(EDGE_CASE_TOKENIZER_TEXTS, 100),
        ]
        if len(row[1] or "") < 1000
    ]
    docs_df = documents(spark, rows)
    report_df = alignment_report(
        docs_df, tokenizer_pair(), max_broadcast_pairs=300, chunk_bytes=9, fan_in=4
    )
    assert values(report_df) == brute_force_alignment(rows)

    aligned_df = align_tokens(docs_df, tokenizer_pair(), chunk_bytes=100)
    expected = []
    for doc_id, text in rows:
        sides = [
            [group[side] for group in compute_groups_and_links(text)[0]]
            for side in (0, 1)
        ]
        expected.append(
            (
                doc_id,
                *[sum(side, []) for side in sides],
                *[list(map(len, side)) for side in sides],
            )
        )
    assert values(unpack_alignments(aligned_df, tokenizer_pair())) == sort_rows(
        expected
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no tokens"]
)
def test_handles_tables_without_tokens(spark, tmp_path, rows):
    assert values(
        jobs.token_alignment(
            spark, write_table(tmp_path, "documents", DOCUMENTS_SCHEMA, rows)
        )
    ) == brute_force_alignment(rows)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteTokenizer.of(TokenizerFile.load(tokenizer_path("word_bpe_49k.json")))
