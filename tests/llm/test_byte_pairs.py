"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from careatlas.llm import byte_pairs
from careatlas.llm.byte_pairs import (
    RANK_FILE,
    SPLIT_PATTERN,
    BytePairCodec,
    MinSegmentTreeBatch,
)
from careatlas.llm.queries import document_tokens
from tests.llm.corpus import (
    edge_case_documents,
    get_physical_plan,
    generate_text,
    read_rows,
    write_corpus,
)
from tests.support import evaluate

BYTE_RANKS = {bytes([value]): value for value in range(256)}


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file()


@pytest.fixture(scope="module")
def library():
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines(),
    )
    return build_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


def test_segment_tree_batch_returns_leftmost_minimum_after_each_update():
    rng = np.random.default_rng(1)
    ranks = rng.integers(5, size=(20, 16))
    rows = np.arange(20)
    trees = MinSegmentTreeBatch(ranks)
    for _ in range(100):
        positions = rng.integers(16, size=20)
        values = rng.integers(9, size=20)
        ranks[rows, positions] = values
        trees.update(rows, positions, values)
        assert np.array_equal(
            trees.minimum(rows), [ranks.min(axis=1), ranks.argmin(axis=1)]
        )


def test_single_segment_tree_returns_leftmost_minimum_after_each_update():
    rng = np.random.default_rng(2)
    ranks = rng.integers(5, size=(3, 16))
    tree = MinSegmentTreeBatch(ranks).single(1)
    for position, value in rng.integers((16, 9), size=(200, 2)).tolist():
        ranks[1, position] = value
        tree.update(position, value)
        assert tree.minimum() == (ranks[1].min(), ranks[1].argmin())


@pytest.mark.parametrize("few_rows", [0, 16, 10_000])
def test_batched_and_sequential_merges_match_tiktoken(
    codec, library, monkeypatch, few_rows
):
    monkeypatch.setattr(byte_pairs, "FEW_ROWS", few_rows)
    texts = [
        generate_text(1, 2000),
        generate_text(2, 2000, "de"),
        generate_text(3, 2000, "ru").replace(" ", ""),
        "=" * 300,
    ]
    assert codec.encode_texts(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode_ordinary_batch(texts)


def test_very_long_pieces_are_merged_without_splitting(codec, library):
    texts = ["a" * 70_000, "中文字" * 8_000]
    assert codec.encode_texts(
        [text.encode() for text in texts]
    ).to_pylist() == library.encode_ordinary_batch(texts)


@settings(deadline=None, max_examples=60, database=None)
@given(st.lists(st.text() | st.text(" \t\n\r\x1c\x85 'slrea1."), max_size=20))
def test_arbitrary_text_matches_tiktoken_and_round_trips(codec, library, texts):
    token_ids = codec.encode_texts([text.encode() for text in texts])
    assert token_ids.to_pylist() == [library.encode_ordinary(text) for text in texts]
    assert codec.decode_ids(token_ids).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("before", ["a", "1"])
def test_unicode_letter_and_number_classes_match_tiktoken(before):
    # With these merges, the token IDs show whether pre-tokenization grouped a character with the preceding one.
    ranks = {
        **BYTE_RANKS,
        **{before.encode() + byte: 256 + value for byte, value in BYTE_RANKS.items()},
    }
    texts = [
        before + chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    token_ids = (
        BytePairCodec(ranks).encode_texts([text.encode() for text in texts]).to_pylist()
    )
    encode = build_tiktoken_encoding(ranks).encode_ordinary
    assert [
        text for text, actual in zip(texts, token_ids) if actual != encode(text)
    ] == []


def test_ties_merge_leftmost_and_exact_vocabulary_matches_skip_merging():
    ranks = {**BYTE_RANKS, b"aa": 256, b"aaaa": 257, b"xyz": 300}
    texts = ["aaa", "aaaaaaa", "xyz", "xyzz"]
    token_ids = (
        BytePairCodec(ranks).encode_texts([text.encode() for text in texts]).to_pylist()
    )
    assert token_ids == [[256, 97], [257, 256, 97], [300], [120, 121, 122, 122]]
    assert token_ids == [
        build_tiktoken_encoding(ranks).encode_ordinary(text) for text in texts
    ]


def test_rejects_incomplete_vocabulary_and_unknown_token_ids():
    with pytest.raises(ValueError, match="every byte"):
        BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="not in the vocabulary"):
        BytePairCodec({**BYTE_RANKS, b"aa": 300}).decode_ids(pa.array([[280]]))


def test_columns_round_trip(spark, codec):
    texts = ["<|endoftext|> isn't special", "", None]
    assert evaluate(spark, codec.decode(codec.encode("value")), texts) == [
        texts[0].encode(),
        b"",
        b"",
    ]
    assert codec.decode_ids(pa.array([None, [], [64]])).to_pylist() == [None, b"", b"a"]


def test_document_token_digests_match_tiktoken(spark, tmp_path, medium_data, library):
    long_piece_rows = [
        (8000, "a" * 5000),
        (8001, generate_text(1, 800).replace(" ", "").replace(".", "")),
        (8002, " " * 999 + "x"),
    ]
    rows = [
        *read_rows(medium_data, "documents"),
        *long_piece_rows,
        *edge_case_documents(),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        token_ids = library.encode_ordinary(text or "")
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            (text or "").encode(),
        )
        expected[
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        ] += 1
    result_df = document_tokens(spark, write_corpus(tmp_path, documents=rows))
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert Counter(map(tuple, result_df.collect())) == expected
