"""Tests for benchmark decontamination against a reference edit distance. The edited passages are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from careatlas.llm import decontamination
from careatlas.llm.decontamination import drop_contaminated, find_leaks
from careatlas.llm.edit_search import ItemIndex, Walks, find_best_match_end
from careatlas.llm.queries import benchmark_leaks
from careatlas.llm.words import script_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    get_physical_plan,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(r"\w+", text.casefold())


def reference_substring_distance(pattern, text):
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for end, symbol in enumerate(text, start=1):
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != symbol),
                    prev_column[i + 1] + 1,
                    column[i] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


def apply_random_edits(item, num_edits, rng):
    words = item.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        new_word = generate_text(rng.getrandbits(30), 1)
        words[position : position + 1] = rng.choice(
            [[], [new_word], [new_word, words[position]]]
        )
    return " ".join(words)


@settings(database=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=80),
)
def test_bit_parallel_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_substring_distance(
        pattern, text
    )


@pytest.mark.parametrize(("target", "least"), [(0.7, 0.7), (0.99, 0.98)])
def test_recall_meets_target_at_max_edit_distance(target, least):
    rng = random.Random(1)
    items = [
        generate_text(seed, length)
        for seed, length in enumerate([*range(5, 70, 3), 150])
    ]
    index = ItemIndex(items, script_table(numbers=True), 0.2, target, 4)
    edited_items = [
        (item_id, apply_random_edits(item, len(item.split()) // 5, rng))
        for item_id, item in list(enumerate(items)) * 25
    ]
    texts = [
        f"{generate_text(seed, seed % 30)} {passage} {generate_text(seed + 999, seed % 7)}"
        for seed, (_, passage) in enumerate(edited_items, 100)
    ]

    num_detected = 0
    for (item_id, _), text, matches in zip(edited_items, texts, index.search(texts)):
        num_detected += item_id in [match.item for match in matches]
        for matched_id, start, end, edits in matches:
            item_words = tokenize_words(items[matched_id])
            assert (
                edits
                == reference_substring_distance(
                    item_words, tokenize_words(text[start:end])
                )[0]
                <= len(item_words) // 5
            )
    assert num_detected >= least * len(edited_items)


@pytest.mark.parametrize("clauses", [1, 2, 3])
@pytest.mark.parametrize("left_out", [True, False], ids=["left out", "put in"])
def test_recall_meets_target_with_deleted_or_inserted_clauses(clauses, left_out):
    rng = random.Random(2)
    items = [
        generate_text(seed, length)
        for seed, length in enumerate([*range(15, 70), 150, 400])
    ]
    index = ItemIndex(items, script_table(numbers=True), 0.2, 0.99, 4)
    item_ids, texts = [*range(len(items))] * 10, []
    for seed, item_id in enumerate(item_ids, 1000):
        words = items[item_id].split()
        length = len(words) // 5 // clauses
        for start in sorted(
            rng.sample(range(1, len(words) - length, length), clauses), reverse=True
        ):
            words[start : start + length * left_out] = (
                [] if left_out else generate_text(seed + start, length).split()
            )
        texts.append(
            f"{generate_text(seed, seed % 30)} {' '.join(words)} {generate_text(seed + 999, seed % 7)}"
        )

    detected = [
        item_id in [match.item for match in matches]
        for item_id, matches in zip(item_ids, index.search(texts))
    ]
    assert sum(detected) >= 0.99 * len(texts)


def test_passages_beyond_max_edit_distance_do_not_match():
    words = generate_text(1, 30).split()
    index = ItemIndex([" ".join(words)], script_table(numbers=True), 0.2, 0.99, 4)
    texts = [
        " ".join(words[:24]),
        " ".join(words[:23]),
        " ".join(words[23:]),
        " ".join(words[15:] + words[:15]),
    ]
    assert [[match.edits for match in matches] for matches in index.search(texts)] == [
        [6],
        [],
        [],
        [],
    ]


def test_duplicate_windows_are_embedded_once_and_matched_in_every_text(monkeypatch):
    item = f"{generate_text(1, 30)} la la"
    index = ItemIndex([item], script_table(numbers=True), 0.2, 0.99, 4)
    original_keys, window_counts = Walks.keys, []

    def keys_spy(walks, symbols, starts, ends):
        window_counts.append(len(starts))
        return original_keys(walks, symbols, starts, ends)

    monkeypatch.setattr(Walks, "keys", keys_spy)
    repeated_text = "la " * 20_000
    matches = index.search([repeated_text, repeated_text + item, *[item] * 100])
    assert matches == [
        [],
        [(0, len(repeated_text), len(repeated_text + item), 0)],
        *[[(0, 0, len(item), 0)]] * 100,
    ]
    assert sum(window_counts) < 100


def test_flags_exactly_the_documents_containing_benchmark_items(spark, medium_data):
    items = [
        " ".join(tokenize_words(text))
        for _, text in read_rows(medium_data, "benchmark")
    ]
    texts = {
        doc_id: " ".join(tokenize_words(text))
        for doc_id, text, *_ in read_rows(medium_data, "documents")
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_leaks(spark, medium_data).collect()
    } == expected


@pytest.mark.parametrize("block_bytes", [1 << 20, 250])
def test_find_leaks_handles_edge_cases_across_block_sizes(
    spark, monkeypatch, block_bytes
):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item_a = generate_text(1, 20) + " Straße"
    item_b = generate_text(2, 30)
    items = [
        (1, item_a),
        (1, item_a),
        (None, item_b),
        (3, None),
        (4, ""),
        (5, "th er"),
        (6, generate_text(3, 25)),
    ]
    long_text = generate_text(4, 100_000)
    rows = [
        (1, f"{long_text} {item_a.upper()}!"),
        (2, f"{item_b}\n{item_a}"),
        (2, "clean"),
        *edge_case_documents(),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "leaks")
    benchmark_df = spark.createDataFrame(table("benchmark", items))

    result_rows = find_leaks(docs_df, benchmark_df).select("doc_id", "leaks").collect()
    assert len(result_rows) == len(rows)
    assert {(row.doc_id, *leak) for row in result_rows for leak in row.leaks} == {
        (1, 1, len(long_text) + 1, len(long_text) + 1 + len(item_a.upper()), 0),
        (2, None, 0, len(item_b) - 1, 0),
        (2, 1, len(item_b) + 1, len(item_b) + 1 + len(item_a), 0),
    }


def test_drop_contaminated_avoids_shuffle_and_preserves_clean_rows(spark):
    item = generate_text(1, 20)
    docs_df = with_conflicting_columns(
        documents(spark, [(1, item), (1, "clean"), (None, None)]), "leaks"
    )
    clean_df = drop_contaminated(
        docs_df, spark.createDataFrame(table("benchmark", [(1, item)]))
    )
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )
    assert clean_df.columns == docs_df.columns and {
        row.text for row in clean_df.collect()
    } == {"clean", None}
    assert_conflicting_columns_preserved(clean_df)
