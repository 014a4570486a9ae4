"""Tests for the adaptive quality rules, using the reference SQL and sources with known distributions."""

from __future__ import annotations

import random

import duckdb

from careatlas.definitions import load_reference_sql
from careatlas.llm.quality_rules import (
    apply_quality_rules,
    filter_documents,
    merge_sketches,
    sketch_documents,
    compute_thresholds,
)
from careatlas.llm.queries import document_quality_rules
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    get_physical_plan,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_table, sorted_rows


def generate_markup_text(seed):
    return generate_text(seed, 90).replace(". ", ". ## ")


# Symbols are common in the wiki source but are outliers in the null source and the tiny source.
SOURCES = [
    *((doc_id, generate_text(doc_id, 90), "en", None) for doc_id in range(150)),
    *(
        (doc_id, generate_markup_text(doc_id), "en", "wiki")
        for doc_id in range(150, 190)
    ),
    (200, generate_markup_text(200), "en", None),
    (201, generate_markup_text(201), "en", "tiny"),
    (202, generate_markup_text(202), "rare", "tiny"),
]
EXPECTED_KEPT_IDS = [*range(190), 202]


def test_matches_reference_sql_and_keeps_high_quality_documents(
    spark, tmp_path, medium_data
):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(
            rng.choices(["a ", "a ", "b ", "a\n", "\r", "# "], k=rng.randint(0, 90))
        )
        for _ in range(500)
    ]
    rows = [
        *read_rows(medium_data, "documents"),
        *enumerate(fuzz_texts, start=10_000),
        *edge_case_documents(),
    ]
    data_dir = write_corpus(tmp_path, documents=rows)
    result = document_quality_rules(spark, data_dir).toArrow()
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        assert_same_table(
            result,
            conn.sql(load_reference_sql(document_quality_rules)).to_arrow_table(),
        )

    labels = dict(read_rows(medium_data, "labels"))
    labeled_rows = [
        row
        for row in result.to_pylist()
        if row["doc_id"] in labels and row["n_words"] >= 20
    ]
    assert not any(row["kept"] for row in labeled_rows if labels[row["doc_id"]] == 0)
    assert all(
        row["kept"] or row["base_failed"]
        for row in labeled_rows
        if labels[row["doc_id"]] == 1
    )


def test_counts_match_hand_computed_values(spark):
    ngram = "1 2 3 4 5 6 7 8"
    rows = [
        (1, f"{ngram} x {ngram}\n\n \ny|\ny|\ny| \n \n"),
        (2, "a " * 8),
        (3, "a " * 9),
        (4, None),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert sorted_rows(
        apply_quality_rules(documents(spark, rows)).select(*columns)
    ) == [
        (1, 20, 23, 3, 1, 16),
        (2, 8, 8, 0, 0, 0),
        (3, 9, 9, 0, 0, 9),
        (4, 0, 0, 0, 0, 0),
    ]


def test_thresholds_are_per_source_with_language_fallback(spark, huge):
    result_df = apply_quality_rules(
        with_conflicting_columns(documents(spark, SOURCES), "kept", "n_words")
    )
    rejected_df = result_df.filter("NOT kept").select("doc_id", "outliers")
    assert sorted_rows(rejected_df) == [(200, ["symbols"]), (201, ["symbols"])]


def test_batch_sketches_merge_exactly_and_filter_preserves_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, SOURCES), "kept")
    merged_df = merge_sketches(
        *(sketch_documents(docs_df.filter(f"doc_id % 2 = {batch}")) for batch in (0, 1))
    )
    assert set(merged_df.collect()) == set(sketch_documents(docs_df).collect())

    filtered_df = filter_documents(docs_df, compute_thresholds(merged_df))
    assert filtered_df.columns == docs_df.columns and "Python" not in get_physical_plan(
        filtered_df
    )
    assert [
        doc_id for (doc_id,) in sorted_rows(filtered_df.select("doc_id"))
    ] == EXPECTED_KEPT_IDS
    assert_conflicting_columns_preserved(filtered_df)
