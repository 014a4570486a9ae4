"""Tests for the corpus pipeline stages and the command-line entry point."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from careatlas.llm import queries
from careatlas.llm.__main__ import main
from careatlas.storage.scratch import materialize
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

QUERIES = [corpus_pipeline.run, *queries.JOBS]

# The low-quality text and the PII are synthetic.
BENCHMARK_ITEM = generate_text(500, 30)
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(30)]
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, 200).replace(" ", "$$$ "))
    for doc_id in range(30, 50)
]
DUPLICATE_DOCS = [
    (60, generate_text(60, 4000)),
    (61, generate_text(60, 4000)),
    (62, generate_text(60, 4000) + " Ing."),
]
CONTAMINATED_DOC = (
    70,
    f"{generate_text(70, 100)} {BENCHMARK_ITEM} {generate_text(71, 100)}",
)
PII_DOC = (80, f"{generate_text(80, 200)} ann@example.org {generate_text(81, 200)}")


@pytest.fixture(scope="module")
def corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            *CLEAN_DOCS,
            *LOW_QUALITY_DOCS,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            PII_DOC,
            *edge_case_documents(),
        ],
        labels=[(doc_id, int(doc_id < 30)) for doc_id in range(50)],
        benchmark=[(1, BENCHMARK_ITEM)],
        pages=[
            (doc_id, f"https://site.example/{doc_id}", f"<div>Menu</div><p>{text}")
            for doc_id, text in CLEAN_DOCS
        ],
    )


def test_each_stage_transforms_previous_stage_output(spark, corpus):
    docs_df = with_conflicting_columns(queries.read_table(spark, corpus, "documents"))
    columns = docs_df.columns
    expected_ids = {row.doc_id for row in docs_df.filter("doc_id < 100").collect()}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [set(range(30, 50)), {61, 62}, {70}, set()]
    ):
        docs_df = materialize(stage(spark, docs_df, corpus))
        rows_by_id = {
            row.doc_id: row for row in docs_df.filter("doc_id < 100").collect()
        }
        assert docs_df.columns == columns and set(rows_by_id) == (
            expected_ids := expected_ids - dropped_ids
        )
    assert_conflicting_columns_preserved(docs_df)
    assert all(rows_by_id[doc_id].text == text for doc_id, text in CLEAN_DOCS)
    assert rows_by_id[80].text == PII_DOC[1].replace(
        "ann@example.org", "[EMAIL]"
    ) and rows_by_id[80].n_chars == len(rows_by_id[80].text)

    token_rows = (
        corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus)
        .filter("doc_id < 100")
        .collect()
    )
    assert {row.doc_id: row.decoded_sha256 for row in token_rows} == {
        doc_id: hashlib.sha256(row.text.encode()).hexdigest()
        for doc_id, row in rows_by_id.items()
    }
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in token_rows)


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_each_stage_handles_edge_case_rows_with_at_most_one_arrow_udf_pass(
    spark, corpus, stage
):
    result_df = stage(
        spark,
        with_conflicting_columns(
            documents(spark, edge_case_documents()), "report", "leaks"
        ),
        corpus,
    )
    assert get_physical_plan(result_df).count("ArrowEvalPython") <= 1
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts[9003] == 1 and id_counts[9005] == (
        2 if stage is corpus_pipeline.keep_one_of_each_group else 3
    )


def test_cli_writes_result_and_persists_ledger_across_reruns(spark, corpus, tmp_path):
    for _ in range(2):
        main(["document_secrets", "--data", corpus, "--out", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "document_secrets")).count() == len(
        read_rows(corpus, "documents")
    )
    assert len(list(tmp_path.glob("secret_ledger/0*"))) == 1
