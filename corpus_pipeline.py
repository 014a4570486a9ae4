"""Convert raw documents to token ids: filter by quality, deduplicate, decontaminate, redact PII, tokenize.

Each stage takes the session, the previous stage's output, and the corpus directory containing ``labels`` and
``benchmark``. All stages except the last preserve their input columns, whatever their names. Null text is treated
as empty but stays null, long texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm.byte_pairs import BytePairCodec
from careatlas.llm.decontamination import drop_contaminated
from careatlas.llm.personal_data import redact
from careatlas.llm.queries import (
    QUALITY_THRESHOLD,
    train_corpus_quality_model,
    read_table,
    token_report,
)
from careatlas.llm.simhash import drop_near_duplicates
from careatlas.operators.rows import repartition_if_small
from careatlas.session import build_session
from careatlas.storage.results import store
from careatlas.storage.scratch import materialize_and_release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus labels and drop documents below the threshold. Without labels, keep all."""
    return docs.filter(
        train_corpus_quality_model(spark, sf_dir).score("text") >= QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the smallest doc_id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the rows whose text contains a benchmark item, verbatim or lightly edited."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` for the changed texts. No rows are dropped."""
    redacted_text = redact("text")
    n_chars = F.when(redacted_text != F.col("text"), F.length(redacted_text)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"text": redacted_text, "n_chars": n_chars})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` and token count, with digests of the ids and of the decoded bytes."""
    report = token_report(BytePairCodec.from_file(), "text", with_ids=True).alias(
        "report"
    )
    return docs.select("doc_id", "lang", "source", report).select(
        "doc_id", "lang", "source", "report.*"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet on shared storage."""
    docs = repartition_if_small(read_table(spark, sf_dir, "documents"), "doc_id")
    for _, stage in STAGES:
        docs = materialize_and_release(docs, stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus", help="folder with documents, labels and benchmark")
    parser.add_argument("out", help="folder for the tokenized documents")
    command = parser.parse_args()
    store(run(build_session(), command.corpus), command.out)
