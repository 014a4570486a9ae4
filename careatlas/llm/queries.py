"""Jobs that apply each operator to a full table in a corpus directory, returning one result row per input row.

A corpus directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html), each as ``<table>.parquet``. Large results such as
token ids are reported as digests, so that two runs are cheap to compare.

Every job preserves duplicate rows and rows with nulls, ignores extra columns regardless of their names, and
returns empty output for empty input.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careatlas.llm.anchor_parsers import BASE_KINDS
from careatlas.llm.byte_pairs import SLICE_BYTES, BytePairCodec
from careatlas.llm.columns import apply_text_kernel, encode_utf8
from careatlas.llm.decontamination import find_leaks
from careatlas.llm.html_extraction import extract_main_text
from careatlas.llm.language import train_language_model
from careatlas.llm.personal_data import find_personal_data
from careatlas.llm.quality_classifier import QualityModel, train_quality_model
from careatlas.llm.quality_rules import apply_quality_rules
from careatlas.llm.secret_scans import BASE_RULES, BlobLedger
from careatlas.llm.sharding import assign_shards
from careatlas.llm.simhash import group_near_duplicates
from careatlas.operators.rows import repartition_if_small
from careatlas.storage.paths import join_path
from careatlas.storage.scratch import output_folder

# Minimum score for a document to be classified as good quality.
QUALITY_THRESHOLD = 0.5


def read_table(spark: SparkSession, corpus_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(join_path(corpus_dir, f"{table_name}.parquet"))


def document_shards(
    spark: SparkSession, corpus_dir: str, shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot on a bounded-load hash ring, with its size and checksum.

    The balancing guarantee (``law``) is ``rows``: shard row counts differ by at most one. An assignment therefore
    depends on the other documents, so ``grown_shard``, the assignment after adding a shard, cannot be guaranteed
    and is null. A null text is treated as empty.
    """
    size = (F.length(encode_utf8("text")).cast("bigint") + 1).alias("size")
    checksum = F.crc32(encode_utf8("text")).alias("text_crc32")
    docs = read_table(spark, corpus_dir, "documents").select("doc_id", size, checksum)
    return assign_shards(docs, shards, ties=["size", "text_crc32"]).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's main language and language spans. The ``held_out`` fifth is excluded from training."""
    is_held_out = _assign_fold(5) == 0
    model = train_language_model(
        read_table(spark, corpus_dir, "documents").filter(~is_held_out)
    )
    predictions = _read_documents(spark, corpus_dir).select(
        "doc_id", model.identify("text").alias("found")
    )
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        _format_spans(F.col("found.spans"), "lang").alias("spans"),
    )


def train_corpus_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Train the quality classifier for a corpus, holding out a third of the labels for evaluation."""
    train_labels = read_table(spark, corpus_dir, "labels").filter(_assign_fold(3) != 1)
    return train_quality_model(read_table(spark, corpus_dir, "documents"), train_labels)


def document_quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the probability that each document is of good quality, and its predicted label."""
    score = train_corpus_quality_model(spark, corpus_dir).score("text").alias("score")
    scored_df = _read_documents(spark, corpus_dir).select(
        "doc_id", (_assign_fold(3) == 1).alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def document_personal_data(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count the emails, IP addresses, card numbers and phone numbers in each document, and list all PII spans."""
    pii_df = _read_documents(spark, corpus_dir).select(
        "doc_id", find_personal_data("text").alias("found")
    )
    return pii_df.select("doc_id", *_span_report(F.col("found"), BASE_KINDS))


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal, and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        _read_documents(spark, corpus_dir), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def page_main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text, with its length in code points."""
    pages = read_table(spark, corpus_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, ties=["page_id"]).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def document_quality_rules(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's words, symbols and repeats, and evaluate the quality rules for its language and source."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    evaluated_df = apply_quality_rules(_read_documents(spark, corpus_dir))
    return evaluated_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def document_tokens(
    spark: SparkSession, corpus_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of their decoded bytes."""
    report = token_report(BytePairCodec.from_file(rank_file), "text", with_ids=False)
    return (
        _read_documents(spark, corpus_dir)
        .select("doc_id", report.alias("report"))
        .select("doc_id", "report.*")
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and each match as ``item_id:start:end``."""
    docs = _read_documents(spark, corpus_dir).select("doc_id", "text")
    return find_leaks(docs, read_table(spark, corpus_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.array_min("leaks.edits").alias("min_edits"),
        _format_spans(F.col("leaks"), "item_id").alias("spans"),
    )


def document_secrets(
    spark: SparkSession, corpus_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Scan each document for secrets. Reusing an earlier run's ``out_dir`` limits the scan to new texts and rules."""
    ledger = BlobLedger(spark, output_folder(spark, out_dir, "secret_ledger"))
    scanned_df = ledger.scan(
        _read_documents(spark, corpus_dir), path_columns=["doc_id"]
    )
    return scanned_df.select(
        "doc_id", *_span_report(F.col("secrets"), [rule.kind for rule in BASE_RULES])
    )


JOBS = (
    page_main_texts,
    document_languages,
    document_quality_rules,
    document_quality_scores,
    near_duplicate_groups,
    benchmark_leaks,
    document_personal_data,
    document_secrets,
    document_tokens,
    document_shards,
)


def token_report(codec: BytePairCodec, text: Column | str, with_ids: bool) -> Column:
    """Tokenize a text into a struct of ``n_tokens``, ``ids_sha256``, ``decoded_sha256`` and optional ``token_ids``.

    Ids are hashed as little-endian unsigned 32-bit integers. Encoding and decoding run in a single pass, so the ids
    leave the worker only if ``with_ids`` is set.
    """
    fields = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    fields += ", token_ids array<int>" if with_ids else ""
    return apply_text_kernel(
        partial(_round_trip, codec=codec, with_ids=with_ids),
        text,
        f"struct<{fields}>",
        SLICE_BYTES,
    )


def _round_trip(texts: list[bytes], codec: BytePairCodec, with_ids: bool) -> pa.Array:
    token_ids = codec.encode_texts(texts)
    flat_ids = token_ids.values.to_numpy().astype("<u4")
    digest_inputs = {
        "ids_sha256": (
            flat_ids[start:end]
            for start, end in pairwise(token_ids.offsets.to_pylist())
        ),
        "decoded_sha256": codec.decode_ids(token_ids).to_pylist(),
    }
    fields = {"n_tokens": token_ids.value_lengths().cast(pa.int64())}
    for name, contents in digest_inputs.items():
        fields[name] = pa.array(
            [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
        )
    if with_ids:
        fields["token_ids"] = token_ids
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, corpus_dir, "documents"), "doc_id")


def _assign_fold(num_folds: int) -> Column:
    """Assign a fold by hashing doc_id. A null id has no fold: it is excluded from training and ``held_out`` is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _format_spans(spans: Column, label_field: str) -> Column:
    """Format spans as comma-separated ``label:start:end`` entries, taking each label from ``label_field``."""
    return F.array_join(
        F.transform(
            spans,
            lambda span: F.concat_ws(
                ":", span[label_field], span["start"], span["end"]
            ),
        ),
        ",",
    )


def _span_report(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Build columns for the span count of each base kind, a digest of those spans, and the list of all spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    count_cols = [
        F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = F.sha2(_format_spans(filter_by_kind(*base_kinds), "kind"), 256)
    return [
        *count_cols,
        digest.alias("base_sha256"),
        _format_spans(spans, "kind").alias("spans"),
    ]
