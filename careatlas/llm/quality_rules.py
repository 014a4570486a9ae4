"""Quality rules with adaptive thresholds per language and source, using only built-in Spark functions.

Each text is reduced to a few signals. Their distributions are stored in DDSketches (Masson, Rim and Lee, 2019):
counts over logarithmic buckets, which merge exactly by addition across tasks, days and groups. A text is kept if
all its signals lie within the interquartile range (IQR) fences of its own language and source. Unlike a fixed
percentile cutoff, this drops nothing from a clean source.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careatlas.llm.columns import null_to_empty, pack_rows, unpack_rows
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import with_column_no_pushdown, union_all
from careatlas.storage.scratch import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_doubled_words",
    "n_capitals",
)
RESULT_COLUMNS = ("base_failed", "kept", "outliers")

WINDOW_WORDS = 8
BASE_FAILED_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


class Signal(NamedTuple):
    """A quality signal: a ratio of counts, its minimum IQR, and whether low values can also be outliers.

    Most texts have no symbols or repeats, so without a minimum IQR a single occurrence would be an outlier.
    """

    ratio: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.75, two_sided=True),
    "symbols": Signal("n_symbols / n_words", 0.04),
    "duplicate_lines": Signal("n_dup_lines / n_lines", 0.15),
    "doubled_words": Signal("n_doubled_words / n_words", 0.08),
    "capitals": Signal("n_capitals / word_chars", 0.08),
}

# Ratio between consecutive bucket bounds, which limits the relative error of a quantile to 1%. Values below
# MIN_SKETCH_VALUE are clamped to it, so a sketch has at most a few hundred buckets.
BUCKET_GROWTH = 1.02
MIN_SKETCH_VALUE = 1e-4


def apply_quality_rules(
    docs: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the ``COUNT_COLUMNS`` and the ``RESULT_COLUMNS`` for each input row.

    The texts are read once, and the thresholds are computed without sampling. ``base_failed`` flags a text with under
    20 words or over 30% of its words in repeated 8-word windows. Such a text is never ``kept``; any other is kept
    unless ``outliers`` lists a signal. See :func:`compute_thresholds` for the parameters.

    Null and empty texts have zero counts, long texts are never truncated, and the fences are inclusive. A null
    language or source is a valid group key. Duplicate rows are each counted and returned, other columns are
    ignored, and empty input gives empty output.
    """
    metrics_df = materialize(
        _compute_text_metrics(docs, carried=["doc_id", "lang", "source"])
    )
    evaluated_df = _evaluate_rules(
        metrics_df,
        compute_thresholds(_build_sketches(metrics_df), iqr_multiplier, min_documents),
    )
    return unpack_rows(evaluated_df, *COUNT_COLUMNS, *RESULT_COLUMNS)


def filter_documents(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that pass the quality rules, with all their columns.

    ``thresholds`` comes from :func:`compute_thresholds`. Only the base rules apply to a language and source
    that has no thresholds.
    """
    return unpack_rows(
        _evaluate_rules(
            _compute_text_metrics(docs),
            thresholds,
            docs.select(_group_key().alias("group")),
        ).filter("kept")
    )


def sketch_documents(docs: DataFrame) -> DataFrame:
    """Build sketches ``(group, signal, bucket, documents)`` from the texts that pass the base rules."""
    return _build_sketches(_compute_text_metrics(docs, carried=["lang"]))


def merge_sketches(*sketches: DataFrame) -> DataFrame:
    """Merge the sketches of several batches. The result is identical to sketching their documents together."""
    return (
        union_all(sketches)
        .groupBy("group", "signal", "bucket")
        .agg(F.sum("documents").alias("documents"))
    )


def compute_thresholds(
    sketches: DataFrame, iqr_multiplier: float = 3.0, min_documents: int = 30
) -> DataFrame:
    """Compute ``fences``, a map from signal to ``low`` and ``high`` bounds, per ``group`` of language and source.

    Each fence lies ``iqr_multiplier`` IQRs beyond its quartile. A group with fewer than ``min_documents`` falls back
    to the merged sketches of its language, and has no fences if those also have too few documents.
    """
    sketches = materialize(sketches)
    language_key = F.struct("group.lang")
    group_fences = _compute_fences(sketches, iqr_multiplier, min_documents).withColumn(
        "language", language_key
    )
    language_fences = _compute_fences(
        merge_sketches(sketches.withColumn("group", language_key)),
        iqr_multiplier,
        min_documents,
    )
    joined_df = lookup_join(
        group_fences,
        language_fences.toDF("language", "wider"),
        ["language"],
        spread_by=["group"],
    )
    return materialize(
        joined_df.selectExpr("group", "coalesce(fences, wider) AS fences")
    )


def _group_key() -> Column:
    """Return the language and source as a struct, which makes the join key null-safe."""
    return F.struct("lang", "source")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` in ``body``.

    The optimizer would inline a regular column into a lambda, re-evaluating it for every element.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words_sql(words: str) -> str:
    """Build SQL that counts the words covered by repeated windows. Windows are compared by their 64-bit hashes.

    Sorting makes equal windows adjacent. Each repeated window counts its words only up to the start of the next
    one, so overlaps are counted once.
    """
    starts = f"sequence(1, size({words}) - {WINDOW_WORDS - 1})"
    window_hashes = (
        f"transform({starts}, at -> xxhash64(slice({words}, at, {WINDOW_WORDS})))"
    )
    sorted_windows = "sort_array(transform(windows, (hash, at) -> named_struct('hash', hash, 'at', at)))"
    duplicates = "filter(sorted, (one, i) -> one.hash = get(sorted, i - 1).hash OR one.hash = get(sorted, i + 1).hash)"
    word_counts = f"transform(repeats, (at, i) -> least({WINDOW_WORDS}, get(repeats, i + 1) - at))"
    covered_count = _let(
        "repeats",
        f"sort_array({duplicates}.at)",
        f"aggregate({word_counts}, 0, (sum, more) -> sum + more)",
    )
    repeated_count = f"if(size(array_distinct(windows)) = size(windows), 0, {_let('sorted', sorted_windows, covered_count)})"
    return f"if(size({words}) <= {WINDOW_WORDS}, 0, {_let('windows', window_hashes, repeated_count)})"


def _compute_text_metrics(
    docs: DataFrame, carried: list[str] | None = None
) -> DataFrame:
    """Compute each text's ``group`` and counts. ``row`` holds all input columns, or only those in ``carried``."""
    packed_df = pack_rows(docs, group=_group_key(), text=null_to_empty("text"))
    if carried:
        packed_df = packed_df.withColumn(
            "row", F.struct(*(F.col("row")[name].alias(name) for name in carried))
        )
    counts_sql = rf"""named_struct(
        'n_words', size(words),
        'word_chars', length(array_join(words, '')),
        'n_symbols', regexp_count(text, '[#*$%&|<>]'),
        'n_lines', size(lines),
        'n_dup_lines', size(lines) - size(array_distinct(lines)),
        'n_repeat_words', {_repeated_words_sql("words")},
        'n_doubled_words', size(filter(words, (word, at) -> word = get(words, at - 1))),
        'n_capitals', regexp_count(text, r'\p{{Lu}}'))"""
    counts_sql = _let(
        "lines", r"filter(split(text, '\n'), line -> line RLIKE r'\S')", counts_sql
    )
    counts_sql = _let("words", r"array_remove(split(text, r'\s'), '')", counts_sql)
    count_cols = (
        F.col("counts")[name].cast("bigint").alias(name)
        for name in (*COUNT_COLUMNS, "n_lines")
    )
    metrics_df = with_column_no_pushdown(
        packed_df, "counts", F.expr(counts_sql)
    ).select("row", "group", *count_cols)
    return metrics_df.withColumn("base_failed", F.expr(BASE_FAILED_CONDITION))


def _build_sketches(metrics_df: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{name}', {signal.ratio}" for name, signal in SIGNALS.items()
    )
    passed_df = metrics_df.filter("NOT base_failed")
    signals = passed_df.selectExpr(
        "group", f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value)"
    )
    bucket = F.ceil(
        F.ln(F.greatest("value", F.lit(MIN_SKETCH_VALUE))) / math.log(BUCKET_GROWTH)
    )
    return signals.groupBy("group", "signal", bucket.alias("bucket")).agg(
        F.count("*").alias("documents")
    )


def _compute_fences(
    sketches: DataFrame, iqr_multiplier: float, min_documents: int
) -> DataFrame:
    """Compute the IQR ``fences`` of each ``group``, or null if it has too few documents."""
    sketch_window = Window.partitionBy("group", "signal")
    cumulative_share = F.sum("documents").over(sketch_window.orderBy("bucket")) / F.sum(
        "documents"
    ).over(sketch_window)
    bucket_value = 2 * F.pow(BUCKET_GROWTH, "bucket") / (BUCKET_GROWTH + 1)
    quartiles = (
        sketches.withColumn("share", cumulative_share)
        .groupBy("group", "signal")
        .agg(
            F.min(F.when(F.col("share") >= 0.25, bucket_value)).alias("lower"),
            F.min(F.when(F.col("share") >= 0.75, bucket_value)).alias("upper"),
            F.sum("documents").alias("documents"),
        )
    )
    min_iqr = F.create_map(
        *(
            F.lit(item)
            for name, signal in SIGNALS.items()
            for item in (name, signal.least_spread)
        )
    )
    margin = iqr_multiplier * F.greatest(
        F.col("upper") - F.col("lower"), min_iqr[F.col("signal")]
    )
    is_two_sided = F.col("signal").isin(
        [name for name, signal in SIGNALS.items() if signal.two_sided]
    )
    low = F.when(is_two_sided, F.col("lower") - margin).otherwise(0.0)
    high = F.col("upper") + margin
    fences = F.map_from_entries(
        F.collect_list(
            F.struct("signal", F.struct(low.alias("low"), high.alias("high")))
        )
    )
    return quartiles.groupBy("group").agg(
        F.when(F.max("documents") >= min_documents, fences).alias("fences")
    )


def _evaluate_rules(
    metrics_df: DataFrame, thresholds: DataFrame, group_keys: DataFrame | None = None
) -> DataFrame:
    outlier_checks = ", ".join(
        f"if({signal.ratio} NOT BETWEEN fences['{name}'].low AND fences['{name}'].high, '{name}', NULL)"
        for name, signal in SIGNALS.items()
    )
    joined_df = lookup_join(
        metrics_df,
        thresholds,
        ["group"],
        "left",
        spread_by=COUNT_COLUMNS,
        skewed_like=group_keys,
    )
    evaluated_df = joined_df.withColumn(
        "outliers",
        F.expr(f"if(base_failed, array(), array_compact(array({outlier_checks})))"),
    )
    return evaluated_df.withColumn(
        "kept", F.expr("NOT base_failed AND size(outliers) = 0")
    )
