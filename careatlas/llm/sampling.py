"""Deterministic stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careatlas.operators.schema import InvalidInput

# Maximum number of classes per model. Together with the per-class limit, this bounds the sample and model size.
MAX_LABELS = 256


@dataclass(frozen=True)
class LabelledSample:
    """The sampled ``ids`` ``(doc_id, label)``, and the row ``counts`` per label before sampling, in label order."""

    ids: DataFrame
    counts: dict[object, int]


def sample_per_label(labelled_df: DataFrame, max_per_label: int) -> LabelledSample:
    """Sample at most ``max_per_label`` distinct ids per label, ignoring rows with a null ``doc_id`` or ``label``.

    The ids with the lowest hashes are selected, so the sample is independent of row order and task retries. Each
    class is prefiltered to slightly above the limit before the shuffle, so no large class is shuffled in full.
    """
    labelled_df = labelled_df.select("doc_id", "label").dropna()
    counts = dict(
        labelled_df.groupBy("label")
        .count()
        .orderBy("label")
        .limit(MAX_LABELS + 1)
        .collect()
    )
    if len(counts) > MAX_LABELS:
        raise InvalidInput(
            f"A classifier can learn at most {MAX_LABELS} different labels"
        )
    if not counts:
        return LabelledSample(labelled_df.limit(0), counts)

    class_size = F.create_map(
        *(F.lit(value) for pair in counts.items() for value in pair)
    )[F.col("label")]
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "doc_id"), 11) / 2.0**53
    )
    candidates = labelled_df.filter(
        uniform_hash * class_size < max_per_label + 6 * math.sqrt(max_per_label)
    ).distinct()
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(uniform_hash, "doc_id")
    )
    return LabelledSample(
        candidates.withColumn("turn", rank)
        .filter(F.col("turn") <= max_per_label)
        .drop("turn"),
        counts,
    )
