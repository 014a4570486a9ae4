"""Benchmark decontamination: find documents that contain a benchmark item, verbatim or lightly edited.

The item index is shipped to the executors, so the search itself does not shuffle the corpus. A benchmark too large
for one index is split into size-bounded blocks, with one pass over the corpus per block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careatlas.llm.columns import (
    decode_utf8,
    pack_rows,
    apply_text_kernel,
    unpack_rows,
    encode_utf8,
)
from careatlas.llm.edit_search import ItemIndex
from careatlas.llm.words import script_table
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import with_column_no_pushdown, union_all
from careatlas.storage.scratch import materialize

LEAKS_SCHEMA = "array<struct<item_id: bigint, start: int, end: int, edits: int>>"

# Maximum item text per index; only a single-item block may exceed it. An index is about 10x the size of its text.
BLOCK_BYTES = 8 * 1024 * 1024


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    target_recall: float = 0.99,
    min_item_words: int = 4,
) -> DataFrame:
    """Add a ``leaks`` column to ``docs`` ``(doc_id, text)`` listing matched ``benchmark`` items ``(item_id, text)``.

    An item leaks if its word-level edit distance (insertions, deletions and substitutions) to some passage is at
    most ``max_edit_share`` of its word count, ignoring case and punctuation. Each leak ``(item_id, start, end,
    edits)`` gives the code point offsets of the closest passage, with ties going to the first. Every reported leak
    is verified exactly, and verbatim matches are always found. At the maximum edit distance, recall is approximately
    ``target_recall`` or higher, whether the edits are scattered or whole clauses are deleted or inserted.

    Null or empty texts have no leaks, and neither texts nor items are truncated. Null items are ignored, as are items
    shorter than ``min_item_words`` words, which would match ordinary prose. Items are deduplicated, and a null
    item_id is reported as null. All rows of ``docs`` are preserved, and any existing ``leaks`` column is replaced.
    """
    if not (
        0 <= max_edit_share <= 0.3 and 0 < target_recall < 1 and min_item_words >= 1
    ):
        raise ValueError(
            "Expected an edit share from 0 to 0.3, a recall between 0 and 1, and at least one word"
        )
    packed = pack_rows(docs, text=F.col("text"))
    content_hash = F.sha2("text", 256).alias("content")
    result, prior_leak_dfs = None, []
    for items in _iter_benchmark_blocks(benchmark):
        if result is not None:
            prior_leak_dfs.append(
                materialize(
                    result.select(
                        content_hash, F.explode("leaks").alias("leak")
                    ).distinct()
                )
            )
        texts = decode_utf8(items["text"].to_pylist())
        index = ItemIndex(
            texts,
            script_table(numbers=True),
            max_edit_share,
            target_recall,
            min_item_words,
        )
        search = partial(
            _find_leaks_batch, index=index, item_ids=items["item_id"].to_pylist()
        )
        result = with_column_no_pushdown(
            packed, "leaks", apply_text_kernel(search, "text", LEAKS_SCHEMA)
        )

    if prior_leak_dfs:
        prior_leaks = (
            union_all(prior_leak_dfs)
            .groupBy("content")
            .agg(F.collect_list("leak").alias("more"))
        )
        result = result.select("row", "leaks", content_hash)
        result = lookup_join(
            result,
            prior_leaks,
            ["content"],
            "left",
            ["row.doc_id"],
            skewed_like=packed.select(content_hash),
        )
        result = result.withColumn(
            "leaks", F.expr("sort_array(concat(leaks, coalesce(more, array())))")
        )
    return unpack_rows(result, "leaks")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Return the rows of ``docs`` that have no leaks, unchanged. ``options`` are passed to :func:`find_leaks`."""
    packed = pack_rows(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    return unpack_rows(
        find_leaks(packed, benchmark, **options).filter("size(leaks) = 0")
    )


def _iter_benchmark_blocks(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Yield the distinct items in one or more blocks. Block sizes are checked before collecting to the driver."""
    items = benchmark.select(
        F.col("item_id").cast("bigint"), encode_utf8("text").alias("text")
    ).distinct()
    size_bytes = F.sum(F.length("text") + 8)
    num_blocks = max(
        1, math.ceil((items.agg(size_bytes).first()[0] or 0) / BLOCK_BYTES)
    )
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        size_checks = items.groupBy(block_id).agg(
            ((size_bytes > BLOCK_BYTES) & (F.count("*") > 1)).alias("too_large")
        )
        if num_blocks == 1 or size_checks.filter("too_large").isEmpty():
            break
        num_blocks += math.ceil(num_blocks / 4)
    for i in range(num_blocks):
        yield items.filter(block_id == i).toArrow().sort_by(
            [("item_id", "ascending"), ("text", "ascending")]
        )


def _find_leaks_batch(
    texts: list[bytes], index: ItemIndex, item_ids: list[int | None]
) -> pa.Array:
    leak_type = pa.struct(
        {
            "item_id": pa.int64(),
            "start": pa.int32(),
            "end": pa.int32(),
            "edits": pa.int32(),
        }
    )
    results = index.search(decode_utf8(texts))
    return pa.array(
        [[(item_ids[item], *rest) for item, *rest in matches] for matches in results],
        pa.list_(leak_type),
    )
