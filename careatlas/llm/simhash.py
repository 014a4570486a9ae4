"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), searched through pivot distance tables."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careatlas.llm.columns import pack_rows, apply_text_kernel, unpack_rows
from careatlas.llm.pivot_tables import link_fingerprints
from careatlas.operators.graphs import connected_components
from careatlas.operators.joins import lookup_join
from careatlas.operators.rows import first_per_key
from careatlas.storage.scratch import materialize

HASH_SEED = 42

# Long texts are tokenized in chunks of about this size.
CHUNK_BYTES = 1024 * 1024


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a full text as a bigint.

    Words are split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64 of more than
    half of all shingles, including duplicates, so a tie gives 0. A text with too few words is a single shingle, and
    a null text or one without words has fingerprint 0.
    """
    return apply_text_kernel(
        partial(_simhash_batch, shingle_words=shingle_words), text, "bigint"
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row of ``docs``.

    Documents are linked if the Hamming distance between their fingerprints is at most ``max_distance``, and
    ``component_id`` is the smallest doc_id in the connected component. Fingerprints are deduplicated before the
    search, so any number of copies counts as one. Texts without words form a regular group. Duplicate rows and ids
    are preserved, a group with only null ids has a null component, and other columns are ignored.
    """
    members = _fingerprint_documents(docs, F.col("doc_id"), shingle_words)
    grouped_df = lookup_join(
        members,
        _select_representatives(members, max_distance),
        ["fingerprint"],
        "left",
        spread_by=["member"],
    )
    return grouped_df.selectExpr(
        "member AS doc_id", "fingerprint", "coalesce(leader, member) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row from each group of :func:`group_near_duplicates`, with all its columns.

    The row with the smallest doc_id is kept, nulls last. Ties, such as between duplicate rows, are broken by row
    content and never by input order. Empty input gives empty output.
    """
    member_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("content"),
    )
    members = _fingerprint_documents(docs, member_key, shingle_words)
    grouped_df = lookup_join(
        members,
        _select_representatives(members, max_distance),
        ["fingerprint"],
        spread_by=["member"],
    )
    member_counts = grouped_df.groupBy(
        "member", F.expr("member = leader AS leads")
    ).count()
    duplicate_keys = materialize(
        member_counts.filter("NOT leads OR count > 1").drop("count")
    )

    packed_df = pack_rows(docs, member=member_key)
    join_on_member = partial(
        lookup_join, packed_df, on=["member"], spread_by=["member"], skewed_like=members
    )
    deduplicated_df = join_on_member(duplicate_keys, how="left_anti")
    if not (tied_representatives := duplicate_keys.filter("leads")).isEmpty():
        deduplicated_df = deduplicated_df.unionByName(
            first_per_key(
                join_on_member(tied_representatives, how="left_semi"),
                ["member"],
                [F.to_json("row")],
            )
        )
    return unpack_rows(deduplicated_df)


def _fingerprint_documents(
    docs: DataFrame, member_key: Column, shingle_words: int
) -> DataFrame:
    return materialize(
        docs.select(
            member_key.alias("member"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )


def _select_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Map each fingerprint to the smallest member of its group (``leader``), excluding single-row groups."""
    fingerprints = members.groupBy("fingerprint").agg(
        F.min("member").alias("first"), F.count("*").alias("copies")
    )
    fingerprints = materialize(fingerprints)
    components = connected_components(
        link_fingerprints(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    duplicates = fingerprints.join(components, "fingerprint", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    return lookup_join(
        duplicates, representatives, ["component"], spread_by=["fingerprint"]
    ).select("fingerprint", "leader")


def _simhash_batch(texts: list[bytes], shingle_words: int) -> pa.Array:
    bit_weights = np.zeros((len(texts), 64), dtype=np.int64)
    for text, text_weights in zip(texts, bit_weights):
        for shingles in _iter_shingle_chunks(text, shingle_words):
            hashes = np.fromiter(
                map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
            )
            bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            text_weights += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
    return pa.array(np.packbits(bit_weights > 0, bitorder="little").view("<i8"))


def _iter_shingle_chunks(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield a text's shingles in chunks. Each chunk ends at whitespace, and its last words carry over to the next."""
    start, words, has_full_shingle = 0, [], False
    while start < len(text):
        boundary = re.compile(rb"\s").search(text, start + CHUNK_BYTES)
        end = boundary.end() if boundary else len(text)
        words = (
            words[max(0, len(words) - shingle_words + 1) :]
            + text[start:end].lower().split()
        )
        has_full_shingle |= len(words) >= shingle_words
        yield map(b" ".join, zip(*(words[offset:] for offset in range(shingle_words))))
        start = end
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])
