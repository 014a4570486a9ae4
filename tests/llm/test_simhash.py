"""Tests for SimHash near-duplicate grouping, checked against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from careatlas.llm import pivot_tables
from careatlas.llm.pivot_tables import link_fingerprints
from careatlas.llm.queries import near_duplicate_groups
from careatlas.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import make_df, settings, sorted_rows


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match.group().lower(), text or ""),
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_near_pairs(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_groups_match_brute_force(spark, tmp_path, medium_data):
    short_docs = enumerate(
        ["One", "one", "one Two", "ONE\ttwo", "Één", "één", "a b c d"], start=5000
    )
    growing_docs = [
        (6000 - step, generate_text(1, 1000 + 5 * step)) for step in range(60)
    ]
    rows = [
        *read_rows(medium_data, "documents"),
        *short_docs,
        *growing_docs,
        *edge_case_documents(),
    ]
    fingerprints = [(key, reference_simhash(text)) for key, text, *_ in rows]
    distinct_fingerprints = {value for _, value in fingerprints}
    components = reference_components(
        distinct_fingerprints, brute_force_near_pairs(distinct_fingerprints, 2)
    )
    assert max(map(len, components.values())) > 1

    def get_min_doc_id(value):
        return min(
            (
                key
                for key, other in fingerprints
                if other in components[value] and key is not None
            ),
            default=None,
        )

    groups_df = near_duplicate_groups(spark, write_corpus(tmp_path, documents=rows))
    assert Counter(map(tuple, groups_df.collect())) == Counter(
        (k, f"{v:016x}", get_min_doc_id(v)) for k, v in fingerprints
    )


@pytest.mark.parametrize(
    ("distance", "cell_limit"), [(0, 2048), (2, 2048), (2, 6), (3, 40)]
)
def test_cell_splitting_preserves_connected_components(
    spark, monkeypatch, distance, cell_limit
):
    monkeypatch.setattr(pivot_tables, "CELL_LIMIT", cell_limit)
    rng = random.Random(distance)
    centres = [rng.getrandbits(64) for _ in range(300)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        for _ in range(500)
    )
    cluster = (centres[0] ^ rng.getrandbits(11) << 20 for _ in range(60))
    unsigned = {
        *centres,
        *(
            centre ^ mask
            for centre, mask in zip(centres + centres[1:3] * 100, flip_masks)
        ),
        *cluster,
    }
    fingerprints = [value - 2**63 for value in unsigned]

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = link_fingerprints(
            make_df(spark, "fingerprint", zip(fingerprints)), distance
        ).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_deduplication_keeps_one_row_per_group(spark, huge):
    text = generate_text(1, 3000)
    duplicates = [(key, text) for key in range(10, 40)] + [
        (5, text + " more"),
        (None, text),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, duplicates + edge_case_documents()))
    )
    assert [key for (key,) in sorted_rows(deduped_df.select("doc_id"))] == [
        5,
        9000,
        9003,
        9004,
        9005,
        9005,
        None,
    ]
    assert_conflicting_columns_preserved(deduped_df)
