"""Tests for consistent hashing with bounded loads, checked against a sequential reference implementation."""

from __future__ import annotations

import bisect
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from careatlas.llm import sharding
from careatlas.llm.queries import document_shards
from careatlas.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    write_shards,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    edge_case_documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import sorted_rows


def keys(spark, num_keys):
    return spark.range(num_keys).toDF("doc_id")


def assign_shards_sequentially(spark, num_keys, num_shards, slack, virtual_nodes):
    positions, owners = (
        array.tolist() for array in build_hash_ring(num_shards, virtual_nodes)
    )
    hashed_df = spark.range(num_keys).selectExpr(
        "xxhash64(id)", "shiftrightunsigned(xxhash64('turn', id), 1)", "id"
    )
    pending = sorted(
        (bisect.bisect_left(positions, pos) % len(owners), priority, key)
        for pos, priority, key in hashed_df.collect()
    )
    capacities = compute_shard_capacities(num_keys, num_shards, slack)
    load = Counter()
    assignments = {}
    hops = 0
    while pending:
        for ring_index, _, key in pending:
            shard = owners[(ring_index + hops) % len(owners)]
            if load[shard] < capacities[shard]:
                assignments[key] = (key, shard, load[shard], hops)
                load[shard] += 1
        pending, hops = [
            entry for entry in pending if entry[2] not in assignments
        ], hops + 1
    return sorted(assignments.values())


def assert_balanced_and_gapless(shard_slots, num_shards):
    counts = Counter(shard for shard, _ in shard_slots)
    assert max(counts.values()) - min(counts[shard] for shard in range(num_shards)) <= 1
    assert sorted(shard_slots) == [
        (shard, slot) for shard in range(num_shards) for slot in range(counts[shard])
    ]


@pytest.mark.parametrize(("slack", "rows_per_lane"), [(0.0, 100_000), (0.05, 7)])
def test_matches_sequential_assignment(spark, monkeypatch, slack, rows_per_lane):
    monkeypatch.setattr(sharding, "ROWS_PER_LANE", rows_per_lane)
    expected = assign_shards_sequentially(spark, 1003, 7, slack, 4)
    assert (
        sorted_rows(
            assign_shards(
                keys(spark, 1003).repartition(5), 7, slack=slack, virtual_nodes=4
            )
        )
        == expected
    )
    assert any(hops for *_, hops in expected)


def test_adding_a_shard_or_rows_reassigns_few_keys(spark):
    def get_assignments(num_keys, num_shards):
        return dict(
            assign_shards(keys(spark, num_keys), num_shards)
            .select("doc_id", "shard")
            .collect()
        )

    before = get_assignments(20_000, 16)
    for after, max_moved_fraction in (
        (get_assignments(20_000, 17), 2 / 17),
        (get_assignments(21_000, 16), 0.04),
    ):
        assert sum(
            after[key] != shard for key, shard in before.items()
        ) < max_moved_fraction * len(before)


def test_skewed_key_overflows_into_other_shards(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_LANE", 50)
    skewed_df = spark.range(3000).select(
        F.expr("if(id % 3 = 0, NULL, id)").alias("doc_id"), "id"
    )
    assignments = assign_shards(skewed_df, 16, ties=["id"]).collect()
    assert_balanced_and_gapless([(row.shard, row.slot) for row in assignments], 16)
    assert len({row.shard for row in assignments if row.doc_id is None}) > 5


def test_assigns_a_slot_to_every_edge_case_document(spark, tmp_path):
    result = document_shards(
        spark, write_corpus(tmp_path, documents=edge_case_documents())
    ).collect()
    encoded = [(row[0], (row[1] or "").encode()) for row in edge_case_documents()]
    assert Counter(row[:3] for row in result) == Counter(
        (key, len(raw) + 1, zlib.crc32(raw)) for key, raw in encoded
    )
    assert {(row.law, row.grown_shard) for row in result} == {("rows", None)}
    assert_balanced_and_gapless([(row.shard, row.slot) for row in result], 16)


def test_preserves_extra_columns_and_writes_shards_in_slot_order(spark, tmp_path):
    sharded_df = assign_shards(with_conflicting_columns(keys(spark, 50), "Shard"), 2)
    assert [name.lower() for name in sharded_df.columns].count("shard") == 1
    assert_conflicting_columns_preserved(sharded_df)

    write_shards(
        sharded_df.select("doc_id", "shard", "slot"),
        str(tmp_path / "shards"),
        rows_per_file=10,
    )
    files = sorted((tmp_path / "shards" / "shard=1").glob("*/*.parquet"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(25))


def test_write_preserves_columns_that_collide_with_block_partition_column(
    spark, tmp_path
):
    df = keys(spark, 20).selectExpr(
        "doc_id", "concat('row ', doc_id) AS Block", "-doc_id AS block_"
    )
    write_shards(
        assign_shards(df, 2), path := str(tmp_path / "shards"), rows_per_file=5
    )
    assert sorted_rows(spark.read.parquet(path).select(*df.columns)) == sorted_rows(df)
