"""Tests that salted joins match plain joins and spread hot keys across partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from careatlas.operators import joins
from careatlas.sources.dataset import DataFolder
from careatlas.streaming.runner import append_to_folder
from tests.support import make_df, sorted_rows


@pytest.fixture
def rows(spark):
    keys = ["hot"] * 200 + [None] * 20 + [f"key {i % 60}" for i in range(180)]
    return make_df(spark, "id key", enumerate(keys))


@pytest.fixture
def lookup(spark):
    return make_df(
        spark,
        "key value",
        [("hot", 1), ("hot", 2), ("key 7", 3), (None, 4), ("unused", 5)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(huge, rows, lookup, how):
    assert sorted_rows(joins.lookup_join(rows, lookup, ["key"], how)) == sorted_rows(
        rows.join(lookup, "key", how)
    )


def test_salted_join_keeps_keys_beyond_hot_key_limit(huge, rows, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 1)
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 5)
    monkeypatch.setattr(joins, "MAX_SLICES", 7)
    assert (
        joins.salted_join(rows, rows.select("key").distinct(), ["key"]).count() == 380
    )


def test_lookup_join_spreads_hot_key_across_partitions(huge, rows, lookup):
    joined_df = joins.lookup_join(rows, lookup, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.filter("key = 'hot'").groupBy("task").count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_stream_static_join_spreads_hot_key_across_partitions(
    spark, huge, rows, lookup, tmp_path, how
):
    source_dir = str(tmp_path / "landed")
    rows.write.parquet(source_dir)
    joined_df = joins.lookup_join(
        spark.readStream.schema(rows.schema).parquet(source_dir), lookup, ["key"], how
    )
    result_df = append_to_folder(
        joined_df.withColumn("task", F.spark_partition_id()), str(tmp_path / "joined")
    )

    assert sorted_rows(result_df.drop("task")) == sorted_rows(
        rows.join(lookup, "key", how)
    )
    partition_sizes = [
        row["count"]
        for row in result_df.filter("key = 'hot'").groupBy("task").count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_grid_join_handles_skew_on_both_sides(huge, rows):
    right_df = rows.filter("id % 7 = 0").toDF("other", "key")
    assert sorted_rows(joins.grid_join(rows, right_df, ["key"])) == sorted_rows(
        rows.join(right_df, "key")
    )


def test_salted_join_rejects_full_outer_join(rows, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.salted_join(rows, lookup, ["key"], "full")


def test_broadcast_requires_known_small_size(spark, small_data):
    assert joins.fits_broadcast(
        DataFolder(spark, small_data).geography().county_of_zip()
    )
    assert not joins.fits_broadcast(spark.range(10**9).filter("id < 3"))
    assert not joins.fits_broadcast(
        spark.createDataFrame(spark.sparkContext.emptyRDD(), "id int")
    )
