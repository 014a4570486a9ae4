"""Tests for splitting a DataFrame with a Bloom filter on its join keys."""

from __future__ import annotations

import pytest

from careatlas.operators import joins


@pytest.mark.parametrize(
    ("words", "most_passing"), [(joins.FILTER_WORDS, 210), (8, 1500)]
)
def test_split_has_no_false_negatives_and_preserves_rows(
    spark, monkeypatch, words, most_passing
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(2000).selectExpr("id", "string(nullif(id, 1)) AS key")
    keys_df = spark.range(400).selectExpr("string(id % 200 * 10) AS key")
    splits = joins.split_by_bloom_filter(df, keys_df, ["key"])
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert all(split_df.columns == df.columns for split_df in splits)
    assert (
        set(candidate_ids) >= set(range(0, 2000, 10))
        and len(candidate_ids) <= most_passing
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2000))


def test_split_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="same types"):
        joins.split_by_bloom_filter(
            spark.range(3), spark.range(3).selectExpr("int(id) AS id"), ["id"]
        )
