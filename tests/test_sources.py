"""Tests for source file readers. All malformed files here are synthetic."""

from __future__ import annotations

import csv
import itertools
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from careatlas.operators.schema import InvalidInput
from careatlas.plans.census import census_json_ingest
from careatlas.sources.dataset import DataFolder
from careatlas.storage.table import Table
from tests.support import sorted_rows, write_folder


def test_census_ingest_reports_malformed_responses(spark, tmp_path):
    payloads = [
        None,
        '[["state","N"]]',
        '[["state","county","N"],["01","005"],["01","007","x"]]',
    ]
    responses = [
        {"response_id": i, "payload": payload} for i, payload in enumerate(payloads)
    ]
    values_df = census_json_ingest(
        spark,
        write_folder(tmp_path / "data", census_responses=responses),
        str(tmp_path),
    )
    assert sorted_rows(values_df) == [(2, 2, "n", None, "01007", "x")]
    errors = sorted_rows(pq.read_table(tmp_path / "census_problems"))
    assert errors == [
        (0, "not_a_table", None),
        (1, "missing_column", None),
        (2, "ragged_row", 1),
    ]


def test_data_folder_rejects_table_with_missing_column(spark, tmp_path):
    pq.write_table(pa.table({"npi": ["1"]}), tmp_path / "deactivations.parquet")
    with pytest.raises(InvalidInput, match="deactivations.*deactivation_date"):
        DataFolder(spark, str(tmp_path)).read("deactivations")
