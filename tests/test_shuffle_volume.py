"""Tests that jobs avoid shuffling unaffected records. All providers are synthetic."""

from __future__ import annotations

import random
from contextlib import suppress
from datetime import date
from pathlib import Path

import pytest

from careatlas.plans import extracts, history, identity, updates
from tests.support import make_provider, sorted_rows, write_folder

PROVIDERS, NAME_BYTES = 1000, 2000
REGISTRY_BYTES = PROVIDERS * NAME_BYTES
WEEK = date(2025, 4, 20)


@pytest.fixture(scope="module")
def bulky_data(tmp_path_factory) -> str:
    """Write a registry with long, incompressible names, plus input files with one update and one insert."""
    rng = random.Random(0)
    providers = [
        make_provider(str(npi), kind="2", org=rng.randbytes(NAME_BYTES // 2).hex())
        for npi in range(PROVIDERS)
    ]
    weekly_updates = [
        {
            **providers[7],
            **make_provider("7", city="AGAWAM", file_date=WEEK, update_id=1),
        },
        make_provider("new", file_date=WEEK, update_id=2),
    ]
    csv_lines = enumerate(["NPI,Entity Type Code", "7,1", "8,2", "new,2"], start=1)
    extract_lines = [
        {"file_name": "a.csv", "line_no": line_no, "line": line}
        for line_no, line in csv_lines
    ]
    data_dir = tmp_path_factory.mktemp("bulky")
    return write_folder(
        data_dir,
        providers=providers,
        provider_updates=weekly_updates,
        extract_lines=extract_lines,
    )


def run_and_measure_shuffle(spark, job, data_dir: str) -> tuple[list[tuple], int]:
    """Run a job and return its sorted rows and the size in bytes of its remaining shuffle files."""
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    result_df = job(spark, data_dir)
    rows, shuffle_bytes = sorted_rows(result_df), 0
    for file in list_shuffle_files() - existing_files:
        # Spark may clean up a completed stage's shuffle files at any time.
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    return rows, shuffle_bytes


def test_reconciliation_shuffles_only_providers_in_extract(spark, bulky_data, huge):
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, extracts.extract_reconciliation, bulky_data
    )
    actual = [row[2:] for row in rows]
    assert actual == [
        ("7", "changed", "entity_type_code"),
        ("8", "same", None),
        ("new", "new", None),
    ]
    assert shuffle_bytes < REGISTRY_BYTES / 10


def test_entity_resolution_does_not_shuffle_unlinked_singletons(
    spark, bulky_data, huge
):
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, identity.provider_entity_resolution, bulky_data
    )
    assert [row[:4] for row in rows] == [
        (npi, npi, 1, npi) for npi in sorted([*map(str, range(PROVIDERS)), "new"])
    ]
    assert shuffle_bytes < REGISTRY_BYTES / 10


def test_change_feed_shuffles_only_updated_providers(spark, bulky_data, huge):
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, history.weekly_change_feed, bulky_data
    )
    assert [(row[0], *row[3:]) for row in rows] == [
        ("7", "update", None, "AGAWAM"),
        ("new", "insert", None, "new"),
    ]
    assert shuffle_bytes < REGISTRY_BYTES / 10


def test_latest_updates_merge_does_not_shuffle_untouched_records(
    spark, bulky_data, huge
):
    rows, shuffle_bytes = run_and_measure_shuffle(
        spark, updates.latest_two_updates_merge, bulky_data
    )
    assert len(rows) == PROVIDERS + 1
    assert [row[:3] for row in rows if row[1] != "kept"] == [
        ("7", "updated", WEEK),
        ("new", "inserted", WEEK),
    ]
    assert shuffle_bytes < REGISTRY_BYTES / 10
