"""Tests for streaming jobs with incremental, out-of-order, backdated and duplicate input, and mid-batch failures."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from careatlas.definitions import load_reference_sql
from careatlas.streaming import deactivations, runner, updates
from tests.awkward import generate_edge_case_tables
from tests.support import (
    INJECTED_FAILURE_MESSAGE,
    assert_same_table,
    run_sql,
    stopping_before_publishing,
    write_table,
)

STREAMED_TABLES = ("provider_updates", "deactivations")

# Maps each job that maintains tables to the table it commits last in a micro-batch.
LAST_TABLES = {
    updates.stream_update_ingest: "records",
    updates.stream_registry_upsert: "changes",
    updates.stream_update_volume_windows: "windows",
    updates.stream_provider_zip_moves: "tracks",
    deactivations.stream_county_deactivations: "counts",
    deactivations.stream_updates_after_deactivation: "alerts",
}
JOBS = [*LAST_TABLES, updates.stream_county_enrichment]


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory) -> dict[str, dict[object, Future]]:
    """Run all jobs concurrently through one scenario; return (actual, expected) futures keyed by phase and job."""
    data_dir = tmp_path_factory.mktemp("arriving")
    out_dir = tmp_path_factory.mktemp("streams")
    tables = generate_edge_case_tables(seed=2)
    for table, rows in tables.items():
        if table in STREAMED_TABLES:
            random.Random(0).shuffle(rows)
            (data_dir / f"{table}.parquet").mkdir()
        else:
            write_table(data_dir / f"{table}.parquet", table, rows)

    def write_chunks(table: str, *chunks: int) -> None:
        for chunk in chunks:
            write_table(
                file := data_dir / f"{table}.parquet" / f"{chunk}.parquet",
                table,
                tables[table][chunk::3],
            )
            # Backdate each successive file by three more weeks to simulate a move or copy that preserves timestamps.
            os.utime(file, (time.time() - chunk * 21 * 24 * 3600,) * 2)

    def run_all_jobs(with_reference: bool = True) -> dict[object, Future]:
        def run_job(job) -> tuple[pa.Table, pa.Table | None]:
            result = job(spark, str(data_dir), str(out_dir)).toArrow()
            return result, (
                run_sql(str(data_dir), load_reference_sql(job))
                if with_reference
                else None
            )

        with ThreadPoolExecutor(len(JOBS)) as pool:
            return {job: pool.submit(run_job, job) for job in JOBS}

    phases = {"nothing_yet": run_all_jobs(with_reference=False)}
    write_chunks("provider_updates", 0)
    write_chunks("deactivations", 0, 1)
    phases["first_files"] = run_all_jobs()

    write_chunks("provider_updates", 1, 2)
    write_chunks("deactivations", 2)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(runner, "BATCH_BYTES", 1)
        with stopping_before_publishing(*LAST_TABLES.values()):
            phases["stopped"] = run_all_jobs()
        phases["resumed"] = run_all_jobs()

    # Delete the last commit log entry to simulate a failure after all of the batch's writes, forcing a replay.
    for commits_dir in out_dir.glob(f"*/{runner.CHECKPOINT_DIR}/commits"):
        last_batch_id = max(file.name for file in commits_dir.glob("[0-9]"))
        for file in commits_dir.glob(f"*{last_batch_id}*"):
            file.unlink()
    phases["replayed"] = run_all_jobs()
    return phases


@pytest.mark.parametrize("job", JOBS)
def test_stream_output_is_readable_before_input_arrives(runs, job):
    (initial, _), (resumed, _) = (
        runs[phase][job].result() for phase in ("nothing_yet", "resumed")
    )
    assert initial.schema.types == resumed.schema.types
    assert initial.num_rows <= resumed.num_rows > 0


@pytest.mark.parametrize("job", LAST_TABLES)
def test_batch_failure_propagates_to_job(runs, job):
    assert INJECTED_FAILURE_MESSAGE in str(runs["stopped"][job].exception())


@pytest.mark.parametrize("chapter", ["first_files", "resumed", "replayed"])
@pytest.mark.parametrize("job", JOBS)
def test_stream_output_matches_batch_reference(runs, job, chapter):
    assert_same_table(*runs[chapter][job].result())
