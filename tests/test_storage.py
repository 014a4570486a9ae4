"""Tests for storage idempotency, failure recovery and edge-case values."""

from __future__ import annotations

import itertools
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from careatlas.definitions import load_reference_sql
from careatlas.operators.changes import upsert_updates, flag_deactivated
from careatlas.operators.schema import InvalidInput
from careatlas.plans import extracts
from careatlas.plans.updates import incremental_county_counts
from careatlas.sources.dataset import DataFolder
from careatlas.storage import scratch
from careatlas.storage.county_ledger import CountyLedger
from careatlas.storage.registry_table import RegistryTable
from careatlas.storage.results import export_csv, store
from careatlas.storage.table import Table
from careatlas.storage.weekly_table import WeeklyTable
from tests.support import (
    assert_same_table,
    make_df,
    read_export,
    run_sql,
    sorted_rows,
    stopped_before_publishing,
)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_export_round_trips_special_characters(spark, tmp_path, line_end):
    special_chars = ['"', ",", "\\", " ", "\n", "\r", "\t", "#", "é", "𝒜", "\u00a0"]
    values = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=length)
    ]
    df = make_df(
        spark,
        "a b",
        [*zip(values, reversed(values)), ("null", None), (None, None), ("a", "b")],
    )
    exported_df = export_csv(df, str(tmp_path), crlf=line_end == "\r\n")
    assert read_export(tmp_path) == sorted_rows(df)
    assert sorted_rows(exported_df) == sorted_rows(df)
    assert all(
        file.read_bytes().startswith(f"a,b{line_end}".encode())
        for file in tmp_path.glob("*.csv")
    )


def test_empty_crlf_export_includes_header(spark, tmp_path):
    assert export_csv(spark.range(0), str(tmp_path), crlf=True).dtypes == [
        ("id", "bigint")
    ]
    assert b"".join(map(Path.read_bytes, tmp_path.glob("*.csv"))) == b"id\r\n"


def test_csv_export_uses_minimal_quoting(spark, tmp_path):
    export_csv(
        make_df(spark, "a b c d", [(" x ", "", 'say "ah"', "1,2")]).coalesce(1),
        str(tmp_path),
    )
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text() == 'a,b,c,d\n x ,,"say ""ah""","1,2"\n'


@pytest.mark.parametrize("write", [store, export_csv])
def test_write_overwrites_previous_result_but_not_unrelated_files(
    spark, tmp_path, write
):
    write(spark.range(5), str(tmp_path))
    assert write(spark.range(2), str(tmp_path)).count() == 2
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError, match="not replaced"):
            write(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep me"


def test_store_does_not_overwrite_externally_written_table(spark, tmp_path):
    external_path = str(tmp_path / "theirs")
    spark.range(5).write.parquet(external_path)
    for _ in range(2):
        with pytest.raises(FileExistsError, match="not replaced"):
            store(spark.range(1), external_path)
    assert spark.read.parquet(external_path).count() == 5


@pytest.mark.parametrize("write", [store, export_csv])
def test_failed_write_preserves_previous_result_and_can_be_retried(
    spark, tmp_path, write
):
    path = tmp_path / "result"
    failing_df = spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
    for row_count in (3, 8):
        before = {file.name: file.read_bytes() for file in path.glob("*")}
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df, str(path))
        assert {file.name: file.read_bytes() for file in path.glob("*")} == before
        assert write(spark.range(row_count), str(path)).count() == row_count
    assert {file.name for file in tmp_path.glob(".result.earlier/*/*")} == set(before)


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, tmp_path):
    table = Table(spark, str(tmp_path), widening=True)
    table.write(make_df(spark, "a b", [("1", "x")]))
    table.write(make_df(spark, "a c", [("2", "y")]))
    assert sorted_rows(Table(spark, str(tmp_path)).read().select("a", "b", "c")) == [
        ("1", "x", None),
        ("2", None, "y"),
    ]
    with pytest.raises(InvalidInput, match="Columns differ"):
        table.write(make_df(spark, "a b", [("3", 3)]))


def test_table_appends_by_column_name_and_overwrites_by_load_name(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(make_df(spark, "a b", [("1", "old")]), "week_1")
    table.write(make_df(spark, "b a", [("x", "2")]))
    table.write(make_df(spark, "a b", [("1", "new")]), "week_1")
    assert sorted_rows(Table(spark, str(tmp_path)).read()) == [("1", "new"), ("2", "x")]
    with pytest.raises(InvalidInput, match="Columns differ"):
        table.write(make_df(spark, "a b", [("3", 3)]))


@pytest.mark.parametrize("bucketed", [False, True])
def test_empty_load_preserves_columns(spark, tmp_path, bucketed):
    Table(spark, str(tmp_path)).write(
        make_df(spark, "npi a", [("1", "x")]).filter("npi = '2'"), bucketed=bucketed
    )
    stored_df = Table(spark, str(tmp_path)).read()
    assert (stored_df.columns, stored_df.count()) == (["npi", "a"], 0)


def test_table_write_is_atomic(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write(spark.range(3), "full")
    with pytest.raises(PySparkException, match="lost"):
        table.write(
            spark.range(8).selectExpr("if(id = 7, raise_error('lost'), id) AS id"),
            "full",
        )
    assert table.read().count() == 3
    table.write(spark.range(8), "full")
    assert table.read().count() == 8


def test_write_unseen_deduplicates_and_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.write_unseen(make_df(spark, "id", [(1,), (1,), (2,)]), ["id"], "first")
    for _ in range(2):
        assert sorted_rows(
            table.write_unseen(make_df(spark, "id", [(2,), (3,)]), ["id"], "second")
        ) == [(3,)]
    assert sorted_rows(table.read()) == [(1,), (2,), (3,)]


def test_weekly_table_overwrites_by_file_date_and_rejects_schema_mismatch(
    spark, tmp_path
):
    week_1 = date(2025, 4, 20)
    week_2 = date(2025, 4, 27)
    table = WeeklyTable(spark, str(tmp_path))
    table.load(
        make_df(spark, "npi file_date", [("1", week_1), ("1", week_1), ("2", week_2)])
    )
    table.load(make_df(spark, "file_date npi", [(week_2, "3")]))
    assert sorted_rows(table.read()) == [("1", week_1), ("1", week_1), ("3", week_2)]
    with pytest.raises(InvalidInput, match="Columns differ"):
        table.load(make_df(spark, "id file_date", [("4", week_2)]))


def weekly_files_out_of_order(updates_df):
    """Split updates into three overlapping batches; the last includes late-arriving rows from the earliest weeks."""
    is_late = F.col("update_id") % 3 == 0
    is_recent = F.col("file_date") > date(2025, 5, 1)
    return [
        updates_df.filter(is_recent & ~is_late),
        updates_df.filter(~is_late),
        updates_df.filter(is_late | is_recent),
    ]


@pytest.mark.parametrize("compact_after", [1, 16])
def test_registry_upsert_is_independent_of_arrival_order(
    spark, awkward_data, tmp_path, compact_after
):
    extract_df, updates_df = map(
        DataFolder(spark, awkward_data).read, ("providers", "provider_updates")
    )
    for batch_df in weekly_files_out_of_order(updates_df):
        registry = RegistryTable(
            spark, str(tmp_path / "this year's registry"), compact_after
        )
        registry.start_from(extract_df, "april")
        registry.upsert(batch_df)

    expected = {row.npi: (*row, None, None) for row in extract_df.collect()}
    for row in sorted(
        updates_df.collect(), key=lambda row: (row.file_date, row.update_id)
    ):
        expected[row.npi] = (
            *(row[column] for column in extract_df.columns),
            row.file_date,
            row.update_id,
        )
    assert sorted_rows(registry.read()) == [expected[npi] for npi in sorted(expected)]


def test_interrupted_upsert_leaves_registry_unchanged(spark, awkward_data, tmp_path):
    data = DataFolder(spark, awkward_data)
    registry = RegistryTable(spark, str(tmp_path / "registry"))
    registry.start_from(data.read("providers"), "april")
    before = sorted_rows(registry.read())
    with stopped_before_publishing("changes"):
        registry.upsert(data.read("provider_updates"))
    assert sorted_rows(registry.read()) == before


def test_flag_deactivated_is_idempotent(spark, awkward_data):
    data = DataFolder(spark, awkward_data)
    flagged_df = flag_deactivated(data.read("providers"), data.read("deactivations"))
    assert sorted_rows(
        flag_deactivated(flagged_df, data.read("deactivations"))
    ) == sorted_rows(flagged_df)


def test_ledger_matches_full_recompute_after_late_replayed_and_interrupted_batches(
    spark, awkward_data, tmp_path
):
    data = DataFolder(spark, awkward_data)
    extract_df = data.read("providers")
    updates_df = data.read("provider_updates")
    ledger = CountyLedger(str(tmp_path), extract_df, data.geography(), "april")
    first_batch_df, *later_batches = weekly_files_out_of_order(updates_df)
    ledger.apply(first_batch_df)
    with stopped_before_publishing("bookings"):
        ledger.apply(updates_df)
    for batch_df in [*later_batches, first_batch_df]:
        ledger.apply(batch_df)
    assert_same_table(
        ledger.weekly().toArrow(),
        run_sql(awkward_data, load_reference_sql(incremental_county_counts)),
    )
    expected_df = (
        data.geography()
        .locate(upsert_updates(extract_df, updates_df))
        .groupBy("county_fips")
        .count()
    )
    assert sorted_rows(ledger.current().filter("providers != 0")) == sorted_rows(
        expected_df
    )


def test_resumed_extract_load_ingests_each_file_exactly_once(
    spark, awkward_data, tmp_path
):
    lines_df = DataFolder(spark, awkward_data).read("extract_lines")
    out_dir = str(tmp_path)
    registry = Table(spark, str(tmp_path / "extract_registry"))
    assert extracts.load_pending_files(lines_df, out_dir, max_files=2).count() == 2
    initial_loads = registry.loads()
    with stopped_before_publishing("extract_audit"):
        extracts.load_pending_files(lines_df, out_dir, max_files=3)
    audit = extracts.load_pending_files(lines_df, out_dir).toArrow()

    assert_same_table(
        audit,
        run_sql(awkward_data, load_reference_sql(extracts.resumable_extract_load)),
    )
    assert (
        registry.read().count()
        == registry.read().distinct().count()
        == sum(audit["records"].to_pylist())
    )
    assert initial_loads.items() < (all_loads := registry.loads()).items()
    extracts.load_pending_files(lines_df, out_dir)
    assert registry.loads() == all_loads


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in files
    )


def test_materialize_and_release_deletes_previous_iteration_but_keeps_input(
    spark, tmp_path
):
    input_df = store(spark.range(3), str(tmp_path))
    first_df = scratch.materialize_and_release(
        input_df, input_df.selectExpr("id + 1 AS id")
    )
    second_df = scratch.materialize_and_release(
        first_df, first_df.selectExpr("id + 1 AS id")
    )
    assert not any(Path(urlsplit(file).path).exists() for file in first_df.inputFiles())
    assert (input_df.count(), sorted_rows(second_df)) == (3, [(2,), (3,), (4,)])


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_root(SimpleNamespace(conf={}, sparkContext=context))
