"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
import shutil

import pytest

from careatlas import columns as C
from careatlas.operators.changes import upsert_updates, merge_with_actions
from careatlas.operators.rows import within_bounds_of
from careatlas.operators.summary import SUMMARY_INPUT_COLUMNS
from careatlas.plans import (
    counties,
    directory,
    extracts,
    history,
    quality,
    sites,
    supply,
)
from careatlas.sources.dataset import DataFolder
from careatlas.sources.extracts import ParsedExtracts
from careatlas.storage import buckets
from careatlas.storage.registry_table import RegistryTable
from tests.support import settings, sorted_rows

# The JVM does not JIT-compile larger methods, and interpreting them is several times slower.
JIT_METHOD_SIZE_LIMIT = 8000


@pytest.fixture
def explain(spark, capsys):
    def capture_plan(df, mode: str = "simple") -> str:
        no_truncation_conf = {
            "spark.sql.maxMetadataStringLength": "10000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
        with settings(
            spark, {"spark.sql.adaptive.enabled": "false", **no_truncation_conf}
        ):
            df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def registry_scans(plan: str) -> list[set[str]]:
    """Return the columns read by each scan of the providers table."""
    schemas = re.findall(
        r"FileScan.*/providers\.parquet.*ReadSchema: struct<(.*)>", plan
    )
    return [{field.split(":")[0] for field in schema.split(",")} for schema in schemas]


def test_county_summary_scans_registry_once_without_shuffling_it(
    spark, small_data, explain
):
    plan = explain(directory.registry_with_county(spark, small_data))
    assert registry_scans(plan) == [set(SUMMARY_INPUT_COLUMNS)]
    downstream_plan = plan[: plan.index("/providers.parquet")]
    assert "Exchange" not in downstream_plan


@pytest.mark.parametrize(
    "job",
    [
        supply.county_provider_density,
        supply.county_zip_lists,
        counties.county_rule_provider_shift,
    ],
)
def test_county_totals_read_only_the_postal_code(spark, small_data, explain, job):
    assert registry_scans(explain(job(spark, small_data))) == [{C.POSTAL_CODE}]


def test_rollup_levels_share_one_scan(spark, small_data, explain):
    assert (
        len(registry_scans(explain(supply.state_county_rollup(spark, small_data)))) == 1
    )


def test_updates_are_deduplicated_by_npi_before_shuffle(spark, small_data, explain):
    data = DataFolder(spark, small_data)
    plan = explain(
        upsert_updates(data.read("providers"), data.read("provider_updates"))
    )
    assert re.search(
        r"Exchange hashpartitioning\(npi.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_registry_table_read_does_not_shuffle_extract_or_base(
    spark, awkward_data, tmp_path, huge, explain
):
    data = DataFolder(spark, awkward_data)
    registry = RegistryTable(spark, str(tmp_path))
    registry.start_from(data.read("providers"), "april")
    registry.deactivate(data.read("deactivations"))
    for batch in (0, 1):
        registry.upsert(
            data.read("provider_updates").filter(f"update_id % 2 = {batch}")
        )
    scans = re.findall(r"FileScan.*(?:/extract/|-base\.).*", explain(registry.read()))
    # Spark disables a bucketed scan if its output is shuffled anyway.
    assert len(scans) >= 2 and all("Bucketed: true" in scan for scan in scans)


def test_registry_table_read_does_not_sort_extract(
    spark, awkward_data, tmp_path, huge, explain
):
    data = DataFolder(spark, awkward_data)
    registry = RegistryTable(spark, str(tmp_path))
    registry.start_from(data.read("providers"), "april")
    registry.upsert(data.read("provider_updates"))
    assert "Sort" not in explain(registry.read())


def test_large_bucket_is_written_by_multiple_tasks(
    spark, tmp_path, huge, monkeypatch, explain
):
    monkeypatch.setattr(buckets, "WHOLE_BUCKET_BYTES", 1024)
    df = spark.range(0, 20_000, 1, 4).selectExpr("string(id) AS npi")
    table_dir = tmp_path / "rows"
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k"}):
        buckets.write_bucketed(df, str(table_dir))
    num_buckets = buckets.bucket_count(spark)
    assert len(list(table_dir.glob("part-*"))) >= 2 * num_buckets
    joined_df = buckets.read_bucketed(
        spark, str(table_dir), df.schema, num_buckets
    ).join(df, "npi")
    assert "Bucketed: true" in explain(joined_df)
    assert sorted_rows(joined_df) == sorted_rows(df)


def test_merge_with_actions_scans_registry_once(spark, small_data, explain):
    data = DataFolder(spark, small_data)
    assert (
        len(
            registry_scans(
                explain(
                    merge_with_actions(
                        data.read("providers"), data.read("provider_updates")
                    )
                )
            )
        )
        == 1
    )


def test_records_and_rejects_do_not_reparse_input(spark, small_data, explain):
    for df in ParsedExtracts(
        DataFolder(spark, small_data).read("extract_lines")
    ).records_and_rejects():
        assert "extract_lines" not in explain(df)


def test_range_filter_is_pushed_down(spark, small_data, explain):
    range_filter = within_bounds_of("update_id", spark.range(5, 9), "id", "id + 2")
    plan = explain(
        DataFolder(spark, small_data).read("provider_updates").filter(range_filter)
    )
    assert "GreaterThanOrEqual(update_id,5), LessThanOrEqual(update_id,10)" in plan


def test_header_filter_is_pushed_down(spark, small_data, explain):
    assert "EqualTo(line_no,1)" in explain(
        extracts.header_name_cleaning(spark, small_data)
    )


@pytest.mark.parametrize(
    "job",
    [
        directory.registry_with_county,
        directory.provider_taxonomy_slots,
        extracts.extract_reconciliation,
        history.weekly_change_feed,
        quality.npi_validation,
        quality.primary_switch_audit,
        quality.provider_drop_reasons,
        quality.registry_column_profile,
        sites.street_address_standardization,
        sites.person_facility_affiliation,
        supply.county_provider_counts,
        supply.county_specialty_gaps,
    ],
)
def test_plan_is_jit_compilable_without_python_udfs_or_cross_joins(
    spark, small_data, explain, job
):
    result_df = job(spark, small_data)
    assert not re.search("CartesianProduct|NestedLoopJoin|Python", explain(result_df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen"))
    assert max(map(int, method_sizes)) <= JIT_METHOD_SIZE_LIMIT
