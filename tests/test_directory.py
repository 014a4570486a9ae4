"""Tests for the provider summary, its exports and stratified sampling."""

from __future__ import annotations

import math
from collections import Counter

import pytest

from careatlas import columns as C
from careatlas.operators import sampling
from careatlas.operators.schema import InvalidInput
from careatlas.plans import directory
from careatlas.plans.quality import provider_drop_reasons
from careatlas.storage.registry_table import RegistryTable
from tests.examples import EXPECTED_COUNTY_SUMMARY, LOOKUPS, PROVIDERS, EXPECTED_SUMMARY
from tests.support import (
    make_df,
    read_export,
    run_sql,
    sorted_rows,
    write_folder,
    write_table,
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return write_folder(tmp_path / "data", providers=PROVIDERS, **LOOKUPS)


def test_summary_and_county_summary_match_worked_example(spark, data_dir):
    assert sorted_rows(directory.registry_summary(spark, data_dir)) == EXPECTED_SUMMARY
    assert (
        sorted_rows(directory.registry_with_county(spark, data_dir))
        == EXPECTED_COUNTY_SUMMARY
    )


def test_every_provider_missing_from_county_summary_has_a_drop_reason(spark, data_dir):
    assert dict(
        provider_drop_reasons(spark, data_dir).select("npi", "reason").collect()
    ) == {
        "1003": "zip_not_in_crosswalk",
        "1004": "no_primary_switch",
        "1005": "no_primary_code",
        "1006": "unknown_taxonomy",
        "1009": "no_postal_code",
        "1010": "county_not_in_census",
    }


def test_export_is_named_after_source_table(spark, data_dir, tmp_path):
    write_table(tmp_path / "data" / "trial.parquet", "providers", PROVIDERS[:2])
    directory.provider_summary_export(spark, data_dir, str(tmp_path), table="trial")
    assert read_export(tmp_path / "trial_summary") == EXPECTED_SUMMARY[:2]


def test_export_rejects_missing_columns_and_duplicate_npis(spark, data_dir, tmp_path):
    with pytest.raises(InvalidInput, match="lacks the columns"):
        directory.provider_summary_export(spark, data_dir, table="deactivations")
    write_table(tmp_path / "data" / "twice.parquet", "providers", PROVIDERS * 2)
    with pytest.raises(InvalidInput, match="repeated npi"):
        directory.provider_summary_export(spark, data_dir, table="twice")


def test_duplicate_npi_failure_preserves_previous_export(spark, data_dir, tmp_path):
    write_table(tmp_path / "data" / "trial.parquet", "providers", PROVIDERS[:2])
    directory.provider_summary_export(spark, data_dir, str(tmp_path), table="trial")
    write_table(tmp_path / "data" / "trial.parquet", "providers", PROVIDERS * 2)
    with pytest.raises(InvalidInput, match="repeated npi"):
        directory.provider_summary_export(spark, data_dir, str(tmp_path), table="trial")
    assert read_export(tmp_path / "trial_summary") == EXPECTED_SUMMARY[:2]


def test_state_export_overwrites_all_existing_partitions(
    spark, small_data, data_dir, tmp_path
):
    directory.state_folder_export(spark, small_data, str(tmp_path))
    assert sorted_rows(
        directory.state_folder_export(spark, data_dir, str(tmp_path))
    ) == [("25", 7, 2, "1001", "1008")]
    (partition_dir,) = (tmp_path / "providers_by_state").glob("state_fips=*")
    assert read_export(partition_dir)[0] == (
        "1001",
        None,
        "LEE",
        "1 MAIN ST ",
        None,
        "010019999",
        "25015",
    )


def test_refresh_retry_after_failure_matches_clean_run(
    spark, awkward_data, tmp_path, monkeypatch
):
    directory.current_directory_refresh(spark, awkward_data, str(tmp_path / "clean"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(directory, "export_csv", lambda *_, **__: 1 / 0)
        directory.current_directory_refresh(
            spark, awkward_data, str(tmp_path / "stopped")
        )
    directory.current_directory_refresh(spark, awkward_data, str(tmp_path / "stopped"))
    clean_rows, retried_rows = (
        read_export(tmp_path / run / "county_directory_csv")
        for run in ("clean", "stopped")
    )
    assert clean_rows and retried_rows == clean_rows
    registry_df = RegistryTable(
        spark, str(tmp_path / "stopped" / "current_registry")
    ).read()
    assert {*C.REGISTRY_COLUMNS, "is_active", "deactivation_date"} <= set(
        registry_df.columns
    )


def test_sample_has_exact_size_and_is_proportional_and_deterministic(
    spark, medium_data, tmp_path
):
    sample = sorted_rows(
        directory.registry_sample_extract(spark, medium_data, str(tmp_path))
    )
    stratum_sizes = dict(
        sorted_rows(
            run_sql(
                medium_data, f"SELECT {C.STATE}, count(*) FROM providers GROUP BY 1"
            )
        )
    )
    sample_counts = Counter(state for _, state, _, _ in sample)
    assert len({npi for npi, *_ in sample}) == len(sample) == 1000
    assert all(
        stratum_rows == stratum_sizes[state] for _, state, _, stratum_rows in sample
    )
    for state, row_count in stratum_sizes.items():
        quota = 1000 * row_count / sum(stratum_sizes.values())
        assert math.floor(quota) <= sample_counts[state] <= math.ceil(quota)
    assert sorted_rows(directory.registry_sample_extract(spark, medium_data)) == sample
    assert {len(row) for row in read_export(tmp_path / "registry_sample")} == {
        len(C.REGISTRY_COLUMNS)
    }


def test_sample_returns_all_rows_of_a_small_registry(spark, data_dir, empty_data):
    assert directory.registry_sample_extract(spark, data_dir).count() == len(PROVIDERS)
    assert directory.registry_sample_extract(spark, empty_data).count() == 0


def test_sample_handles_more_strata_than_sample_size_and_undersampled_first_pass(
    spark, monkeypatch
):
    df = make_df(
        spark, "id stratum", [(i, i % 50 if i % 3 else None) for i in range(900)]
    )
    baseline = sorted_rows(sampling.stratified_sample(df, "id", "stratum", 30))
    assert len(baseline) == 30
    assert Counter(stratum for _, stratum, _ in baseline).most_common(2)[0] == (
        None,
        10,
    )
    monkeypatch.setattr(sampling, "SPARE_ROWS", 0)
    assert (
        sorted_rows(sampling.stratified_sample(df.repartition(5), "id", "stratum", 30))
        == baseline
    )
