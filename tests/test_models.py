"""Tests that evaluate models and estimates on held-out data or against exact results.

All providers built here are synthetic.
"""

from __future__ import annotations

import random
import re
from datetime import date

import numpy as np
import pandas as pd
import pytest

from careatlas.definitions import load_invariants_sql
from careatlas.models import forecast, grouping
from careatlas.plans import predictions
from careatlas.plans.estimates import approx_county_distinct_sites
from tests.examples import LOOKUPS
from tests.support import (
    as_if_huge,
    assert_same_table,
    make_df,
    make_provider,
    run_sql,
    write_folder,
)


def run_job_with_facts(job, spark, data_dir: str) -> pd.DataFrame:
    """Run a job and join its result to the exact values from its invariants query."""
    result = job(spark, data_dir).toPandas()
    joined = result.merge(run_sql(data_dir, load_invariants_sql(job)).to_pandas())
    assert len(joined) == len(result) > 100
    return joined


def area_under_curve(scores: pd.DataFrame) -> float:
    positives = scores.is_deactivated.sum()
    rank_sum = scores.risk.rank()[scores.is_deactivated].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (
        positives * (len(scores) - positives)
    )


def test_grouping_prediction_beats_majority_class_baseline(spark, medium_data):
    predicted = run_job_with_facts(
        predictions.primary_grouping_prediction, spark, medium_data
    )
    labelled = predicted.dropna(subset="known_grouping")
    baseline_accuracy = labelled.groupby(["kind", "known_grouping"]).size().groupby(
        "kind"
    ).max().sum() / len(labelled)
    assert (
        labelled.predicted_grouping == labelled.known_grouping
    ).mean() >= baseline_accuracy + 0.2
    assert set(predicted.predicted_grouping) <= set(labelled.known_grouping)
    assert predicted.confidence.between(0, 1).all()


def test_grouping_prediction_has_no_label_leakage(spark, tmp_path):
    providers = [
        make_provider(str(i), [("Y", "T1")], kind="1", credential="MD")
        for i in range(40)
    ]
    providers += [
        make_provider(f"unlabelled {i}", kind="2", org="LAKE HOSPITAL")
        for i in range(40)
    ]
    providers += [
        make_provider("only hospital", [("Y", "T3")], kind="2", org="LAKE HOSPITAL")
    ]
    data_dir = write_folder(tmp_path, providers=providers, **LOOKUPS)
    result_df = predictions.primary_grouping_prediction(spark, data_dir)
    predictions_by_npi = dict(result_df.select("npi", "predicted_grouping").collect())
    assert predictions_by_npi["only hospital"] == "Allopathic"
    assert "Hospitals" in predictions_by_npi.values()


@pytest.mark.parametrize("field", ["last", "line_1"])
def test_all_name_and_address_tokens_are_features(spark, tmp_path, field):
    providers = [
        make_provider(
            str(i),
            [("Y", "T1" if i % 2 else "T3")],
            kind="1",
            **{field: f"WORD{i % 800}"},
        )
        for i in range(12_000)
    ]
    result_df = predictions.primary_grouping_prediction(
        spark, write_folder(tmp_path, providers=providers, **LOOKUPS)
    )
    assert result_df.where("predicted_grouping = known_grouping").count() > 0.99 * len(
        providers
    )


def test_frequent_features_are_scored_without_shuffling_by_feature(
    spark, small_data, huge, capsys
):
    predictions.primary_grouping_prediction(spark, small_data).explain()
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*clue", capsys.readouterr().out
    )


def test_feature_broadcast_limit_does_not_change_predictions(
    spark, medium_data, monkeypatch
):
    expected = predictions.primary_grouping_prediction(spark, medium_data).toArrow()
    monkeypatch.setattr(grouping, "BROADCAST_CLUES", 20)
    with as_if_huge(spark):
        assert_same_table(
            predictions.primary_grouping_prediction(spark, medium_data).toArrow(),
            expected,
        )


def test_models_score_single_provider_dataset(spark, tmp_path):
    data_dir = write_folder(
        tmp_path, providers=[make_provider("1", [("Y", "T1")], kind="1")], **LOOKUPS
    )
    assert (
        predictions.primary_grouping_prediction(spark, data_dir)
        .first()
        .predicted_grouping
        == "Allopathic"
    )
    assert 0 < predictions.deactivation_risk_scores(spark, data_dir).first().risk < 1


def test_risk_scores_meet_auc_threshold_and_are_calibrated(spark, medium_data):
    scores = predictions.deactivation_risk_scores(spark, medium_data).toPandas()
    assert area_under_curve(scores) >= 0.72
    assert scores.risk.mean() == pytest.approx(scores.is_deactivated.mean(), abs=0.005)
    assert scores.risk.between(0, 1).all()


def test_clusters_converge_and_explain_variance(spark, medium_data):
    counties = run_job_with_facts(
        predictions.county_specialty_clusters, spark, medium_data
    )
    clusters = counties.cluster
    groupings = counties.groupings.explode()
    shares = pd.crosstab(groupings.index, groupings.to_numpy(), normalize="index")
    centroids = shares.groupby(clusters).mean()
    sq_distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[np.arange(len(shares)), clusters]
    assert list(centroids.index) == list(range(6))
    assert (assigned_sq_distances <= sq_distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= 0.7 * ((shares - shares.mean()) ** 2).to_numpy().sum()
    )


def test_regression_matches_least_squares(spark, medium_data):
    counties = run_job_with_facts(
        predictions.county_supply_regression, spark, medium_data
    )
    design = (
        np.log(counties[["population", "median_income", "median_home_value"]])
        .assign(intercept=1.0)
        .to_numpy()
    )
    expected = np.exp(design @ np.linalg.lstsq(design, np.log1p(counties.providers))[0])
    np.testing.assert_allclose(counties.expected_supply, expected, rtol=1e-9)
    np.testing.assert_allclose(
        counties.supply_ratio, (1 + counties.providers) / expected, rtol=1e-9
    )


def test_forecast_beats_naive_baseline_on_held_out_years(spark, medium_data):
    backtest_rows = predictions.county_forecast_backtest(spark, medium_data).collect()
    assert len(backtest_rows) == 3
    for row in backtest_rows:
        assert row.mean_error < row.no_change_error
        assert row.forecast_active == pytest.approx(row.actual_active, rel=0.02)
        assert 0.8 <= row.share_in_range <= 0.97


def test_forecast_reflects_registrations_deactivations_and_moves(spark, tmp_path):
    rng = random.Random(0)

    def random_date(first_year: int) -> str:
        return f"{rng.randint(1, 12):02d}/15/{rng.randint(first_year, 2024)}"

    new_providers = [
        make_provider(f"new {i}", postal="02139", registered=random_date(2005))
        for i in range(2000)
    ]
    old_providers = [
        make_provider(f"old {i}", postal="01001", registered="05/23/2005")
        for i in range(2000)
    ]
    deactivations = [
        {"npi": row["npi"], "deactivation_date": random_date(2015)}
        for row in old_providers[:500]
    ]
    moves = [
        make_provider(
            f"old {1999 - i}",
            postal="02139",
            registered="05/23/2005",
            file_date=file_date,
            update_id=i,
        )
        for i, file_date in enumerate([date(2024, 1, 7), date(2024, 12, 31)] * 25)
    ]
    tables = {
        "providers": new_providers + old_providers,
        "deactivations": deactivations,
        "provider_updates": moves,
    }
    data_dir = write_folder(tmp_path, **tables, **LOOKUPS)
    forecasts = {
        row.county_fips: row
        for row in predictions.county_supply_forecast(
            spark, data_dir, years=1
        ).collect()
    }

    growing = forecasts["25017"]
    shrinking = forecasts["25015"]
    assert (growing.year, growing.active_now, shrinking.active_now) == (
        2025,
        2050,
        1450,
    )
    assert growing.forecast_low < 2050 + 100 + 45 < growing.forecast_high
    assert shrinking.forecast_low < 1450 - 40 - 45 < shrinking.forecast_high


def test_moves_between_counties_preserve_national_total(spark):
    def forecast_by_year(move_out_hazard: float) -> pd.DataFrame:
        columns = "county_fips active_now yearly_registrations yearly_moves_in deactivation_hazard move_out_hazard"
        rates = [
            ("a", 1000, 400.0, 100.0, 0.02, move_out_hazard),
            ("b", 200, 50.0, 500.0, 0.02, move_out_hazard / 2),
        ]
        projected = forecast.forecast_active_providers(
            make_df(spark, columns, rates), date(2025, 10, 12), range(2026, 2031)
        ).toPandas()
        return projected.pivot(
            index="year", columns="county_fips", values="forecast_active"
        )

    without_moves = forecast_by_year(0.0)
    with_moves = forecast_by_year(0.5)
    np.testing.assert_allclose(with_moves.sum(axis=1), without_moves.sum(axis=1))
    assert (
        with_moves.b > 1.5 * without_moves.b
    ).all() and without_moves.a.is_monotonic_increasing


def test_forecast_handles_edge_cases_and_empty_input(spark, awkward_data, empty_data):
    rows = predictions.county_supply_forecast(spark, awkward_data).collect()
    assert rows and all(
        0 <= row.forecast_low <= row.forecast_active <= row.forecast_high
        for row in rows
    )
    assert predictions.county_supply_forecast(spark, empty_data).isEmpty()


def test_site_estimates_are_close_to_exact_counts(spark, medium_data):
    counties = run_job_with_facts(approx_county_distinct_sites, spark, medium_data)
    assert (
        (counties.approx_sites - counties.sites).abs()
        <= np.maximum(2, 0.05 * counties.sites)
    ).all()
