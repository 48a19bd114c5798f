"""Models beat their baselines on a time-based holdout, avoid label leakage and can be reloaded."""

import math
import statistics
from collections import defaultdict

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import LinearRegressionModel

from permitloom.models import classifier, territory_rules, unit_estimator
from permitloom.models.rejection import build_field_features
from permitloom.plans import predictions
from permitloom.plans.answers_sql import calls
from permitloom.plans.cells_sql import UNIT_FIGURES
from permitloom.plans.ownership_sql import LOOKED_UP_PERMITS
from permitloom.plans.segmentation_sql import ELIGIBLE_PERMITS, SEGMENT_PERMITS
from permitloom.sources.inputs import Inputs
from permitloom.sources.outputs import Outputs
from tests.awkward_tables import generate_edge_case_tables
from tests.brute_force import area_under_curve
from tests.helpers import add_rows, at, records, run_sql, stored, collect_sorted_rows

SPLIT_TIMESTAMP = at(predictions.SPLIT_DAY)
# Maps each job to its prediction column and that column's valid range.
SCORE_RANGES = {
    predictions.owner_suggestion: ("confidence", 0, 1),
    predictions.lead_rejection_risk: ("risk", 0, 1),
    predictions.missing_dwelling_review: ("score", 0, 1),
    predictions.dwelling_unit_estimate: ("estimated_units", 1, 9999),
}
parametrize_jobs = pytest.mark.parametrize(
    "job", SCORE_RANGES, ids=lambda job: job.__name__
)


def assert_consistent_outputs(pairs) -> None:
    predictions_by_input = defaultdict(set)
    for model_input, prediction in pairs:
        predictions_by_input[model_input].add(prediction)
    assert max(map(len, predictions_by_input.values())) == 1


def test_territory_suggestions(spark, supplied_dir, tmp_path):
    result_df = predictions.owner_suggestion(spark, supplied_dir, tmp_path)
    train_labels, permits_to_score = [], {}
    for row in records(run_sql(supplied_dir, LOOKED_UP_PERMITS)):
        if row["territory"] and row["loaded_at"] < SPLIT_TIMESTAMP:
            train_labels.append(row["territory"])
        else:
            permits_to_score[row["record_id"]] = row
    assert collect_sorted_rows(result_df, "record_id", "role", "actual_territory") == [
        (key, "test" if row["territory"] else "unmatched", row["territory"])
        for key, row in sorted(permits_to_score.items())
    ]
    test_rows = collect_sorted_rows(
        result_df.filter("role = 'test'"), "actual_territory", "suggested_territory"
    )
    majority_class = statistics.mode(train_labels)
    accuracy = statistics.fmean(actual == suggested for actual, suggested in test_rows)
    baseline = statistics.fmean(actual == majority_class for actual, _ in test_rows)
    assert accuracy >= baseline + 0.3
    [metrics] = collect_sorted_rows(
        stored(spark, tmp_path, "territory_suggestion_quality")
    )
    assert metrics == pytest.approx((len(test_rows), accuracy, baseline))

    suggestions = collect_sorted_rows(
        result_df, "record_id", "suggested_territory", "confidence"
    )
    assert {territory for _, territory, _ in suggestions} <= set(train_labels)
    assert_consistent_outputs(
        (permits_to_score[row[0]]["site_address"], row[1:]) for row in suggestions
    )
    permits_df = Inputs(spark, supplied_dir).read("permits")
    rules_df = stored(spark, tmp_path, "territory_rules")
    assert set(suggestions) <= set(
        collect_sorted_rows(
            territory_rules.suggest_territories(permits_df, rules_df, [])
        )
    )


def test_rejection_risks(spark, supplied_dir, tmp_path):
    result_df = predictions.lead_rejection_risk(spark, supplied_dir, tmp_path)
    labels_sql = f"""
        SELECT record_id, loaded_at, last((items[1] ->> '$.status') IS DISTINCT FROM 'success'
            ORDER BY sent_at, call_id) FILTER (len(items) > 0)
        FROM permits LEFT JOIN ({calls("lead_responses")}) USING (record_id) GROUP BY ALL"""
    labelled_rows = collect_sorted_rows(run_sql(supplied_dir, labels_sql))
    test_labels = [
        (key, label)
        for key, loaded_at, label in labelled_rows
        if loaded_at >= SPLIT_TIMESTAMP
    ]
    assert collect_sorted_rows(result_df, "record_id", "rejected") == test_labels
    auc = area_under_curve(collect_sorted_rows(result_df, "risk", "rejected"))
    assert auc >= 0.7
    [metrics] = records(stored(spark, tmp_path, "rejection_quality"))
    assert metrics["area_under_curve"] == pytest.approx(auc)

    model = LogisticRegressionModel.load(
        Outputs(spark, tmp_path).latest_model("rejection_model")
    )
    permits_df = Inputs(spark, supplied_dir).read("permits")
    rescored_df = classifier.with_probability(
        permits_df, model, build_field_features(), "risk"
    )
    assert set(collect_sorted_rows(result_df, "record_id", "risk")) <= set(
        collect_sorted_rows(rescored_df, "record_id", "risk")
    )


def test_missing_dwelling_flags(spark, supplied_dir, tmp_path):
    result_df = predictions.missing_dwelling_review(spark, supplied_dir, tmp_path)
    segmented = run_sql(supplied_dir, f"FROM permits NATURAL JOIN ({SEGMENT_PERMITS})")
    permits = {row["record_id"]: row for row in records(segmented)}
    assert collect_sorted_rows(
        result_df, "record_id", "role", "has_dwelling", "eligible"
    ) == [
        (
            key,
            "train" if row["loaded_at"] < SPLIT_TIMESTAMP else "test",
            row["reason"] == "dwelling",
            row["eligible"],
        )
        for key, row in sorted(permits.items())
    ]
    auc = area_under_curve(
        collect_sorted_rows(result_df.filter("role = 'test'"), "score", "has_dwelling")
    )
    assert auc >= 0.8
    [metrics] = records(stored(spark, tmp_path, "dwelling_quality"))
    assert metrics["area_under_curve"] == pytest.approx(auc)

    scores = collect_sorted_rows(result_df, "record_id", "score")
    assert_consistent_outputs(
        ((permits[key]["nature"] or "").lower(), score) for key, score in scores
    )
    flagged_ids = [
        key for key, score in scores if score >= 0.5 and not permits[key]["eligible"]
    ]
    assert flagged_ids and collect_sorted_rows(
        result_df.filter("review"), "record_id"
    ) == [(key,) for key in flagged_ids]
    review_rows = collect_sorted_rows(
        stored(spark, tmp_path, "permits_to_review"), "record_id", "nature"
    )
    assert review_rows == [(key, permits[key]["nature"]) for key in flagged_ids]


def test_unit_estimates(spark, supplied_dir, tmp_path):
    result_df = predictions.dwelling_unit_estimate(spark, supplied_dir, tmp_path)
    labels_sql = f"""
        SELECT record_id, loaded_at, if(units BETWEEN 1 AND 9999, units, NULL)
        FROM ({ELIGIBLE_PERMITS}) JOIN ({UNIT_FIGURES}) USING (record_id)"""
    train_labels, expected = [], []
    for key, loaded_at, units in collect_sorted_rows(run_sql(supplied_dir, labels_sql)):
        if units and loaded_at < SPLIT_TIMESTAMP:
            train_labels.append(units)
        else:
            expected.append((key, "test" if units else "missing", units))
    assert (
        collect_sorted_rows(result_df, "record_id", "role", "actual_units") == expected
    )
    test_rows = collect_sorted_rows(
        result_df.filter("role = 'test'"), "actual_units", "estimated_units"
    )
    median = statistics.median(train_labels)
    mean_abs_log_error = statistics.fmean(
        abs(math.log(estimate / units)) for units, estimate in test_rows
    )
    baseline = statistics.fmean(abs(math.log(median / units)) for units, _ in test_rows)
    assert mean_abs_log_error <= 0.7 * baseline
    [metrics] = collect_sorted_rows(stored(spark, tmp_path, "unit_estimate_quality"))
    assert metrics == pytest.approx((len(test_rows), mean_abs_log_error, baseline))

    model = LinearRegressionModel.load(
        Outputs(spark, tmp_path).latest_model("unit_model")
    )
    input_df = (
        Inputs(spark, supplied_dir)
        .read("permits")
        .select("record_id", "nature", "square_feet")
    )
    rescored_rows = collect_sorted_rows(
        unit_estimator.with_estimated_units(input_df, model),
        "record_id",
        "estimated_units",
    )
    assert set(collect_sorted_rows(result_df, "record_id", "estimated_units")) <= set(
        rescored_rows
    )


def test_saved_models_reproduce_training_job_scores(spark, awkward_dir, tmp_path):
    results = {job: job(spark, awkward_dir, tmp_path) for job in SCORE_RANGES}
    scored_df = predictions.score_permits(spark, awkward_dir, model_dir=tmp_path)
    scores = scored_df.withColumnRenamed("dwelling_score", "score").toArrow()
    assert scores.num_rows == run_sql(awkward_dir, "FROM permits").num_rows
    for job, (score_col, _, _) in SCORE_RANGES.items():
        expected = collect_sorted_rows(results[job], "record_id", score_col)
        assert expected and set(expected) <= set(
            collect_sorted_rows(scores, "record_id", score_col)
        )


@parametrize_jobs
def test_edge_case_scores_are_in_range_without_label_leakage(
    spark, tmp_path, as_if_large, job
):
    score_col, min_score, max_score = SCORE_RANGES[job]
    tables = generate_edge_case_tables(seed=1)
    test_ids = {
        row["record_id"]
        for row in tables["permits"]
        if row["loaded_at"] >= SPLIT_TIMESTAMP
    }
    if job is predictions.lead_rejection_risk:
        train_responses = [
            row for row in tables["lead_responses"] if row["record_id"] not in test_ids
        ]
        relabelled_tables = tables | {"lead_responses": train_responses}
    else:
        label_overrides = {"dwelling_info": "777", "area_name": "Elm"}
        permits = [
            row | label_overrides if row["record_id"] in test_ids else row
            for row in tables["permits"]
        ]
        relabelled_tables = tables | {"permits": permits}
    original_scores, relabelled_scores = (
        dict(
            collect_sorted_rows(
                job(spark, add_rows(tmp_path / name, **input_tables)),
                "record_id",
                score_col,
            )
        )
        for name, input_tables in [("given", tables), ("relabelled", relabelled_tables)]
    )
    assert test_ids & set(original_scores) and all(
        min_score <= score <= max_score for score in original_scores.values()
    )
    assert original_scores == pytest.approx(
        {key: relabelled_scores[key] for key in original_scores}, abs=1e-4
    )


@parametrize_jobs
def test_handles_empty_training_set(spark, tmp_path, empty_dir, job):
    score_col, min_score, max_score = SCORE_RANGES[job]
    assert job(spark, empty_dir).isEmpty()
    input_dir = add_rows(tmp_path, **generate_edge_case_tables(seed=1))
    [(fallback_score,)] = collect_sorted_rows(
        job(spark, input_dir, split_day="2000-01-01").select(score_col).distinct()
    )
    if job is predictions.owner_suggestion:
        assert fallback_score is None
    else:
        assert min_score <= fallback_score <= max_score
