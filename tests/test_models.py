"""Tests for the models: label correctness, holdout accuracy, and no leakage of future data."""

from datetime import date, datetime, time, timedelta
from random import Random

import pytest

from crosswalk.models import cancellation
from crosswalk.models.cancellation import predict_cancellation
from crosswalk.models.edit_patterns import unusual_edit_days
from crosswalk.models.gap_return import predict_gap_return
from crosswalk.models.inflow import forecast_queue_inflow
from crosswalk.operators import ordered
from crosswalk.sources.scratch import stage
from tests.support.clinic import SYSTEM_USER_ID, ClinicBuilder
from tests.support.tables import (
    assert_same_rows,
    to_dicts,
    most_rows_in_a_task,
    run_sql,
    run_reference_sql,
    values,
    write_tables,
)


def roc_auc(predictions, label):
    """Compute ROC AUC: the probability that a positive row scores higher than a negative one."""
    positive_ranks = predictions["probability"].rank()[predictions[label] == 1]
    num_positives = len(positive_ranks)
    num_negatives = len(predictions) - len(positive_ranks)
    return (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    ("job", "known", "estimate", "highest"),
    [
        (predict_cancellation, "cancellation_labels", "probability", 1),
        (predict_gap_return, "gap_return_labels", "probability", 1),
        (forecast_queue_inflow, "inflow_actuals", "forecast", 1e6),
    ],
)
def test_every_row_has_bounded_prediction_and_correct_label(
    spark, request, tables, job, known, estimate, highest
):
    source = request.getfixturevalue(tables)
    predictions = job(spark, source).toArrow()
    assert_same_rows(
        predictions.drop_columns(estimate), run_reference_sql(source, known)
    )
    assert all(0 <= value <= highest for value in predictions[estimate].to_pylist())


def test_gap_return_labels_are_unchanged_when_mapping_spans_slices(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(ordered, "ROWS_PER_SLICE", 2)
    assert_same_rows(
        predict_gap_return(spark, odd).drop("probability"),
        run_reference_sql(odd, "gap_return_labels"),
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
@pytest.mark.parametrize(
    ("job", "label", "least"),
    [
        (predict_cancellation, "cancelled", 0.62),
        (predict_gap_return, "came_back", 0.70),
    ],
)
def test_holdout_auc_and_calibration(spark, request, tables, job, label, least):
    predictions = job(spark, request.getfixturevalue(tables)).toArrow().to_pandas()
    assert roc_auc(predictions, label) >= least
    assert predictions["probability"].mean() == pytest.approx(
        predictions[label].mean(), abs=0.03
    )


def test_forecast_outperforms_four_week_mean_baseline(spark, large_sample):
    daily = forecast_queue_inflow(spark, large_sample).toArrow().to_pandas()
    forecast_sse, baseline_sse = (
        ((daily[name] - daily["actual"]) ** 2).sum()
        for name in ("forecast", "baseline")
    )
    assert forecast_sse < 0.7 * baseline_sse


def test_cancellation_model_does_not_leak_status_of_scored_encounters(
    spark, odd, odd_rows, tmp_path
):
    def cancel_if_scored(row):
        is_scored = row["enc_ts"] and row["enc_ts"] >= datetime(2024, 3, 1)
        return {**row, "status": "CANC"} if is_scored else row

    modified = write_tables(
        tmp_path, {"encounters": map(cancel_if_scored, odd_rows["encounters"])}
    )
    original_scores, modified_scores = (
        dict(values(predict_cancellation(spark, source), "encounter_id", "probability"))
        for source in (odd, modified)
    )
    assert original_scores == {
        encounter_id: modified_scores[encounter_id] for encounter_id in original_scores
    }


def test_cancellation_training_and_scoring_keep_partitions_small(
    spark, backlog, monkeypatch
):
    max_partition_sizes = []

    def stage_spy(df):
        max_partition_sizes.append(most_rows_in_a_task(df))
        return stage(df)

    monkeypatch.setattr(cancellation, "stage", stage_spy)
    predictions_df = predict_cancellation(spark, backlog)
    assert_same_rows(
        predictions_df.drop("probability"),
        run_reference_sql(backlog, "cancellation_labels"),
    )
    assert 0 < max(max_partition_sizes) < 1_250


def test_queue_models_do_not_leak_future_data(spark, sample, tmp_path):
    cutoff = datetime(2024, 2, 1)

    def as_of_cutoff(row):
        is_after_cutoff = row["modified_at"] and row["modified_at"] >= cutoff
        return (
            {**row, "is_implemented": 0, "modified_at": None}
            if is_after_cutoff
            else row
        )

    queue = to_dicts(
        run_sql(sample, f"FROM mapping_queue WHERE created_at < '{cutoff}'")
    )
    providers = to_dicts(run_sql(sample, "FROM providers"))
    snapshot = write_tables(
        tmp_path, {"mapping_queue": map(as_of_cutoff, queue), "providers": providers}
    )

    snapshot_scores, full_scores = (
        dict(values(predict_gap_return(spark, source), "queue_id", "probability"))
        for source in (snapshot, sample)
    )
    assert snapshot_scores and snapshot_scores == {
        queue_id: full_scores[queue_id] for queue_id in snapshot_scores
    }
    assert_same_rows(
        forecast_queue_inflow(spark, snapshot),
        forecast_queue_inflow(spark, sample),
        without=["actual"],
    )


def test_edit_anomalies_are_relative_to_each_users_baseline(spark, tmp_path):
    clinic, rng = ClinicBuilder(), Random(4)
    day_user, night_user, new_user = 1, 2, 3

    def add_edits(user_id, day, hour, count):
        for second in range(count):
            clinic.add(
                "audit_log",
                user_id=user_id,
                updated_at=datetime.combine(day, time(hour, *divmod(second, 60))),
            )

    for day in (date(2023, 4, 3) + timedelta(days=offset) for offset in range(210)):
        add_edits(night_user, day, 2, rng.randint(180, 220))
        if day.weekday() < 5:
            for editor_id in (day_user, 11, 12, 13):
                add_edits(editor_id, day, 9, rng.randint(4, 9))
    add_edits(day_user, date(2023, 6, 6), 10, 200)
    add_edits(day_user, date(2023, 6, 14), 2, 1)
    add_edits(day_user, date(2023, 7, 9), 9, 5)
    add_edits(new_user, date(2023, 8, 1), 22, 150)
    add_edits(SYSTEM_USER_ID, date(2023, 8, 2), 22, 900)
    add_edits(None, date(2023, 8, 2), 22, 900)

    anomalies_df = unusual_edit_days(spark, clinic.write(tmp_path)).filter(
        "is_unusual = 1"
    )
    assert sorted(anomalies_df.select("user_id", "edit_day", "reasons").collect()) == [
        (day_user, date(2023, 6, 6), "bulk"),
        (day_user, date(2023, 6, 14), "odd_hours"),
        (day_user, date(2023, 7, 9), "odd_weekday"),
        (new_user, date(2023, 8, 1), "bulk,odd_hours"),
    ]


@pytest.mark.parametrize("tables", ["odd", "empty"])
def test_scores_every_day_with_manual_edits(spark, request, tables):
    source = request.getfixturevalue(tables)
    scores = unusual_edit_days(spark, source).toArrow()
    assert scores.drop_columns("reasons").drop_null().num_rows == scores.num_rows
    assert_same_rows(
        scores.select(["user_id", "edit_day", "edits"]),
        run_reference_sql(source, "manual_edit_days"),
    )
