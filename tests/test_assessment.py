import logging
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pytest

from tests.brute_force import macro_f1
from tests.support import (
    append_part_file,
    collect_by_key,
    date_string,
    make_flight,
    with_row_ids,
    read_csv,
    run_sql,
    scattered,
    write_tables,
)
from tripwise.exceptions import InputError
from tripwise.operators import evaluation
from tripwise.plans import assessment
from tripwise.sources.tables import create_local_table


def make_confusion_row(spark, counts):
    cells = [
        ("model", actual, predicted, n)
        for actual, row in enumerate(counts)
        for predicted, n in enumerate(row)
    ]
    cells_df = create_local_table(
        spark, cells, "model string, actual_class int, predicted_class int, n bigint"
    )
    return evaluation.confusion(cells_df, "model", weight="n")


def write_valid_tables(folder, predicted_class=0):
    model = "../a name that no folder could have " + "é" * 300
    predictions = [
        {
            "row_id": 2,
            "model": model,
            "predicted_class": predicted_class,
            "scored_at": datetime(2018, 1, 1),
        }
    ]
    flights = with_row_ids(
        [make_flight(fl_date=date_string(0)), make_flight(fl_date=date_string(1))]
    )
    return write_tables(
        folder, flights=flights, predictions=predictions, predictions_rerun=predictions
    )


def test_macro_f1_averages_only_observed_classes(spark):
    assert (
        evaluation.comparison(
            make_confusion_row(spark, [[3, 1, 0], [0, 0, 0], [0, 0, 0]])
        )
        .first()
        .macro_f1
        == 0.4286
    )


def test_model_comparison_is_saved_in_rank_order_and_logs_missed_classes(
    spark, awkward_dir, output, caplog
):
    with scattered(spark):
        n_models = assessment.model_comparison(spark, awkward_dir, output).count()
    assert [
        int(row["model_rank"]) for row in read_csv(output, "model_comparison")
    ] == list(range(1, n_models + 1))
    assert len(read_csv(output, "per_class_metrics")) == 3 * n_models
    assert len(read_csv(output, "confusion_matrices")) == 9 * n_models
    assert "model=timid, class_name=major" in caplog.text


def test_error_reports_are_partitioned_by_model_and_empty_reports_leave_no_csv(
    spark, small_dir, tmp_path, output
):
    best_model = assessment.error_analysis(spark, small_dir, output).first().model
    ranks = [
        int(row["error_rank"])
        for row in read_csv(output, "errors_by_carrier", f"of={best_model}")
    ]
    assert ranks and ranks == sorted(ranks)
    assert (
        assessment.error_analysis(spark, write_valid_tables(tmp_path), output).count()
        == 1
    )
    assert {file.parent.parent.name for file in Path(output).rglob("*.csv")} == {
        "errors_severity"
    }


def test_reports_are_empty_without_valid_predictions(spark, tmp_path):
    data_dir = write_valid_tables(tmp_path, predicted_class=-1)
    for job in (
        assessment.model_comparison,
        assessment.error_analysis,
        assessment.result_chart_tables,
        assessment.macro_f1_uncertainty,
        assessment.rerun_score_check,
    ):
        assert job(spark, data_dir).collect() == [], job.__name__
    uplift = assessment.baseline_uplift(spark, data_dir).first()
    assert (uplift.best_model, uplift.best_real_accuracy, uplift.accuracy_trap) == (
        "baseline_majority",
        None,
        False,
    )


def test_rerun_diff_passes_identical_runs_and_fails_different_runs(
    spark, small_dir, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "tripwise"):
        assert assessment.rerun_row_diff(spark, write_valid_tables(tmp_path)).isEmpty()
        assert "PASS" in caplog.text and "FAIL" not in caplog.text
        assessment.rerun_row_diff(spark, small_dir)
        assert "FAIL" in caplog.text


def test_rerun_diff_rejects_mismatched_columns(spark, tmp_path):
    append_part_file(tmp_path, "predictions", [])
    append_part_file(tmp_path, "predictions_rerun", [], without=["scored_at"])
    with pytest.raises(InputError, match="different columns"):
        assessment.rerun_row_diff(spark, str(tmp_path))


def test_confidence_intervals_match_reference_day_level_bootstrap(spark, awkward_dir):
    intervals = collect_by_key(
        "model", assessment.macro_f1_uncertainty(spark, awkward_dir)
    )
    rng = np.random.default_rng(0)
    for model, model_pdf in (
        run_sql(awkward_dir, "error_table").to_pandas().groupby("model")
    ):
        daily_labels = [
            flights[["actual_class", "predicted_class"]].to_numpy()
            for _, flights in model_pdf.groupby("fl_date")
        ]
        resamples = rng.integers(len(daily_labels), size=(4000, len(daily_labels)))
        scores = [
            macro_f1(*np.concatenate([daily_labels[n] for n in resample]).T)
            for resample in resamples
        ]
        bounds = np.quantile(scores, [0.025, 0.975])
        assert intervals[model][1:3] == (
            len(daily_labels),
            round(macro_f1(model_pdf.actual_class, model_pdf.predicted_class), 4),
        )
        assert intervals[model][3:] == pytest.approx(bounds, abs=0.12 * np.ptp(bounds))
    with scattered(spark):
        assert (
            collect_by_key("model", assessment.macro_f1_uncertainty(spark, awkward_dir))
            == intervals
        )


def test_single_day_gives_zero_width_interval(spark):
    predictions = [("model", date(2018, 1, 1), 0, predicted) for predicted in (0, 0, 1)]
    predictions_df = create_local_table(
        spark,
        predictions,
        "model string, fl_date date, actual_class int, predicted_class int",
    )
    assert evaluation.macro_f1_intervals(predictions_df, seed=1).first() == (
        "model",
        1,
        0.4,
        0.4,
        0.4,
    )
