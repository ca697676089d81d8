import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import N_FEATURES, ExactLogistic, encode, macro_f1
from tests.support import (
    date_string,
    make_flight,
    with_row_ids,
    read_csv,
    read_rows,
    run_sql,
    scattered,
    write_tables,
)
from tripwise.config import Config
from tripwise.exceptions import ValidationError, InputError
from tripwise.models.base import PROBABILITY_COLUMNS
from tripwise.models.logistic import LogisticModel
from tripwise.plans import forecasting, training
from tripwise.plans.dataset import Dataset
from tripwise.schema import FLIGHT_KEY

SMALL_FOREST_CONFIG = Config(forest_trees=6)


def table(data_dir, name, key="row_id"):
    return run_sql(data_dir, name).to_pandas().sort_values(key, ignore_index=True)


def probabilities(predictions_df, key="row_id"):
    """Return sorted predictions and their probabilities, asserting they sum to 1 and the class is their argmax."""
    predictions = predictions_df.toPandas().sort_values(key, ignore_index=True)
    probs = predictions[list(PROBABILITY_COLUMNS)].to_numpy()
    assert (
        probs.min() >= 0
        and np.allclose(probs.sum(1), 1)
        and (predictions.predicted_class == probs.argmax(1)).all()
    )
    return predictions, probs


def macro_recall(predictions):
    return (
        (predictions.predicted_class == predictions.actual_class)
        .groupby(predictions.actual_class)
        .mean()
        .mean()
    )


def test_random_baseline_matches_train_class_distribution(spark, medium_dir):
    weights = table(medium_dir, "balanced_class_weights", "delay_class")
    predictions = training.baseline_random(spark, medium_dir).collect()
    for actual in range(3):
        counts = Counter(
            row.predicted_class for row in predictions if row.actual_class == actual
        )
        for label, p in enumerate(weights.n_flights / weights.n_flights.sum()):
            assert abs(counts[label] - counts.total() * p) <= 4 * math.sqrt(
                counts.total() * p * (1 - p)
            )
    with scattered(spark):
        assert set(training.baseline_random(spark, medium_dir).collect()) == set(
            predictions
        )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_logistic_regression_minimises_objective(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    reference = ExactLogistic(
        table(data_dir, "feature_matrix").query("side == 'train'")
    )
    coefficients = np.zeros((3, N_FEATURES + 1))
    for row in training.logistic_regression_fit(spark, data_dir).collect():
        coefficients[row.delay_class, row.feature_no] = row.coefficient
    assert reference.objective(coefficients) == pytest.approx(
        reference.objective(reference.coefficients), rel=5e-5
    )
    assert coefficients[:, 0].sum() == pytest.approx(0, abs=1e-9)


def test_logistic_probabilities_match_reference_model(spark, medium_dir):
    matrix = table(medium_dir, "feature_matrix")
    expected = ExactLogistic(matrix.query("side == 'train'")).probabilities(
        matrix.query("side == 'test'")
    )
    predictions, probs = probabilities(
        training.logistic_regression_predict(spark, medium_dir)
    )
    assert np.abs(probs - expected).max() < 0.01 and macro_recall(predictions) >= 0.39


def test_upcoming_flights_are_scored_by_the_saved_model(spark, awkward_dir, output):
    listings = table(awkward_dir, "stream_featurize_upcoming", "listing_id")
    expected = ExactLogistic(
        table(awkward_dir, "feature_matrix").query("side == 'train'")
    ).probabilities(listings)
    predictions, probs = probabilities(
        forecasting.score_upcoming_flights(spark, awkward_dir, output), "listing_id"
    )
    assert (
        predictions.listing_id.equals(listings.listing_id)
        and np.abs(probs - expected).max() < 0.01
    )
    all_ids = {row["listing_id"] for row in read_rows(awkward_dir, "upcoming_flights")}
    dropped_ids = [
        int(row["listing_id"]) for row in read_csv(output, "dropped_listings")
    ]
    assert sorted(dropped_ids) == sorted(all_ids - set(predictions.listing_id))


def test_joins_latest_forecast_to_latest_outcome_per_flight(spark, small_dir):
    listings = table(small_dir, "stream_featurize_upcoming", "listing_id")
    model = ExactLogistic(table(small_dir, "feature_matrix").query("side == 'train'"))
    listings["predicted"] = model.probabilities(listings).argmax(1)
    forecasts = pd.DataFrame(read_rows(small_dir, "upcoming_flights")).merge(listings)
    latest = forecasts.sort_values(["published_at", "listing_id"]).drop_duplicates(
        list(FLIGHT_KEY), keep="last"
    )
    outcomes = (
        table(small_dir, "latest_messages", "fl_date")
        .dropna(subset="arr_delay")
        .astype({"fl_date": str})
    )
    flights = latest.merge(outcomes, on=list(FLIGHT_KEY))
    flights["actual"] = np.select(
        [flights.arr_delay > 60, flights.arr_delay >= 15], [2, 1]
    )
    weeks = flights.groupby(
        pd.to_datetime(flights.fl_date).dt.to_period("W").dt.start_time.dt.date
    )
    expected = [
        (week, len(rows), round(macro_f1(rows.actual, rows.predicted), 4))
        for week, rows in weeks
    ]
    result_df = forecasting.forecast_outcomes(spark, small_dir).select(
        "week_start", "n_flights", "macro_f1"
    )
    assert sorted(result_df.collect()) == expected


@pytest.mark.parametrize(
    "job", [training.logistic_regression_predict, training.random_forest_predict]
)
@pytest.mark.parametrize(
    ("delays", "absent"), [((0.0, 90.0), [1]), ((30.0, 30.0), [0, 2])]
)
def test_class_absent_from_train_has_zero_probability(
    spark, tmp_path, job, delays, absent
):
    records = [
        make_flight(
            fl_date=date_string(n // 2), arr_delay=delays[n % 2], distance=100.0 + n % 2
        )
        for n in range(60)
    ]
    predictions, probs = probabilities(
        job(
            spark,
            write_tables(tmp_path, flights=with_row_ids(records)),
            SMALL_FOREST_CONFIG,
        )
    )
    assert len(predictions) == 12 and not probs[:, absent].any()


@pytest.mark.parametrize(
    "job",
    [
        training.logistic_regression_predict,
        training.random_forest_predict,
        training.knn_predict,
    ],
)
def test_models_handle_constant_training_features(spark, tmp_path, job):
    records = [
        make_flight(),
        make_flight(arr_delay=20.0),
        make_flight(fl_date=date_string(1), origin="NEW"),
    ]
    assert (
        job(
            spark,
            write_tables(tmp_path, flights=with_row_ids(records)),
            SMALL_FOREST_CONFIG,
        )
        .first()
        .row_id
        == 3
    )


def test_forest_is_invariant_to_row_order_partitioning_and_post_departure_columns(
    spark, small_dir, tmp_path
):
    expected = set(
        training.random_forest_predict(spark, small_dir, SMALL_FOREST_CONFIG).collect()
    )
    modified = [
        row | {"dep_delay": 0.0} for row in reversed(read_rows(small_dir, "flights"))
    ]
    with scattered(spark):
        result_df = training.random_forest_predict(
            spark, write_tables(tmp_path, flights=modified), SMALL_FOREST_CONFIG
        )
        assert set(result_df.collect()) == expected


def test_perfect_predictor_has_highest_feature_importance(spark, small_dir, tmp_path):
    flights = [
        row | {"arr_delay": 90.0 * (row["origin"] == "QKA")}
        for row in read_rows(small_dir, "flights")
    ]
    ranking = sorted(
        training.forest_feature_importance(
            spark, write_tables(tmp_path, flights=flights)
        ).collect()
    )
    importances = [row.importance for row in ranking]
    assert len(ranking) == 15 and ranking[0].feature_name == "origin_QKA"
    assert (
        importances == sorted(importances, reverse=True)
        and 0.5 < sum(importances) <= 1 + 1e-9
    )


def test_logistic_fit_raises_when_not_converged(spark, small_dir):
    with pytest.raises(ValidationError, match="not converged"):
        LogisticModel.fit(Dataset(spark, small_dir).examples, max_iterations=3)


@pytest.mark.parametrize("feature", ["dep_delay", "arr_delay", "tail_number", "origin"])
def test_rejects_missing_forbidden_or_duplicate_feature(spark, small_dir, feature):
    with pytest.raises(InputError, match=feature):
        training.compare_column_roles(
            spark, small_dir, config=Config(numeric_columns=("distance", feature))
        )
