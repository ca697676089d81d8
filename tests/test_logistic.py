from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, rand

from tests.support import scattered, session_settings
from tripwise.models.examples import Examples
from tripwise.models.logistic import LogisticModel
from tripwise.operators.features import FeatureSettings, Scaling
from tripwise.plans.dataset import Dataset

DISTANCE_ONLY = FeatureSettings({"distance": Scaling(0, 0, 1)}, {})


@pytest.fixture(scope="module")
def examples(spark, small_dir):
    return Dataset(spark, small_dir).examples


@pytest.fixture(scope="module")
def model(examples):
    return LogisticModel.fit(examples)


def make_distance_examples(spark, *weighted_rows):
    df = spark.createDataFrame(
        weighted_rows, "distance_z double, delay_class int, n_flights bigint"
    )
    return Examples.of(df, DISTANCE_ONLY)


def test_coefficients_match_spark_ml_with_tight_tolerance(examples, model):
    features = array_to_vector(examples.settings.full_vector()).alias("features")
    train_df = examples.rows.select(
        features, col("delay_class").alias("label"), examples.weight.alias("weight")
    )
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=1 / examples.n_flights,
        standardization=False,
        tol=1e-10,
    )
    reference_model = estimator.setMaxIter(500).fit(train_df.coalesce(1))
    expected = np.column_stack(
        [
            reference_model.interceptVector.toArray(),
            reference_model.coefficientMatrix.toArray(),
        ]
    )
    assert np.abs(np.array(list(model.coefficients.values())) - expected).max() < 1e-3


def test_coefficients_are_identical_regardless_of_row_order_and_partitioning(
    spark, examples, model
):
    shuffled = replace(
        examples, rows=examples.rows.repartition(7).sortWithinPartitions(rand(1))
    )
    with scattered(spark), session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert LogisticModel.fit(shuffled) == model


def test_fit_recovers_weighted_class_proportions_for_a_trillion_flights(spark):
    counts_in_billions = {
        (-1.0, 0): 600,
        (1.0, 0): 200,
        (-1.0, 1): 75,
        (1.0, 1): 75,
        (-1.0, 2): 12.5,
        (1.0, 2): 37.5,
    }
    weighted_examples = make_distance_examples(
        spark,
        *((*example, int(n * 10**9)) for example, n in counts_in_billions.items())
    )
    slopes = [
        slope for _, slope in LogisticModel.fit(weighted_examples).coefficients.values()
    ]
    assert slopes == pytest.approx([-np.log(3) / 2, 0, np.log(3) / 2], abs=1e-7)


def test_fit_converges_on_separable_classes_with_weak_regularization(spark):
    separable_examples = make_distance_examples(spark, (-0.1, 0, 100), (9.0, 2, 1))
    predictions_df = LogisticModel.fit(separable_examples, c=100.0).predict(
        separable_examples.rows
    )
    assert sorted(
        predictions_df.select("delay_class", "predicted_class").collect()
    ) == [(0, 0), (2, 2)]


def test_fit_handles_thousands_of_features(spark):
    wide_settings = FeatureSettings(
        DISTANCE_ONLY.scaling, {"origin": [str(i) for i in range(4000)]}
    )
    weighted_rows = [(0.0, 2, 0, 50), (0.0, 2000, 1, 20), (0.0, 4001, 2, 10)]
    df = spark.createDataFrame(
        weighted_rows,
        "distance_z double, origin_feature int, delay_class int, n_flights bigint",
    )
    predictions_df = LogisticModel.fit(Examples.of(df, wide_settings)).predict(df)
    assert sorted(
        predictions_df.select("delay_class", "predicted_class").collect()
    ) == [(0, 0), (1, 1), (2, 2)]


def test_materialized_examples_are_distinct_without_extra_shuffle(examples):
    assert (
        "Exchange" not in examples.rows._jdf.queryExecution().executedPlan().toString()
    )
    regrouped = Examples.of(examples.rows, examples.settings)
    assert sorted(regrouped.rows.collect()) == sorted(examples.rows.collect())
    assert (regrouped.n_examples, regrouped.class_counts) == (
        examples.n_examples,
        examples.class_counts,
    )
