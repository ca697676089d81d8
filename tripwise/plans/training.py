"""Jobs that fit models on the training set and apply them."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import fmean

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tripwise.config import DEFAULTS, TUNING_SCORES, Config
from tripwise.functions.dates import date_literal
from tripwise.models.backtest import walk_forward_backtest
from tripwise.models.base import PROBABILITY_COLUMNS, Classifier
from tripwise.models.baselines import MajorityBaseline, RandomBaseline
from tripwise.models.examples import balanced_weights, count_classes
from tripwise.models.forest import DEFAULT_DEPTH, ForestModel
from tripwise.models.logistic import LogisticModel
from tripwise.models.neighbours import VOTE_COLUMNS, NeighbourModel
from tripwise.models.roles import compare_feature_sets, build_feature_sets
from tripwise.models.tuning import (
    CrossValidation,
    TrainedModels,
    assign_folds,
    best_trial,
    train_models,
)
from tripwise.operators.split import filter_split
from tripwise.plans.dataset import Dataset
from tripwise.sources.reports import OutputFolder
from tripwise.sources.storage import materialize
from tripwise.sources.tables import create_local_table

__all__ = [
    "baseline_majority",
    "baseline_random",
    "balanced_class_weights",
    "stratified_folds",
    "logistic_regression_fit",
    "logistic_regression_predict",
    "knn_predict",
    "approx_nearest_neighbours",
    "random_forest_predict",
    "forest_feature_importance",
    "train_and_tune",
    "tuning_score_comparison",
    "compare_column_roles",
    "monthly_backtest",
]

APPROXIMATE_RECALL = 0.9


def predict_test_rows(
    model: Classifier, test_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the actual and predicted class for each test row, plus any ``extra_columns``."""
    actual_class = col("delay_class").alias("actual_class")
    return model.predict(test_df).select(
        "row_id", actual_class, "predicted_class", *extra_columns
    )


def baseline_majority(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Predict the training set's majority class for every test flight, as a naive baseline."""
    data = Dataset(spark, data_dir, config)
    return predict_test_rows(
        MajorityBaseline.fit(count_classes(data.side("train"))), data.side("test")
    )


def baseline_random(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Sample each test flight's prediction from the training class distribution, as a chance baseline."""
    data = Dataset(spark, data_dir, config)
    return predict_test_rows(
        RandomBaseline(count_classes(data.side("train")), config.seed),
        data.side("test"),
    )


def balanced_class_weights(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute class weights that give each rare delay class the same total weight as the on-time class."""
    class_counts = count_classes(Dataset(spark, data_dir, config).side("train"))
    rows = [
        (label, class_counts[label], weight)
        for label, weight in balanced_weights(class_counts).items()
    ]
    return create_local_table(
        spark, rows, "delay_class int, n_flights bigint, class_weight double"
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Assign the training flights to shuffled cross-validation folds, stratified by class."""
    train_df = Dataset(spark, data_dir, config).side("train")
    return assign_folds(
        train_df.select("row_id", "delay_class"), config.folds, config.seed
    )


def logistic_regression_fit(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Fit class-balanced logistic regression and return the feature coefficients for each delay class."""
    data = Dataset(spark, data_dir, config)
    return LogisticModel.fit(data.examples).coefficient_table(
        spark, data.settings.feature_names
    )


def logistic_regression_predict(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Predict each test flight's class and class probabilities with class-balanced logistic regression."""
    data = Dataset(spark, data_dir, config)
    return predict_test_rows(
        LogisticModel.fit(data.examples),
        filter_split(data.matrix, "test"),
        PROBABILITY_COLUMNS,
    )


def knn_predict(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Classify each test flight by a vote of its 15 exact nearest neighbours in the training set."""
    data = Dataset(spark, data_dir, config)
    model = NeighbourModel.fit(filter_split(data.matrix, "train"))
    # Unlike the split filter, the date predicate is pushed down to the stored split's scan, which can skip earlier days.
    test_df = filter_split(data.matrix, "test").filter(
        data.split["fl_date"] > date_literal(data.cutoff)
    )
    # Materialize because k-NN reads the test rows twice: to get their feature vectors and to attach the votes.
    return predict_test_rows(model, materialize(test_df), VOTE_COLUMNS)


def approx_nearest_neighbours(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Find 15 approximate nearest neighbours in the training set for each test flight, with at least 90% recall."""
    matrix = Dataset(spark, data_dir, config).matrix
    model = NeighbourModel.fit(filter_split(matrix, "train"))
    test_df = filter_split(matrix, "test")
    return model.neighbours(
        test_df, model.shortest_reach(test_df, APPROXIMATE_RECALL, config.seed)
    )


def fit_forest(data: Dataset) -> ForestModel:
    """Fit a random forest on the training set without hyperparameter tuning."""
    train_df = filter_split(data.matrix, "train")
    return ForestModel.fit(
        train_df,
        data.settings,
        data.config.forest_trees,
        DEFAULT_DEPTH,
        data.config.seed,
    )


def random_forest_predict(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Predict each test flight's class and class probabilities with a class-balanced random forest."""
    data = Dataset(spark, data_dir, config)
    return predict_test_rows(
        fit_forest(data), filter_split(data.matrix, "test"), PROBABILITY_COLUMNS
    )


def forest_feature_importance(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Rank the random forest's top 15 features by importance."""
    return fit_forest(Dataset(spark, data_dir, config)).top_features(spark)


def train_and_tune(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Tune logistic regression, k-NN and random forest by cross-validation, then refit with the best parameters.

    Writes the three tuned models and both baselines to ``models/<name>``, and the ``tuning_log`` with its
    fit times. Returns the log without the fit times.
    """
    out = OutputFolder.open(spark, output, "train_and_tune")
    models = tune_and_log(Dataset(spark, data_dir, config), out)
    models.save(spark, out.claim("models"))
    return models.tuning_log(spark).drop("fit_time_seconds")


def tune_and_log(data: Dataset, out: OutputFolder) -> TrainedModels:
    """Tune and fit all models on the training set, and save the tuning log."""
    models = train_models(
        filter_split(data.matrix, "train"), data.settings, data.config
    )
    out.save_csv("tuning_log", models.tuning_log(data.spark).coalesce(1))
    return models


def tuning_score_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Run a grid search over forest sizes and depths, and report the best combination for each tuning metric.

    Ties are broken by fewer trees, then lower depth. The best model under ``config.tuning_score`` is refitted on
    the full training set and written to ``best_forest``. The log with fit times is written to ``forest_tuning_log``.
    """
    data = Dataset(spark, data_dir, config)
    cv = CrossValidation(
        filter_split(data.matrix, "train"), data.settings, config.folds, config.seed
    )
    tree_counts = sorted(set(config.forest_sizes))
    depths = sorted(set(config.forest_depths))
    trials = [trial for depth in depths for trial in cv.try_forests(tree_counts, depth)]
    trials.sort(key=lambda trial: trial.value)
    rows = [
        (
            *trial.value,
            metric,
            cv.examples.n_flights,
            *trial.fold_scores(metric),
            fmean(trial.fold_scores(metric)),
            trial is best_trial(trials, metric),
            round(trial.seconds, 3),
        )
        for trial in trials
        for metric in TUNING_SCORES
    ]
    fold_scores_ddl = ", ".join(f"fold_{fold}_score double" for fold in cv.folds)
    report = create_local_table(
        spark,
        rows,
        f"n_trees int, max_depth int, score_name string, n_train bigint, {fold_scores_ddl}, "
        "mean_score double, is_best boolean, fit_time_seconds double",
    )
    out = OutputFolder.open(spark, output, "tuning_score_comparison")
    out.save_csv("forest_tuning_log", report.coalesce(1))
    cv.fit_forest(*best_trial(trials, config.tuning_score).value).save(
        spark, out.claim("best_forest")
    )
    return report.drop("fit_time_seconds")


def compare_column_roles(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Run a feature ablation by refitting with each column excluded or with hours treated as categorical.

    The training set is split again by date, so the test set remains held out. Writes the comparison to
    ``role_comparison``, and the columns that each feature set includes and ignores to ``role_columns``.
    """
    train_df = Dataset(spark, data_dir, config).side("train").drop("n_copies", "side")
    feature_sets = build_feature_sets(config, train_df.columns)
    comparison = compare_feature_sets(train_df, feature_sets, config.test_share)
    roles = [
        (name, column, features.role_of(column))
        for name, features in feature_sets.items()
        for column in train_df.columns
    ]
    OutputFolder.open(spark, output, "compare_column_roles").save_reports(
        role_comparison=comparison,
        role_columns=create_local_table(
            spark, roles, "role_set string, column_name string, role string"
        ).coalesce(1),
    )
    return comparison


def monthly_backtest(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Backtest for seasonal drift by scoring each month with a model fitted on all earlier training flights."""
    return walk_forward_backtest(
        Dataset(spark, data_dir, config).side("train"), config.vocabulary_sizes
    )
