"""Feature engineering and data leakage detection jobs."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripwise.concurrency import run_concurrently
from tripwise.config import DEFAULTS, Config
from tripwise.operators import features, leakage, overlap, sketches
from tripwise.operators.correlation import delay_correlations
from tripwise.operators.distributions import categorical_value_counts, marginal_counts
from tripwise.operators.split import filter_split
from tripwise.plans.dataset import Dataset
from tripwise.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tripwise.sources.inputs import read_flights
from tripwise.sources.reports import OutputFolder
from tripwise.sources.storage import materialize_summary

__all__ = [
    "feature_matrix",
    "feature_profile",
    "feature_shift",
    "learn_numeric_settings",
    "learn_vocabulary",
    "approx_vocabulary",
    "leakage_checks",
    "scaling_leak_detection",
    "vocabulary_leak_detection",
    "forbidden_column_correlation",
    "unseen_categories",
    "feature_collisions",
    "approx_feature_collisions",
    "outcome_ambiguity",
]

log = logging.getLogger(__name__)


def feature_matrix(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Fit imputation, scaling and encoding on the training set and apply them to both splits.

    Writes ``matrix`` (labels and full ``features`` arrays), ``feature_names`` and ``feature_settings``.
    Returns the compact form: six z-scores and the one-hot index of each categorical column.
    """
    matrix_df = save_features(
        Dataset(spark, data_dir, config),
        OutputFolder.open(spark, output, "feature_matrix"),
    )
    return matrix_df.drop("features")


def save_features(data: Dataset, output_folder: OutputFolder) -> DataFrame:
    """Validate and save the full feature matrix, along with its feature names and settings."""
    ignored_columns = [
        name
        for name in data.prepared.columns
        if name not in (*features.INPUT_COLUMNS, "delay_class")
    ]
    log.info(
        "Admitted %d features. Ignored columns: %s",
        len(data.settings.feature_names),
        ignored_columns,
    )
    features.verify_matrix(data.matrix, data.settings)
    data.settings.save(data.spark, output_folder.claim("feature_settings"))
    output_folder.save_csv(
        "feature_names", data.settings.feature_table(data.spark).coalesce(1)
    )
    return output_folder.save_table(
        "matrix", data.matrix.withColumn("features", data.settings.full_vector())
    )


def feature_profile(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Profile each encoded feature: position, name, missing values and mean per split."""
    data = Dataset(spark, data_dir, config)
    return features.profile(data.matrix, data.settings)


def feature_shift(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Rank features by distribution shift between the training and test sets."""
    return overlap.distribution_shift(Dataset(spark, data_dir, config).matrix)


def learn_numeric_settings(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute each numeric feature's imputation value, mean and standard deviation on the training set."""
    return features.numeric_settings(Dataset(spark, data_dir, config).side("train"))


def learn_vocabulary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Fit the one-hot vocabularies for airlines and airports and report their training set coverage."""
    return features.vocabulary_report(
        Dataset(spark, data_dir, config).side("train"), config.vocabulary_sizes
    )


def approx_vocabulary(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Find the most frequent airlines and airports in the training set using a fixed-size frequency sketch."""
    return sketches.vocabulary(
        Dataset(spark, data_dir, config).side("train"), config.vocabulary_sizes
    )


def leakage_checks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Check the features for leakage from test or post-departure data, and fail if any is found."""
    return require_no_leakage(
        Dataset(spark, data_dir, config),
        OutputFolder.open(spark, output, "leakage_checks"),
    )


def require_no_leakage(data: Dataset, output_folder: OutputFolder) -> DataFrame:
    """Run and enforce the leakage checks. Results are saved first so they can be inspected after a failure."""
    checks = leakage.run_checks(data.split, data.settings, data.config.vocabulary_sizes)
    report_df = leakage.as_table(data.spark, checks)
    output_folder.save_csv("leakage_checks", report_df.coalesce(1))
    log.info(leakage.enforce(checks))
    return report_df


def _marginal_counts_by_split(
    data: Dataset, columns: tuple[str, ...]
) -> tuple[DataFrame, DataFrame]:
    """Compute ``marginal_counts`` per split and value, returning the full result and its training subset."""
    counts_df = materialize_summary(
        marginal_counts(data.records, columns, within=["side"])
    )
    return counts_df, filter_split(counts_df, "train")


def scaling_leak_detection(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Deliberately include test rows when fitting numeric settings to show which ones the leakage check would flag."""
    count_dfs = _marginal_counts_by_split(
        Dataset(spark, data_dir, config), NUMERIC_COLUMNS
    )
    leaky_settings_df, train_settings_df = run_concurrently(
        spark, [partial(features.numeric_settings, df, "count") for df in count_dfs]
    )
    return leakage.compare_scaling(leaky_settings_df, train_settings_df)


def vocabulary_leak_detection(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Show which categories would be added to or removed from the vocabulary if fitting included test rows."""
    count_dfs = _marginal_counts_by_split(
        Dataset(spark, data_dir, config), CATEGORICAL_COLUMNS
    )
    leaky_vocab_df, train_vocab_df = (
        features.top_categories(
            categorical_value_counts(df, "count"), config.vocabulary_sizes
        )
        for df in count_dfs
    )
    return leakage.compare_vocabularies(leaky_vocab_df, train_vocab_df)


def forbidden_column_correlation(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compare how post-departure and schedule columns correlate with arrival delay to expose target leakage."""
    return delay_correlations(read_flights(spark, data_dir, config))


def unseen_categories(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count test values mapped to OTHER, distinguishing rare categories from those unseen in training."""
    return overlap.unseen_categories(
        Dataset(spark, data_dir, config).records, config.vocabulary_sizes
    )


def feature_collisions(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Count the distinct test vectors and test flights that match a feature vector in the training set."""
    return overlap.collisions(Dataset(spark, data_dir, config).matrix)


def approx_feature_collisions(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate distinct feature vectors per split and their overlap using sketches, avoiding a full shuffle."""
    return sketches.collisions(Dataset(spark, data_dir, config).matrix, config.seed)


def outcome_ambiguity(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Measure how often identical feature vectors have different labels, and the resulting upper bound on accuracy."""
    return overlap.ambiguity(Dataset(spark, data_dir, config).matrix)
