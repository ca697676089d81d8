"""Jobs that evaluate logged model predictions against the test set."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tripwise.concurrency import run_concurrently
from tripwise.config import DEFAULTS, Config
from tripwise.functions.text import folder_name
from tripwise.models.baselines import MajorityBaseline
from tripwise.models.examples import count_classes
from tripwise.operators import compare, evaluation, explore, mistakes
from tripwise.operators.audit import class_distribution
from tripwise.operators.overlap import novelty_of_test_rows
from tripwise.operators.predictions import (
    coverage_report,
    latest_calls,
    join_to_flights,
)
from tripwise.operators.reshape import (
    explode_dimensions,
    select_dimension,
    merge_min_group_sizes,
)
from tripwise.plans.dataset import Dataset
from tripwise.plans.training import predict_test_rows
from tripwise.sources.reports import OutputFolder, log_report
from tripwise.sources.storage import (
    materialize,
    materialize_with_metrics,
    materialize_summary,
    require_path,
)
from tripwise.sources.tables import read_table, require_columns, table_path

__all__ = [
    "error_table",
    "prediction_coverage",
    "model_comparison",
    "confusion_matrices",
    "per_class_metrics",
    "result_chart_tables",
    "baseline_uplift",
    "weekly_model_scores",
    "macro_f1_uncertainty",
    "error_analysis",
    "confusion_pairs",
    "error_severity",
    "worst_origins",
    "errors_by_vector_novelty",
    "rates_by_chosen_columns",
    "rerun_row_diff",
    "rerun_score_check",
]

log = logging.getLogger(__name__)


def _read_prediction_log(data: Dataset) -> DataFrame:
    path = data.config.predictions_path or table_path(data.data_dir, "predictions")
    return data.spark.read.parquet(require_path(data.spark, path))


def _latest_logged_predictions(data: Dataset) -> DataFrame:
    return latest_calls(_read_prediction_log(data))


def _error_min_group_sizes(config: Config) -> dict[str, int]:
    return merge_min_group_sizes(
        mistakes.MIN_FLIGHTS_BY_DIMENSION, config.error_rate_minimums
    )


def _test_labels(data: Dataset) -> DataFrame:
    return materialize(data.side("test").select("row_id", "delay_class"))


def _confusion_per_model(predictions_df: DataFrame, test_df: DataFrame) -> DataFrame:
    return evaluation.confusion(
        join_to_flights(predictions_df, test_df, context=()), "model"
    )


def _logged_confusion(spark: SparkSession, data_dir: str, config: Config) -> DataFrame:
    return evaluation.confusion(error_table(spark, data_dir, config), "model")


def error_table(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Join each model's latest valid predictions to the test flights and flag the correct ones."""
    data = Dataset(spark, data_dir, config)
    return join_to_flights(_latest_logged_predictions(data), data.side("test"))


def prediction_coverage(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Report each model's test set coverage and unused predictions, to check that models are comparable."""
    data = Dataset(spark, data_dir, config)
    return coverage_report(_read_prediction_log(data), data.side("test"))


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Evaluate all logged models on the test set, rank them by macro F1 and save the metric reports."""
    data = Dataset(spark, data_dir, config)
    test_df = _test_labels(data)
    confusion_df = materialize_summary(
        _confusion_per_model(_latest_logged_predictions(data), test_df)
    )
    ranked_df = evaluation.comparison(confusion_df)
    output_folder = OutputFolder.open(spark, output, "model_comparison")
    output_folder.save_reports(
        model_comparison=ranked_df.orderBy("model_rank"),
        **score_details(confusion_df, test_df),
    )
    return ranked_df


def score_details(confusion_df: DataFrame, test_df: DataFrame) -> dict[str, DataFrame]:
    """Return detailed evaluation reports by name, and warn about classes a model never predicts correctly."""
    class_metrics_df = evaluation.per_class(confusion_df)
    log_report(
        "Never predicted correctly",
        class_metrics_df.filter("gave_up").select("model", "class_name"),
        logging.WARNING,
    )
    return {
        "per_class_metrics": class_metrics_df,
        "confusion_matrices": evaluation.confusion_cells(confusion_df),
        "test_class_distribution": class_distribution(test_df).orderBy("delay_class"),
    }


def confusion_matrices(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return each model's full confusion matrix, as counts and as percentages of the actual class."""
    return evaluation.confusion_cells(_logged_confusion(spark, data_dir, config))


def per_class_metrics(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute precision, recall and F1 per model and class, flagging classes that are never predicted correctly."""
    return evaluation.per_class(_logged_confusion(spark, data_dir, config))


def result_chart_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Save the data for the model comparison, per-class recall and confusion matrix charts."""
    confusion_df = _logged_confusion(spark, data_dir, config)
    return save_charts(
        confusion_df, OutputFolder.open(spark, output, "result_chart_tables")
    )


def save_charts(confusion_df: DataFrame, output_folder: OutputFolder) -> DataFrame:
    """Save one table per chart and return the combined series."""
    series_df = materialize_summary(evaluation.chart_series(confusion_df))
    charts = {
        f"chart_{name}": series_df.filter(col("chart") == name)
        for name in ("comparison", "recall", "confusion")
    }
    output_folder.save_reports(**charts)
    return series_df


def baseline_uplift(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Measure the best model's uplift over the baselines, including the majority-class baseline."""
    data = Dataset(spark, data_dir, config)
    train_df = data.side("train")
    test_df, class_counts = run_concurrently(
        spark, [partial(_test_labels, data), partial(count_classes, train_df)]
    )
    confusion_df = _confusion_per_model(
        _latest_logged_predictions(data).filter(col("model") != "baseline_majority"),
        test_df,
    )
    majority_df = predict_test_rows(
        MajorityBaseline.fit(class_counts), test_df
    ).withColumn("model", lit("baseline_majority"))
    return evaluation.uplift(
        evaluation.comparison(
            confusion_df.unionByName(evaluation.confusion(majority_df, "model"))
        )
    )


def weekly_model_scores(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute weekly model scores and rankings to check their stability over the test period."""
    return evaluation.weekly_ranking(error_table(spark, data_dir, config))


def macro_f1_uncertainty(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Estimate a 95% confidence interval for each model's macro F1, to assess whether differences are significant."""
    return evaluation.macro_f1_intervals(
        error_table(spark, data_dir, config), config.seed
    )


def error_analysis(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Select the best logged model by macro F1 and break down its errors by airline, month, origin and hour."""
    errors = materialize(
        error_table(spark, data_dir, config).select(*mistakes.NEEDED_COLUMNS)
    )
    confusion_df = materialize_summary(evaluation.confusion(errors, "model"))
    best_models = [
        model
        for (model,) in evaluation.comparison(confusion_df)
        .filter("model_rank = 1")
        .select("model")
        .collect()
    ]
    is_best = col("model").isin(best_models)
    output_folder = OutputFolder.open(spark, output, "error_analysis")
    return save_error_analysis(
        errors.filter(is_best), confusion_df.filter(is_best), output_folder, config
    )


def save_error_analysis(
    errors: DataFrame,
    confusion_df: DataFrame,
    output_folder: OutputFolder,
    config: Config,
) -> DataFrame:
    """Save error reports for the given models and return their error rates.

    Reports are partitioned into ``of=<model>`` directories, so an empty report writes no CSV file
    and no stale reports remain for models from an earlier run.
    """
    rates_df = materialize_summary(
        mistakes.rates_by_dimension(errors, _error_min_group_sizes(config))
    )
    severity_df = mistakes.severity(confusion_df)
    worst_origins_df = select_dimension(rates_df, "origin").filter(
        col("error_rank") <= mistakes.WORST_ORIGINS
    )
    reports = {
        "errors_confusion_pairs": (mistakes.confusion_pairs(confusion_df), "pair_rank"),
        "errors_by_carrier": (select_dimension(rates_df, "op_carrier"), "error_rank"),
        "errors_by_month": (select_dimension(rates_df, "month", "int"), "month"),
        "errors_by_hour": (select_dimension(rates_df, "dep_hour", "int"), "dep_hour"),
        "errors_worst_origins": (worst_origins_df, "error_rank"),
        "errors_severity": (severity_df, "model"),
    }
    partition_value = folder_name(col("model"))
    sorted_reports = {
        name: df.withColumn("of", partition_value).orderBy("of", sort_key)
        for name, (df, sort_key) in reports.items()
    }
    output_folder.save_reports(partition_by="of", **sorted_reports)
    log_report("Errors", severity_df)
    log_report("Worst origins", worst_origins_df.orderBy("model", "error_rank"))
    return rates_df


def confusion_pairs(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Rank each model's misclassified (actual, predicted) class pairs by frequency."""
    return mistakes.confusion_pairs(_logged_confusion(spark, data_dir, config))


def error_severity(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Categorize each model's errors as missed delays, false alarms or wrong severity."""
    return mistakes.severity(_logged_confusion(spark, data_dir, config))


def worst_origins(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Return the ten origin airports with the highest error rate for each model."""
    return mistakes.worst_origins(
        error_table(spark, data_dir, config), _error_min_group_sizes(config)["origin"]
    )


def errors_by_vector_novelty(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compare each model's error rates on feature vectors seen in training, new vectors and unseen categories."""
    data = Dataset(spark, data_dir, config)
    test_df = novelty_of_test_rows(data.split, data.settings)
    return mistakes.error_rates(
        join_to_flights(_latest_logged_predictions(data), test_df, ["novelty"]),
        "model",
        "novelty",
    )


def rates_by_chosen_columns(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
    columns: Sequence[str] = ("day_of_week", "arr_hour", "crs_dep_time", "dest"),
    min_train: int = 30,
    min_test: int = 25,
) -> DataFrame:
    """Compare train and test delay rates and model error rates for each value of the given prepared columns.

    Groups need at least ``min_test`` scored flights to be included. Training rates are null for groups
    with fewer than ``min_train`` training flights. Writes the ``rates_by_columns`` report.
    """
    data = Dataset(spark, data_dir, config)
    require_columns(data.prepared, columns, "The table of prepared flights")
    min_group_sizes = dict.fromkeys(columns, min_test)
    context_columns = [name for name in min_group_sizes if name != "row_id"]
    errors = mistakes.rates_by_dimension(
        join_to_flights(
            _latest_logged_predictions(data), data.side("test"), context_columns
        ),
        min_group_sizes,
    )
    group_keys = ["dimension", "group_value"]
    meets_min_train = col("n_flights") >= min_train
    train_rates_df = explore.delay_rates(
        explode_dimensions(data.side("train"), min_group_sizes, ["delay_class"]),
        *group_keys,
    ).select(
        *group_keys,
        col("n_flights").alias("n_train"),
        *(
            when(meets_min_train, col(name)).alias(f"train_{name}")
            for name in ("delayed_percent", "major_percent")
        ),
    )
    joined_df = errors.join(train_rates_df, group_keys, "left").select(
        "model", *train_rates_df.columns, *errors.drop("model", *group_keys).columns
    )
    report_df = materialize_summary(
        joined_df.fillna({"n_train": 0}).withColumnRenamed("dimension", "column_name")
    )
    output_folder = OutputFolder.open(spark, output, "rates_by_chosen_columns")
    output_folder.save_csv(
        "rates_by_columns", report_df.orderBy("model", "column_name", "error_rank")
    )
    return report_df


def rerun_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions whose occurrence counts differ between the logs of two runs, ignoring timestamps."""
    original_df, rerun_df = (
        read_table(spark, data_dir, name)
        for name in ("predictions", "predictions_rerun")
    )
    compare.require_same_columns(original_df, rerun_df)
    key_columns = ["model", "row_id", "predicted_class"]
    diff_df, metrics = materialize_with_metrics(
        compare.differing_rows(
            original_df.select(key_columns), rerun_df.select(key_columns)
        )
    )
    log.info(
        "The first run logged %d rows and the rerun %d.",
        original_df.count(),
        rerun_df.count(),
    )
    log_comparison_result("prediction logs", metrics["n_rows"])
    return diff_df


def rerun_score_check(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Evaluate two runs of the same models on the same test set and compare each metric."""
    data = Dataset(spark, data_dir, config)
    test_df = _test_labels(data)
    prediction_dfs = _latest_logged_predictions(data), latest_calls(
        read_table(spark, data_dir, "predictions_rerun")
    )
    original_df, rerun_df = (
        evaluation.comparison(_confusion_per_model(df, test_df))
        for df in prediction_dfs
    )
    diff_df = compare.score_differences(original_df, rerun_df)
    report_df, metrics = materialize_with_metrics(
        diff_df, n_differing=count_if(~col("identical"))
    )
    log_comparison_result("model scores", metrics["n_differing"])
    return report_df


def log_comparison_result(subject: str, n_differences: int) -> None:
    """Log whether the results of two runs match."""
    if n_differences:
        log.warning(
            "FAIL: the %s of the two runs differ in %d place(s).",
            subject,
            n_differences,
        )
    else:
        log.info("PASS: the %s of the two runs are identical.", subject)
