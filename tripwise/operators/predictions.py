"""Join model prediction logs to the test set.

Logs can contain failed predictions, rescored flights and rows outside the test set. Each model is
evaluated on its latest valid prediction for each test flight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from tripwise.functions.classes import class_name, argmax_class
from tripwise.schema import CLASSES
from tripwise.sources.storage import materialize_with_metrics

FLIGHT_CONTEXT_COLUMNS = (
    "fl_date",
    "op_carrier",
    "origin",
    "dest",
    "month",
    "dep_hour",
)


def is_valid_prediction() -> Column:
    """Return whether ``predicted_class`` is a valid class label."""
    return col("predicted_class").isin(*CLASSES)


def latest_calls(log: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the latest valid prediction per model and row, breaking ties by lowest class label.

    Taking the maximum ``scored_at`` per class keeps the values fixed-width, so Spark can use a hash
    aggregate; the maximum of a struct would require a sort. The ``keep`` columns must be
    functionally dependent on ``row_id``.
    """
    timestamp_columns = [f"_time_{label}" for label in CLASSES]
    max_timestamps = (
        F.max(when(col("predicted_class") == label, col("scored_at")))
        for label in CLASSES
    )
    grouped = log.filter(is_valid_prediction()).groupBy("model", "row_id", *keep)
    return grouped.agg(
        *(expr.alias(name) for expr, name in zip(max_timestamps, timestamp_columns))
    ).select(
        "model",
        "row_id",
        *keep,
        argmax_class(timestamp_columns).alias("predicted_class"),
        greatest(*timestamp_columns).alias("scored_at"),
    )


def join_to_flights(
    predictions_df: DataFrame,
    test_df: DataFrame,
    context: Sequence[str] = FLIGHT_CONTEXT_COLUMNS,
) -> DataFrame:
    """Join predictions (one per model and row) to the test flights and flag the correct ones."""
    return predictions_df.join(test_df, "row_id").select(
        "model",
        "row_id",
        *context,
        col("delay_class").alias("actual_class"),
        "predicted_class",
        (col("predicted_class") == col("delay_class")).alias("is_correct"),
        class_name("delay_class").alias("actual_name"),
        class_name("predicted_class").alias("predicted_name"),
    )


def coverage_report(log: DataFrame, test_df: DataFrame) -> DataFrame:
    """For each model, count logged predictions by status and test flights with no valid prediction."""
    test_ids_df, metrics = materialize_with_metrics(
        test_df.select("row_id", lit(True).alias("in_test"))
    )
    prediction_counts_df = log.groupBy("model", "row_id").agg(
        count("*").alias("n_logged"), count_if(is_valid_prediction()).alias("n_valid")
    )
    has_prediction = col("n_valid") > 0
    n_predicted = count_if(has_prediction)
    n_scored = count_if(has_prediction & col("in_test"))
    return (
        prediction_counts_df.join(test_ids_df, "row_id", "left")
        .groupBy("model")
        .agg(
            F.sum("n_logged").alias("n_logged"),
            (F.sum("n_logged") - F.sum("n_valid")).alias("n_invalid"),
            (F.sum("n_valid") - n_predicted).alias("n_superseded"),
            (n_predicted - n_scored).alias("n_outside_test"),
            n_scored.alias("n_scored"),
            (metrics["n_rows"] - n_scored).alias("n_test_missing"),
            (n_scored == metrics["n_rows"]).alias("is_complete"),
        )
    )
