"""Streaming evaluation of logged model predictions."""

from __future__ import annotations

import operator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tripwise.config import DEFAULTS, Config
from tripwise.functions.dates import month_start
from tripwise.operators.mistakes import daily_errors
from tripwise.operators.predictions import latest_calls
from tripwise.plans.dataset import Dataset
from tripwise.sources.reports import OutputFolder
from tripwise.sources.storage import materialize_with_metrics
from tripwise.sources.tables import stream_table
from tripwise.streaming.runner import (
    IncrementalReport,
    run_available_now,
    foreach_batch_writer,
    get_or_create_static_table,
    open_state_table,
)

__all__ = ["stream_daily_error_rates"]

_ID_RANGES = 32


def stream_daily_error_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Incrementally update each model's daily error rate and missed major delays as its predictions arrive.

    ``current_calls`` stores each model's latest valid prediction per test flight. ``daily_error_rates`` is
    recomputed for the dates affected by each batch, so a new prediction replaces the old one in every count.
    ``test_flights`` is sorted by ``row_id``, so each batch can skip data outside its ID ranges.
    """
    prediction_stream = stream_table(
        spark, data_dir, "predictions", config.files_per_batch
    )
    out = OutputFolder.open(spark, output, "stream_daily_error_rates")

    def build_test_flights() -> DataFrame:
        test_df = Dataset(spark, data_dir, config).side("test")
        return test_df.select(
            "row_id", "fl_date", col("delay_class").alias("actual_class")
        ).orderBy("row_id")

    test_flights = get_or_create_static_table(out, "test_flights", build_test_flights)
    matched = latest_calls(prediction_stream).join(test_flights, "row_id")
    state_table = open_state_table(
        out,
        "current_calls",
        matched,
        partial(latest_calls, keep=["fl_date", "actual_class"]),
    )
    group_cols = ["model", "fl_date"]
    rates = IncrementalReport.open(
        out,
        "daily_error_rates",
        daily_errors(matched),
        group_cols,
        month_start("fl_date"),
    )

    def update_rates(batch_df: DataFrame, batch_id: int) -> None:
        predictions, id_bounds = materialize_with_metrics(
            latest_calls(batch_df), lowest=F.min("row_id"), highest=F.max("row_id")
        )
        flights = test_flights.filter(
            row_id_range_filter(
                predictions, id_bounds["lowest"] or 0, id_bounds["highest"] or 0
            )
        )
        rates.update(
            daily_errors(state_table.upsert(predictions.join(flights, "row_id"))),
            batch_id,
        )

    run_available_now(
        foreach_batch_writer(prediction_stream, update_rates), out, "daily_error_rates"
    )
    return rates.read()


def row_id_range_filter(predictions: DataFrame, lowest: int, highest: int) -> Column:
    """Build a predicate of a few ranges covering every ``row_id`` in ``predictions``, for Parquet data skipping."""
    bucket = expr(f"row_id div {(highest - lowest) // _ID_RANGES + 1}")
    ranges = predictions.groupBy(bucket).agg(F.min("row_id"), F.max("row_id")).collect()
    return reduce(
        operator.or_,
        (col("row_id").between(low, high) for _, low, high in ranges),
        lit(False),
    )
