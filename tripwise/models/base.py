"""Shared classifier interface and prediction helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tripwise.functions.classes import argmax_class
from tripwise.functions.numbers import total
from tripwise.operators.features import VECTOR_COLUMNS
from tripwise.operators.joins import salted_join
from tripwise.schema import CLASS_NAMES
from tripwise.sources.storage import materialize_and_clean_up

MODEL_FILE = "model.json"
PROBABILITY_COLUMNS = tuple(f"p_{name}" for name in CLASS_NAMES)


class Classifier(Protocol):
    """Interface for a fitted classifier."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_class`` and any model-specific score columns to encoded rows."""

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model, overwriting any existing one."""

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Classifier:
        """Load a model written by ``save``."""


def with_probabilities(df: DataFrame, odds: Sequence[Column]) -> DataFrame:
    """Normalize the odds into class probability columns and add the most probable class."""
    odds_df = df.withColumns(dict(zip(PROBABILITY_COLUMNS, odds, strict=True)))
    normalized_df = odds_df.withColumns(
        {name: col(name) / total(PROBABILITY_COLUMNS) for name in PROBABILITY_COLUMNS}
    )
    return normalized_df.withColumn(
        "predicted_class", argmax_class(PROBABILITY_COLUMNS)
    )


def evaluate_distinct_vectors(
    df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    keys: Sequence[str] = VECTOR_COLUMNS,
) -> DataFrame:
    """Apply ``evaluate`` to the distinct feature vectors and join the added columns back to every row.

    Schedules repeat, so there are far fewer distinct vectors than flights, especially in large datasets.
    """
    vectors_df = df.groupBy(*keys).agg(count("*").alias("n_alike"))
    evaluated_df = materialize_and_clean_up(lambda: evaluate(vectors_df))
    return salted_join(df, evaluated_df, keys, size="n_alike", spread_by="row_id").drop(
        "n_alike"
    )
