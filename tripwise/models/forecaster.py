"""Delay forecasts for scheduled flights whose outcome is not yet known."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array, arrays_overlap, col, lit

from tripwise.functions import scores
from tripwise.functions.numbers import sum_counts
from tripwise.models.base import MODEL_FILE, PROBABILITY_COLUMNS
from tripwise.models.logistic import LogisticModel
from tripwise.operators.evaluation import confusion, rounded
from tripwise.operators.features import FeatureSettings
from tripwise.sources.storage import read_marker, subfolder, write_json

_ACTIVE_FILE = "active.json"


@dataclass(frozen=True)
class Forecaster:
    """A logistic model bundled with the feature settings used to train it.

    The model is class-balanced, so its probabilities rank flights by risk but overestimate
    the actual delay rate.
    """

    settings: FeatureSettings
    model: LogisticModel

    def forecast(self, schedule_df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and predictions for batch or streaming ``schedule_rows`` output."""
        predictions_df = self.model.predict(self.settings.encode(schedule_df, keep))
        return predictions_df.select(*keep, "predicted_class", *PROBABILITY_COLUMNS)

    def assess(self, flights_df: DataFrame) -> Row:
        """Evaluate on prepared flights: ``n_scored``, ``n_other_rows`` (any code mapped to OTHER) and ``macro_f1``."""
        encoded_df = self.settings.encode(
            flights_df.withColumnRenamed("delay_class", "actual_class"),
            ["actual_class"],
        )
        other_indices = [
            self.settings.indicator_numbers(name)[-1]
            for name in self.settings.vocabulary
        ]
        has_other = arrays_overlap(
            array(*self.settings.indicator_columns), lit(other_indices)
        ).alias("has_other")
        totals_df = confusion(self.model.predict(encoded_df), has_other).agg(
            sum_counts(scores.n_scored(), col("has_other")).alias("n_other_rows"),
            *(
                sum_counts(column).alias(column)
                for column in scores.CONFUSION_COLUMNS.values()
            ),
        )
        macro_f1 = rounded(scores.macro_f1(), "macro_f1")
        return totals_df.select(
            scores.n_scored().alias("n_scored"), "n_other_rows", macro_f1
        ).first()

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the settings and the model. The model file is written last and serves as the completion marker."""
        self.settings.save(spark, folder)
        self.model.save(spark, folder)

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a fully saved forecaster."""
        return read_marker(spark, subfolder(folder, MODEL_FILE)) is not None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a forecaster written by ``save``."""
        return cls(
            FeatureSettings.load(spark, folder), LogisticModel.load(spark, folder)
        )


def save_and_activate(
    spark: SparkSession,
    folder: str,
    versions: Mapping[str, Forecaster],
    active_version: str,
) -> None:
    """Save each version under its name, then record the active version."""
    write_json(spark, subfolder(folder, _ACTIVE_FILE), None)
    for name, forecaster in versions.items():
        forecaster.save(spark, subfolder(folder, name))
    write_json(spark, subfolder(folder, _ACTIVE_FILE), active_version)


def load_active(spark: SparkSession, folder: str) -> Forecaster | None:
    """Load the active version recorded by ``save_and_activate``, or return None if there is none."""
    active_version = read_marker(spark, subfolder(folder, _ACTIVE_FILE))
    return (
        Forecaster.load(spark, subfolder(folder, active_version))
        if active_version
        else None
    )
