"""Class-balanced multinomial logistic regression, fitted by Spark ML and applied as column expressions."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, exp, from_json, get, lit, log

from tripwise.exceptions import ValidationError
from tripwise.functions.numbers import total
from tripwise.models.base import MODEL_FILE, PROBABILITY_COLUMNS, with_probabilities
from tripwise.models.examples import Examples
from tripwise.schema import CLASSES
from tripwise.sources.storage import read_json, subfolder, write_json
from tripwise.sources.tables import create_local_table

DEFAULT_C = 1.0
MAX_ITERATIONS = 2000
# Cache size per example during training: the sparse vector plus Spark ML's scaled copy.
FIT_BYTES_PER_EXAMPLE = 300
_TOLERANCE = 1e-8
# Spark sums gradients in arrival order, so the last digits are nondeterministic and are rounded off.
_DECIMALS = 7


@dataclass(frozen=True)
class LogisticModel:
    """A linear model over compactly encoded features.

    Attributes:
        coefficients: For each class in the training data, the intercept followed by the coefficients in feature order.
        z_columns: The standardized numeric columns, which come first in feature order.
        indicator_columns: The columns holding the indices of the active one-hot features.
    """

    coefficients: Mapping[int, Sequence[float]]
    z_columns: Sequence[str]
    indicator_columns: Sequence[str]

    @classmethod
    def fit(
        cls,
        examples: Examples,
        c: float = DEFAULT_C,
        max_iterations: int = MAX_ITERATIONS,
    ) -> Self:
        """Fit the model by minimizing ``c`` times the weighted log loss plus half the sum of squared coefficients.

        Spark averages the loss over the total weight, which equals the flight count under balanced
        weights, so the equivalent ``regParam`` is ``1 / (c * n_flights)``. Raises ``ValidationError``
        if the fit has not converged after ``max_iterations``.
        """
        labels = list(examples.class_counts)
        columns = examples.settings.z_columns, examples.settings.indicator_columns
        if len(labels) == 1:
            return cls(
                {labels[0]: [0.0] * (len(examples.settings.feature_names) + 1)},
                *columns,
            )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=1 / (c * examples.n_flights),
            standardization=False,
            tol=_TOLERANCE,
            maxIter=max_iterations,
        )
        with examples.for_spark_ml(labels, few_partitions=True) as train_df:
            model = estimator.fit(train_df)
        if model.summary.totalIterations >= max_iterations:
            raise ValidationError(
                f"Logistic regression with C={c} has not converged after {max_iterations} iterations."
            )
        intercepts = model.interceptVector.toArray().round(_DECIMALS)
        coefficient_matrix = model.coefficientMatrix.toArray().round(_DECIMALS)
        class_params = zip(
            labels,
            (intercepts - intercepts.mean()).tolist(),
            coefficient_matrix.tolist(),
        )
        return cls(
            {
                label: [intercept, *weights]
                for label, intercept, weights in class_params
            },
            *columns,
        )

    def objective(self, examples: Examples, c: float = DEFAULT_C) -> float:
        """Compute the regularized loss that ``fit`` minimizes."""
        p_actual = get(array(*PROBABILITY_COLUMNS), "delay_class")
        (loss,) = (
            self.predict(examples.rows)
            .agg(F.sum(-examples.weight * log(p_actual)))
            .first()
        )
        return (
            c * loss
            + sum(
                weight**2
                for _, *weights in self.coefficients.values()
                for weight in weights
            )
            / 2
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add class probabilities and the most probable class. This is a pure projection, so it supports streaming."""
        score_columns = {label: f"_score_{label}" for label in self.coefficients}
        scored_df = df.withColumns(
            {name: self._score(label) for label, name in score_columns.items()}
        )
        max_score = array_max(array(*score_columns.values()))
        odds = [
            (
                exp(col(score_columns[label]) - max_score)
                if label in score_columns
                else lit(0.0)
            )
            for label in CLASSES
        ]
        return with_probabilities(scored_df, odds).drop(*score_columns.values())

    def _score(self, label: int) -> Column:
        """Build a class's logit. Each categorical column has one active indicator, so its weight is looked up by index."""
        weights = self.coefficients[label]
        weight_array = from_json(lit(json.dumps(weights)), "array<double>")
        numeric_terms = (
            col(name) * weights[index]
            for index, name in enumerate(self.z_columns, start=1)
        )
        return total(
            [
                lit(weights[0]),
                *numeric_terms,
                *(weight_array[col(name)] for name in self.indicator_columns),
            ]
        )

    def coefficient_table(
        self, spark: SparkSession, feature_names: Sequence[str]
    ) -> DataFrame:
        """Return one coefficient row per class and feature. Feature 0 is the intercept."""
        rows = [
            (label, index, name, weights[index])
            for label, weights in self.coefficients.items()
            for index, name in enumerate(["intercept", *feature_names])
        ]
        return create_local_table(
            spark,
            rows,
            "delay_class int, feature_no int, feature_name string, coefficient double",
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        payload = asdict(self) | {"coefficients": list(self.coefficients.items())}
        write_json(spark, subfolder(folder, MODEL_FILE), payload)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        payload = read_json(spark, subfolder(folder, MODEL_FILE))
        return cls(**payload | {"coefficients": dict(payload["coefficients"])})
