"""Fit imputation, scaling and one-hot encoding on training data, and apply them to any dataset.

Each categorical column has exactly one active indicator, so features are stored in compact form:
six z-scores and three feature indices (``VECTOR_COLUMNS``). Shuffles and stored tables therefore hold
9 values per row instead of 84; ``FeatureSettings.full_vector`` expands them where needed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    from_json,
    get,
    isnan,
    lit,
    pmod,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from tripwise.concurrency import run_concurrently
from tripwise.exceptions import ValidationError, InputError
from tripwise.functions.numbers import sum_counts, round_half_even, percent, total
from tripwise.operators.distributions import (
    categorical_value_counts,
    marginal_counts,
    describe,
    histogram,
    sample_stddev,
    value_counts,
)
from tripwise.operators.ordering import report_rank
from tripwise.operators.reshape import lookup
from tripwise.operators.split import SPLITS
from tripwise.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tripwise.sources.storage import (
    materialize,
    materialize_summary,
    read_json,
    read_marker,
    subfolder,
    write_json,
)
from tripwise.sources.tables import require_columns, create_local_table

OTHER = "OTHER"
SETTINGS_FILE = "feature_settings.json"
INPUT_COLUMNS = (*NUMERIC_COLUMNS, *CATEGORICAL_COLUMNS)
Z_COLUMNS = tuple(f"{name}_z" for name in NUMERIC_COLUMNS)
INDICATOR_COLUMNS = tuple(f"{name}_feature" for name in CATEGORICAL_COLUMNS)
VECTOR_COLUMNS = (*Z_COLUMNS, *INDICATOR_COLUMNS)


def numeric_settings(
    rows: DataFrame, weight: str | None = None, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Compute each numeric column's median, and its mean and standard deviation after median imputation.

    Imputation adds ``n_missing`` copies of the median, so the imputed moments are derived from the
    observed ones by pooling the two samples, which avoids a second scan.
    """
    n_present = col("n_values")
    n_missing = col("n_missing")
    delta = col("median_value") - col("mean_value")
    missing_fraction = try_divide(n_missing, n_present + n_missing)
    stddev = sample_stddev(
        col("squares") + delta * delta * n_present * missing_fraction,
        n_present + n_missing,
    )
    return describe(histogram(value_counts(rows, columns, "double", weight))).select(
        "column_name",
        "n_missing",
        col("median_value").alias("fill_value"),
        (col("mean_value") + delta * missing_fraction).alias("mean_value"),
        when((stddev > 0) & ~isnan(stddev), stddev).otherwise(1.0).alias("std_value"),
    )


def top_categories(
    counts_df: DataFrame,
    vocab_sizes: Mapping[str, int],
    numeric_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the most frequent values of each column in a frequency table.

    Ties are broken by code point order, or numerically for ``numeric_columns``.
    """
    numeric_value = when(
        col("column_name").isin(*numeric_columns), col("value").try_cast("double")
    )
    ranked_df = counts_df.filter(col("value").isNotNull()).select(
        "column_name",
        col("value").alias("category"),
        report_rank(desc("n"), numeric_value, "value", within=["column_name"]).alias(
            "category_rank"
        ),
        col("n").alias("n_flights"),
    )
    # The literal bound lets Spark apply a top-k limit to each partition before the shuffle.
    rank = col("category_rank")
    return ranked_df.filter(
        (rank <= max(vocab_sizes.values()))
        & (rank <= lookup("column_name", vocab_sizes))
    )


def vocabulary_report(rows: DataFrame, vocab_sizes: Mapping[str, int]) -> DataFrame:
    """Return the ``top_categories`` with each column's cardinality and the percentage of rows they cover."""
    counts_df = materialize(categorical_value_counts(rows))
    column_stats_df = counts_df.groupBy("column_name").agg(
        count("value").alias("n_distinct"), F.sum("n").alias("n_rows")
    )
    n_covered = F.sum("n_flights").over(Window.partitionBy("column_name"))
    return (
        top_categories(counts_df, vocab_sizes)
        .join(broadcast(column_stats_df), "column_name")
        .withColumn("coverage_percent", percent(n_covered, "n_rows", 1))
        .drop("n_rows")
    )


class Scaling(NamedTuple):
    """Imputation and standardization parameters for one numeric column."""

    median: float
    mean: float
    std: float


@dataclass(frozen=True)
class FeatureSettings:
    """Fitted preprocessing parameters: a few dozen statistics and categories, regardless of data size.

    Both mappings are keyed by column name, in feature order.
    """

    scaling: Mapping[str, Scaling]
    vocabulary: Mapping[str, Sequence[str]]

    @classmethod
    def learn(
        cls,
        train_df: DataFrame,
        vocab_sizes: Mapping[str, int],
        weight: str | None = None,
        numeric_columns: Sequence[str] = NUMERIC_COLUMNS,
    ) -> FeatureSettings:
        """Fit scaling for ``numeric_columns`` and vocabularies for the ``vocab_sizes`` columns on training data only."""
        require_columns(train_df, [*numeric_columns, *vocab_sizes], "The train table")
        numeric_categoricals = [
            name
            for name in vocab_sizes
            if isinstance(train_df.schema[name].dataType, NumericType)
        ]
        if numeric_columns and vocab_sizes:
            # Pre-aggregate so numeric and categorical columns share one scan of the training data.
            columns = list(dict.fromkeys([*numeric_columns, *vocab_sizes]))
            train_df, weight = (
                materialize_summary(marginal_counts(train_df, columns, weight)),
                "count",
            )

        def fit_scaling() -> list[Row]:
            return (
                numeric_settings(train_df, weight, numeric_columns).collect()
                if numeric_columns
                else []
            )

        def fit_vocabulary() -> list[Row]:
            if not vocab_sizes:
                return []
            return top_categories(
                value_counts(train_df, list(vocab_sizes), "string", weight),
                vocab_sizes,
                numeric_categoricals,
            ).collect()

        numeric_stats, categories = run_concurrently(
            train_df.sparkSession, [fit_scaling, fit_vocabulary]
        )
        if empty_columns := sorted(
            row.column_name for row in numeric_stats if row.fill_value is None
        ):
            raise InputError(
                f"The train rows have no value to learn from in {empty_columns}."
            )
        if non_finite_columns := sorted(
            row.column_name
            for row in numeric_stats
            if not math.isfinite(row.mean_value)
        ):
            raise InputError(
                f"The train rows cannot be scaled: there are infinite values in {non_finite_columns}."
            )
        categories.sort(key=lambda row: row.category_rank)
        numeric_stats.sort(key=lambda row: numeric_columns.index(row.column_name))
        return cls(
            {
                row.column_name: Scaling(row.fill_value, row.mean_value, row.std_value)
                for row in numeric_stats
            },
            {
                name: [row.category for row in categories if row.column_name == name]
                for name in vocab_sizes
            },
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the settings as JSON."""
        write_json(
            spark,
            subfolder(folder, SETTINGS_FILE),
            {"scaling": self.scaling, "vocabulary": self.vocabulary},
        )

    @staticmethod
    def is_saved(spark: SparkSession, folder: str) -> bool:
        """Return whether the folder contains a complete settings file."""
        return read_marker(spark, subfolder(folder, SETTINGS_FILE)) is not None

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> FeatureSettings:
        """Load settings written by ``save``."""
        payload = read_json(spark, subfolder(folder, SETTINGS_FILE))
        return cls(
            {name: Scaling(*values) for name, values in payload["scaling"].items()},
            payload["vocabulary"],
        )

    @property
    def z_columns(self) -> list[str]:
        """Names of the compact feature columns that hold z-scores."""
        return [f"{name}_z" for name in self.scaling]

    @property
    def indicator_columns(self) -> list[str]:
        """Names of the compact feature columns that hold the index of an active indicator."""
        return [f"{name}_feature" for name in self.vocabulary]

    @property
    def feature_names(self) -> list[str]:
        """Feature names in vector order. Names may repeat, since a category can itself be the string OTHER."""
        indicators = [
            f"{name}_{value}"
            for name, values in self.vocabulary.items()
            for value in (*values, OTHER)
        ]
        return [*self.scaling, *indicators]

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table of 1-based feature indices and names."""
        return create_local_table(
            spark,
            enumerate(self.feature_names, start=1),
            "feature_no int, feature_name string",
        )

    def indicator_numbers(self, column: str) -> range:
        """Return the 1-based feature indices of a categorical column's indicators. The last one is OTHER."""
        preceding_columns = takewhile(lambda name: name != column, self.vocabulary)
        start = (
            len(self.scaling)
            + sum(len(self.vocabulary[name]) + 1 for name in preceding_columns)
            + 1
        )
        return range(start, start + len(self.vocabulary[column]) + 1)

    def encode(self, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Return the ``keep`` columns and the compact features. This is a pure projection, so it supports streaming.

        Features are built only from the fitted input columns, so no other column can leak into them.
        """
        require_columns(rows, [*self.scaling, *self.vocabulary], "The table to encode")
        return rows.select(
            *keep,
            *map(self._z_value, self.scaling),
            *map(self._indicator, self.vocabulary),
        )

    def full_vector(self) -> Column:
        """Expand the compact features to a dense array of doubles, in ``feature_names`` order."""
        array_exprs = [f"array({', '.join(self.z_columns)})"]
        for name in self.vocabulary:
            # One-hot encode by slicing a zero-padded array with a single 1. Unlike one comparison per
            # indicator, this keeps the generated code small enough for the JIT compiler.
            indices = self.indicator_numbers(name)
            zeros = f"array_repeat(0d, {len(indices) - 1})"
            array_exprs.append(
                f"slice({zeros} || array(1d) || {zeros}, {indices.stop} - {name}_feature, {len(indices)})"
            )
        return expr(" || ".join(array_exprs))

    def _z_value(self, column: str) -> Column:
        median, mean, std = self.scaling[column]
        return ((coalesce(col(column).cast("double"), lit(median)) - mean) / std).alias(
            f"{column}_z"
        )

    def _indicator(self, column: str) -> Column:
        indices = self.indicator_numbers(column)
        categories = from_json(
            lit(json.dumps(self.vocabulary[column])), "array<string>"
        )
        rank = array_position(categories, col(column).cast("string"))
        # Out-of-vocabulary values have rank 0, which wraps around to the last indicator (OTHER).
        offset = pmod(zeroifnull(rank) - 1, lit(len(indices)))
        return (offset + indices.start).cast("int").alias(f"{column}_feature")


def _is_missing(name: str) -> Column:
    return col(name).isNull() | isnan(name)


def verify_matrix(features_df: DataFrame, settings: FeatureSettings) -> None:
    """Validate that compact train and test features match the settings, have no missing values and are scaled."""
    feature_names = settings.feature_names
    if "arr_delay" in feature_names:
        raise ValidationError("arr_delay is the outcome and must not be a feature.")
    index_ranges = {
        f"{name}_feature": settings.indicator_numbers(name)
        for name in CATEGORICAL_COLUMNS
    }
    split_stats_df = features_df.groupBy("side").agg(
        total(
            count_if(~col(name).between(indices[0], indices[-1]))
            for name, indices in index_ranges.items()
        ).alias("n_foreign"),
        total(count_if(_is_missing(name)) for name in VECTOR_COLUMNS).alias(
            "n_missing"
        ),
        *(avg(name).alias(name) for name in Z_COLUMNS),
    )
    stats_by_split = {row.side: row for row in split_stats_df.collect()}
    if set(stats_by_split) != set(SPLITS) or any(
        row.n_foreign for row in stats_by_split.values()
    ):
        raise ValidationError(
            f"Train and test do not both have the same {len(feature_names)} features."
        )
    if n_missing := sum(row.n_missing for row in stats_by_split.values()):
        raise ValidationError(
            f"{n_missing} feature values are still missing after filling."
        )
    if unscaled_columns := [
        name for name in Z_COLUMNS if abs(stats_by_split["train"][name]) > 1
    ]:
        raise ValidationError(
            f"The train means of {unscaled_columns} are not near 0 after scaling."
        )


def profile(features_df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Return each feature's name, mean per split and missing value count."""
    # Aggregate to one row per split and indicator combination first, so exploding the full vector is cheap.
    aggregated_df = features_df.groupBy("side", *INDICATOR_COLUMNS).agg(
        count("*").alias("n"),
        *(avg(name).alias(name) for name in Z_COLUMNS),
        array(*(count_if(_is_missing(name)) for name in Z_COLUMNS)).alias("z_missing"),
    )
    exploded_df = aggregated_df.select(
        "side",
        "n",
        "z_missing",
        posexplode(settings.full_vector()).alias("index", "value"),
    )
    n_missing = coalesce(
        get("z_missing", col("index")), when(col("value").isNull(), col("n"))
    )

    def compute_split_mean(split: str) -> Column:
        weight = when(col("side") == split, col("n"))
        return round_half_even(F.sum(weight * col("value")) / F.sum(weight), 6).alias(
            f"{split}_mean"
        )

    feature_stats_df = exploded_df.groupBy((col("index") + 1).alias("feature_no")).agg(
        *map(compute_split_mean, SPLITS), sum_counts(n_missing).alias("n_missing")
    )
    return broadcast(settings.feature_table(features_df.sparkSession)).join(
        feature_stats_df, "feature_no"
    )
