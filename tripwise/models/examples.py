"""Training examples for iterative estimators.

Rows with identical features and class are aggregated into one example with a flight count. The weighted
objective is unchanged, but each training iteration only reads the distinct examples.
Estimators that subsample must sample individual flights, so they use one example per flight.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, rint

from tripwise.exceptions import InputError
from tripwise.operators.features import FeatureSettings
from tripwise.operators.ordering import with_position
from tripwise.operators.reshape import lookup
from tripwise.sources.storage import scratch_scope

# Each partition sends statistics for every tree node, so past a few dozen, grow partitions before adding more.
_DEFAULT_PARTITIONS = 48
_SMALL_INPUT_PARTITIONS = 4
_MIN_PER_PARTITION = 64_000
_MAX_PER_PARTITION = 500_000
_LARGE_INPUT_THRESHOLD = 256_000
_RUNS_PER_PARTITION = 16


def aggregate_flight_counts(rows: DataFrame, *keys: str) -> DataFrame:
    """Group by the keys and ``delay_class``, returning each group's ``n_flights`` and minimum ``row_id``."""
    return rows.groupBy(*keys, "delay_class").agg(
        count("*").alias("n_flights"), F.min("row_id").alias("row_id")
    )


def count_classes(rows: DataFrame) -> dict[int, int]:
    """Return the row count of each class present, in ascending class order."""
    return dict(sorted(rows.groupBy("delay_class").count().collect()))


def balanced_weights(class_counts: Mapping[int, int]) -> dict[int, float]:
    """Return row weights that give each class the same total weight and sum to the row count over all rows."""
    n_rows = sum(class_counts.values())
    return {
        label: n_rows / (len(class_counts) * n) for label, n in class_counts.items()
    }


def with_sparse_features(rows: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Add ``features``, the sparse vector equivalent of ``settings.full_vector``, to encoded rows."""
    one_hot_columns = {
        f"_rank_{name}": f"_block_{name}" for name in settings.vocabulary
    }
    index_ranges = map(settings.indicator_numbers, settings.vocabulary)
    category_indices = [
        (col(column) - index_range.start).alias(
            index_column, metadata=_nominal_metadata(len(index_range))
        )
        for column, index_range, index_column in zip(
            settings.indicator_columns, index_ranges, one_hot_columns
        )
    ]
    encoded_df = rows.select("*", *category_indices)
    if one_hot_columns:
        encoder = OneHotEncoder(
            inputCols=list(one_hot_columns),
            outputCols=list(one_hot_columns.values()),
            dropLast=False,
        )
        encoded_df = encoder.fit(encoded_df).transform(encoded_df)
    input_columns = [*settings.z_columns, *one_hot_columns.values()]
    assembler = VectorAssembler(
        inputCols=input_columns, outputCol="features", handleInvalid="keep"
    )
    # Replace the assembler's attribute metadata so that estimators treat indicators as continuous features.
    features = col("features").alias(
        "features", metadata={"ml_attr": {"num_attrs": len(settings.feature_names)}}
    )
    return assembler.transform(encoded_df).select(*rows.columns, features)


def _nominal_metadata(n_values: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": n_values}}


@dataclass(frozen=True)
class Examples:
    """Labelled feature vectors with their ``n_flights`` counts and the settings used to encode them.

    The ``key`` columns uniquely identify an example.
    """

    rows: DataFrame
    settings: FeatureSettings
    class_counts: Mapping[int, int]
    n_examples: int
    key: Sequence[str]

    @classmethod
    def of(
        cls, counts_df: DataFrame, settings: FeatureSettings, merged: bool = False
    ) -> Examples:
        """Roll up encoded ``aggregate_flight_counts`` output by vector and class. The input is read twice.

        Set ``merged`` if the input already has one row per vector and class, to skip a shuffle on each read.
        """
        key = [*settings.z_columns, *settings.indicator_columns, "delay_class"]
        rows = counts_df.select(*key, "n_flights")
        if not merged:
            rows = rows.groupBy(*key).agg(F.sum("n_flights").alias("n_flights"))
        if not (
            class_stats := sorted(
                rows.groupBy("delay_class")
                .agg(F.sum("n_flights"), count("*"))
                .collect()
            )
        ):
            raise InputError("There are no rows to fit a model on.")
        return cls(
            rows,
            settings,
            {label: n for label, n, _ in class_stats},
            sum(n for _, _, n in class_stats),
            key,
        )

    @classmethod
    def of_flights(cls, train_df: DataFrame, settings: FeatureSettings) -> Examples:
        """Create one example per encoded training row. The input is read twice."""
        if not (counts := count_classes(train_df)):
            raise InputError("There are no rows to fit a model on.")
        return cls(
            train_df.withColumn("n_flights", lit(1)),
            settings,
            counts,
            sum(counts.values()),
            ["row_id"],
        )

    @property
    def n_flights(self) -> int:
        """The number of training rows that the examples represent."""
        return sum(self.class_counts.values())

    @property
    def are_many(self) -> bool:
        """Whether the dataset is large enough for iteration cost to outweigh an estimator's fixed overhead."""
        return self.n_examples > _LARGE_INPUT_THRESHOLD

    @property
    def weight(self) -> Column:
        """The sample weight: ``n_flights`` times the balanced class weight."""
        return col("n_flights") * lookup(
            "delay_class", balanced_weights(self.class_counts)
        )

    @contextmanager
    def for_spark_ml(
        self,
        classes: Sequence[int],
        few_partitions: bool = False,
        by_features: bool = False,
    ) -> Iterator[DataFrame]:
        """Yield a cached DataFrame of ``features``, class-balanced ``weight`` and ``label`` (an index into ``classes``).

        Spark ML sampling depends on partitioning and row order, so both are derived deterministically
        from the data. Weights are rounded to a binary precision that keeps every sum exact, so
        tie-breaking between equally good tree splits cannot depend on task completion order.

        ``few_partitions`` fills partitions to their size limit before adding more, which suits estimators
        with a high fixed cost per partition. ``by_features`` adds a sort to cluster similar examples,
        so that consecutive rows follow the same path through a tree.
        """
        weight_step = 2.0 ** (self.n_flights.bit_length() - 50)
        label_indices = {label: float(index) for index, label in enumerate(classes)}
        target_partitions = (
            _SMALL_INPUT_PARTITIONS if few_partitions else _DEFAULT_PARTITIONS
        )
        rows_per_partition = min(
            max(self.n_examples / target_partitions, _MIN_PER_PARTITION),
            _MAX_PER_PARTITION,
        )
        n_partitions = math.ceil(self.n_examples / rows_per_partition)
        with scratch_scope():
            partitioned_df = (
                self._deal_by_features(n_partitions)
                if by_features
                else self._deal_by_key(n_partitions)
            )
            train_df = with_sparse_features(partitioned_df, self.settings).select(
                lookup("delay_class", label_indices).alias(
                    "label", metadata=_nominal_metadata(len(classes))
                ),
                (rint(self.weight / weight_step) * weight_step).alias("weight"),
                "features",
            )
            try:
                yield train_df.persist()
            finally:
                train_df.unpersist()

    def _deal_by_key(self, n_partitions: int) -> DataFrame:
        return self.rows.repartition(n_partitions, *self.key).sortWithinPartitions(
            *self.key
        )

    def _deal_by_features(self, n_partitions: int) -> DataFrame:
        """Distribute equal-length runs of sorted examples round-robin, so frequent vectors cannot skew a partition."""
        sort_keys = dict.fromkeys(
            [
                *self.settings.indicator_columns,
                *self.settings.z_columns,
                "delay_class",
                *self.key,
            ]
        )
        ranked_df = with_position(self.rows.select(*sort_keys, "n_flights"), *sort_keys)
        run_length = math.ceil(self.n_examples / (n_partitions * _RUNS_PER_PARTITION))
        partition_id = expr(f"int(position div {run_length} % {n_partitions})")
        return ranked_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("position")
