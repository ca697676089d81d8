"""Feature ablation: refit the model with different feature subsets and encodings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripwise.concurrency import max_concurrency_for_cache, run_concurrently
from tripwise.config import Config
from tripwise.exceptions import InputError
from tripwise.models.examples import Examples, aggregate_flight_counts
from tripwise.models.logistic import FIT_BYTES_PER_EXAMPLE, LogisticModel
from tripwise.models.tuning import scores_by
from tripwise.operators.evaluation import rounded
from tripwise.operators.features import FeatureSettings
from tripwise.operators.split import find_cutoff, filter_split, with_split
from tripwise.sources.storage import materialize, materialize_with_metrics
from tripwise.sources.tables import create_local_table

STANDARD = "standard"
_HOURS = ("dep_hour", "arr_hour")


@dataclass(frozen=True)
class FeatureSet:
    """Numeric columns to impute and scale, and categorical columns to encode, with their vocabulary sizes."""

    numeric: Sequence[str]
    categorical: Mapping[str, int]

    def without(self, *columns: str) -> FeatureSet:
        """Return a copy that excludes the given columns."""
        categorical = {
            name: size for name, size in self.categorical.items() if name not in columns
        }
        return FeatureSet(
            [name for name in self.numeric if name not in columns], categorical
        )

    def role_of(self, column: str) -> str:
        """Return the column's role: 'numeric', 'categorical' or 'ignored'."""
        return (
            "numeric"
            if column in self.numeric
            else "categorical" if column in self.categorical else "ignored"
        )


def build_feature_sets(
    config: Config, available_columns: Sequence[str]
) -> dict[str, FeatureSet]:
    """Build named feature sets: the configured baseline, leave-one-out variants, and one with categorical hours."""
    features = [*config.numeric_columns, *config.categorical_columns]
    forbidden = {
        name.lower()
        for name in (
            *config.forbidden_columns,
            config.delay_column,
            "arr_delay",
            "delay_class",
        )
    }
    if invalid := [name for name in features if name.lower() in forbidden]:
        raise InputError(
            f"The columns {invalid} are forbidden or give the delay away, so they cannot be features."
        )
    if missing := [name for name in features if name not in available_columns]:
        raise InputError(
            f"The prepared flights lack the features {missing}; they have {list(available_columns)}."
        )
    if len(set(features)) < max(len(features), 2):
        raise InputError(
            f"A comparison needs at least two features, each with one role, and not {features}."
        )

    vocab_sizes = {
        name: config.vocabulary_sizes.get(name, config.top_values)
        for name in config.categorical_columns
    }
    baseline = FeatureSet(config.numeric_columns, vocab_sizes)
    hour_vocab_sizes = {
        name: config.top_values for name in _HOURS if name in baseline.numeric
    }
    return {
        STANDARD: baseline,
        **{f"without_{name}": baseline.without(name) for name in features},
        "hours_as_labels": FeatureSet(
            baseline.without(*hour_vocab_sizes).numeric, vocab_sizes | hour_vocab_sizes
        ),
    }


def compare_feature_sets(
    df: DataFrame, feature_sets: Mapping[str, FeatureSet], test_fraction: float
) -> DataFrame:
    """Train and evaluate a new logistic model for each feature set, using a chronological train/test split.

    The input is read once. All fits share the aggregated flight counts and run concurrently as memory allows.
    """
    columns = sorted(
        {
            name
            for features in feature_sets.values()
            for name in (*features.numeric, *features.categorical)
        }
    )
    flights_df = materialize(
        df.select(*dict.fromkeys(["row_id", "fl_date", "delay_class", *columns]))
    )
    counts_df, metrics = materialize_with_metrics(
        aggregate_flight_counts(
            with_split(flights_df, find_cutoff(flights_df, test_fraction)),
            "side",
            *columns,
        ),
        n_scored=F.sum(when(col("side") == "test", col("n_flights"))),
    )
    train_df = filter_split(counts_df, "train")
    test_df = filter_split(counts_df, "test")

    def evaluate(name: str) -> tuple:
        settings = FeatureSettings.learn(
            train_df,
            feature_sets[name].categorical,
            "n_flights",
            feature_sets[name].numeric,
        )
        encode = partial(settings.encode, keep=["delay_class", "n_flights"])
        examples = Examples.of(encode(train_df), settings)
        model = LogisticModel.fit(examples)
        # The loss is additive, so compute it on the materialized counts to avoid aggregating them again.
        loss = (
            model.objective(replace(examples, rows=encode(train_df)))
            / examples.n_flights
        )
        (macro_f1,) = (
            scores_by(model.predict(encode(test_df)))
            .select(rounded(col("macro_f1"), "macro_f1"))
            .first()
        )
        return (
            name,
            len(settings.feature_names),
            examples.n_flights,
            metrics["n_scored"],
            loss,
            macro_f1,
        )

    concurrency = max_concurrency_for_cache(
        df.sparkSession, metrics["n_rows"] * FIT_BYTES_PER_EXAMPLE
    )
    results = dict(
        zip(
            feature_sets,
            run_concurrently(
                df.sparkSession,
                [partial(evaluate, name) for name in feature_sets],
                concurrency,
            ),
        )
    )
    schema = "role_set string, n_features int, n_fit bigint, n_scored bigint, fit_loss double, macro_f1 double"
    f1_change = rounded(col("macro_f1") - results[STANDARD][-1], "f1_change")
    return (
        create_local_table(df.sparkSession, results.values(), schema)
        .select("*", f1_change)
        .coalesce(1)
    )
