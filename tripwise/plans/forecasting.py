"""Jobs that forecast delays for upcoming flights and evaluate those forecasts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tripwise.concurrency import run_concurrently
from tripwise.config import DEFAULTS, Config
from tripwise.exceptions import InputError
from tripwise.functions.dates import date_literal
from tripwise.models.calibration import reliability_curve
from tripwise.models.forecaster import Forecaster, save_and_activate, load_active
from tripwise.models.logistic import LogisticModel
from tripwise.operators import evaluation
from tripwise.operators.flight_state import (
    LISTING_ORDER,
    MESSAGE_ORDER,
    rows_with_complete_key,
    newest,
    states_from_messages,
)
from tripwise.operators.prepare import flight_day, schedule_rows
from tripwise.operators.split import filter_split
from tripwise.plans.dataset import Dataset
from tripwise.plans.featurization import require_no_leakage
from tripwise.plans.preparation import merge_feed_into_flights
from tripwise.schema import FLIGHT_KEY
from tripwise.sources.reports import OutputFolder
from tripwise.sources.tables import read_table, create_local_table

__all__ = [
    "score_upcoming_flights",
    "forecast_outcomes",
    "forecast_calibration",
    "retrain_on_merged_flights",
]


def fit_forecaster(data: Dataset) -> Forecaster:
    """Fit the feature settings and a logistic regression model on the training set."""
    return Forecaster(data.settings, LogisticModel.fit(data.examples))


def score_upcoming_flights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Estimate an approximate delay probability for each listed flight that has not departed yet.

    The ``forecaster`` is saved and reloaded, so the ``forecasts`` come from the same artifact that a later
    run would use. If ``retrain_on_merged_flights`` has activated a version in the output folder, that
    version is used and training is skipped. Listings without a parseable date go to ``dropped_listings``.
    """
    listings = read_table(spark, data_dir, "upcoming_flights").distinct()
    out = OutputFolder.open(spark, output, "score_upcoming_flights")
    model = load_active(spark, out.path("forecaster_versions")) or fit_forecaster(
        Dataset(spark, data_dir, config)
    )
    model.save(spark, out.claim("forecaster"))
    forecaster = Forecaster.load(spark, out.path("forecaster"))
    out.save_csv(
        "dropped_listings",
        listings.filter(flight_day().isNull()).select("listing_id", "fl_date"),
    )
    return out.save_table(
        "forecasts",
        forecaster.forecast(schedule_rows(listings), ["listing_id", "fl_date"]),
    )


def forecast_outcomes(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Evaluate the forecasts for upcoming flights by week against the outcomes in the status feed.

    These flights are later than the test period, so their scores reveal model drift. Each flight is
    evaluated using its latest listing and latest message, and is skipped if that message has no outcome.
    """
    listings = rows_with_complete_key(read_table(spark, data_dir, "upcoming_flights"))
    flight_states = states_from_messages(
        read_table(spark, data_dir, "flight_feed"), config
    )
    forecaster = fit_forecaster(Dataset(spark, data_dir, config))
    forecasts = forecaster.forecast(
        newest(listings, FLIGHT_KEY, LISTING_ORDER), FLIGHT_KEY
    )
    labels = flight_states.select(
        *FLIGHT_KEY, *MESSAGE_ORDER, col("delay_class").alias("actual_class")
    )
    outcomes = newest(labels, FLIGHT_KEY, MESSAGE_ORDER).dropna(subset="actual_class")
    matched_df = forecasts.join(outcomes, list(FLIGHT_KEY))
    return evaluation.weekly_scores(matched_df)


def forecast_calibration(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Compute the reliability curve on the test set: the observed delay rate by predicted probability."""
    data = Dataset(spark, data_dir, config)
    predictions = LogisticModel.fit(data.examples).predict(
        filter_split(data.matrix, "test")
    )
    return reliability_curve(predictions, data.examples.class_counts)


def retrain_on_merged_flights(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Merge the feed, refit the forecaster, and activate the better of the current and refitted versions.

    Versions are compared by macro F1 on the merged flights after both cutoffs; a tie keeps the current one.
    Writes ``labelled_flights``, ``leakage_checks``, ``version_comparison`` and ``forecaster_versions``.
    """
    out = OutputFolder.open(spark, output, "retrain_on_merged_flights")
    current_data = Dataset(spark, data_dir, config)

    def merge_and_refit() -> tuple[Dataset, Forecaster]:
        merged_df = merge_feed_into_flights(spark, data_dir, out.root, config).drop(
            "change_kind", "delay_class"
        )
        data = Dataset(
            spark,
            data_dir,
            config,
            flights=merged_df.withColumn("row_id", xxhash64(*FLIGHT_KEY)),
        )
        require_no_leakage(data, out)
        return data, fit_forecaster(data)

    (merged_data, refitted), current = run_concurrently(
        spark, [merge_and_refit, partial(fit_forecaster, current_data)]
    )
    datasets = {"current": current_data, "refitted": merged_data}
    versions = {"current": current, "refitted": refitted}

    last_cutoff = max(data.cutoff for data in datasets.values())
    holdout_df = merged_data.split.filter(col("fl_date") > date_literal(last_cutoff))
    if holdout_df.isEmpty():
        raise InputError(
            f"No merged flight is dated after {last_cutoff}, so the versions cannot be compared."
        )
    evaluation_tasks = [
        partial(forecaster.assess, holdout_df) for forecaster in versions.values()
    ]
    scores = dict(zip(versions, run_concurrently(spark, evaluation_tasks)))
    best_version = max(scores, key=lambda name: scores[name].macro_f1)
    training_stats = {
        name: (data.cutoff, data.examples.n_flights) for name, data in datasets.items()
    }
    comparison = create_local_table(
        spark,
        [
            (name, *training_stats[name], *scores[name], name == best_version)
            for name in versions
        ],
        "model_version string, cutoff_date date, n_fit bigint, n_scored bigint, n_other_rows bigint, "
        "macro_f1 double, is_active boolean",
    )
    out.save_csv("version_comparison", comparison.coalesce(1))
    save_and_activate(spark, out.claim("forecaster_versions"), versions, best_version)
    return comparison
