"""Streaming jobs for schedule listings of flights that have not departed yet.

Artifacts fitted on the training split are saved on a job's first run and loaded on later runs, so
all rows of an output are produced with the same settings.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripwise.config import DEFAULTS, Config
from tripwise.models.forecaster import Forecaster
from tripwise.operators.features import FeatureSettings
from tripwise.operators.flight_state import (
    LISTING_ORDER,
    rows_with_complete_key,
    newest,
)
from tripwise.operators.prepare import schedule_rows
from tripwise.plans.dataset import Dataset
from tripwise.plans.forecasting import fit_forecaster
from tripwise.schema import CATEGORICAL_COLUMNS, FLIGHT_KEY
from tripwise.sources.reports import OutputFolder
from tripwise.sources.tables import stream_table
from tripwise.streaming.runner import (
    IncrementalReport,
    run_available_now,
    foreach_batch_writer,
    get_or_create_static_table,
    open_state_table,
)

__all__ = [
    "stream_featurize_upcoming",
    "stream_score_upcoming",
    "stream_unseen_categories",
]


def stream_featurize_upcoming(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Encode new listings with the settings fitted on the training split, deduplicating by ``listing_id``.

    Appends full ``features`` arrays to ``listing_features`` and returns the compact encoding.
    """
    listings = stream_table(spark, data_dir, "upcoming_flights", config.files_per_batch)
    out = OutputFolder.open(spark, output, "stream_featurize_upcoming")
    settings_dir = out.claim("listing_settings")
    if not FeatureSettings.is_saved(spark, settings_dir):
        Dataset(spark, data_dir, config).settings.save(spark, settings_dir)
    settings = FeatureSettings.load(spark, settings_dir)

    encoded = settings.encode(schedule_rows(listings), ["listing_id"]).dropDuplicates(
        ["listing_id"]
    )
    writer = encoded.withColumn("features", settings.full_vector()).writeStream.format(
        "parquet"
    )
    run_available_now(
        writer.option("path", out.claim("listing_features")), out, "listing_features"
    )
    return spark.read.schema(encoded.schema).parquet(out.path("listing_features"))


def stream_score_upcoming(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Upsert one delay forecast per upcoming flight into ``current_forecasts``, based on its latest listing."""
    listings = stream_table(spark, data_dir, "upcoming_flights", config.files_per_batch)
    out = OutputFolder.open(spark, output, "stream_score_upcoming")
    model_dir = out.claim("forecaster")
    if not Forecaster.is_saved(spark, model_dir):
        fit_forecaster(Dataset(spark, data_dir, config)).save(spark, model_dir)

    forecasts = Forecaster.load(spark, model_dir).forecast(
        rows_with_complete_key(listings), [*FLIGHT_KEY, *LISTING_ORDER]
    )
    state_table = open_state_table(
        out,
        "current_forecasts",
        forecasts,
        partial(newest, keys=FLIGHT_KEY, order=LISTING_ORDER),
    )
    run_available_now(
        foreach_batch_writer(
            forecasts, lambda batch_df, _: state_table.upsert(batch_df)
        ),
        out,
        "current_forecasts",
    )
    return state_table.read().drop("published_at")


def stream_unseen_categories(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Report listed airlines and airports not seen in training, a sign that the model needs refitting.

    Listings are aggregated by code before the anti join with ``train_codes``, so a busy airport is
    joined once per batch rather than once per flight. Updates the ``unseen_codes`` table.
    """
    listings = stream_table(spark, data_dir, "upcoming_flights", config.files_per_batch)
    out = OutputFolder.open(spark, output, "stream_unseen_categories")
    key_cols = ["column_name", "category"]

    def build_train_codes() -> DataFrame:
        return (
            Dataset(spark, data_dir, config)
            .side("train")
            .unpivot([], list(CATEGORICAL_COLUMNS), *key_cols)
            .distinct()
        )

    train_codes = get_or_create_static_table(out, "train_codes", build_train_codes)
    code_stats = (
        listings.dropDuplicates(["listing_id"])
        .unpivot("published_at", list(CATEGORICAL_COLUMNS), *key_cols)
        .dropna(subset="category")
        .groupBy(key_cols)
        .agg(
            count("*").alias("n_listings"),
            F.min("published_at").cast("date").alias("first_published"),
            F.max("published_at").cast("date").alias("last_published"),
        )
    )
    report = IncrementalReport.open(
        out, "unseen_codes", code_stats, key_cols, col("column_name")
    )

    def upsert_unseen_codes(batch_df: DataFrame, batch_id: int) -> None:
        report.update(batch_df.join(train_codes, key_cols, "left_anti"), batch_id)

    run_available_now(
        foreach_batch_writer(code_stats, upsert_unseen_codes).outputMode("update"),
        out,
        "unseen_codes",
    )
    return report.read()
