"""Streaming jobs for flight status messages."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, hour, lit

from tripwise.config import DEFAULTS, Config
from tripwise.functions.dates import month_start
from tripwise.functions.numbers import nan_as_null
from tripwise.operators.audit import has_invalid_schedule
from tripwise.operators.explore import delay_rates
from tripwise.operators.flight_state import MESSAGE_ORDER, newest, states_from_messages
from tripwise.operators.prepare import drop_reason, flight_day, prepare
from tripwise.schema import EXPORT_TYPES, FLIGHT_KEY
from tripwise.sources.reports import OutputFolder
from tripwise.sources.storage import materialize_with_metrics
from tripwise.sources.tables import stream_table
from tripwise.streaming.runner import (
    IncrementalReport,
    batch_partition_path,
    run_available_now,
    foreach_batch_writer,
    open_state_table,
    read_batch_partitions,
)

__all__ = ["stream_prepare_feed", "stream_daily_delay_rates", "stream_audit_counters"]

log = logging.getLogger(__name__)


def stream_prepare_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Deduplicate status messages and convert them to labelled rows without post-departure columns.

    Appends to ``prepared_messages``, and to ``dropped_messages`` with the reason for each drop.
    """
    feed = stream_table(spark, data_dir, "flight_feed", config.files_per_batch)
    messages = feed.select(
        "message_id", *(name for name in EXPORT_TYPES if name in feed.columns)
    )
    out = OutputFolder.open(spark, output, "stream_prepare_feed")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        drop_metrics = {
            reason: count_if(drop_reason() == reason)
            for reason in ("no_outcome", "bad_date")
        }
        new_messages, counts = materialize_with_metrics(batch_df, **drop_metrics)
        dropped_messages = new_messages.select(
            "message_id", drop_reason().alias("reason")
        ).dropna()
        out.save_table(
            batch_partition_path("prepared_messages", batch_id),
            prepare(new_messages, config),
        )
        out.save_table(
            batch_partition_path("dropped_messages", batch_id), dropped_messages
        )
        log.info(
            "Of %(n_rows)d new messages, %(no_outcome)d have no outcome, %(bad_date)d no readable date.",
            counts,
        )

    run_available_now(
        foreach_batch_writer(messages.dropDuplicates(["message_id"]), write_batch),
        out,
        "prepared_messages",
    )
    return read_batch_partitions(
        out, "prepared_messages", prepare(messages, config).schema
    )


def stream_daily_delay_rates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Incrementally update daily delay rates per airline from arrivals, corrections and retractions.

    A running sum cannot retract a flight's earlier outcome, so ``flight_outcomes`` stores the latest
    message per flight and ``daily_delay_rates`` is recomputed for the dates affected by each batch.
    """
    feed = stream_table(spark, data_dir, "flight_feed", config.files_per_batch)
    states = states_from_messages(feed, config).select(
        *FLIGHT_KEY, *MESSAGE_ORDER, "delay_class"
    )
    group_cols = ["fl_date", "op_carrier"]
    out = OutputFolder.open(spark, output, "stream_daily_delay_rates")
    outcomes = open_state_table(
        out,
        "flight_outcomes",
        states,
        partial(newest, keys=FLIGHT_KEY, order=MESSAGE_ORDER),
    )
    rates = IncrementalReport.open(
        out,
        "daily_delay_rates",
        delay_rates(states, *group_cols),
        group_cols,
        month_start("fl_date"),
    )

    def update_rates(batch_df: DataFrame, batch_id: int) -> None:
        rates.update(delay_rates(outcomes.upsert(batch_df), *group_cols), batch_id)

    run_available_now(
        foreach_batch_writer(states, update_rates), out, "daily_delay_rates"
    )
    return rates.read().filter(col("n_flights") > 0)


def stream_audit_counters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Track the feed's data quality metrics in ``hourly_counters``, grouped by the hour messages were sent.

    Delivery counts include duplicates. Unparseable dates and missing or invalid values count once per message.
    """
    feed = stream_table(spark, data_dir, "flight_feed", config.files_per_batch)
    hour_cols = {"sent_date": col("sent_at").cast("date"), "sent_hour": hour("sent_at")}
    message_flags = {
        "n_messages": lit(True),
        "n_bad_date": flight_day().isNull(),
        "n_no_outcome": nan_as_null("arr_delay").isNull(),
        "n_missing_distance": nan_as_null("distance").isNull(),
        "n_impossible": has_invalid_schedule(),
    }
    deliveries = feed.withColumn("n_deliveries", lit(True))
    messages = feed.dropDuplicates(["message_id"]).withColumns(message_flags)
    counters = (
        deliveries.unionByName(messages, allowMissingColumns=True)
        .withColumns(hour_cols)
        .groupBy(*hour_cols)
        .agg(*(count_if(name).alias(name) for name in ("n_deliveries", *message_flags)))
    )
    out = OutputFolder.open(spark, output, "stream_audit_counters")
    report = IncrementalReport.open(
        out, "hourly_counters", counters, list(hour_cols), month_start("sent_date")
    )
    run_available_now(
        foreach_batch_writer(counters, report.update).outputMode("update"),
        out,
        "hourly_counters",
    )
    return report.read()
