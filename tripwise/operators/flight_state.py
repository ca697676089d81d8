"""Resolve each flight's current state from records and messages that may be duplicated or out of order.

The latest version of a flight is selected regardless of arrival order, so applying messages is
idempotent and tolerates late arrivals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct, when

from tripwise.config import Config
from tripwise.functions.classes import delay_class
from tripwise.operators.prepare import schedule_rows
from tripwise.schema import FLIGHT_KEY

LISTING_ORDER = ("published_at", "listing_id")
MESSAGE_ORDER = ("sent_at", "message_id")
STATE_COLUMNS = (
    "dest",
    "crs_dep_time",
    "crs_arr_time",
    "arr_delay",
    "crs_elapsed_time",
    "distance",
    "delay_class",
)


def newest(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sticky: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key by ``order``. Each ``sticky`` flag is true if it is true in any row of the key.

    Partial aggregation reduces a key with many versions to one row per task before the shuffle.
    """
    value_columns = [
        name for name in rows.columns if name not in (*keys, *order, *sticky)
    ]
    flag_aggs = (bool_or(name).alias(name) for name in sticky)
    latest_df = rows.groupBy(*keys).agg(
        F.max(struct(*order, *value_columns)).alias("_newest"), *flag_aggs
    )
    return latest_df.select(*keys, "_newest.*", *sticky).select(rows.columns)


def rows_with_complete_key(raw_df: DataFrame) -> DataFrame:
    """Return the ``schedule_rows`` with no missing values in the flight key."""
    return schedule_rows(raw_df).dropna(subset=list(FLIGHT_KEY))


def states_from_messages(messages_df: DataFrame, config: Config) -> DataFrame:
    """Convert status messages to flight states. A null ``delay_class`` retracts the outcome."""
    labelled_df = rows_with_complete_key(messages_df).withColumn(
        "delay_class", delay_class(col("arr_delay"), config)
    )
    return labelled_df.select(
        *FLIGHT_KEY, *STATE_COLUMNS, *MESSAGE_ORDER, lit(False).alias("was_exported")
    )


def states_from_export(prepared_df: DataFrame) -> DataFrame:
    """Convert each flight's last exported record to an initial state that any message overrides."""
    records_df = prepared_df.dropna(subset=list(FLIGHT_KEY)).select(
        "row_id", *FLIGHT_KEY, *STATE_COLUMNS
    )
    return newest(records_df, FLIGHT_KEY, ["row_id"]).select(
        *FLIGHT_KEY,
        *STATE_COLUMNS,
        lit(None).cast("timestamp_ntz").alias("sent_at"),
        lit(None).cast("bigint").alias("message_id"),
        lit(True).alias("was_exported"),
    )


def resolve_states(states_df: DataFrame) -> DataFrame:
    """Return the latest state per flight, preserving whether the flight appeared in the export.

    A retracted flight keeps a tombstone row so that an older, late-arriving message cannot restore it.
    """
    return newest(states_df, FLIGHT_KEY, MESSAGE_ORDER, sticky=["was_exported"])


def with_change_type(states_df: DataFrame) -> DataFrame:
    """Classify each flight's change relative to the export: 'kept', 'updated', 'inserted', 'deleted' or 'absent'."""
    was_exported = col("was_exported")
    has_outcome = col("delay_class").isNotNull()
    change_type = (
        when(col("message_id").isNull(), "kept")
        .when(has_outcome & was_exported, "updated")
        .when(has_outcome, "inserted")
        .when(was_exported, "deleted")
        .otherwise("absent")
    )
    return states_df.select(
        *FLIGHT_KEY, *STATE_COLUMNS, change_type.alias("change_kind")
    )
