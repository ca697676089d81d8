"""Filter delivered flights to a date range and check that the range is long enough for training and evaluation."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripwise.exceptions import InputError
from tripwise.functions.dates import date_literal
from tripwise.functions.numbers import percent
from tripwise.operators.deliveries import loaded_flights, cast_fields
from tripwise.operators.prepare import flight_day, filter_date_range
from tripwise.operators.split import count_train_days
from tripwise.sources.tables import create_local_table

# With fewer test days than this, a few days of bad weather can dominate the evaluation.
MIN_TEST_DAYS = 14


def flights_in_range(split_df: DataFrame, start: date, end: date) -> DataFrame:
    """Return the flights from ``split_lines`` dated from ``start`` to ``end``, with ``fl_date`` parsed as a date."""
    return filter_date_range(
        loaded_flights(cast_fields(split_df)), start, end
    ).withColumn("fl_date", flight_day())


def require_non_empty_range(row_count: int, start: date, end: date) -> None:
    """Raise ``InputError`` if the date range matched no rows, which usually means the year is wrong."""
    if not row_count:
        raise InputError(f"No delivered flight is dated from {start} to {end}.")


def coverage_report(
    spark: SparkSession,
    rows_read: int,
    daily_counts: Mapping[date, int],
    test_share: float,
) -> DataFrame:
    """Summarize an extract's coverage and time-based train/test split in one row, given its daily row counts."""
    n_train_days = count_train_days(len(daily_counts), test_share)
    n_test_days = len(daily_counts) - n_train_days
    counts_df = create_local_table(
        spark,
        [(rows_read, sum(daily_counts.values()))],
        "rows_read bigint, rows_kept bigint",
    )
    return counts_df.withColumns(
        {
            "percent_kept": percent("rows_kept", "rows_read"),
            "first_date": date_literal(min(daily_counts)),
            "last_date": date_literal(max(daily_counts)),
            "n_days": lit(len(daily_counts)),
            "n_train_days": lit(n_train_days),
            "n_test_days": lit(n_test_days),
            "short_test": lit(n_test_days < MIN_TEST_DAYS),
            "single_month": lit(len({day.month for day in daily_counts}) < 2),
        }
    )
