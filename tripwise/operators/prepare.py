"""Clean and label raw flight records, dropping post-departure columns to prevent leakage.

``schedule_rows`` and ``prepare`` only filter and project, so they also work on streaming DataFrames.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, month, struct, weekday, when

from tripwise.config import DEFAULTS, Config
from tripwise.functions.classes import delay_class
from tripwise.functions.dates import hour_from_hhmm, parse_iso_date
from tripwise.functions.numbers import sum_counts, nan_as_null
from tripwise.schema import CLASS_NAMES, POST_DEPARTURE_COLUMNS, SCHEDULE_COLUMNS
from tripwise.sources.tables import require_columns

DERIVED_COLUMNS = ("delay_class", "month", "day_of_week", "dep_hour", "arr_hour")


def post_departure_columns(raw_df: DataFrame) -> list[str]:
    """Return the post-departure columns present in the input."""
    return [name for name in POST_DEPARTURE_COLUMNS if name in raw_df.columns]


def flight_day() -> Column:
    """Parse ``fl_date`` from a string or date column, returning null for invalid values."""
    return parse_iso_date(col("fl_date").cast("string"))


def drop_reason() -> Column:
    """Return the reason ``prepare`` drops a raw row, or null if the row is kept."""
    return when(nan_as_null("arr_delay").isNull(), "no_outcome").when(
        flight_day().isNull(), "bad_date"
    )


def filter_date_range(
    raw_df: DataFrame, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Return raw rows with a valid date between ``first`` and ``last``, inclusive.

    ISO dates sort lexicographically, so the bounds apply directly to the source column. This allows
    predicate pushdown to skip whole files and row groups.
    """
    return raw_df.filter(
        col("fl_date").between(first.isoformat(), last.isoformat())
        & flight_day().isNotNull()
    )


def _clean_dated_rows(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a valid date, drop post-departure columns and replace NaN with null."""
    require_columns(raw_df, SCHEDULE_COLUMNS, "The flight table")
    projected_df = raw_df.drop(*POST_DEPARTURE_COLUMNS)
    cleaned_columns = {
        name: nan_as_null(name)
        for name, dtype in projected_df.dtypes
        if dtype in ("float", "double")
    }
    return projected_df.withColumns(
        {"fl_date": flight_day(), **cleaned_columns}
    ).filter("fl_date IS NOT NULL")


def _time_features() -> dict[str, Column]:
    return {
        "month": month("fl_date"),
        "day_of_week": weekday("fl_date"),
        "dep_hour": hour_from_hhmm(col("crs_dep_time")),
        "arr_hour": hour_from_hhmm(col("crs_arr_time")),
    }


def schedule_rows(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a valid date, drop post-departure columns and add date and time features."""
    return _clean_dated_rows(raw_df).withColumns(_time_features())


def usable_rows(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a known arrival delay and a valid date, and drop post-departure columns.

    Duplicates, out-of-range values and malformed codes are left unchanged for the audit to report.
    """
    require_columns(raw_df, ["arr_delay"], "The flight table")
    return _clean_dated_rows(
        raw_df.filter("arr_delay IS NOT NULL AND NOT isnan(arr_delay)")
    )


def with_derived_columns(usable_df: DataFrame, config: Config) -> DataFrame:
    """Add ``delay_class`` and the date and time features to the output of ``usable_rows``."""
    return usable_df.withColumns(
        {"delay_class": delay_class(col("arr_delay"), config), **_time_features()}
    )


def prepare(raw_df: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Apply ``usable_rows``, then add the label and the date and time features."""
    return with_derived_columns(usable_rows(raw_df), config)


def preparation_summary(raw_df: DataFrame, config: Config = DEFAULTS) -> DataFrame:
    """Return a one-row summary of retained and dropped rows and columns, with prepared row counts per class."""
    output_columns = [
        name for name in prepare(raw_df, config).columns if name != "row_id"
    ]
    daily_df = raw_df.groupBy(
        flight_day().alias("day"),
        delay_class(nan_as_null("arr_delay"), config).alias("label"),
    ).count()
    day, label = col("day"), col("label")
    is_valid = day.isNotNull() & label.isNotNull()
    return daily_df.agg(
        sum_counts("count").alias("rows_in_file"),
        sum_counts("count", label.isNull()).alias("dropped_no_outcome"),
        sum_counts("count", label.isNotNull() & day.isNull()).alias("dropped_bad_date"),
        sum_counts("count", is_valid).alias("rows_prepared"),
        F.min(when(is_valid, day)).alias("first_date"),
        F.max(when(is_valid, day)).alias("last_date"),
        count_distinct(when(is_valid, day)).cast("int").alias("n_days"),
        lit(len(post_departure_columns(raw_df))).alias("columns_removed"),
        lit(len(output_columns)).alias("columns_remaining"),
        struct(
            *(
                sum_counts("count", is_valid & (label == class_id)).alias(name)
                for class_id, name in enumerate(CLASS_NAMES)
            )
        ).alias("class_counts"),
    )
