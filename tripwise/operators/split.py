"""Chronological train/test split: train on earlier days and test on later days.

A random split would leak future data into training. Flights on the same day share weather and
congestion, so each day is assigned entirely to one split.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when, zeroifnull

from tripwise.exceptions import ValidationError, InputError
from tripwise.functions.dates import date_literal
from tripwise.functions.numbers import sum_counts, percent
from tripwise.operators.reshape import stack_rows
from tripwise.schema import CLASS_NAMES

SPLITS = ("train", "test")


def count_train_days(n_days: int, test_share: float) -> int:
    """Return the number of days assigned to the training set."""
    return int(n_days * (1 - test_share))


def find_cutoff(df: DataFrame, test_share: float) -> date:
    """Return the last training date, based on dates present in the data. Collects only one row per date."""
    return cutoff_from_days(
        (day for (day,) in df.select("fl_date").distinct().collect()), test_share
    )


def cutoff_from_days(distinct_days: Iterable[date], test_share: float) -> date:
    """Return the last training date among the given dates."""
    days = sorted(distinct_days)
    n_train = count_train_days(len(days), test_share)
    if not 0 < n_train < len(days):
        raise InputError(
            f"A test share of {test_share} of {len(days)} day(s) would leave one side without a day."
        )
    return days[n_train - 1]


def with_split(df: DataFrame, cutoff: date) -> DataFrame:
    """Add ``side``: 'train' up to and including the cutoff, 'test' after it."""
    return df.withColumn(
        "side", when(col("fl_date") <= date_literal(cutoff), "train").otherwise("test")
    )


def filter_split(df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given split."""
    return df.filter(col("side") == split)


def daily_counts(records_df: DataFrame) -> DataFrame:
    """Count flights per day, split and class from deduplicated records with ``side`` and ``n_copies`` columns."""
    return records_df.groupBy("fl_date", "side").agg(
        count("*").alias("n_flights"),
        *(
            count_if(col("delay_class") == class_id).alias(f"n_{name}")
            for class_id, name in enumerate(CLASS_NAMES)
        ),
        F.sum(col("n_copies") - 1).alias("n_duplicates"),
    )


def summarize(daily_df: DataFrame) -> DataFrame:
    """Return a one-row summary of the observed day and row counts per split, from ``daily_counts``."""
    has_train = col("n_train") > 0
    has_test = col("n_test") > 0
    per_day_df = daily_df.groupBy("fl_date").agg(
        *(
            sum_counts("n_flights", col("side") == split).alias(f"n_{split}")
            for split in SPLITS
        ),
        F.sum("n_duplicates").alias("n_duplicates"),
    )
    return per_day_df.agg(
        count("*").cast("int").alias("n_days_total"),
        count_if(has_train).cast("int").alias("n_days_train"),
        count_if(has_test).cast("int").alias("n_days_test"),
        F.max(when(has_train, col("fl_date"))).alias("cutoff_date"),
        F.min(when(has_test, col("fl_date"))).alias("first_test_date"),
        sum_counts("n_train").alias("n_rows_train"),
        sum_counts("n_test").alias("n_rows_test"),
        sum_counts("n_duplicates").alias("n_duplicates_removed"),
        count_if(has_train & has_test).cast("int").alias("n_shared_days"),
    ).withColumn("in_order", col("cutoff_date") < col("first_test_date"))


def validate_split(daily_df: DataFrame) -> Row:
    """Validate that both splits are non-empty and all training dates precede the test dates. Return the summary."""
    summary = summarize(daily_df).first()
    if summary.n_shared_days or not summary.in_order:
        raise ValidationError(
            f"The train days do not all precede the test days: {summary.asDict()}"
        )
    return summary


def class_balance(daily_df: DataFrame) -> DataFrame:
    """Return the count and percentage of each class per split, from ``daily_counts``."""
    count_columns = ["n_flights", *(f"n_{name}" for name in CLASS_NAMES)]
    totals_df = daily_df.agg(
        *(
            struct(
                *(sum_counts(c, col("side") == split).alias(c) for c in count_columns)
            ).alias(split)
            for split in SPLITS
        )
    )
    projections = [
        {
            "delay_class": lit(class_id),
            "class_name": lit(name),
            **{f"n_{split}": col(f"{split}.n_{name}") for split in SPLITS},
            **{
                f"{split}_percent": zeroifnull(
                    percent(f"{split}.n_{name}", f"{split}.n_flights")
                )
                for split in SPLITS
            },
        }
        for class_id, name in enumerate(CLASS_NAMES)
    ]
    return stack_rows(totals_df, projections)
