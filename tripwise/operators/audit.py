"""Data quality checks on prepared flights. The checks only report findings and never modify or drop rows.

Most checks read a frequency table rather than the flights, so the whole audit needs two scans.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnull,
    lit,
    unix_date,
)

from tripwise.concurrency import run_concurrently
from tripwise.functions.classes import class_name
from tripwise.functions.dates import month_start
from tripwise.functions.numbers import sum_counts, round_half_even, percent
from tripwise.functions.text import clean_code
from tripwise.operators.distributions import describe, histogram, numeric_value_counts
from tripwise.operators.duplicates import (
    distinct_records,
    duplicate_summary,
    record_columns,
)
from tripwise.operators.ordering import report_rank
from tripwise.operators.reshape import lookup, stack_rows, union_all, with_null_row
from tripwise.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, SCHEDULE_COLUMNS
from tripwise.sources.storage import materialize_summary
from tripwise.sources.tables import computed_report

# Valid (min, max) range of each numeric feature, inclusive. None means unbounded.
ALLOWED_RANGES = {
    "distance": (1, None),
    "crs_elapsed_time": (1, None),
    "month": (1, 12),
    "day_of_week": (0, 6),
    "dep_hour": (0, 23),
    "arr_hour": (0, 23),
}
IQR_MULTIPLIER = 1.5
IMBALANCE_LIMIT = 3

_SLOT_TYPES = {"whole": "bigint", "real": "double", "text": "string"}
_SLOT_OF_TYPE = {"date": "whole", "int": "whole", "bigint": "whole", "double": "real"}


def compute_frequencies(df: DataFrame) -> DataFrame:
    """Compute the row count ``n`` per ``column_name`` and value, for columns of any type.

    Each value is stored in the typed slot (``whole``, ``real`` or ``text``) that represents it losslessly.
    This keeps the shuffle key narrow, whereas grouping sets would make it as wide as the table.
    Rows are weighted by ``n_copies`` if that column is present.
    """

    def build_entry(name: str, dtype: str) -> dict[str, Column]:
        slots = {slot: lit(None) for slot in _SLOT_TYPES}
        slots[_SLOT_OF_TYPE.get(dtype, "text")] = (
            unix_date(name) if dtype == "date" else col(name)
        )
        return {
            "column_name": lit(name),
            **{slot: value.cast(_SLOT_TYPES[slot]) for slot, value in slots.items()},
        }

    entries = [
        build_entry(name, dtype)
        for name, dtype in df.select(record_columns(df)).drop("n_copies").dtypes
    ]
    weight = col("n_copies") if "n_copies" in df.columns else lit(1)
    stacked_df = stack_rows(
        with_null_row(df.withColumn("_n", weight)), entries, keep=["_n"]
    )
    return stacked_df.groupBy("column_name", *_SLOT_TYPES).agg(
        sum_counts("_n").alias("n")
    )


def _slot_value(dtype: str) -> Column:
    return coalesce(*(col(slot).try_cast(dtype) for slot in _SLOT_TYPES))


def _as_value_counts(
    counts_df: DataFrame, columns: Sequence[str], dtype: str
) -> DataFrame:
    filtered_df = counts_df.filter(col("column_name").isin(*columns))
    return filtered_df.select("column_name", _slot_value(dtype).alias("value"), "n")


def column_profile(counts_df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Return each column's data type and exact non-null distinct count from ``compute_frequencies`` output."""
    return counts_df.groupBy("column_name").agg(
        lookup("column_name", dtypes).alias("data_type"),
        F.count(_slot_value("string")).alias("unique_values"),
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's ``missing_count`` and ``n_rows`` without shuffling values. Empty strings are not missing."""
    columns = record_columns(df)
    counts_df = df.agg(
        F.count("*").alias("n_rows"),
        *(count_if(isnull(name)).alias(name) for name in columns),
    )
    return counts_df.unpivot("n_rows", columns, "column_name", "missing_count")


def summarize_missing_values(null_counts_df: DataFrame) -> DataFrame:
    """Convert ``null_counts`` output to percentages and rank columns by descending missing count."""
    return null_counts_df.select(
        "column_name",
        "missing_count",
        percent("missing_count", "n_rows", 3).alias("missing_percent"),
        report_rank(desc("missing_count"), "column_name").alias("missing_rank"),
    )


def is_out_of_range(
    value: Column, lower: Column | float | None, upper: Column | float | None
) -> Column:
    """Check whether a value is strictly outside a range. Null values return false, and null bounds are ignored."""
    return coalesce((value < lit(lower)) | (value > lit(upper)), lit(False))


def has_invalid_schedule() -> Column:
    """Check whether a row's distance or scheduled duration is out of range. Null and NaN are not flagged."""
    bad_distance, bad_duration = (
        is_out_of_range(col(name), *ALLOWED_RANGES[name])
        for name in ("distance", "crs_elapsed_time")
    )
    return bad_distance | bad_duration


def summarize_range_violations(counts_df: DataFrame) -> DataFrame:
    """Return each column's allowed range, actual range and violation count from ``numeric_value_counts`` output."""
    lower, upper = (
        lookup(
            "column_name",
            {name: bounds[index] for name, bounds in ALLOWED_RANGES.items()},
        ).cast("double")
        for index in (0, 1)
    )
    return counts_df.groupBy("column_name").agg(
        lower.alias("allowed_min"),
        upper.alias("allowed_max"),
        F.min("value").alias("actual_min"),
        F.max("value").alias("actual_max"),
        sum_counts("n", is_out_of_range(col("value"), lower, upper)).alias(
            "impossible_values"
        ),
    )


def label_consistency(counts_df: DataFrame) -> DataFrame:
    """Compare each column's distinct count in ``categorical_value_counts`` before and after trimming and uppercasing."""
    cardinality_df = counts_df.groupBy("column_name").agg(
        F.count("value").alias("n_raw"),
        count_distinct(clean_code(col("value"))).alias("n_cleaned"),
    )
    return cardinality_df.withColumn("inconsistent", col("n_raw") != col("n_cleaned"))


def label_variants(counts_df: DataFrame) -> DataFrame:
    """Map raw to normalized values for codes with multiple variants in ``categorical_value_counts`` output."""
    variants_df = counts_df.select(
        "column_name",
        col("value").alias("raw_value"),
        clean_code(col("value")).alias("clean_value"),
        col("n").alias("n_flights"),
    )
    n_variants = F.count("raw_value").over(
        Window.partitionBy("column_name", "clean_value")
    )
    return variants_df.withColumn("n_spellings", n_variants.cast("int")).filter(
        col("n_spellings") > 1
    )


def with_iqr_fences(quartiles_df: DataFrame) -> DataFrame:
    """Add outlier fences 1.5 interquartile ranges below ``q1`` and above ``q3``."""
    margin = IQR_MULTIPLIER * (col("q3") - col("q1"))
    return quartiles_df.withColumns(
        {"lower_fence": col("q1") - margin, "upper_fence": col("q3") + margin}
    )


def summarize_outliers(counts_df: DataFrame) -> DataFrame:
    """Return each column's exact quartiles, IQR fences and outlier count from ``numeric_value_counts`` output.

    Outliers are counted against the unrounded fences.
    """
    bound_columns = ["q1", "q3", "lower_fence", "upper_fence"]
    histogram_df = histogram(counts_df)
    fences_df = with_iqr_fences(describe(histogram_df)).select(
        "column_name", *bound_columns
    )
    n_outliers = sum_counts(
        "n", is_out_of_range(col("value"), col("lower_fence"), col("upper_fence"))
    )
    return (
        histogram_df.join(broadcast(fences_df), "column_name")
        .groupBy("column_name")
        .agg(
            *(round_half_even(F.max(name), 1).alias(name) for name in bound_columns),
            n_outliers.alias("n_outliers"),
            percent(n_outliers, F.max("n_values")).alias("outlier_percent"),
        )
    )


def flagged_values(df: DataFrame) -> DataFrame:
    """Return each out-of-range or outlier value with its ``row_id``. The rows are scanned twice but never shuffled."""
    stats_df = with_iqr_fences(describe(histogram(numeric_value_counts(df))))
    fences = {
        row.column_name: (row.lower_fence, row.upper_fence)
        for row in stats_df.collect()
    }
    entries = [
        {
            "column_name": lit(name),
            "flagged_value": col(name).cast("double"),
            "is_impossible": is_out_of_range(col(name), *ALLOWED_RANGES[name]),
            "is_outlier": is_out_of_range(col(name), *fences[name]),
        }
        for name in NUMERIC_COLUMNS
    ]
    return stack_rows(df, entries, keep=["row_id"]).filter(
        col("is_impossible") | col("is_outlier")
    )


def class_distribution(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return the count and percentage of each ``delay_class`` present, and the largest-to-smallest class ratio."""
    global_window = Window.partitionBy()
    imbalance_ratio = F.max("n_flights").over(global_window) / F.min("n_flights").over(
        global_window
    )
    counts_df = df.groupBy("delay_class").agg(
        sum_counts(weight or lit(1)).alias("n_flights")
    )
    return counts_df.filter(col("n_flights") > 0).select(
        "delay_class",
        class_name("delay_class").alias("class_name"),
        "n_flights",
        percent("n_flights", F.sum("n_flights").over(global_window)).alias(
            "class_percent"
        ),
        round_half_even(imbalance_ratio, 1).alias("imbalance_ratio"),
        (imbalance_ratio > IMBALANCE_LIMIT).alias("imbalanced"),
    )


def quality_counts_by_carrier_month(df: DataFrame) -> DataFrame:
    """Count incomplete, out-of-range and duplicate rows per carrier and month. Null carriers form their own group."""
    is_incomplete = greatest(*(isnull(name) for name in SCHEDULE_COLUMNS))
    grouped = distinct_records(df).groupBy(
        "op_carrier", month_start("fl_date").alias("month_start")
    )
    return grouped.agg(
        F.sum("n_copies").alias("n_rows"),
        sum_counts("n_copies", is_incomplete).alias("n_incomplete"),
        sum_counts("n_copies", has_invalid_schedule()).alias("n_impossible"),
        F.sum(col("n_copies") - 1).alias("n_duplicates"),
    )


def run_all_checks(df: DataFrame) -> dict[str, DataFrame]:
    """Run all seven checks and return their computed result tables, keyed by check name.

    Input that is already deduplicated and has ``n_copies`` skips the deduplication shuffle.
    """
    spark = df.sparkSession
    deduped_df = df if "n_copies" in df.columns else distinct_records(df)
    scans = [
        partial(materialize_summary, compute_frequencies(df)),
        partial(computed_report, duplicate_summary(deduped_df)),
    ]
    counts_df, duplicates_df = run_concurrently(spark, scans)
    numeric_counts_df = _as_value_counts(counts_df, NUMERIC_COLUMNS, "double")
    class_counts_df = _as_value_counts(
        counts_df, ["delay_class"], "int"
    ).withColumnRenamed("value", "delay_class")
    null_counts_df = counts_df.groupBy("column_name").agg(
        sum_counts("n", _slot_value("string").isNull()).alias("missing_count"),
        F.sum("n").alias("n_rows"),
    )
    checks = {
        "outliers": lambda: summarize_outliers(numeric_counts_df),
        "types": lambda: column_profile(counts_df, dict(df.dtypes)),
        "missing": lambda: summarize_missing_values(null_counts_df),
        "impossible": lambda: summarize_range_violations(numeric_counts_df),
        "labels": lambda: label_consistency(
            _as_value_counts(counts_df, CATEGORICAL_COLUMNS, "string")
        ),
        "class_distribution": lambda: class_distribution(class_counts_df, weight="n"),
    }
    results = run_concurrently(
        spark,
        [lambda check=check: computed_report(check()) for check in checks.values()],
    )
    return {"duplicates": duplicates_df, **dict(zip(checks, results))}


def summarize_checks(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return one summary row per ``run_all_checks`` result. All-null columns and outliers are informational only."""
    finding_counts = {
        "types": count_if(col("unique_values") == 0),
        "missing": count_if(col("missing_count") > 0),
        "duplicates": sum_counts("n_duplicates"),
        "impossible": sum_counts("impossible_values"),
        "labels": count_if("inconsistent"),
        "outliers": sum_counts("n_outliers"),
        "class_distribution": (count_if("imbalanced") > 0).cast("bigint"),
    }
    summary_df = union_all(
        results[check].agg(lit(check).alias("check_name"), count.alias("n_findings"))
        for check, count in finding_counts.items()
    )
    return summary_df.select(
        "check_name",
        lit(results["duplicates"].first().n_rows).cast("bigint").alias("n_rows"),
        "n_findings",
        ((col("n_findings") > 0) & ~col("check_name").isin("types", "outliers")).alias(
            "action_needed"
        ),
    )
