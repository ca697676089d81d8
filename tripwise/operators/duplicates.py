"""Detect and remove exact duplicates: rows that match on every column except ``row_id``.

Deduplication uses a hash aggregate. Partial aggregation runs before the shuffle, so even a heavily
duplicated record shuffles only one row per input partition.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tripwise.config import Config
from tripwise.functions.numbers import sum_counts, percent
from tripwise.operators.joins import salted_join
from tripwise.operators.prepare import DERIVED_COLUMNS, with_derived_columns


def record_columns(df: DataFrame) -> list[str]:
    """Return all column names except ``row_id``."""
    return [name for name in df.columns if name != "row_id"]


def _shuffle_column_order(df: DataFrame) -> list[str]:
    """Order ``record_columns`` for shuffle compression: numeric columns last, alternating doubles and integers.

    A shuffled row stores each number in eight bytes. A round double uses only the last bytes and a small
    integer only the first, so interleaving them produces a few long runs of zeros instead of many short ones.
    """
    # Reversing puts an export's empty trailing column next to the row header, which is also nearly constant.
    names = record_columns(df)[::-1]
    dtypes = dict(df.dtypes)
    double_columns = [name for name in names if dtypes[name] == "double"]
    integer_columns = [name for name in names if dtypes[name] in ("int", "bigint")]
    numeric_columns = [
        name
        for pair in zip_longest(double_columns, integer_columns)
        for name in pair
        if name is not None
    ]
    return [*(name for name in names if name not in numeric_columns), *numeric_columns]


def distinct_records(df: DataFrame) -> DataFrame:
    """Return each distinct record's source columns, ``n_copies`` and, if present, its lowest ``row_id``.

    Derived columns do not affect uniqueness, so they are dropped before the shuffle.
    """
    source_df = df.drop(*DERIVED_COLUMNS)
    row_id_aggs = [F.min("row_id").alias("row_id")] if "row_id" in df.columns else []
    distinct_df = source_df.groupBy(_shuffle_column_order(source_df)).agg(
        *row_id_aggs, count("*").alias("n_copies")
    )
    return distinct_df.select(*source_df.columns, "n_copies")


def deduplicate(df: DataFrame, config: Config) -> DataFrame:
    """Remove exact duplicates and recompute the derived columns."""
    return with_derived_columns(distinct_records(df), config)


def duplicate_summary(distinct_df: DataFrame) -> DataFrame:
    """Summarize duplicate counts from ``distinct_records`` in one row. Three copies count as two duplicates."""
    counts_df = distinct_df.agg(
        sum_counts("n_copies").alias("n_rows"), count("*").alias("n_distinct")
    )
    n_duplicates = col("n_rows") - col("n_distinct")
    return counts_df.withColumns(
        {
            "n_duplicates": n_duplicates,
            "duplicate_percent": percent(n_duplicates, "n_rows", 3),
        }
    )


def removed_duplicates(df: DataFrame) -> DataFrame:
    """Return the rows that ``deduplicate`` removes, each with the ID of the retained row."""
    duplicated_df = (
        distinct_records(df)
        .filter(col("n_copies") > 1)
        .withColumnRenamed("row_id", "kept_row_id")
    )
    join_keys = record_columns(df.drop(*DERIVED_COLUMNS))
    matched_df = salted_join(
        df, duplicated_df, join_keys, size="n_copies", spread_by="row_id"
    )
    return matched_df.filter(col("row_id") != col("kept_row_id")).select(
        "row_id", "kept_row_id", "fl_date", "n_copies"
    )
