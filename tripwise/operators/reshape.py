"""Helpers for unpivoting columns into rows, so all columns share a single scan and shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    create_map,
    inline,
    lit,
    struct,
    try_element_at,
)

from tripwise.exceptions import InputError


def stack_rows(
    df: DataFrame, projections: Iterable[Mapping[str, Column]], keep: Sequence[str] = ()
) -> DataFrame:
    """Expand each input row into one row per projection. All projections must define the same columns."""
    structs = [
        struct(*(expr.alias(name) for name, expr in projection.items()))
        for projection in projections
    ]
    return df.select(*keep, inline(array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row so every column forms a group after unpivoting, even if it has no values."""
    return df.unionByName(
        df.sparkSession.range(0, 1, numPartitions=1).drop("id"),
        allowMissingColumns=True,
    )


def lookup(key_column: str, mapping: Mapping[object, object]) -> Column:
    """Look up a column's value in a small Python mapping, returning null for missing keys."""
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)),
        col(key_column),
    )


def merge_min_group_sizes(
    defaults: Mapping[str, int], overrides: Mapping[str, int]
) -> dict[str, int]:
    """Apply overrides to a report's default minimum group sizes, rejecting unknown dimensions."""
    if unknown := sorted(overrides.keys() - defaults.keys()):
        raise InputError(
            f"The report has no groups by {unknown}; it has {list(defaults)}."
        )
    return {**defaults, **overrides}


def explode_dimensions(
    df: DataFrame, dimensions: Iterable[str], keep: Sequence[str]
) -> DataFrame:
    """Expand each row into one row per ``dimension`` with a non-null ``group_value``.

    The special dimension 'all' puts every row in a single group.
    """
    projections = [
        {
            "dimension": lit(name),
            "group_value": lit("all") if name == "all" else col(name).cast("string"),
        }
        for name in dimensions
    ]
    return stack_rows(df, projections, keep).filter(col("group_value").isNotNull())


def select_dimension(
    report_df: DataFrame, dimension: str, dtype: str = "string"
) -> DataFrame:
    """Filter a report built on ``explode_dimensions`` to one dimension, renaming ``group_value`` to that dimension."""
    metric_columns = [
        column
        for column in report_df.columns
        if column not in ("dimension", "group_value")
    ]
    return report_df.filter(col("dimension") == dimension).select(
        col("group_value").try_cast(dtype).alias(dimension), *metric_columns
    )
