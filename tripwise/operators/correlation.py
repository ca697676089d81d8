"""Correlation of raw columns with arrival delay, showing why post-departure columns are excluded as target leakage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    covar_pop,
    inline,
    isnotnull,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from tripwise.functions.numbers import is_finite
from tripwise.operators.reshape import union_all
from tripwise.schema import EXPORT_TYPES, POST_DEPARTURE_COLUMNS, SCHEDULE_COLUMNS

_MEASURE_COLUMNS = tuple(
    name
    for name in (*POST_DEPARTURE_COLUMNS, *SCHEDULE_COLUMNS)
    if EXPORT_TYPES[name] != "string"
)
# An aggregate over more columns is too wide for whole-stage code generation. Each scan reads only
# its own columns and the delay, so several narrow scans cost little more than one wide one.
_COLUMNS_PER_SCAN = 5


def delay_correlations(raw_df: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each numeric column with ``arr_delay``, over rows where both are finite."""
    columns = [name for name in _MEASURE_COLUMNS if name in raw_df.columns]
    finite_values = (
        when(is_finite(col(name).cast("double")), col(name)).alias(name)
        for name in columns
    )
    pairs_df = raw_df.filter(is_finite("arr_delay")).select("arr_delay", *finite_values)
    batches = (
        columns[start : start + _COLUMNS_PER_SCAN]
        for start in range(0, len(columns), _COLUMNS_PER_SCAN)
    )
    results_df = union_all(
        pairs_df.agg(array(*map(_safe_correlation, batch)).alias("lines"))
        for batch in batches
    )
    return results_df.select(inline("lines"))


def _safe_correlation(name: str) -> Column:
    """Build a struct with the column's correlation with ``arr_delay``.

    The correlation is null if either column is constant, where ``corr`` would divide by zero or by rounding error.
    """
    delay = when(isnotnull(name), col("arr_delay"))
    both_vary = (F.min(name) < F.max(name)) & (F.min(delay) < F.max(delay))
    stddev_product = when(both_vary, stddev_pop(name) * stddev_pop(delay))
    return struct(
        lit(name).alias("column_name"),
        lit(name in POST_DEPARTURE_COLUMNS).alias("is_forbidden"),
        count(name).alias("n_pairs"),
        try_divide(covar_pop(name, delay), stddev_product).alias("correlation"),
    )
