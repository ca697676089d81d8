"""Exact column statistics computed from frequency tables.

The input is scanned once and aggregated to one row per distinct value. Spark's ``percentile`` would
hold all distinct values in a single task's memory. Quantiles are instead derived from running totals,
which stay distributed even for high-cardinality columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    floor,
    get,
    grouping_id,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from tripwise.functions.numbers import sum_counts
from tripwise.operators.ordering import with_running_total
from tripwise.operators.reshape import with_null_row
from tripwise.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tripwise.sources.storage import SINGLE_TASK_MAX_ROWS, materialize_with_metrics

_QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}


def value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str, weight: str | None = None
) -> DataFrame:
    """Return the row count ``n`` per ``column_name`` and ``value``, with values cast to ``data_type``.

    Every column gets a null row, with a count of 0 if necessary, so it always appears in reports.
    ``weight`` names the count column of pre-aggregated input.
    """
    weighted_df = with_null_row(
        df.select(*columns, (col(weight) if weight else lit(1)).alias("_n"))
    )
    values = array(*(col(name).cast(data_type) for name in columns))
    unpivoted_df = weighted_df.select("_n", posexplode(values).alias("place", "value"))
    # Grouping by column index is about three times as fast as grouping by column name.
    counts_df = unpivoted_df.groupBy("place", "value").agg(sum_counts("_n").alias("n"))
    return counts_df.select(
        get(lit(list(columns)), "place").alias("column_name"), "value", "n"
    )


def marginal_counts(
    df: DataFrame,
    columns: Sequence[str],
    weight: str | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return a summary that, weighted by ``count``, preserves the ``value_counts`` of each ``within`` group.

    Columns are counted independently, giving one row per value rather than per combination of values.
    The other columns are null in that row. These placeholder nulls are not missing values, so an extra
    all-null row with a negative count cancels them out.
    """
    row_count = sum_counts(weight) if weight else count("*")
    is_total_row = grouping_id() == 2 ** len(columns) - 1
    grouped = df.groupingSets(
        [*([*within, name] for name in columns), within], *within, *columns
    )
    return grouped.agg(
        when(is_total_row, -row_count * (len(columns) - 1))
        .otherwise(row_count)
        .alias("count")
    )


def numeric_value_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``value_counts`` for the numeric features."""
    return value_counts(df, NUMERIC_COLUMNS, "double", weight)


def categorical_value_counts(df: DataFrame, weight: str | None = None) -> DataFrame:
    """Return ``value_counts`` for the airline and airport columns."""
    return value_counts(df, CATEGORICAL_COLUMNS, "string", weight)


def histogram(
    counts_df: DataFrame, single_task_max_rows: int = SINGLE_TASK_MAX_ROWS
) -> DataFrame:
    """Add cumulative counts to numeric ``value_counts``.

    Adds ``n_below`` (rows with a smaller value) and the column's ``n_values`` and ``mean_value``.
    Uses a per-column window for up to ``single_task_max_rows`` distinct values, and a range sort above that.
    """
    counts_df, metrics = materialize_with_metrics(counts_df)
    counts_df = counts_df.withColumn(
        "_n", when(col("value").isNotNull(), col("n")).otherwise(0)
    )
    n_values = F.sum("_n")
    value_sum = F.sum(col("value") * col("_n"))

    if metrics["n_rows"] <= single_task_max_rows:
        running_window = Window.partitionBy("column_name").orderBy("value")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cumulative_df = counts_df.coalesce(1).withColumns(
            {
                "_through": n_values.over(running_window),
                "n_values": n_values.over(full_window),
                "_sum": value_sum.over(full_window),
            }
        )
    else:
        running_df = with_running_total(counts_df, "_n", "column_name", "value")
        totals_df = counts_df.groupBy("column_name").agg(
            n_values.alias("n_values"), value_sum.alias("_sum")
        )
        column_offset = F.sum("n_values").over(Window.orderBy("column_name")) - col(
            "n_values"
        )
        cumulative_df = running_df.join(
            broadcast(totals_df.withColumn("_start", column_offset)), "column_name"
        )
        cumulative_df = cumulative_df.withColumn(
            "_through", col("running_total") - col("_start")
        )

    return cumulative_df.select(
        "column_name",
        "value",
        "n",
        (col("_through") - col("_n")).alias("n_below"),
        "n_values",
        try_divide("_sum", "n_values").alias("mean_value"),
    )


def describe(histogram_df: DataFrame) -> DataFrame:
    """Compute per-column counts, min, max, mean, exact quartiles and sum of squared deviations from a ``histogram``."""
    value = col("value")
    sum_of_squares = F.sum(col("n") * (value - col("mean_value")) ** 2)
    return histogram_df.groupBy("column_name").agg(
        F.max("n_values").alias("n_values"),
        sum_counts("n", value.isNull()).alias("n_missing"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        # Rounding error must not give a constant column a tiny standard deviation, which scaling would divide by.
        when(F.min(value) == F.max(value), F.min(value))
        .otherwise(F.max("mean_value"))
        .alias("mean_value"),
        when(F.min(value) == F.max(value), 0.0)
        .otherwise(sum_of_squares)
        .alias("squares"),
        *(
            _quantile(probability).alias(name)
            for name, probability in _QUARTILES.items()
        ),
    )


def _quantile(probability: float) -> Column:
    """Linearly interpolate between the sorted values on either side of position ``probability * (n - 1)``."""
    position = (col("n_values") - 1) * probability
    lower = F.max(when(col("n_below") <= floor(position), col("value")))
    upper = F.max(when(col("n_below") <= ceil(position), col("value")))
    return when(lower == upper, lower).otherwise(
        lower + (upper - lower) * F.max(position % 1)
    )


def sample_stddev(sum_of_squares: Column, n_values: Column) -> Column:
    """Return the sample standard deviation (divisor n - 1), or null for fewer than two values."""
    return when(n_values > 1, sqrt(sum_of_squares / (n_values - 1)))
