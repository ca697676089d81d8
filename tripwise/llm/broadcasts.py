"""Size-aware broadcasting of intermediate results, to avoid shuffling document text in joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tripwise.sources.storage import materialize_with_metrics

MAX_BROADCAST_BYTES = 64 << 20
_FIXED_BYTES_PER_ROW = 160


def materialize_and_check_size(
    rows: DataFrame, variable_bytes: Column
) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast.

    ``variable_bytes`` is the per-row size of the variable-length columns.
    """
    stored_df, metrics = materialize_with_metrics(rows, n_bytes=F.sum(variable_bytes))
    return (
        stored_df,
        (metrics["n_bytes"] or 0) + _FIXED_BYTES_PER_ROW * metrics["n_rows"]
        <= MAX_BROADCAST_BYTES,
    )


def broadcast_if_small(rows: DataFrame, variable_bytes: Column) -> DataFrame:
    """Materialize the DataFrame and add a broadcast hint if it fits within the size limit."""
    stored_df, is_small = materialize_and_check_size(rows, variable_bytes)
    return broadcast(stored_df) if is_small else stored_df
