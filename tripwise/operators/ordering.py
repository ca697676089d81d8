"""Ranks, row positions and running totals.

Each window partition is processed by a single task, which is fine for small, aggregated reports.
Flight-level data is instead range-partitioned into evenly sized partitions regardless of skew,
and each partition is offset by the total of the preceding ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tripwise.sources.storage import materialize
from tripwise.sources.tables import create_local_table


def report_rank(*order: Column | str, within: Sequence[str] = ()) -> Column:
    """Return 1-based row numbers for an aggregated report. The ordering must have no ties."""
    return row_number().over(Window.partitionBy(*within).orderBy(*order))


def with_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``position``, the 0-based row index in sort order. The ordering must have no ties."""
    partitioned_df = _sorted_ranges(df, order, weight=lit(1))
    position = col("_range_offset") + col("_sequence") - col("_first_sequence")
    return partitioned_df.select(*df.columns, position.alias("position"))


def with_running_total(df: DataFrame, weight: str, *order: Column | str) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``. The ordering must have no ties."""
    partitioned_df = _sorted_ranges(df, order, weight=col(weight))
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_sequence")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.select(
        *df.columns,
        (col("_range_offset") + F.sum(weight).over(running_window)).alias(
            "running_total"
        ),
    )


def _sorted_ranges(
    df: DataFrame, order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Range-partition and sort rows, adding a partition ID, sequence number and the total weight of earlier partitions.

    The partitions are materialized because their bounds are sampled and would change on recomputation.
    Only one row per shuffle partition is collected and broadcast.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": spark_partition_id(), "_sequence": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted(
        partitioned_df.groupBy("_range")
        .agg(F.min("_sequence"), F.sum(weight))
        .collect()
    )
    offsets = accumulate(
        (total_weight for _, _, total_weight in partition_stats), initial=0
    )
    offsets_df = create_local_table(
        df.sparkSession,
        [
            (partition_id, first_sequence, offset)
            for (partition_id, first_sequence, _), offset in zip(
                partition_stats, offsets
            )
        ],
        "_range int, _first_sequence bigint, _range_offset bigint",
    )
    return partitioned_df.join(broadcast(offsets_df), "_range")
