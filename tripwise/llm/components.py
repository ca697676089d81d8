"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step needs only the minimum neighbour of each node, which is aggregated map-side, and the join
back to the edges is salted to handle skew from high-degree nodes. The edge count never grows, and
the number of steps is logarithmic in practice, even for long chains.
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    when,
)

from tripwise.operators.joins import salted_join
from tripwise.sources.storage import materialize_with_metrics


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    Args:
        raw_edges: A two-column edge list. Direction, duplicates, self-loops and edges with a null endpoint are ignored.
    """
    src, dst = (col(name) for name in raw_edges.columns)
    edges, _ = _materialize_edges(
        raw_edges.filter(src != dst),
        greatest(src, dst),
        least(src, dst),
        moved=lit(True),
    )
    steps = cycle((_large_star, _small_star))
    unchanged_steps = 0
    while unchanged_steps < 2:
        edges, any_moved = next(steps)(edges)
        unchanged_steps = 0 if any_moved else unchanged_steps + 1
    return edges.select(col("high").alias("node"), col("low").alias("root"))


def _large_star(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Connect each node's larger neighbours to its minimum neighbour, if that is smaller than the node."""
    endpoints = edges.select(explode(array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("smallest"), count("*").alias("degree")
    )
    joined = salted_join(
        edges,
        nodes.withColumnRenamed("node", "low"),
        ["low"],
        size="degree",
        spread_by="high",
    )
    return _materialize_edges(
        joined, col("high"), col("smallest"), moved=col("smallest") != col("low")
    )


def _small_star(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    nodes = edges.groupBy("high").agg(
        F.min("low").alias("smallest"), count("*").alias("degree")
    )
    joined = salted_join(edges, nodes, ["high"], size="degree", spread_by="low")
    moved = col("smallest") != col("low")
    return _materialize_edges(
        joined, when(moved, col("low")).otherwise(col("high")), col("smallest"), moved
    )


def _materialize_edges(
    df: DataFrame, high: Column, low: Column, moved: Column
) -> tuple[DataFrame, bool]:
    edges = df.select(high.alias("high"), low.alias("low"), moved.alias("moved"))
    distinct_edges = edges.groupBy("high", "low").agg(bool_or("moved").alias("moved"))
    stored_df, metrics = materialize_with_metrics(
        distinct_edges, any_moved=bool_or("moved")
    )
    return stored_df.drop("moved"), bool(metrics["any_moved"])
