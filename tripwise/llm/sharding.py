"""Consistent-hash sharding with virtual nodes and bounded loads.

Each shard owns many virtual nodes on a hash ring. A key is assigned to the first node clockwise
from its hash, skipping nodes whose shards are at capacity. This guarantees balanced shards, and
when shards or rows are added, few keys are reassigned other than those that move to new shards.

Rows are sorted by hash once, so the keys of each virtual node form a contiguous range of
positions. Overflow is then resolved from one count per node, regardless of the number of rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence
from itertools import accumulate, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tripwise.llm.documents import document_hash
from tripwise.operators.ordering import with_position
from tripwise.sources.tables import require_columns, create_local_table

MAX_RING_POINTS = 1_000_000
_RING_BITS = 62


class Arc(NamedTuple):
    """A hash range ``[low, high)`` and the shard that owns the virtual node at its end."""

    low: int
    high: int
    shard: int


class _SlotRange(NamedTuple):
    """A contiguous range of row positions mapped to consecutive slots in one shard."""

    low: int
    high: int
    shard: int
    first_slot: int
    hops: int


def build_hash_ring(n_shards: int, virtual_nodes: int) -> list[Arc]:
    """Return the ring's arcs in clockwise order. A shard's virtual nodes do not depend on the shard count."""
    points = sorted(
        (
            int.from_bytes(hashlib.sha256(f"{shard}:{node}".encode()).digest()[:8])
            >> (64 - _RING_BITS),
            shard,
        )
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    points.append((2**_RING_BITS, points[0][1]))
    lower_bounds = [0, *(point for point, _ in points)]
    return [Arc(low, high, shard) for low, (high, shard) in zip(lower_bounds, points)]


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    key: str = "doc_id",
    virtual_nodes: int = 256,
    slack: float = 0.0,
) -> DataFrame:
    """Assign each row to a shard and a slot within that shard.

    Args:
        rows: The input DataFrame. It is materialized once in ring order, so pass only the columns needed downstream.
        n_shards: The number of shards. Shard ids start at 0.
        key: The column hashed to place a row on the ring.
        virtual_nodes: The number of virtual nodes per shard. Higher values reduce overflow.
        slack: Spare capacity as a fraction of the total row count. With 0, shard sizes differ by at
            most one row; higher values keep more rows in their initial shard.

    Returns:
        One row per input row, with ``document``, ``shard``, ``slot`` (contiguous from 0 in each shard)
        and ``hops`` (the number of arcs skipped). Rows with duplicate or null keys start at the same
        ring position and overflow normally, each into a unique slot. Empty input gives an empty result.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ValueError(
            f"The ring needs 1 to {MAX_RING_POINTS} points, and slack must not be negative."
        )
    require_columns(rows, [key], "The table to shard")
    ring_hash = shiftrightunsigned(xxhash64(key), 64 - _RING_BITS)
    hashed = rows.select(ring_hash.alias("hash"), struct("*").alias("document"))
    ordered = with_position(
        hashed.withColumn("tie_break", document_hash()), "hash", "tie_break"
    )

    arcs = build_hash_ring(n_shards, virtual_nodes)
    arc_ranges = [(arc.low, arc.high, arc_index) for arc_index, arc in enumerate(arcs)]
    arc_counts = dict(
        _join_ranges(ordered, "hash", arc_ranges, "arc int")
        .groupBy("arc")
        .count()
        .collect()
    )
    n_rows = sum(arc_counts.values())
    total_capacity = n_rows + math.ceil(slack * n_rows)
    capacities = [
        total_capacity // n_shards + (shard < total_capacity % n_shards)
        for shard in range(n_shards)
    ]
    slot_ranges = _allocate_slots(
        arcs,
        [arc_counts.get(arc_index, 0) for arc_index in range(len(arcs))],
        capacities,
    )

    assigned = _join_ranges(
        ordered, "position", slot_ranges, "shard int, first_slot bigint, hops int"
    )
    slot = col("first_slot") + col("position") - col("low")
    return assigned.select("document", "shard", slot.alias("slot"), "hops")


def _allocate_slots(
    arcs: Sequence[Arc], arc_counts: Sequence[int], capacities: Sequence[int]
) -> list[_SlotRange]:
    """Allocate shard slots in rounds. All rows try their own arc first, so only overflow moves to the next arc."""
    bounds = list(accumulate(arc_counts, initial=0))
    pending = [
        (arc_index, bounds[arc_index], bounds[arc_index + 1])
        for arc_index, n in enumerate(arc_counts)
        if n
    ]
    loads = [0] * len(capacities)
    slot_ranges = []
    for hops in count():
        if not pending:
            break
        overflow = []
        for arc_index, low, high in pending:
            shard = arcs[(arc_index + hops) % len(arcs)].shard
            if n_assigned := min(high - low, capacities[shard] - loads[shard]):
                slot_ranges.append(
                    _SlotRange(low, low + n_assigned, shard, loads[shard], hops)
                )
                loads[shard] += n_assigned
            if low + n_assigned < high:
                overflow.append((arc_index, low + n_assigned, high))
        pending = overflow
    return slot_ranges


def _join_ranges(
    rows: DataFrame, value_col: str, ranges: Sequence[tuple], extra_schema: str
) -> DataFrame:
    """Join each row to the range ``(low, high, ...)`` containing its value, using an equi-join on fixed-width bins."""
    width = max((high for _, high, *_ in ranges), default=0) // max(len(ranges), 1) + 1
    ranges_df = create_local_table(
        rows.sparkSession, ranges, f"low bigint, high bigint, {extra_schema}"
    )
    binned_ranges = ranges_df.withColumn(
        "cell", explode(expr(f"sequence(low div {width}, high div {width})"))
    )
    in_range = (col(value_col) >= col("low")) & (col(value_col) < col("high"))
    return rows.join(
        broadcast(binned_ranges),
        (expr(f"{value_col} div {width}") == col("cell")) & in_range,
    )
