"""Deterministic pseudo-random values derived from a row's key.

``rand(seed)`` depends on partitioning and row order, and may change when a failed task is
retried. A seeded hash of the key gives each row the same value on every run and on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

_MANTISSA_BITS = 53


def shuffle_key(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random long. Different namespaces give independent values, even with the same seed."""
    return xxhash64(lit(f"{namespace}:{seed}"), *key_cols)


def uniform(namespace: str, seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudo-random double in the interval (0, 1]."""
    bits = shiftrightunsigned(
        shuffle_key(namespace, seed, *key_cols), 64 - _MANTISSA_BITS
    )
    return (bits + 1) / float(2**_MANTISSA_BITS)
