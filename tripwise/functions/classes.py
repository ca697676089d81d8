"""Column expressions for the three delay classes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, array_position, get, greatest, lit, when

from tripwise.config import Config
from tripwise.schema import CLASS_NAMES


def delay_class(minutes: Column, config: Config) -> Column:
    """Label a delay: 0 below the minor threshold, 1 up to and including the major one, 2 above it. Nulls propagate."""
    return (
        when(minutes < config.minor_delay, 0)
        .when(minutes <= config.major_delay, 1)
        .when(minutes.isNotNull(), 2)
    )


def class_name(class_index: Column | str) -> Column:
    """Map a class index to its name."""
    return get(lit(list(CLASS_NAMES)), class_index)


def argmax_class(scores: Sequence[Column | str]) -> Column:
    """Return the highest-scoring class, breaking ties by lowest class index. Null scores are ignored."""
    return (array_position(array(*scores), greatest(*scores)) - 1).cast("int")
