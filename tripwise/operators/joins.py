"""Join per-group results back to their rows, using key salting to handle data skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tripwise.sources.storage import is_materialized, materialize_with_metrics

ROWS_PER_SALT_BUCKET = 250_000
_MAX_SKEWED_KEYS = 10_000


def salt_skewed_keys(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: str,
    rows_per_slice: int,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both DataFrames so that no (key, salt) bucket greatly exceeds the target size.

    Args:
        df: The large side of the join. Rows with a skewed key are distributed across several salt buckets.
        groups_df: One row per key, replicated for each of the key's salt values. It is materialized first,
            so a later join broadcasts it only if its actual size allows.
        keys: The join key columns, present on both sides.
        size: The column of ``groups_df`` that holds each key's row count in ``df``.
        spread_by: The column of ``df`` hashed to compute the salt. It must vary within a key.
        rows_per_slice: Target rows per salt bucket. On very large inputs it is raised to 1/10,000 of all
            rows, so the broadcast list of skewed keys never exceeds 10,000 entries.
    """
    if is_materialized(groups_df):
        size_stats = groups_df.agg(
            F.max(size).alias("largest"), F.sum(size).alias("total")
        ).first()
    else:
        groups_df, size_stats = materialize_with_metrics(
            groups_df, largest=F.max(size), total=F.sum(size)
        )
    bucket_size = max(rows_per_slice, (size_stats["total"] or 0) // _MAX_SKEWED_KEYS)
    if (size_stats["largest"] or 0) <= bucket_size:
        return df.withColumn("salt", lit(0)), groups_df.withColumn("salt", lit(0))

    n_buckets = greatest(ceil(col(size) / bucket_size), lit(1))
    skewed_keys_df = groups_df.filter(n_buckets > 1).select(
        *keys, n_buckets.alias("_slices")
    )
    salt = pmod(xxhash64(spread_by), coalesce("_slices", lit(1)))
    salted_df = (
        _null_safe_join(df, broadcast(skewed_keys_df), keys, "left")
        .withColumn("salt", salt)
        .drop("_slices")
    )
    return salted_df, groups_df.withColumn(
        "salt", explode(sequence(lit(0), n_buckets - 1))
    )


def salted_join(
    df: DataFrame,
    groups_df: DataFrame,
    keys: Sequence[str],
    size: str,
    spread_by: str,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner-join ``df`` to a table with one row per key, after ``salt_skewed_keys``. Null keys match each other."""
    df, groups_df = salt_skewed_keys(
        df, groups_df, keys, size, spread_by, rows_per_slice
    )
    return _null_safe_join(df, groups_df, [*keys, "salt"], "inner").drop("salt")


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())
