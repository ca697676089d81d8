"""Exact, reproducible row caps for trial runs.

Sampling orders the rows by a seeded hash of ``row_id`` and takes the first ones. To avoid sorting the
whole input for a small sample, one pass counts the hashes in geometrically growing buckets. The counts
determine exactly which buckets contain the sample, and only those buckets are sorted.

All data collected or broadcast here has one row per calendar day.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Mapping, Sequence
from datetime import date
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, log2, row_number

from tripwise.config import CAP_METHODS
from tripwise.functions.dates import date_literal
from tripwise.functions.draws import uniform
from tripwise.operators.ordering import with_position
from tripwise.sources.storage import SINGLE_TASK_MAX_ROWS, materialize
from tripwise.sources.tables import create_local_table

log = logging.getLogger(__name__)

DayCounts = Mapping[date, int]

_BANDS_PER_DOUBLING = 4


def count_rows_per_day(df: DataFrame) -> DayCounts:
    """Return the row count for each day, in date order."""
    return dict(sorted(df.groupBy("fl_date").count().collect()))


def proportional_quotas(day_counts: DayCounts, cap: int) -> DayCounts:
    """Allocate the cap proportionally across days, rounding half to even. The total can differ slightly from the cap."""
    n_rows = sum(day_counts.values())
    quotas = {
        day: round(Fraction(min(cap, n_rows) * n, n_rows))
        for day, n in day_counts.items()
    }
    return {day: quota for day, quota in quotas.items() if quota}


def oldest_quotas(day_counts: DayCounts, cap: int) -> DayCounts:
    """Allocate the cap to the earliest days first. The last included day may be partial."""
    offsets = accumulate(day_counts.values(), initial=0)
    return {
        day: min(n, cap - offset)
        for (day, n), offset in zip(day_counts.items(), offsets)
        if offset < cap
    }


def cap_rows(
    df: DataFrame, day_counts: DayCounts, cap: int | None, method: str, seed: int
) -> DataFrame:
    """Downsample prepared rows to a cap, given their ``count_rows_per_day``. Input within the cap is unchanged.

    Logs a warning if entire days are dropped.

    Methods:
        stratified_by_day: the same fraction of every day, which preserves seasonality and the test period.
        oldest: the earliest rows, with ties broken by ``row_id``.
        random: a simple random sample, which may miss low-volume days.
    """
    if method not in CAP_METHODS:
        raise ValueError(f"Unknown cap method {method!r}; choose one of {CAP_METHODS}.")
    if cap is None or sum(day_counts.values()) <= cap:
        return df
    if method == "random":
        capped_df = _sample_by_stratum(
            df, day_counts, [(day, 0, cap) for day in day_counts], seed
        )
        quotas = count_rows_per_day(capped_df)
    elif method == "oldest":
        quotas = oldest_quotas(day_counts, cap)
        capped_df = _take_oldest_rows(df, quotas)
    else:
        quotas = proportional_quotas(day_counts, cap)
        capped_df = _sample_by_stratum(
            df,
            day_counts,
            [(day, day.toordinal(), quota) for day, quota in quotas.items()],
            seed,
        )
    log.info(
        "The %s cap keeps %d of %d rows.",
        method,
        sum(quotas.values()),
        sum(day_counts.values()),
    )
    if n_dropped_days := len(day_counts) - len(quotas):
        log.warning(
            "The %s cap loses %d of %d whole days.",
            method,
            n_dropped_days,
            len(day_counts),
        )
    return capped_df


def with_position_in_stratum(
    df: DataFrame, stratum: str, *order: str, largest: int | None = None
) -> DataFrame:
    """Add ``position``, the zero-based row number within a stratum (a day or group of days) of any size.

    If the ``largest`` stratum is known to fit in one task, a window function is used to avoid a range sort.
    """
    if largest is not None and largest <= SINGLE_TASK_MAX_ROWS:
        return df.withColumn(
            "position",
            row_number().over(Window.partitionBy(stratum).orderBy(*order)) - 1,
        )
    ranked_df = with_position(df, stratum, *order)
    offsets_df = ranked_df.groupBy(stratum).agg(F.min("position").alias("_start"))
    position = col("position") - col("_start")
    return ranked_df.join(broadcast(offsets_df), stratum).select(
        *df.columns, position.alias("position")
    )


def _take_oldest_rows(df: DataFrame, quotas: DayCounts) -> DataFrame:
    """Select the oldest rows. Earlier days are kept in full, so only the last included day's row IDs are sorted."""
    if not quotas:
        return df.limit(0)
    last_day = max(quotas)
    is_last_day = col("fl_date") == date_literal(last_day)
    ids_df = with_position(df.filter(is_last_day).select("row_id"), "row_id")
    last_id = ids_df.filter(col("position") == quotas[last_day] - 1).first().row_id
    return df.filter(
        (col("fl_date") < date_literal(last_day))
        | (is_last_day & (col("row_id") <= last_id))
    )


def _sample_by_stratum(
    df: DataFrame,
    day_counts: DayCounts,
    strata: Sequence[tuple[date, int, int]],
    seed: int,
) -> DataFrame:
    """Sample without replacement, given a (day, stratum, stratum quota) tuple for each day."""
    sample_key = uniform("cap", seed, "row_id")
    strata_df = create_local_table(
        df.sparkSession, strata, "fl_date date, _stratum int, _quota bigint"
    )
    candidates_df = df.join(broadcast(strata_df), "fl_date").withColumn(
        "_draw", sample_key
    )
    stratum_sizes = Counter()
    for day, stratum, _ in strata:
        stratum_sizes[stratum] += day_counts[day]
    if (
        max_stratum_size := max(stratum_sizes.values(), default=0)
    ) > SINGLE_TASK_MAX_ROWS:
        # Materialize first, because a range sort reads its input twice.
        candidates_df = materialize(_prune_candidates(candidates_df))
    ranked_df = with_position_in_stratum(
        candidates_df, "_stratum", "_draw", "row_id", largest=max_stratum_size
    )
    return ranked_df.filter(col("position") < col("_quota")).select(df.columns)


def _prune_candidates(candidates_df: DataFrame) -> DataFrame:
    """Keep only the rows in the hash buckets needed to fill each stratum's quota."""
    bucketed_df = candidates_df.withColumn(
        "_band", ceil(log2("_draw") * _BANDS_PER_DOUBLING)
    )
    n_preceding_rows = F.sum("count").over(
        Window.partitionBy("_stratum").orderBy("_band")
    ) - col("count")
    cutoffs_df = (
        bucketed_df.groupBy("_stratum", "_quota", "_band")
        .count()
        .withColumn("_is_needed", n_preceding_rows < col("_quota"))
        .filter("_is_needed")
        .groupBy("_stratum")
        .agg(F.max("_band").alias("_last_band"))
    )
    return bucketed_df.join(broadcast(cutoffs_df), "_stratum").filter(
        col("_band") <= col("_last_band")
    )
