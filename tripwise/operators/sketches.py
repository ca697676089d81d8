"""Approximate aggregations using mergeable sketches, for when exact results need too large a shuffle.

Each task reduces its rows to a fixed-size sketch, so shuffle size does not grow with
cardinality.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from tripwise.config import MAX_VOCABULARY
from tripwise.functions.draws import uniform
from tripwise.functions.numbers import sum_counts
from tripwise.operators import overlap
from tripwise.operators.audit import is_out_of_range, with_iqr_fences
from tripwise.operators.duplicates import record_columns
from tripwise.operators.features import VECTOR_COLUMNS, top_categories
from tripwise.operators.ordering import report_rank
from tripwise.operators.split import SPLITS
from tripwise.schema import NUMERIC_COLUMNS
from tripwise.sources.storage import materialize
from tripwise.sources.tables import computed_report, create_local_table

# Theta sketches retain 2**16 hashes: distinct counts are exact up to that size and within about 0.4% above it.
_LOG2_HASHES = 16
# Maximum rank error of an approximate quantile, as a fraction of the value count.
_RANK_ERROR = 0.0002
# Hash buckets per column for the first pass of category counting.
_CODE_BUCKETS = 2**16
_MERGE_TASKS = 64


def _merge_bucket() -> Column:
    """Return the grouping key for a two-stage merge, so no task receives a sketch from every input partition."""
    return (spark_partition_id() % _MERGE_TASKS).alias("merge_task")


def _distinct_sketch(fingerprint: Column) -> Column:
    return theta_sketch_agg(fingerprint, _LOG2_HASHES)


def _merge_sketches(sketch_column: str) -> Column:
    return theta_union_agg(sketch_column, _LOG2_HASHES)


def column_profile(df: DataFrame) -> DataFrame:
    """Return exact non-null counts and approximate distinct counts for each column and for ``whole_row``."""
    columns = record_columns(df)
    # xxhash64 skips nulls, so include null flags to distinguish rows with nulls in different columns.
    row_hash = xxhash64(*columns, *map(isnull, columns)).alias("whole_row")
    hashes_df = df.select(
        *(when(isnotnull(name), xxhash64(name)).alias(name) for name in columns),
        row_hash,
    )
    sketches_df = hashes_df.groupBy(_merge_bucket()).agg(
        *(
            struct(
                count(name).alias("n"), _distinct_sketch(col(name)).alias("sketch")
            ).alias(name)
            for name in hashes_df.columns
        )
    )
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            sum_counts(f"{name}.n").alias("n_values"),
            theta_sketch_estimate(_merge_sketches(f"{name}.sketch")).alias(
                "approx_unique"
            ),
        )
        for name in hashes_df.columns
    ]
    return sketches_df.agg(array(*column_stats).alias("lines")).select(inline("lines"))


def outlier_fences(df: DataFrame) -> DataFrame:
    """Estimate quartiles and IQR fences per numeric feature, with exact counts of values outside the fences.

    Uses ``approxQuantile`` for its tree aggregation; ``approx_percentile`` would send all summaries to one task.
    """
    estimates = df.approxQuantile(list(NUMERIC_COLUMNS), [0.25, 0.5, 0.75], _RANK_ERROR)
    quartiles = [
        (name, *(values or [None] * 3))
        for name, values in zip(NUMERIC_COLUMNS, estimates)
    ]
    schema = "column_name string, q1 double, median_value double, q3 double"
    fences_df = with_iqr_fences(create_local_table(df.sparkSession, quartiles, schema))
    column_stats = [
        struct(
            lit(row.column_name).alias("column_name"),
            count(row.column_name).alias("n_values"),
            *(
                lit(row[name]).cast("double").alias(name)
                for name in fences_df.columns[1:]
            ),
            count_if(
                is_out_of_range(col(row.column_name), row.lower_fence, row.upper_fence)
            ).alias("n_outliers"),
        )
        for row in fences_df.collect()
    ]
    return df.agg(array(*column_stats).alias("lines")).select(inline("lines"))


def vocabulary(df: DataFrame, vocabulary_sizes: Mapping[str, int]) -> DataFrame:
    """Return the most frequent categories with counts. Only categories in under 0.1% of rows can be missed.

    The first pass counts values in a fixed number of hash buckets. A bucket's count is an upper bound
    for each of its categories, so the second pass counts only categories in the top 1,000 buckets.
    """
    unpivoted_df = (
        materialize(df.select(*vocabulary_sizes))
        .unpivot([], list(vocabulary_sizes), "column_name", "value")
        .dropna()
    )
    bucket_keys = ["column_name", "bucket"]
    hashed_df = unpivoted_df.withColumn(
        "bucket", pmod(xxhash64("value"), lit(_CODE_BUCKETS))
    )
    rank = report_rank(desc("count"), "bucket", within=["column_name"])
    top_buckets_df = (
        hashed_df.groupBy(bucket_keys)
        .count()
        .withColumn("rank", rank)
        .filter(col("rank") <= MAX_VOCABULARY)
    )
    counts_df = (
        hashed_df.join(broadcast(top_buckets_df), bucket_keys, "semi")
        .groupBy("column_name", "value")
        .count()
    )
    top_categories_df = top_categories(
        counts_df.withColumnRenamed("count", "n"), vocabulary_sizes
    )
    return top_categories_df.select(
        "column_name",
        "category_rank",
        "category",
        col("n_flights").alias("approx_flights"),
    )


def collisions(matrix_df: DataFrame, seed: int) -> DataFrame:
    """Estimate distinct feature vectors per split and the percentage of test vectors also in train.

    Returns one row. The percentage is computed on a hash sample sized to the test sketch. Both splits
    use the same sampling threshold, so the error does not depend on how much larger the training set is.
    """
    split_filters = {split: col("side") == split for split in SPLITS}
    sketches_df = matrix_df.groupBy(_merge_bucket()).agg(
        *(count_if(split_filters[split]).alias(f"n_{split}_rows") for split in SPLITS),
        *(
            _distinct_sketch(
                when(split_filters[split], xxhash64(*VECTOR_COLUMNS))
            ).alias(split)
            for split in SPLITS
        ),
    )
    estimates_df = computed_report(
        sketches_df.agg(
            *(
                sum_counts(f"n_{split}_rows").alias(f"n_{split}_rows")
                for split in SPLITS
            ),
            *(
                theta_sketch_estimate(_merge_sketches(split)).alias(
                    f"approx_{split}_vectors"
                )
                for split in SPLITS
            ),
        )
    )
    n_test_vectors = estimates_df.first().approx_test_vectors
    sample_df = matrix_df.filter(
        uniform("collisions", seed, *VECTOR_COLUMNS) * n_test_vectors <= 2**_LOG2_HASHES
    )
    return estimates_df.withColumn(
        "approx_vector_percent",
        overlap.collisions(sample_df).select("vector_percent").scalar(),
    )
