"""Tests for code paths that only large or skewed inputs reach, triggered here with low thresholds."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tripwise.concurrency import run_concurrently
from tripwise.operators.distributions import describe, histogram, value_counts
from tripwise.operators.joins import salted_join, salt_skewed_keys
from tripwise.operators.ordering import with_position, with_running_total
from tripwise.plans import assessment
from tripwise.plans.dataset import Dataset
from tripwise.schema import POST_DEPARTURE_COLUMNS
from tripwise.sources.storage import exists, materialize, materialize_and_clean_up
from tripwise.sources.tables import create_local_table

pytestmark = pytest.mark.usefixtures("many_partitions")


def skewed_rows(spark):
    """Build a DataFrame in which a third of the rows have a null key and another third share one hot key."""
    key = when(col("id") % 3 == 1, 1).when(col("id") % 3 == 2, col("id"))
    return spark.range(3000).withColumn("key", key)


def test_positions_and_running_totals_continue_across_partitions(spark):
    df = skewed_rows(spark).withColumn("weight", col("id") % 5)
    sorted_rows = df.orderBy("key", "id").collect()
    indexed_df = with_position(df, "key", "id")
    assert {row.id: row.position for row in indexed_df.collect()} == {
        row.id: n for n, row in enumerate(sorted_rows)
    }
    totals = {
        row.id: row.running_total
        for row in with_running_total(df, "weight", "key", "id").collect()
    }
    assert [totals[row.id] for row in sorted_rows] == list(
        accumulate(row.weight for row in sorted_rows)
    )
    assert with_position(df.limit(0), "id").count() == 0


def test_salting_splits_hot_keys(spark):
    df = skewed_rows(spark)
    salted_df, _ = salt_skewed_keys(
        df, df.groupBy("key").count(), ["key"], "count", "id", rows_per_slice=100
    )
    assert salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 150


@pytest.mark.parametrize("rows_per_slice", [100, 10_000])
def test_salted_join_does_not_drop_or_duplicate_rows(spark, rows_per_slice):
    df = skewed_rows(spark)
    joined = salted_join(
        df, df.groupBy("key").count(), ["key"], "count", "id", rows_per_slice
    ).collect()
    key_counts = Counter(row.key for row in df.collect())
    assert sorted(row.id for row in joined) == list(range(3000))
    assert all(row["count"] == key_counts[row.key] for row in joined)


@pytest.mark.parametrize("one_task_values", [10, 1_000_000])
def test_summary_statistics_match_numpy(spark, one_task_values):
    rng = random.Random(1)
    rows = [
        (1e9 + rng.random(), rng.choice([3.0, 3.0, rng.gauss(0, 9), None]), 0.1, None)
        for _ in range(2002)
    ]
    df = create_local_table(
        spark, rows, "unique double, hot double, constant double, empty double"
    )
    histogram_df = histogram(value_counts(df, df.columns, "double"), one_task_values)
    stats = {row.column_name: row for row in describe(histogram_df).collect()}
    for index, name in enumerate(["unique", "hot"]):
        values, row = (
            np.array([row[index] for row in rows if row[index] is not None]),
            stats[name],
        )
        assert [row.q1, row.median_value, row.q3] == pytest.approx(
            np.quantile(values, [0.25, 0.5, 0.75]), rel=1e-15
        )
        assert (row.mean_value, row.squares) == pytest.approx(
            (values.mean(), values.var() * len(values))
        )
    assert (stats["constant"].mean_value, stats["constant"].squares) == (0.1, 0)
    assert (
        stats["empty"].n_values,
        stats["empty"].n_missing,
        stats["empty"].median_value,
    ) == (0, 2002, None)


def test_date_filters_and_column_pruning_are_pushed_down(spark, small_dir, capsys):
    assessment.error_table(spark, small_dir).explain("formatted")
    plan = capsys.readouterr().out
    assert any(
        "PushedFilters" in line and "GreaterThanOrEqual(fl_date," in line
        for line in plan.splitlines()
    )
    assert not any(f",{name}:" in plan for name in POST_DEPARTURE_COLUMNS)
    assert "SortAggregate" not in plan and "NestedLoop" not in plan


def test_intermediate_tables_are_written_to_checkpoint_dir(spark, small_dir):
    files = Dataset(spark, small_dir).split.inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_materialize_and_clean_up_deletes_only_its_own_intermediates(spark):
    source_df = materialize(spark.range(10))
    intermediates = []

    def build():
        intermediates.extend(
            run_concurrently(spark, [lambda: materialize(source_df.filter("id < 5"))])
        )
        return intermediates[0].filter("id > 1")

    result_df = materialize_and_clean_up(build)
    assert (source_df.count(), result_df.count()) == (10, 3)
    assert not any(exists(spark, file) for file in intermediates[0].inputFiles())
