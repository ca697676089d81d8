import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.support import read_csv, run_sql
from tripwise.config import DEFAULTS
from tripwise.operators import sketches
from tripwise.operators.features import VECTOR_COLUMNS
from tripwise.plans import featurization
from tripwise.schema import CATEGORICAL_COLUMNS
from tripwise.sources.tables import create_local_table


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
class TestEstimates:
    @pytest.fixture
    def data_dir(self, request, folder):
        return request.getfixturevalue(folder)

    def test_approx_vocabulary_matches_exact(self, spark, data_dir):
        exact = run_sql(data_dir, "learn_vocabulary").select(
            ["column_name", "category_rank", "category", "n_flights"]
        )
        actual = featurization.approx_vocabulary(spark, data_dir).collect()
        assert sorted(actual) == sorted(
            tuple(row.values()) for row in exact.to_pylist()
        )


def test_distinct_estimates_within_tolerance_beyond_sketch_capacity(spark):
    df = spark.range(400_000).select(
        "id", (col("id") % 150_000).cast("string").alias("text")
    )
    actual = {
        row.column_name: row.approx_unique
        for row in sketches.column_profile(df).collect()
    }
    assert actual == pytest.approx(
        {"id": 400_000, "text": 150_000, "whole_row": 400_000}, rel=0.03
    )


def test_frequency_estimates_within_tolerance_beyond_sketch_capacity(spark):
    rng = random.Random(3)
    codes = [
        str(rng.randrange(10**9)) if rng.random() < 0.8 else f"Q{rng.randrange(10)}"
        for _ in range(100_000)
    ]
    df = create_local_table(
        spark,
        [(code, code, None) for code in codes],
        "op_carrier string, origin string, dest string",
    )
    actual = sketches.vocabulary(df.repartition(4), DEFAULTS.vocabulary_sizes).collect()
    counts = Counter(codes)
    tolerance = math.ceil(0.0005 * len(codes))
    assert Counter(row.column_name for row in actual) == dict(
        zip(CATEGORICAL_COLUMNS, (15, 30))
    )
    assert all(
        abs(row.approx_flights - counts[row.category]) <= tolerance for row in actual
    )
    assert all(
        row.category.startswith("Q") == (row.category_rank <= 10) for row in actual
    )


@pytest.mark.parametrize("n_test", [400, 200_000])
def test_overlap_estimate_within_tolerance_regardless_of_test_set_size(spark, n_test):
    train = spark.range(600_000).withColumn("side", lit("train"))
    test = spark.range(-3 * n_test // 4, n_test // 4).withColumn("side", lit("test"))
    actual = sketches.collisions(
        train.union(test).withColumns(dict.fromkeys(VECTOR_COLUMNS, col("id"))), 42
    ).first()
    assert actual.approx_vector_percent == pytest.approx(25, abs=1.5)
    assert actual.approx_test_vectors == pytest.approx(n_test, rel=0.03)
