import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import run_sql
from tripwise.operators.features import INDICATOR_COLUMNS, Z_COLUMNS
from tripwise.plans import training


def load_train_test(data_dir):
    matrix = run_sql(data_dir, "feature_matrix").to_pandas()
    return matrix[matrix.side == "train"], matrix[matrix.side == "test"]


def generate_feature_rows(seed, n_rows, on_grid, n_categories=3):
    """Generate synthetic feature rows: a third share a vector, a few are outliers, and on a grid most distances tie."""
    rng = np.random.default_rng(seed)
    z_scores = (
        rng.integers(-1, 2, (n_rows, 6)).astype(float)
        if on_grid
        else rng.normal(size=(n_rows, 6))
    )
    codes = rng.integers(0, n_categories, (n_rows, 3)) + [7, 23, 54]
    z_scores[: n_rows // 3], codes[: n_rows // 3] = 0, [7, 23, 54]
    z_scores[-3:] *= 40
    features = pd.DataFrame(z_scores, columns=Z_COLUMNS).assign(
        **dict(zip(INDICATOR_COLUMNS, codes.T.astype("int32")))
    )
    return features.assign(
        row_id=rng.permutation(n_rows),
        delay_class=rng.integers(0, 3, n_rows, "int32"),
        scope=0,
    )


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_knn_votes_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = training.knn_predict(spark, data_dir).collect()
    assert {
        row.row_id: list(row[3:]) for row in actual
    } == brute_force.count_neighbour_votes(*load_train_test(data_dir), 15)
    assert all(row.predicted_class == np.argmax(row[3:]) for row in actual)


def test_approximate_neighbours_are_ranked_by_exact_distance(spark, awkward_dir):
    train, test = load_train_test(awkward_dir)
    pairs = (
        training.approx_nearest_neighbours(spark, awkward_dir)
        .toPandas()
        .sort_values("neighbour_rank")
    )
    exact_neighbours = brute_force.find_nearest_neighbours(train, test, 15)
    train_index = pd.Index(train.row_id)
    assert set(pairs.row_id) == set(test.row_id)
    n_hits = 0
    for row_id, actual in pairs.groupby("row_id"):
        (exact_indices, sq_dists), indices = exact_neighbours[
            row_id
        ], train_index.get_indexer(actual.neighbour_row_id)
        assert (
            actual.neighbour_rank.tolist() == list(range(1, 16))
            and len(set(indices)) == 15
        )
        assert actual.feature_distance.to_numpy() == pytest.approx(
            np.sqrt(sq_dists[indices]), abs=1e-9
        )
        assert actual.equals(
            actual.sort_values(["feature_distance", "neighbour_row_id"])
        )
        assert (
            actual.neighbour_class.tolist() == train.delay_class.iloc[indices].tolist()
        )
        n_hits += (sq_dists[indices] <= sq_dists[exact_indices[-1]] + 1e-6).sum()
    assert n_hits >= 0.9 * len(pairs)
