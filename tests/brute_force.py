"""Brute-force NumPy reference implementations of the models, using dense feature vectors."""

import numpy as np

from tripwise.config import DEFAULTS
from tripwise.operators.features import INDICATOR_COLUMNS, Z_COLUMNS
from tripwise.schema import NUMERIC_COLUMNS

N_FEATURES = 84


def encode(df, train):
    """Add compact features (z-scores and category indices), fitted on prepared ``train`` rows, to a pandas frame."""
    features, offset = {}, len(NUMERIC_COLUMNS) + 1
    for name in NUMERIC_COLUMNS:
        imputed = train[name].fillna(train[name].median())
        features[f"{name}_z"] = (
            df[name].fillna(train[name].median()) - imputed.mean()
        ) / (imputed.std() or 1)
    for name, size in DEFAULTS.vocabulary_sizes.items():
        vocabulary = (
            train[name]
            .value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
            .index[:size]
        )
        features[f"{name}_feature"] = offset + vocabulary.get_indexer(df[name]) % (
            len(vocabulary) + 1
        )
        offset += len(vocabulary) + 1
    return df.assign(**features)


def to_dense_matrix(df):
    """Return dense feature vectors from a pandas frame of compact features or the output of ``build_design_matrix``."""
    if "features" in df:
        return np.stack(df.features)
    vectors = np.zeros((len(df), N_FEATURES))
    vectors[:, : len(Z_COLUMNS)] = df[list(Z_COLUMNS)]
    for name in INDICATOR_COLUMNS:
        vectors[np.arange(len(df)), df[name].to_numpy() - 1] = 1
    return vectors


def find_nearest_neighbours(train, queries, k):
    """Map each query row_id to the positions of its k nearest training rows and its squared distance to every row."""
    vectors = to_dense_matrix(train)
    ids = train.row_id.to_numpy()
    distances = {
        row_id: ((vectors - query) ** 2).sum(1)
        for row_id, query in zip(queries.row_id, to_dense_matrix(queries))
    }
    return {
        row_id: (np.lexsort((ids, squared.round(6)))[:k], squared)
        for row_id, squared in distances.items()
    }


def count_neighbour_votes(train, queries, k):
    classes = train.delay_class.to_numpy()
    neighbours = find_nearest_neighbours(train, queries, k)
    return {
        row_id: np.bincount(classes[indices], minlength=3).tolist()
        for row_id, (indices, _) in neighbours.items()
    }


def build_design_matrix(df, train, numeric_columns, vocabulary_sizes):
    """Add a dense ``features`` column, standardizing the numeric columns and one-hot encoding the categorical ones."""
    columns = []
    for name in numeric_columns:
        imputed = train[name].fillna(train[name].median())
        columns.append(
            (df[name].fillna(train[name].median()) - imputed.mean())
            / (imputed.std() or 1)
        )
    for name, size in vocabulary_sizes.items():
        vocabulary = (
            train[name]
            .value_counts()
            .sort_index()
            .sort_values(ascending=False, kind="stable")
            .index[:size]
        )
        columns += [
            *(df[name] == value for value in vocabulary),
            ~df[name].isin(vocabulary),
        ]
    return df.assign(features=list(np.column_stack(columns).astype(float)))


def macro_f1(actual, predicted):
    actual, predicted = np.asarray(actual), np.asarray(predicted)
    return np.mean(
        [
            2
            * ((actual == c) & (predicted == c)).sum()
            / ((actual == c).sum() + (predicted == c).sum())
            for c in np.union1d(actual, predicted)
        ]
    )


class ExactLogistic:
    """Class-balanced multinomial logistic regression with an L2 penalty (C = 1), fitted by Newton's method."""

    def __init__(self, train):
        self.classes, self.labels, counts = np.unique(
            train.delay_class, return_inverse=True, return_counts=True
        )
        self.inputs = self._with_intercept(train)
        self.weights = (len(train) / (len(counts) * counts))[self.labels]
        self.coefficients = np.zeros((len(counts), self.inputs.shape[1]))
        for _ in range(12):
            self.coefficients -= self._newton_step()

    @staticmethod
    def _with_intercept(df):
        return np.column_stack([np.ones(len(df)), to_dense_matrix(df)])

    @staticmethod
    def _softmax(inputs, coefficients):
        exp_logits = np.exp(inputs @ coefficients.T)
        return exp_logits / exp_logits.sum(1, keepdims=True)

    def _newton_step(self):
        x = self.inputs
        class_ids = range(len(self.classes))
        p = self._softmax(x, self.coefficients)
        penalty_mask = np.arange(x.shape[1]) > 0
        gradient = (
            (p - np.eye(len(class_ids))[self.labels]).T * self.weights
        ) @ x + self.coefficients * penalty_mask
        hessian = np.block(
            [
                [
                    (x.T * self.weights * p[:, a] * ((a == b) - p[:, b])) @ x
                    for b in class_ids
                ]
                for a in class_ids
            ]
        )
        hessian += np.diag(np.tile(penalty_mask, len(class_ids)) + 1e-6)
        return np.linalg.solve(hessian, gradient.ravel()).reshape(gradient.shape)

    def objective(self, coefficients):
        true_class_probs = self._softmax(self.inputs, coefficients)[
            np.arange(len(self.labels)), self.labels
        ]
        return (
            -self.weights @ np.log(true_class_probs)
            + (coefficients[:, 1:] ** 2).sum() / 2
        )

    def probabilities(self, df):
        probs = np.zeros((len(df), 3))
        probs[:, self.classes] = self._softmax(
            self._with_intercept(df), self.coefficients
        )
        return probs
