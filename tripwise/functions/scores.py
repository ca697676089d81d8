"""Classification metrics as column expressions over a flattened confusion matrix.

The nine counts of the matrix are stored as columns of one row. A single aggregation over the
predictions produces that row, and every metric is then a projection.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import product

from pyspark.sql import Column
from pyspark.sql.functions import expr, signum

from tripwise.functions.numbers import safe_divide, total
from tripwise.schema import CLASSES

# Maps each (actual, predicted) pair to its column name.
CONFUSION_COLUMNS = {
    (actual, predicted): f"n_{actual}_as_{predicted}"
    for actual, predicted in product(CLASSES, CLASSES)
}


def _sum_cells(pairs: Iterable[tuple[int, int]]) -> Column:
    return expr(" + ".join(CONFUSION_COLUMNS[pair] for pair in pairs))


def confusion_count(actual: int, predicted: int) -> Column:
    """Return the number of rows with the given actual and predicted classes."""
    return _sum_cells([(actual, predicted)])


def n_actual(label: int) -> Column:
    """Return the number of rows whose actual class is ``label`` (its support)."""
    return _sum_cells(product([label], CLASSES))


def n_predicted(label: int) -> Column:
    """Return the number of rows predicted as ``label``."""
    return _sum_cells(product(CLASSES, [label]))


def n_scored() -> Column:
    """Return the total number of scored rows."""
    return _sum_cells(CONFUSION_COLUMNS)


def n_correct() -> Column:
    """Return the number of correct predictions."""
    return _sum_cells(zip(CLASSES, CLASSES))


def accuracy() -> Column:
    """Return the fraction predicted correctly. Most flights are on time, so never predicting a delay scores well."""
    return safe_divide(n_correct(), n_scored())


def precision(label: int) -> Column:
    """Return the fraction of ``label`` predictions that are correct."""
    return safe_divide(confusion_count(label, label), n_predicted(label))


def recall(label: int) -> Column:
    """Return the fraction of rows in class ``label`` that are predicted correctly."""
    return safe_divide(confusion_count(label, label), n_actual(label))


def f1(label: int) -> Column:
    """Return the harmonic mean of precision and recall."""
    return safe_divide(
        2 * confusion_count(label, label), n_actual(label) + n_predicted(label)
    )


def macro_f1() -> Column:
    """Return the unweighted mean F1 over classes seen in labels or predictions, so rare classes count equally."""
    n_classes = total(signum(n_actual(label) + n_predicted(label)) for label in CLASSES)
    return safe_divide(total(map(f1, CLASSES)), n_classes)


def weighted_f1() -> Column:
    """Return the mean F1, weighted by class support."""
    return safe_divide(
        total(f1(label) * n_actual(label) for label in CLASSES), n_scored()
    )
