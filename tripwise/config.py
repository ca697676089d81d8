"""Immutable run configuration: thresholds, random seed and hyperparameter grids."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from tripwise.schema import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, POST_DEPARTURE_COLUMNS

CAP_METHODS = ("stratified_by_day", "oldest", "random")
TUNING_SCORES = ("accuracy", "macro_f1", "weighted_f1")
MAX_VOCABULARY = 1000


@dataclass(frozen=True)
class Config:
    """Settings for a run. Derive variants with ``dataclasses.replace``.

    Attributes:
        seed: Random seed for row sampling, folds, the random baseline, the random forest and the bootstrap.
        date_column: Name of the flight date column in the inputs. CSV headers must match it exactly.
        delay_column: Name of the arrival delay column in the inputs.
        minor_delay: Delay in minutes at or above which a flight counts as delayed.
        major_delay: Delay in minutes above which a delay is major.
        extract_start: Start date of a date-range extract, inclusive.
        extract_end: End date of a date-range extract, inclusive.
        max_rows: Row limit for the ``cap_*`` jobs. All other jobs always use every row.
        cap_method: Sampling method for ``capped_flights``; one of ``CAP_METHODS``.
        test_share: Fraction of days, taken from the most recent, to hold out as the final test set.
        top_carriers: Number of airlines that get their own one-hot indicator.
        top_origins: Number of origin airports that get their own one-hot indicator.
        top_dests: Number of destination airports that get their own one-hot indicator.
        top_values: Number of values of any other categorical column that get their own one-hot indicator.
        numeric_columns: Initial columns to impute and scale when comparing column roles.
        categorical_columns: Initial columns to encode when comparing column roles.
        forbidden_columns: Columns rejected as features when comparing column roles.
        tuning_score: Metric that cross-validation maximises; one of ``TUNING_SCORES``.
        folds: Number of cross-validation folds.
        logistic_c: Grid of inverse regularisation strengths for logistic regression.
        knn_k: Grid of neighbour counts for k-nearest neighbours.
        forest_depths: Grid of tree depths for the random forest.
        forest_trees: Number of trees in the random forest.
        forest_sizes: Grid of tree counts used when comparing tuning metrics.
        delay_rate_minimums: Per-column overrides of the minimum group size for reporting a delay rate.
        error_rate_minimums: Per-column overrides of the minimum group size for reporting an error rate.
        predictions_path: Prediction log to evaluate instead of the ``predictions`` table in the data directory.
        files_per_batch: Maximum number of input files per micro-batch. ``None`` processes all new files.
    """

    seed: int = 42
    date_column: str = "FL_DATE"
    delay_column: str = "ARR_DELAY"
    minor_delay: float = 15.0
    major_delay: float = 60.0
    extract_start: date = date(2018, 10, 1)
    extract_end: date = date(2018, 12, 31)
    max_rows: int | None = None
    cap_method: str = "stratified_by_day"
    test_share: float = 0.2
    top_carriers: int = 15
    top_origins: int = 30
    top_dests: int = 30
    top_values: int = 20
    numeric_columns: tuple[str, ...] = NUMERIC_COLUMNS
    categorical_columns: tuple[str, ...] = CATEGORICAL_COLUMNS
    forbidden_columns: tuple[str, ...] = POST_DEPARTURE_COLUMNS
    tuning_score: str = "macro_f1"
    folds: int = 3
    logistic_c: tuple[float, ...] = (0.1, 1.0)
    knn_k: tuple[int, ...] = (15, 35)
    forest_depths: tuple[int, ...] = (10, 20)
    forest_trees: int = 100
    forest_sizes: tuple[int, ...] = (50, 100)
    delay_rate_minimums: Mapping[str, int] = field(default_factory=dict)
    error_rate_minimums: Mapping[str, int] = field(default_factory=dict)
    predictions_path: str | None = None
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.cap_method not in CAP_METHODS:
            raise ValueError(
                f"Unknown cap method {self.cap_method!r}; choose one of {CAP_METHODS}."
            )
        if self.tuning_score not in TUNING_SCORES:
            raise ValueError(
                f"Unknown tuning score {self.tuning_score!r}; choose one of {TUNING_SCORES}."
            )
        if self.max_rows is not None and self.max_rows < 0:
            raise ValueError("max_rows must not be negative.")
        if not 0 < self.test_share < 1:
            raise ValueError("test_share must lie strictly between 0 and 1.")
        if self.minor_delay > self.major_delay:
            raise ValueError("minor_delay must not exceed major_delay.")
        if self.extract_start > self.extract_end:
            raise ValueError("extract_start must not be later than extract_end.")
        if self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds.")
        if not all(
            grid and min(grid) > 0
            for grid in (self.logistic_c, self.knn_k, self.forest_depths)
        ):
            raise ValueError(
                "logistic_c, knn_k and forest_depths must each list at least one value, all positive."
            )
        if self.forest_trees < 1 or min(self.forest_sizes, default=0) < 1:
            raise ValueError("A forest needs at least one tree.")
        if not all(
            0 <= size <= MAX_VOCABULARY
            for size in (*self.vocabulary_sizes.values(), self.top_values)
        ):
            raise ValueError(
                f"A code column can keep from 0 to {MAX_VOCABULARY} values."
            )

    @property
    def vocabulary_sizes(self) -> dict[str, int]:
        """Number of values that get their own one-hot indicator, per categorical column."""
        return {
            "op_carrier": self.top_carriers,
            "origin": self.top_origins,
            "dest": self.top_dests,
        }

    @property
    def input_names(self) -> dict[str, str]:
        """Mapping from the canonical ``fl_date`` and ``arr_delay`` columns to their names in the inputs."""
        return {"fl_date": self.date_column, "arr_delay": self.delay_column}


DEFAULTS = Config()
