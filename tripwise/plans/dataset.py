"""Pipeline stages used by the batch jobs: raw, prepared, split and encoded flights."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from tripwise.config import DEFAULTS, Config
from tripwise.models.examples import Examples, aggregate_flight_counts
from tripwise.operators.duplicates import deduplicate
from tripwise.operators.features import INPUT_COLUMNS, VECTOR_COLUMNS, FeatureSettings
from tripwise.operators.prepare import (
    usable_rows,
    with_derived_columns,
    filter_date_range,
)
from tripwise.operators.split import (
    cutoff_from_days,
    find_cutoff,
    filter_split,
    with_split,
)
from tripwise.sources.inputs import read_flights
from tripwise.sources.storage import materialize, materialize_with_metrics


@dataclass
class Dataset:
    """Flight data from a data directory. Each stage is built lazily, once per instance.

    Instances share no state, so every job starts from the source. The train/test split always
    precedes fitting, which uses only the training set.

    Attributes:
        flights: Raw flights to use instead of reading from the data directory.
        all_columns: Whether ``split`` keeps every column so that an audit can reuse it.
    """

    spark: SparkSession
    data_dir: str
    config: Config = DEFAULTS
    flights: DataFrame | None = None
    all_columns: bool = False

    @cached_property
    def raw(self) -> DataFrame:
        """Unprocessed flight records."""
        return (
            read_flights(self.spark, self.data_dir, self.config)
            if self.flights is None
            else self.flights
        )

    @cached_property
    def usable(self) -> DataFrame:
        """Flights with a known arrival delay and a valid date, including duplicates."""
        return usable_rows(self.raw)

    @cached_property
    def prepared(self) -> DataFrame:
        """Usable flights with the class label and the date and time features added."""
        return with_derived_columns(self.usable, self.config)

    @cached_property
    def cutoff(self) -> date:
        """The last training date."""
        return find_cutoff(self.usable, self.config.test_share)

    @cached_property
    def records(self) -> DataFrame:
        """Deduplicated, prepared flights with ``n_copies`` and ``side`` columns. Not materialized."""
        return with_split(deduplicate(self.usable, self.config), self.cutoff)

    def side(self, split_name: str) -> DataFrame:
        """Return one split of ``records`` for jobs that read it once. The date filter is pushed down to the scan."""
        date_bound = (
            {"last": self.cutoff}
            if split_name == "train"
            else {"first": self.cutoff + timedelta(days=1)}
        )
        return with_split(
            deduplicate(
                usable_rows(filter_date_range(self.raw, **date_bound)), self.config
            ),
            self.cutoff,
        )

    @cached_property
    def split(self) -> DataFrame:
        """A materialized copy of ``records`` with the columns needed downstream, for jobs that read it repeatedly."""
        records_df = deduplicate(self.usable, self.config)
        if not self.all_columns:
            records_df = records_df.select(
                "row_id", "fl_date", "n_copies", "delay_class", *INPUT_COLUMNS
            )
        # Collect distinct dates during the write to avoid a separate scan for the cutoff.
        materialized_df, metrics = materialize_with_metrics(
            records_df, days=collect_set("fl_date").cast("array<string>")
        )
        self.cutoff = cutoff_from_days(
            map(date.fromisoformat, metrics["days"]), self.config.test_share
        )
        return with_split(materialized_df, self.cutoff)

    @cached_property
    def settings(self) -> FeatureSettings:
        """Imputation, scaling and vocabulary settings fitted on the training set."""
        return FeatureSettings.learn(
            filter_split(self.split, "train"), self.config.vocabulary_sizes
        )

    @cached_property
    def matrix(self) -> DataFrame:
        """The compact feature matrix for both splits."""
        return self.settings.encode(self.split, ["row_id", "side", "delay_class"])

    @cached_property
    def examples(self) -> Examples:
        """The training set as weighted examples."""
        counts_df = aggregate_flight_counts(
            filter_split(self.matrix, "train"), *VECTOR_COLUMNS
        ).drop("row_id")
        return Examples.of(materialize(counts_df), self.settings, merged=True)
