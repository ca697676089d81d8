"""Upserts into a partitioned Parquet table."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tripwise.sources.storage import (
    materialize_with_metrics,
    read_marker,
    subfolder,
    write_json,
)


@dataclass(frozen=True)
class KeyedTable:
    """A plain Parquet table in ``<folder>/rows`` whose upserts rewrite only the affected partitions.

    Spark overwrites a partition by deleting it and then moving the new one in. A crash between the two
    steps would lose rows, so the merged rows are staged first and republished on recovery.
    Concurrent writers are not supported.

    Attributes:
        partition: A non-null partition column with bounded cardinality, such as a date, determined by the key.
        resolve: Deduplicates existing and incoming rows to one per key. Its result must not depend on row
            order or repeated rows, which makes every upsert idempotent.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition: str
    resolve: Callable[[DataFrame], DataFrame]

    @classmethod
    def open(
        cls,
        folder: str,
        initial_df: DataFrame,
        partition: str,
        resolve: Callable[[DataFrame], DataFrame],
    ) -> KeyedTable:
        """Open the table and complete any interrupted upsert, or create it from ``initial_df`` if it is missing."""
        table = cls(
            initial_df.sparkSession, folder, initial_df.schema, partition, resolve
        )
        if not read_marker(table.spark, table._path("created.json")):
            table._write(initial_df, "static")
            write_json(table.spark, table._path("created.json"), True)
        elif read_marker(table.spark, table._path("publishing.json")):
            table._publish()
        return table

    def read(self) -> DataFrame:
        """Read all rows of the table."""
        return self._read("rows")

    def upsert(self, updates_df: DataFrame) -> DataFrame:
        """Merge rows into the table. Returns all rows of the affected partitions, valid until the next upsert."""
        updates_df, metrics = materialize_with_metrics(updates_df)
        if not metrics["n_rows"]:
            return updates_df
        partition = col(self.partition).cast("string")
        existing_df = self.read().filter(
            partition.isin(
                [
                    value
                    for (value,) in updates_df.select(partition).distinct().collect()
                ]
            )
        )
        self.resolve(existing_df.unionByName(updates_df)).write.parquet(
            self._path("staged"), mode="overwrite"
        )
        write_json(self.spark, self._path("publishing.json"), True)
        self._publish()
        return self._read("staged")

    def _publish(self) -> None:
        self._write(self._read("staged"), "dynamic")
        write_json(self.spark, self._path("publishing.json"), False)

    def _path(self, name: str) -> str:
        return subfolder(self.folder, name)

    def _read(self, name: str) -> DataFrame:
        return (
            self.spark.read.schema(self.schema)
            .parquet(self._path(name))
            .select(self.schema.names)
        )

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        """Write rows, rebalancing so that a small partition becomes one file and a skewed one is split across tasks."""
        writer = df.hint("rebalance", self.partition).write.option(
            "partitionOverwriteMode", overwrite_mode
        )
        writer.parquet(self._path("rows"), "overwrite", self.partition)
