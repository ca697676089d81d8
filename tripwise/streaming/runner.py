"""Helpers for running streaming queries and maintaining their output and state tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tripwise.operators.flight_state import newest
from tripwise.sources.keyed_table import KeyedTable
from tripwise.sources.reports import OutputFolder
from tripwise.sources.storage import exists, read_marker, scratch_scope, write_json
from tripwise.sources.tables import empty_table

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB unless a state store is already configured. Without a watermark, state outgrows the heap."""
    if spark.conf.get(_STATE_STORE, None):
        yield
        return
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE)


def foreach_batch_writer(
    stream: DataFrame, handler: Callable[[DataFrame, int], object]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each batch and its ID, then deletes its intermediate tables."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(batch_df, batch_id)

    return stream.writeStream.foreachBatch(process_batch)


def run_available_now(
    writer: DataStreamWriter, out: OutputFolder, job_name: str
) -> None:
    """Process all data that has arrived since the job's last checkpoint, then stop."""
    with _use_rocksdb_state_store(out.spark):
        query = (
            writer.option("checkpointLocation", out.path(f"checkpoints/{job_name}"))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def batch_partition_path(table: str, batch_id: int) -> str:
    """Return the path of a batch's partition in a table. A replayed batch overwrites only its own partition."""
    return f"{table}/batch={batch_id}"


def read_batch_partitions(
    out: OutputFolder, table: str, schema: StructType | str
) -> DataFrame:
    """Read all batch partitions of a table, or return an empty DataFrame if none have been written yet."""
    empty_df = empty_table(out.spark, schema)
    if not exists(out.spark, out.path(table)):
        return empty_df
    return (
        out.spark.read.schema(schema).parquet(out.path(table)).select(empty_df.columns)
    )


def get_or_create_static_table(
    out: OutputFolder, name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Return a lookup table for stream-static joins, building it on the first run and reusing it afterwards."""
    marker_path = out.path(f"{name}/_complete.json")
    if not read_marker(out.spark, marker_path):
        out.save_table(name, build())
        write_json(out.spark, marker_path, True)
    return out.spark.read.parquet(out.path(name))


def open_state_table(
    out: OutputFolder,
    name: str,
    template_df: DataFrame,
    resolve: Callable[[DataFrame], DataFrame],
) -> KeyedTable:
    """Open an initially empty per-flight state table with the schema of ``template_df``, partitioned by flight date."""
    return KeyedTable.open(
        out.claim(name), empty_table(out.spark, template_df.schema), "fl_date", resolve
    )


@dataclass(frozen=True)
class IncrementalReport:
    """A persisted table of aggregates, upserted by key with each batch."""

    table: KeyedTable
    part: Column

    @classmethod
    def open(
        cls,
        out: OutputFolder,
        name: str,
        template_df: DataFrame,
        keys: Sequence[str],
        partition_expr: Column,
    ) -> IncrementalReport:
        """Open a report with the schema of ``template_df``, partitioned by an expression over its keys."""
        initial_df = _with_batch_metadata(
            empty_table(out.spark, template_df.schema), partition_expr, batch_id=0
        )
        return cls(
            KeyedTable.open(
                out.claim(name),
                initial_df,
                "part",
                partial(newest, keys=keys, order=["batch"]),
            ),
            partition_expr,
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's new or changed rows."""
        self.table.upsert(_with_batch_metadata(batch_df, self.part, batch_id))

    def read(self) -> DataFrame:
        """Return the current rows without the metadata columns."""
        return self.table.read().drop("part", "batch")


def _with_batch_metadata(
    df: DataFrame, partition_expr: Column, batch_id: int
) -> DataFrame:
    return df.withColumns(
        {"part": partition_expr, "batch": lit(batch_id).cast("bigint")}
    )
