"""Streaming ingestion of CSV deliveries."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from tripwise.concurrency import run_concurrently
from tripwise.config import DEFAULTS, Config
from tripwise.operators import deliveries
from tripwise.operators.extract import flights_in_range
from tripwise.schema import EXTRACT_SCHEMA
from tripwise.sources.reports import OutputFolder, log_report
from tripwise.sources.storage import materialize
from tripwise.sources.tables import stream_table
from tripwise.streaming.runner import (
    batch_partition_path,
    run_available_now,
    foreach_batch_writer,
    read_batch_partitions,
)

__all__ = ["stream_extract_date_range"]


def stream_extract_date_range(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Update the date-range extract as complete CSV files arrive, and return its daily row and file counts.

    Appends to ``extract``, ``refused_files`` and ``rejected_lines``. ``taken_files`` tracks ingested
    files, so redelivering a file, in the same batch or a later one, does not create duplicates.
    """
    lines_stream = stream_table(spark, data_dir, "export_lines", config.files_per_batch)
    out = OutputFolder.open(spark, output, "stream_extract_date_range")

    def ingest_files(batch_df: DataFrame, batch_id: int) -> None:
        lines = materialize(batch_df.distinct())
        files = materialize(
            deliveries.with_standard_names(
                deliveries.parse_headers(lines), config.input_names
            )
        )
        ingested = read_batch_partitions(
            out, "taken_files", "file_id bigint, batch bigint"
        ).filter(col("batch") < batch_id)
        new_files = files.filter(deliveries.header_has_column("fl_date")).join(
            ingested, "file_id", "left_anti"
        )
        parsed_lines = deliveries.split_lines(lines, new_files)
        extract_rows = flights_in_range(
            parsed_lines, config.extract_start, config.extract_end
        )
        rejected_files = deliveries.files_missing_column(files, "fl_date")
        writes = [
            partial(
                out.save_table, batch_partition_path("extract", batch_id), extract_rows
            ),
            partial(
                out.save_table,
                batch_partition_path("taken_files", batch_id),
                new_files.select("file_id"),
            ),
            partial(
                out.save_csv,
                batch_partition_path("refused_files", batch_id),
                rejected_files,
            ),
            partial(
                out.save_csv,
                batch_partition_path("rejected_lines", batch_id),
                deliveries.rejected_lines(parsed_lines),
            ),
        ]
        run_concurrently(spark, writes)
        log_report(
            f"Files refused because they have no {config.date_column} column",
            rejected_files,
            logging.WARNING,
        )

    run_available_now(foreach_batch_writer(lines_stream, ingest_files), out, "extract")
    extract = read_batch_partitions(
        out, "extract", f"file_id bigint, line_no bigint, {EXTRACT_SCHEMA}"
    )
    return extract.groupBy("fl_date").agg(
        count("*").alias("n_rows"),
        count("arr_delay").alias("n_with_outcome"),
        count_distinct("file_id").alias("n_files"),
    )
