"""Readers for the flight inputs in a data folder, stored as Parquet tables or raw CSV files."""

from __future__ import annotations

import hashlib
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    dense_rank,
    monotonically_increasing_id,
    when,
)

from tripwise.config import DEFAULTS, Config
from tripwise.exceptions import InputError
from tripwise.operators import deliveries
from tripwise.operators.joins import salted_join
from tripwise.schema import EXPORT_TYPES, POST_DEPARTURE_COLUMNS
from tripwise.sources import storage
from tripwise.sources.reports import log_report
from tripwise.sources.storage import exists, materialize, require_path, subfolder
from tripwise.sources.tables import read_table, require_columns, table_path

_MAX_LINES_PER_FILE = 2**40


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered lines from the ``export_lines`` table, falling back to the ``deliveries`` folder."""
    folder = subfolder(data_dir, "deliveries")
    if exists(spark, folder) and not exists(
        spark, table_path(data_dir, "export_lines")
    ):
        return read_numbered_lines(spark, folder)
    lines = read_table(spark, data_dir, "export_lines")
    require_columns(lines, ["file_id", "line_no", "line_text"], "export_lines")
    return lines


def flights_path(spark: SparkSession, data_dir: str) -> str:
    """Return the path of the raw ``flights`` table, falling back to the ``flights.csv`` file or folder."""
    parquet_path = table_path(data_dir, "flights")
    csv_path = subfolder(data_dir, "flights.csv")
    return (
        csv_path
        if exists(spark, csv_path) and not exists(spark, parquet_path)
        else parquet_path
    )


def read_flights(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Read the raw flights, renaming the configured date and delay columns to their standard names."""
    if (path := flights_path(spark, data_dir)).endswith(".csv"):
        return read_flight_csv(spark, path, config)
    flights = read_table(spark, data_dir, "flights")
    require_columns(flights, ["row_id"], "The flight table")
    for standard_name, source_name in config.input_names.items():
        if source_name.lower() != standard_name:
            require_columns(flights, [source_name], "The flight table")
            flights = flights.drop(standard_name).withColumnRenamed(
                source_name, standard_name
            )
    return flights


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_id``, ``line_no`` and ``line_text``. Files are numbered from 1 in path order.

    A large file is read in multiple blocks, and line numbers are consecutive across them.
    """
    block_key = ["file_path", "file_block_start"]
    text_df = spark.read.text(require_path(spark, path))
    lines = materialize(
        text_df.select(
            "value",
            *(f"_metadata.{name}" for name in block_key),
            monotonically_increasing_id().alias("serial"),
        )
    )
    block_stats = lines.groupBy(block_key).agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    block_offsets = block_stats.withColumns(
        {
            "file_id": dense_rank().over(Window.orderBy("file_path")).cast("bigint"),
            "last_line": F.sum("n_lines").over(
                Window.partitionBy("file_path").orderBy("file_block_start")
            ),
        }
    )
    line_no = col("last_line") - (col("last_serial") - col("serial"))
    joined_df = salted_join(
        lines, block_offsets, block_key, size="n_lines", spread_by="serial"
    )
    return joined_df.select(
        "file_id", line_no.alias("line_no"), col("value").alias("line_text")
    )


def read_flight_csv(
    spark: SparkSession, path: str, config: Config = DEFAULTS
) -> DataFrame:
    """Read on-time CSV files into a raw flight table, assigning ``row_id`` in file and line order.

    The files are cached as Parquet in the shared folder and reconverted only when they change. A malformed
    line becomes a row of nulls, so it is counted as having no outcome, and is reported in a warning.
    """
    cache_key = f"{storage.fingerprint(spark, path)}; {config.input_names}".encode()
    marker = subfolder(
        storage.shared_folder(spark),
        "tripwise",
        f"converted-{hashlib.sha256(cache_key).hexdigest()}.json",
    )
    cache_entry = storage.read_marker(spark, marker)
    if not cache_entry or not exists(spark, cache_entry["folder"]):
        folder = storage.new_folder(spark, "converted")
        with storage.scratch_scope():
            _typed_csv_lines(spark, path, config).write.parquet(folder)
        cache_entry = {
            "folder": folder,
            "n_rejected": deliveries.rejected_lines(spark.read.parquet(folder)).count(),
        }
        storage.write_json(spark, marker, cache_entry)
    lines = spark.read.parquet(cache_entry["folder"])
    if n_rejected := cache_entry["n_rejected"]:
        rejected_df = deliveries.rejected_lines(lines).orderBy("file_id", "line_no")
        log_report(
            f"{n_rejected} line(s) of {path} are damaged", rejected_df, logging.WARNING
        )
    row_id = (col("file_id") - 1) * _MAX_LINES_PER_FILE + col("line_no") - 1
    return lines.select(
        row_id.alias("row_id"),
        *(name for name in EXPORT_TYPES if name in lines.columns),
    )


def _typed_csv_lines(spark: SparkSession, path: str, config: Config) -> DataFrame:
    """Return the loaded and rejected lines as typed rows, dropping post-departure columns missing from every file."""
    lines = read_numbered_lines(spark, path)
    files = materialize(
        deliveries.with_standard_names(
            deliveries.parse_headers(lines), config.input_names
        )
    )
    if (
        invalid_file := deliveries.header_report(files)
        .filter(~col("usable"))
        .join(files, "file_id")
        .first()
    ):
        raise InputError(
            f"A file in {path} lacks {config.delay_column} or a schedule column; it has {invalid_file.names}."
        )
    column_presence = files.agg(
        *(
            bool_or(deliveries.header_has_column(name))
            for name in POST_DEPARTURE_COLUMNS
        )
    ).first()
    missing_columns = [
        name
        for name, is_present in zip(POST_DEPARTURE_COLUMNS, column_presence)
        if not is_present
    ]
    parsed_df = deliveries.split_lines(lines, files).filter(
        col("fate").isin("loaded", "rejected")
    )
    valid_fields = when(deliveries.is_loaded(), col("fields"))
    return deliveries.cast_fields(parsed_df.withColumn("fields", valid_fields)).drop(
        *missing_columns
    )
