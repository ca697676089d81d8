"""Batch and streaming readers for the Parquet tables in a data folder."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripwise.exceptions import InputError
from tripwise.schema import STREAM_SCHEMAS
from tripwise.sources.storage import is_file, require_path, subfolder


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return subfolder(data_dir, f"{name}.parquet")


def require_columns(df: DataFrame, required: Iterable[str], source_name: str) -> None:
    """Fail fast with an ``InputError`` if required columns are missing, listing the available ones."""
    if missing := [name for name in required if name not in df.columns]:
        raise InputError(
            f"{source_name} lacks the columns {missing}; it has {df.columns}."
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(require_path(spark, table_path(data_dir, name)))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream that processes each added file once."""
    path = require_path(spark, table_path(data_dir, name))
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a folder or a glob, so pass a single file as a glob that matches only that file.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few Python rows, so Spark knows its size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def computed_report(report: DataFrame) -> DataFrame:
    """Eagerly collect a small report into a single partition, so sorting or aggregating it needs no shuffle."""
    return report.sparkSession.createDataFrame(
        report.toArrow(), report.schema
    ).coalesce(1)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.createDataFrame([], schema).limit(0)
