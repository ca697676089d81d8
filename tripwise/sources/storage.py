"""File system helpers and materialization of intermediate tables on the cluster's shared storage.

A result that several jobs read is written as Parquet under ``spark.checkpoint.dir``. Unlike a cache
it survives executor loss, later scans read only the columns they need, and Spark knows its
actual size when it chooses between a broadcast and a shuffle join.
"""

from __future__ import annotations

import json
import os
import posixpath
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from tripwise.exceptions import InputError

LOCAL_FOLDER_VARIABLE = "TRIPWISE_LOCAL_DIR"
# Up to this many narrow rows, a single task finishes faster than a shuffle can start.
SINGLE_TASK_MAX_ROWS = 200_000

_intermediates: ContextVar[list[tuple[Any, Any]]] = ContextVar("intermediates")
_materialized: WeakSet[DataFrame] = WeakSet()


def subfolder(folder: str, *names: str) -> str:
    """Join path segments onto a folder on any Hadoop file system."""
    return posixpath.join(folder, *names)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, so it resolves identically on every node."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a file metadata fingerprint that changes when files at the path are added, rewritten or replaced."""
    files_df = spark.read.load(
        require_path(spark, path), "binaryFile", recursiveFileLookup=True
    )
    n_files, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{path}: {n_files} files, {digest}"


def require_path(spark: SparkSession, path: str) -> str:
    """Return the path, or raise ``InputError`` if it does not exist."""
    if not exists(spark, path):
        raise InputError(f"No input found at {path}.")
    return path


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, such as a model artifact."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _get_fs_and_path(spark, require_path(spark, path))
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, such as fitted settings."""
    write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON file."""
    return json.loads(read_bytes(spark, path))


def read_marker(spark: SparkSession, path: str) -> Any | None:
    """Read a JSON completion marker, returning None if it is missing or was truncated by a crash."""
    try:
        return read_json(spark, path)
    except (InputError, json.JSONDecodeError):
        return None


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, from ``spark.checkpoint.dir``.

    Only a local session may do without the setting. It then takes the folder that the environment
    variable ``TRIPWISE_LOCAL_DIR`` names, or else its warehouse.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise InputError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(
        os.environ.get(LOCAL_FOLDER_VARIABLE)
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path under the shared folder."""
    return subfolder(shared_folder(spark), "tripwise", f"{prefix}-{uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to temporary Parquet files and read it back, truncating its lineage.

    The files are deleted at the end of the enclosing ``scratch_scope``, or else when Spark exits.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "scratch")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _intermediates.get([]).append((fs, hadoop_path))
    rows.write.parquet(path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _materialized.add(materialized_df)
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether ``materialize`` returned this exact DataFrame, so materializing it again is redundant."""
    return rows in _materialized


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and also return ``n_rows`` and the named aggregates, observed during the write."""
    observation = Observation()
    metrics = {"n_rows": count("*"), **aggregates}
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def materialize_summary(rows: DataFrame) -> DataFrame:
    """Materialize aggregates, coalescing small results to one partition to avoid downstream shuffles."""
    materialized_df, metrics = materialize_with_metrics(rows)
    return (
        materialized_df.coalesce(1)
        if metrics["n_rows"] <= SINGLE_TASK_MAX_ROWS
        else materialized_df
    )


@contextmanager
def scratch_scope() -> Iterator[list[tuple[Any, Any]]]:
    """Track tables materialized in this scope and, on exit, delete those still in the yielded list."""
    scratch_paths: list[tuple[Any, Any]] = []
    token = _intermediates.set(scratch_paths)
    try:
        yield scratch_paths
    finally:
        _intermediates.reset(token)
        for fs, hadoop_path in scratch_paths:
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialize_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build`` and immediately delete the intermediate tables it materialized."""
    with scratch_scope() as scratch_paths:
        result_df = materialize(build())
        result_entry = scratch_paths.pop()
    _intermediates.get([]).append(result_entry)
    return result_df
