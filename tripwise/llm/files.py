"""Binary file I/O inside Spark tasks, on any file system that Arrow supports."""

from __future__ import annotations

import posixpath
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tripwise.exceptions import InputError
from tripwise.sources.storage import exists, qualify_path

_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1024
_ROWS_PER_CHUNK = 256


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the folder's fully qualified URI for use in tasks. Raises if it already exists, to prevent overwrites."""
    if exists(spark, folder):
        raise InputError(f"{folder} exists already; name a new folder.")
    return qualify_path(spark, folder)


def part_file_name(extension: str) -> str:
    """Return the current task's part file name, which is stable across task attempts."""
    return f"part-{TaskContext.get().partitionId():08d}{extension}"


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(address.replace("s3a://", "s3://", 1), safe=":/@"))


@contextmanager
def create_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so a lost task never exposes a partial file.

    A failed attempt deletes its temporary file.
    """
    file_system, path = _resolve_filesystem(address)
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".attempt-{uuid4().hex}")
    file_system.create_dir(folder)
    try:
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        file_system.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            file_system.delete_file(temp_path)
        raise


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_file(path)


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the rows of Arrow record batches as dicts, converting them in small chunks."""
    for batch in batches:
        for offset in range(0, batch.num_rows, _ROWS_PER_CHUNK):
            yield from batch.slice(offset, _ROWS_PER_CHUNK).to_pylist()


def iter_batches(
    rows: Iterable[dict], schema: pa.Schema, bulky: str | None = None
) -> Iterator[pa.RecordBatch]:
    """Group rows into record batches of a few megabytes. ``bulky`` names the variable-length column, if any."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += _ROW_OVERHEAD_BYTES + (
            0 if row.get(bulky) is None else len(row[bulky])
        )
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
