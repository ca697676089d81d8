"""Read and write WARC archives, deduplicating large payloads with revisit records.

On write, page headers are grouped by payload digest to select one response per payload. On read,
revisits are joined to that response on the same digest. Both shuffles by digest carry only headers,
unless payloads are being restored. Digests with many pages are salted to handle skew.
"""

from __future__ import annotations

import gzip
import io
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha1,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tripwise.llm.broadcasts import broadcast_if_small, materialize_and_check_size
from tripwise.llm.files import (
    iter_batches,
    create_file,
    open_file,
    part_file_name,
    iter_rows,
    resolve_new_folder,
)
from tripwise.llm.warc_format import RECORD_SCHEMA, format_record, parse_records
from tripwise.operators.joins import salted_join
from tripwise.sources.storage import materialize, require_path, subfolder
from tripwise.sources.tables import require_columns

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_revisits": pa.int64(),
        "n_bytes": pa.int64(),
    }
)
_COMPRESSION_LEVEL = 4


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per page to ``.warc.gz`` files, each as a gzip member with newly generated headers.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id is written
    as the response and the rest as revisits. Null ids sort first, and ties are broken by record id.
    A null ``html`` is treated as an empty payload. Characters not allowed in a URL are percent-encoded.
    Duplicate rows are all written, as identical records. Other columns are ignored.
    Empty input produces a folder with no archives.

    Args:
        pages: A DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: The output folder. It must not exist yet and must be on a file system shared by all executors.
        min_revisit_bytes: The minimum payload size to deduplicate. Below it, a revisit would save little space.
        captured_at: The capture timestamp for all records. Defaults to the current time.

    Returns:
        The manifest, with one row per archive. It is stored in the ``manifest`` subfolder.
    """
    spark = pages.sparkSession
    folder = resolve_new_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = _build_captures(pages)
    records = captures.join(
        _find_revisits(captures, min_revisit_bytes), "record_id", "left"
    )
    manifest = records.mapInArrow(
        partial(_write_archive, folder, date), from_arrow_schema(_MANIFEST_SCHEMA)
    )
    manifest.write.parquet(subfolder(folder, "manifest"))
    return spark.read.parquet(subfolder(folder, "manifest"))


def _build_captures(pages: DataFrame) -> DataFrame:
    require_columns(pages, ["page_id", "url", "html"], "The table of pages")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    return pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha1(payload).alias("payload_digest"),
        length(payload).alias("payload_bytes"),
    ).withColumn(
        "record_id",
        _deterministic_uuid(to_json(struct("page_id", "url", "payload_digest"))),
    )


def _deterministic_uuid(name: Column) -> Column:
    """Build a name-based UUID so that task retries write the same ids."""
    return regexp_replace(
        sha1(name), "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    )


def _find_revisits(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``record_id`` of each revisit and the ``original`` capture it refers to."""
    headers = materialize(
        captures.where(col("payload_bytes") >= min_bytes).drop("payload")
    )
    dedup_keys = ["payload_digest", "payload_bytes"]
    original = F.max(struct("page_id", "record_id", "url")).alias("original")
    duplicate_groups = (
        headers.groupBy(*dedup_keys)
        .agg(original, count("*").alias("n_pages"))
        .where("n_pages > 1")
    )
    duplicates = salted_join(
        headers, duplicate_groups, dedup_keys, size="n_pages", spread_by="record_id"
    )
    revisits = (
        duplicates.where("record_id != original.record_id")
        .select("record_id", "original")
        .distinct()
    )
    return broadcast_if_small(
        revisits, octet_length(concat_ws("", "record_id", "original.url"))
    )


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = iter_rows(batches)
    if (first := next(rows, None)) is None:
        return
    entry = {
        "file": part_file_name(".warc.gz"),
        "n_records": 0,
        "n_revisits": 0,
        "n_bytes": 0,
    }
    with create_file(f"{folder}/{entry['file']}") as stream:
        for row in chain([first], rows):
            entry["n_bytes"] += stream.write(
                gzip.compress(format_record(row, date), _COMPRESSION_LEVEL, mtime=0)
            )
            entry["n_records"] += 1
            entry["n_revisits"] += row["original"] is not None
    yield from iter_batches([entry], _MANIFEST_SCHEMA)


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read responses and revisits from a folder's ``.warc`` and ``.warc.gz`` files as ``RECORD_SCHEMA`` rows.

    Archives are streamed, and a corrupt file fails the job with an error naming it. A response's digest and
    length are computed from the payload as read. ``payloads=False`` omits the ``payload`` column.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    paths = reader.load(require_path(spark, folder)).select("path")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = chain.from_iterable(
            _read_archive(row["path"]) for row in iter_rows(batches)
        )
        return iter_batches(records, schema, bulky="payload")

    return paths.mapInArrow(read_partition, from_arrow_schema(schema))


def _read_archive(path: str) -> Iterator[dict]:
    with open_file(path) as file:
        try:
            yield from parse_records(
                gzip.GzipFile(fileobj=file)
                if path.endswith(".gz")
                else io.BufferedReader(file)
            )
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            raise ValueError(f"{path} is damaged: {exc}") from exc


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve the revisits from ``read_archives`` by joining them to responses on payload digest.

    Each revisit gets the original's ``payload_bytes``, its ``payload`` if that column is present, and its
    page id as ``refers_to``. These remain null if the original is missing from ``records``. If several
    responses share a digest, the one with the largest page id is the original.
    """
    records = materialize(records)
    responses, revisits = (
        records.where(col("record_type") == kind) for kind in ("response", "revisit")
    )
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    digest_counts, can_broadcast = materialize_and_check_size(
        revisits.groupBy("payload_digest").agg(count("*").alias("n_revisits")),
        octet_length("payload_digest"),
    )
    # If the revisited digests can be broadcast, filter out unreferenced responses before the shuffle.
    candidates = (
        responses.join(broadcast(digest_counts), "payload_digest", "semi")
        if can_broadcast
        else responses
    )
    originals = candidates.groupBy("payload_digest").agg(
        F.max(struct("page_id", *payload_cols)).alias("original")
    )
    resolved = salted_join(
        revisits,
        digest_counts.join(originals, "payload_digest", "left"),
        ["payload_digest"],
        "n_revisits",
        "record_id",
    ).withColumns({name: col("original")[name] for name in payload_cols})
    return responses.withColumn("refers_to", lit(None).cast("bigint")).unionByName(
        resolved.select(*records.columns, col("original.page_id").alias("refers_to"))
    )
