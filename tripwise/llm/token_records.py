"""Token ids in length-delimited binary records, with a separate offset index for shuffled reads.

A folder contains the Parquet table ``index`` and ``part-*.records`` files. Reading the files in name
order yields the documents by ascending id. All numbers are little-endian::

    record:   uint64 length | uint32 masked CRC of the length | sequence | uint32 masked CRC of the sequence
    sequence: int64 doc_id | uint8 1 if the id is null | uint8 bytes per token, 2 or 4 | token ids

The CRC is zlib's CRC-32. It is masked, as in LevelDB's log format, to stay reliable for data with embedded CRCs.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, concat_ws, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from tripwise.functions.draws import shuffle_key
from tripwise.llm.documents import as_documents
from tripwise.llm.files import (
    iter_batches,
    create_file,
    open_file,
    part_file_name,
    iter_rows,
    resolve_new_folder,
)
from tripwise.llm.tokenization import make_text_encoder
from tripwise.sources.storage import qualify_path, require_path, subfolder
from tripwise.sources.tables import create_local_table

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_SEQUENCE_HEADER_FORMAT = "<q?B"
_MASK_DELTA = 0xA282EAD8
_TEXT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.binary()})
_INDEX_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        ("offset", "n_bytes", "doc_id", "n_tokens", "start_in_file"), pa.int64()
    )
)


def masked_checksum(data: bytes) -> bytes:
    """Compute the CRC-32 and mask it by rotating right 15 bits and adding a constant."""
    crc = zlib.crc32(data)
    return (((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF).to_bytes(
        _CHECKSUM_BYTES, "little"
    )


def encode_record(sequence: bytes) -> bytes:
    """Frame a serialized sequence with a length prefix and checksums."""
    length = len(sequence).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        (length, masked_checksum(length), sequence, masked_checksum(sequence))
    )


def decode_record(record: bytes) -> bytes:
    """Extract the sequence from a record. Raise ``ValueError`` on a length or checksum mismatch."""
    sequence = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if encode_record(sequence) != record:
        raise ValueError("its length or a checksum is wrong")
    return sequence


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each text without truncation or special tokens, append ``end_id``, and write one record per row.

    A null or empty text produces only ``end_id``. Null ids sort first, and rows with the same id are
    ordered by text hash; duplicate rows are kept. Other columns are ignored. Empty input produces
    an empty index. The index is committed last, so a folder with an index is complete.

    Args:
        docs: The input documents. They are range-partitioned by id in a single shuffle.
        folder: The output folder. It must not exist yet and must be on a file system shared by all executors.
        tokenizer_file: The path to a ``tokenizers`` file. It only needs to be readable on the driver.
        end_id: The end-of-document token id.
    """
    spark = docs.sparkSession
    folder = resolve_new_folder(spark, folder)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    width = 2 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else 4
    tokenizer_bc = spark.sparkContext.broadcast({"tokenizer": tokenizer})
    texts = as_documents(docs).select(
        col("doc_id").cast("bigint"), col("text").cast("binary")
    )
    ordered = texts.withColumn("content", xxhash64("text")).orderBy("doc_id", "content")
    index = ordered.mapInArrow(
        partial(_write_part, folder, tokenizer_bc, end_id, width),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index.write.parquet(subfolder(folder, "index"))
    tokenizer_bc.unpersist()


def _get_worker_encoder(
    shared: Broadcast, width: int
) -> Callable[[pa.BinaryArray], list[bytes]]:
    """Return the worker's encoder, stored in its copy of the broadcast so the cache is reused across tasks."""
    if "encoder" not in shared.value:
        shared.value["encoder"] = make_text_encoder(shared.value["tokenizer"], width)
    return shared.value["encoder"]


def _write_part(
    folder: str,
    shared: Broadcast,
    end_id: int,
    width: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def encode_documents() -> Iterator[tuple[int | None, bytes]]:
        for batch in iter_batches(iter_rows(batches), _TEXT_SCHEMA, bulky="text"):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(),
                _get_worker_encoder(shared, width)(batch["text"]),
            ):
                yield doc_id, ids + end_id.to_bytes(width, "little")

    def write_and_index(
        documents: Iterator[tuple[int | None, bytes]],
    ) -> Iterator[dict]:
        if (first := next(documents, None)) is None:
            return
        file_name = part_file_name(".records")
        byte_offset = 0
        token_offset = 0
        with create_file(f"{folder}/{file_name}") as stream:
            for doc_id, ids in chain([first], documents):
                n_bytes = stream.write(
                    encode_record(
                        struct.pack(
                            _SEQUENCE_HEADER_FORMAT, doc_id or 0, doc_id is None, width
                        )
                        + ids
                    )
                )
                n_tokens = len(ids) // width
                yield dict(
                    zip(
                        _INDEX_SCHEMA.names,
                        (
                            file_name,
                            byte_offset,
                            n_bytes,
                            doc_id,
                            n_tokens,
                            token_offset,
                        ),
                    )
                )
                byte_offset, token_offset = (
                    byte_offset + n_bytes,
                    token_offset + n_tokens,
                )

    return iter_batches(write_and_index(encode_documents()), _INDEX_SCHEMA)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``path``, byte ``offset``, ``n_bytes``, ``n_tokens`` and ``start``.

    ``start`` is the global token offset: the total number of tokens in all preceding records.
    """
    index = spark.read.parquet(require_path(spark, subfolder(folder, "index")))
    file_totals = sorted(index.groupBy("file").agg(F.sum("n_tokens")).collect())
    offsets = zip(
        (name for name, _ in file_totals),
        accumulate((n_tokens for _, n_tokens in file_totals), initial=0),
    )
    return index.join(
        broadcast(create_local_table(spark, offsets, "file string, file_start bigint")),
        "file",
    ).select(
        "doc_id",
        concat_ws("/", lit(qualify_path(spark, folder)), "file").alias("path"),
        "offset",
        "n_bytes",
        "n_tokens",
        (col("file_start") + col("start_in_file")).alias("start"),
    )


def shuffle_index(index: DataFrame, seed: int) -> DataFrame:
    """Sort the index in a seeded random order, which ``read_token_records`` preserves. No token data is moved."""
    return index.orderBy(shuffle_key("token records", seed, "start"), "start")


def read_token_records(index: DataFrame, packed: bool = False) -> DataFrame:
    """Read and verify the records referenced by ``index``, which may be any subset of the index in any order.

    Returns:
        ``doc_id``, ``start``, ``n_tokens`` and ``ids``. ``ids`` is an array or, if ``packed`` is true,
        a single binary value of little-endian unsigned 32-bit integers.
    """
    ids_type = pa.binary() if packed else pa.list_(pa.int32())
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": ids_type,
        }
    )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for path, entries in groupby(iter_rows(batches), itemgetter("path")):
            with open_file(path) as file:
                for entry in entries:
                    doc_id, ids = _read_sequence(file, entry)
                    yield dict(
                        zip(
                            schema.names,
                            (
                                doc_id,
                                entry["start"],
                                len(ids),
                                ids.tobytes() if packed else ids,
                            ),
                        )
                    )

    entries = index.select("path", "offset", "n_bytes", "start")
    return entries.mapInArrow(
        lambda batches: iter_batches(fetch(batches), schema, "ids"),
        from_arrow_schema(schema),
    )


def _read_sequence(file: pa.NativeFile, entry: dict) -> tuple[int | None, np.ndarray]:
    try:
        sequence = decode_record(file.read_at(entry["n_bytes"], entry["offset"]))
    except ValueError as exc:
        raise ValueError(
            f"The record at {entry['offset']} of {entry['path']} is damaged: {exc}."
        ) from None
    doc_id, is_null, width = struct.unpack_from(_SEQUENCE_HEADER_FORMAT, sequence)
    ids = np.frombuffer(
        sequence, f"<u{width}", offset=struct.calcsize(_SEQUENCE_HEADER_FORMAT)
    )
    return None if is_null else doc_id, ids.astype("<i4")
