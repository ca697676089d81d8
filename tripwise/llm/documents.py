"""Conversion between input rows and the document schema used by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructType

from tripwise.sources.tables import require_columns


def as_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Project the input to ``doc_id``, ``text`` (never null), ``extra_cols``, ``key`` and ``document``.

    ``key`` is the join key for per-document results. It is never null and is shared only by rows with
    the same id, text and extra columns, so joins stay correct with null or duplicate ids.
    """
    require_columns(docs, ["doc_id", "text", *extra_cols], "The table of documents")
    text = coalesce(col("text").cast("string"), lit(""))
    # Make the key fields nullable to match materialized keys. Otherwise a join would cast them and reshuffle.
    key_type = (
        StructType()
        .add("doc_id", docs.schema["doc_id"].dataType)
        .add("content", LongType())
    )
    key = struct("doc_id", xxhash64(text, *extra_cols)).cast(key_type)
    return docs.select(
        "doc_id",
        text.alias("text"),
        *extra_cols,
        key.alias("key"),
        struct("*").alias("document"),
    )


def document_hash() -> Column:
    """Hash the entire input row, regardless of column types. Used as a tiebreaker for rows with the same id."""
    return xxhash64(col("document").cast("string"))


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns via a generator, so their expressions are not inlined into later filters or lambdas."""
    return rows.select(
        "*",
        inline(array(struct(*(value.alias(name) for name, value in columns.items())))),
    )


def select_documents(
    docs: DataFrame, copy_counts: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the rows of ``docs`` listed in ``copy_counts``, each repeated ``copies`` times.

    Args:
        docs: The input rows, which are deduplicated by key before being repeated.
        copy_counts: One row per ``key`` with its number of ``copies``.
        extra_cols: The additional columns used to build the keys.
    """
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(document_hash()))
    deduplicated = (
        as_documents(docs, *extra_cols)
        .select("key", "document", row_number.alias("repeat_no"))
        .filter("repeat_no = 1")
    )
    selected = deduplicated.join(
        copy_counts.filter("copies > 0").select("key", "copies"), "key"
    )
    return selected.select(inline(array_repeat("document", col("copies").cast("int"))))
