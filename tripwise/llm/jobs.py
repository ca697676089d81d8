"""Jobs that apply each operator to a full table in a data folder and return one summary row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from tripwise.llm.decontamination import find_contamination
from tripwise.llm.identifiers import IDENTIFIER_KINDS
from tripwise.llm.language import identify_languages, learn_language_filters
from tripwise.llm.license_templates import FAMILY_NAMES
from tripwise.llm.licenses import build_license_index, scan_licenses
from tripwise.llm.mixing import round_robin_weights, plan_mix
from tripwise.llm.quality import apply_quality_rules, learn_quality_rules
from tripwise.llm.sanitization import TERM_KIND, sanitize
from tripwise.llm.sharding import assign_shards
from tripwise.llm.simhash import near_duplicate_groups
from tripwise.llm.token_records import (
    read_index,
    read_token_records,
    write_token_records,
)
from tripwise.llm.warc import read_archives, resolve_revisits, write_archives
from tripwise.sources.storage import new_folder
from tripwise.sources.tables import read_table

__all__ = [
    "predict_languages",
    "archive_pages",
    "find_personal_data",
    "shard_documents",
    "tokenize_documents",
    "group_near_duplicates",
    "judge_documents",
    "find_licenses",
    "mix_sources",
    "find_benchmark_overlap",
]

N_SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_NAME = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
_ROW_OVERHEAD_BYTES = 16


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with filters trained on 75% of the corpus; the rest is flagged ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(
        docs, learn_language_filters(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages to deduplicated WARC files, then read them back and return each record's metadata."""
    folder = output or new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), folder)
    records = resolve_revisits(read_archives(spark, folder, payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, a digest of their spans, and all spans to be masked.

    Every document is searched for terms that reveal an identifier, even if it contains no identifier itself.
    """

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def serialize_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])),
            ",",
        )

    return sanitize(read_table(spark, data_dir, "documents"), everywhere=True).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(serialize_spans(*IDENTIFIER_KINDS), 256).alias("base_sha256"),
        serialize_spans(*IDENTIFIER_KINDS, TERM_KIND).alias("spans"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot assignment, size and checksum.

    ``law`` names the balance guarantee, here ``rows``: shard row counts differ by at most one. An assignment
    also depends on the other documents, so none is guaranteed for a larger hash ring and ``grown_shard`` is null.
    """
    content = coalesce(col("text").cast("binary"), lit(b""))
    summaries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(content).cast("bigint") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return assign_shards(summaries, N_SHARDS).select(
        "document.*",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "hops",
    )


def tokenize_documents(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token records, then read them back and return their offsets, lengths and checksums.

    By default, the tokenizer is loaded from the folder set in the ``TOKENIZER_DIR`` environment variable.
    """
    folder = output or new_folder(spark, "tokens")
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    write_token_records(
        read_table(spark, data_dir, "documents"), folder, tokenizer_file, EOS_TOKEN_ID
    )
    records = read_token_records(read_index(spark, folder), packed=True)
    return records.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts and quality filter result, using rules learned from the ``labels`` table."""
    docs = read_table(spark, data_dir, "documents")
    results = apply_quality_rules(
        docs, learn_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select("doc_id", *count_cols, "base_failed", "kept", "rule_no")


def find_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares. The ``base`` columns cover only bare license family names."""
    docs = read_table(spark, data_dir, "documents")
    index = build_license_index(docs)
    family_template_ids = [index.templates.index(template) for template in FAMILY_NAMES]
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(family_template_ids)
    )
    return scan_licenses(docs, index).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["start"]).cast("bigint").alias("first_word"),
        array_max(base_matches["start"]).cast("bigint").alias("last_word"),
        array_join(sort_array(array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in a corpus-sized mix, with round-robin source weights 5, 2, 1."""
    mix = plan_mix(
        read_table(spark, data_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
        n_shards=N_SHARDS,
    )
    return mix.documents.select("doc_id", "size", "source_size", "target", "taken")


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the ``benchmark`` table, and summarize the matched items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
