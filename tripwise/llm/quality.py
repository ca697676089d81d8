"""Quality filtering with two fixed rules, followed by a decision list learned from labelled documents.

All statistics are computed per row, so classifying a corpus takes a single scan with no shuffle.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    get,
    least,
    length,
    lit,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tripwise.functions.draws import uniform
from tripwise.llm.decision_list import DecisionList, learn_decision_list
from tripwise.llm.documents import as_documents, evaluate_once
from tripwise.llm.text import bind, split_on_whitespace, word_windows
from tripwise.sources.storage import materialize_with_metrics
from tripwise.sources.tables import require_columns

log = logging.getLogger(__name__)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Features available to the rules, as (numerator, denominator) pairs of count columns.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "upper_case_share": ("n_upper_case", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def text_statistics(docs: DataFrame) -> DataFrame:
    """Compute the counts and ratios in ``RATIOS`` for each document, and flag those that fail the fixed rules.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are ignored. ``n_dup_lines``
    counts lines that duplicate an earlier line, ``n_doubled_words`` counts words equal to the previous word,
    and ``n_repeat_words`` counts words in any repeated 8-word window. All statistics are 0 for null or
    empty text. ``base_failed`` is true if there are fewer than 20 words or more than 30% are repeated.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = evaluate_once(
        as_documents(docs),
        words=split_on_whitespace(text),
        lines=F.filter(split(text, "\n"), lambda x: x.rlike(r"\S")),
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_stops": regexp_count(text, lit("[.!?]")),
        "n_upper_case": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit(r"\d")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_doubled_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_repeat_words": _words_in_repeated_windows(words),
    }
    with_counts = evaluate_once(
        tokenized, **{name: count.cast("bigint") for name, count in counts.items()}
    )
    ratios = [
        coalesce(try_divide(*ratio), lit(0.0)).alias(name)
        for name, ratio in RATIOS.items()
    ]
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    return with_counts.select(
        "doc_id", "document", *counts, *ratios, base_failed.alias("base_failed")
    )


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Most texts have no duplicate window hashes, so the exact comparison only runs on those that do.
    """

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_entries, i - 1)["window"],
                get(sorted_entries, i + 1)["window"],
            )

        return sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    windows = word_windows(words, REPEAT_WINDOW)
    entries = transform(
        windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
    )
    n_covered = bind(
        bind(sort_array(entries), find_duplicate_starts), count_covered_words
    )
    hashes = word_windows(
        words, REPEAT_WINDOW, join=lambda left, right: xxhash64(left, right)
    )
    return when(
        bind(hashes, lambda x: size(array_distinct(x)) == size(x)), 0
    ).otherwise(n_covered)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000, seed: int = 42
) -> DecisionList:
    """Fit a decision list that rejects low-quality documents among those that pass the fixed rules.

    Args:
        docs: The input documents.
        labels: ``quality`` by ``doc_id``: 0 for bad, 1 for good. Null labels and labels of unknown
            documents are ignored, and conflicting labels resolve to bad. If there are no labels, no
            rules are learned.
        max_examples: The maximum number of labelled documents to sample for training. The sampled
            ids are broadcast to avoid shuffling text.
        seed: The random seed for sampling.
    """
    require_columns(labels, ["doc_id", "quality"], "The table of labels")
    doc_labels, metrics = materialize_with_metrics(
        labels.filter(col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min(col("quality").cast("int")) == 0).alias("is_bad"))
        .join(as_documents(docs).select("doc_id"), "doc_id", "semi")
    )
    # Pre-filter rows whose random value is too high to be sampled, to keep the top-k merge task small.
    rand = uniform("quality sample", seed, "doc_id")
    sample = (
        doc_labels.filter(rand * metrics["n_rows"] <= 2 * max_examples + 100)
        .orderBy(rand)
        .limit(max_examples)
    )
    labelled = (
        as_documents(docs).select("doc_id", "text").join(broadcast(sample), "doc_id")
    )
    examples = text_statistics(labelled).filter("NOT base_failed")
    rules = learn_decision_list(
        examples, list(RATIOS), col("document.is_bad"), seed=seed
    )
    log.info("Learned quality rules: %s", rules.sql())
    return rules


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``text_statistics`` with ``rule_no`` (the first matching rule, or null) and a ``kept`` flag.

    Each row is classified by its text alone, so duplicates get the same result and null ids have no
    effect. Null and empty texts fail the fixed rules.
    """
    classified = text_statistics(docs).withColumn("rule_no", rules.first_match())
    return classified.withColumn("kept", ~col("base_failed") & col("rule_no").isNull())
