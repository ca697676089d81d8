"""License notice detection with a positional inverted index of each template's rarest words.

The inverse document frequency (IDF) of each template word is computed from the corpus. The index maps
the mandatory words with the highest IDF to their templates and positions. Each occurrence of an indexed
word in a document gives a candidate start position. When all indexed words of a template align on a
start, its key phrases are verified and its other words are scored. Only mandatory words are indexed,
so candidate generation has no false negatives. Scanning runs per row and requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tripwise.llm.documents import as_documents, evaluate_once
from tripwise.llm.license_templates import TEMPLATES, Template
from tripwise.llm.text import bind, normalized_words, split_plain_words

_POSTINGS_SCHEMA = "map<string, array<struct<template: int, position: int>>>"
_ENTRIES_SCHEMA = """array<struct<label: string, length: int, slack: int, n_indexed: int, phrases: array<string>,
    weights: array<struct<word: string, weight: double>>>>"""


@dataclass(frozen=True)
class LicenseIndex:
    """License templates and the corpus IDF of each of their words."""

    templates: tuple[Template, ...]
    idf: dict[str, float]
    words_per_template: int = 3

    def indexed_words(self, template: Template) -> list[tuple[int, str]]:
        """Return ``(position, word)`` pairs for the template's highest-IDF mandatory words."""
        mandatory = _mandatory_words(template).items()
        return sorted(mandatory, key=lambda entry: (-self.idf[entry[1]], entry[0]))[
            : self.words_per_template
        ]

    def postings(self) -> dict[str, list[dict[str, int]]]:
        """Map each indexed word to its postings list of template indices and word positions."""
        postings = defaultdict(list)
        for template_idx, template in enumerate(self.templates):
            for position, word in self.indexed_words(template):
                postings[word].append({"template": template_idx, "position": position})
        return dict(postings)


def _key_phrases(template: Template) -> list[list[str]]:
    return [
        split_plain_words(phrase) for phrase in template.key_phrases or [template.text]
    ]


def _mandatory_words(template: Template) -> dict[int, str]:
    words = split_plain_words(template.text)
    mandatory = {}
    for phrase in _key_phrases(template):
        start = next(
            (i for i in range(len(words)) if words[i : i + len(phrase)] == phrase), None
        )
        if start is None or not phrase:
            raise ValueError(
                f"The key phrase {phrase} is not part of the text of {template.label}."
            )
        mandatory.update(enumerate(phrase, start))
    return mandatory


def build_license_index(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> LicenseIndex:
    """Build an index with the IDF of each template word. One count per word is collected to the driver."""
    vocabulary = sorted(
        {word for template in templates for word in split_plain_words(template.text)}
    )
    terms = array_distinct(
        F.filter(normalized_words(col("text")), lambda word: word.isin(vocabulary))
    )
    doc_freqs = dict(
        as_documents(docs)
        .select(explode(terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    n_documents = docs.count()
    idf = {
        word: 1 + math.log((1 + n_documents) / (1 + doc_freqs.get(word, 0)))
        for word in vocabulary
    }
    return LicenseIndex(tuple(templates), idf)


def scan_licenses(
    docs: DataFrame, index: LicenseIndex, min_score: float = 0.5
) -> DataFrame:
    """Find all matches of the indexed templates in each document's full text.

    Rows are scanned independently, so duplicates get the same result and null ids have no effect. Null
    or empty text has no words, no matches and a score of 0.

    Returns:
        One row per input row with ``doc_id``, ``document``, ``n_words``, the sorted distinct ``labels``,
        the highest ``score`` and the ``matches``. Each match has a ``template`` index, a ``label``, a
        zero-based ``start`` word offset and a ``score``: the IDF-weighted fraction of template words found.
    """
    words = col("words")
    entries = _typed_literal(
        [_build_index_entry(index, template) for template in index.templates],
        _ENTRIES_SCHEMA,
    )

    def score_candidate(candidate: Column) -> Column:
        entry = get(entries, candidate["template"])
        start = candidate["start"]
        region_start = greatest(start - entry["slack"], lit(0))
        region = F.slice(
            words,
            region_start + 1,
            start + entry["length"] + 2 * entry["slack"] - region_start,
        )
        score = bind(
            concat(lit(" "), array_join(region, " "), lit(" ")),
            lambda text: _score(entry, text),
        )
        match_fields = candidate["template"].alias("template"), greatest(
            start, lit(0)
        ).alias("start")
        return struct(
            *match_fields, entry["label"].alias("label"), score.alias("score")
        )

    def deduplicate_matches(matches: Column) -> Column:
        def is_duplicate(match: Column, previous: Column) -> Column:
            within_slack = (
                match["start"] - previous["start"]
                <= get(entries, match["template"])["slack"]
            )
            return previous["template"].eqNullSafe(match["template"]) & within_slack

        return F.filter(
            matches, lambda match, i: ~is_duplicate(match, get(matches, i - 1))
        )

    candidates = bind(
        _candidate_starts(words, index),
        lambda starts: _intersect_postings(starts, entries),
    )
    verified_matches = F.filter(
        transform(candidates, score_candidate),
        lambda match: match["score"] >= min_score,
    )
    tokenized = evaluate_once(as_documents(docs), words=normalized_words(col("text")))
    return evaluate_once(
        tokenized, matches=bind(verified_matches, deduplicate_matches)
    ).select(
        "doc_id",
        "document",
        size(words).cast("bigint").alias("n_words"),
        sort_array(array_distinct("matches.label")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
        "matches",
    )


def _typed_literal(value: object, schema: str) -> Column:
    return from_json(lit(json.dumps(value)), schema)


def _build_index_entry(index: LicenseIndex, template: Template) -> dict:
    words = split_plain_words(template.text)
    distinct_words = sorted(set(words))
    total_idf = sum(index.idf[word] for word in distinct_words)
    return {
        "label": template.label,
        "length": len(words),
        "slack": template.slack,
        "n_indexed": len(index.indexed_words(template)),
        "phrases": [f" {' '.join(phrase)} " for phrase in _key_phrases(template)],
        "weights": [
            {"word": f" {word} ", "weight": index.idf[word] / total_idf}
            for word in distinct_words
        ],
    }


def _candidate_starts(words: Column, index: LicenseIndex) -> Column:
    """Return sorted ``(template, start)`` candidates, one per posting of each indexed word in the text."""
    postings = index.postings()

    def look_up_candidates(position: Column) -> Column:
        def to_candidate(posting: Column) -> Column:
            return struct(
                posting["template"].alias("template"),
                (position - posting["position"]).alias("start"),
            )

        return transform(
            _typed_literal(postings, _POSTINGS_SCHEMA)[get(words, position)],
            to_candidate,
        )

    positions = array_compact(
        transform(words, lambda word, i: when(word.isin(list(postings)), i))
    )
    return sort_array(flatten(transform(positions, look_up_candidates)))


def _intersect_postings(candidates: Column, entries: Column) -> Column:
    """Keep candidates where at least ``n_indexed`` postings of the template align within its slack."""

    def has_enough_hits(candidate: Column, i: Column) -> Column:
        entry = get(entries, candidate["template"])
        last = get(candidates, i + entry["n_indexed"] - 1)
        return (last["template"] == candidate["template"]) & (
            last["start"] - candidate["start"] <= entry["slack"]
        )

    return F.filter(candidates, has_enough_hits)


def _score(entry: Column, region: Column) -> Column:
    """Return the IDF-weighted fraction of template words in a text region, or null if a key phrase is missing."""
    matched_terms = F.filter(
        entry["weights"], lambda term: region.contains(term["word"])
    )
    score = aggregate(matched_terms, lit(0.0), lambda acc, term: acc + term["weight"])
    return when(
        forall(entry["phrases"], lambda phrase: region.contains(phrase)),
        F.round(score, 6),
    )
