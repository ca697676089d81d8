"""Masking of personal data (PII) and terms from which it could be inferred (Sánchez and Batet, 2016).

Masking an address is of little use if a name next to it occurs almost nowhere else. Identifiers are
therefore treated as protected entities, and each term's disclosure risk is estimated from the corpus.
Given ``N`` documents, where ``n(c)`` contain the entity, ``n(t)`` the term and ``n(c, t)`` both, at any distance::

    IC(c)      = log(N / n(c))                             information content of the entity
    PMI(c; t)  = log(N * n(c, t) / (n(c) * (n(t) + s)))    pointwise mutual information with the term
    disclosure = PMI(c; t) / IC(c)                         1 if the term fully discloses the entity

The smoothing ``s`` lowers the estimate for pairs that co-occur only once, possibly by chance. Otherwise it is 0.
A term that reaches the threshold is generalised to its prefix, or removed if the prefix also reaches it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    inline,
    least,
    left,
    lit,
    lower,
    nullifzero,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from tripwise.llm.broadcasts import broadcast_if_small, materialize_and_check_size
from tripwise.llm.documents import as_documents, evaluate_once
from tripwise.llm.identifiers import find_identifiers
from tripwise.llm.text import bind, find_all, gaps_between, replace_spans
from tripwise.operators.joins import salted_join
from tripwise.sources.storage import materialize

TERM_KIND = "term"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_STEM_CHARACTERS = 3


def sanitize(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    smoothing: float = 0.5,
    everywhere: bool = False,
) -> DataFrame:
    """Replace each identifier with a placeholder for its kind, and generalise or remove terms that reveal one.

    Null or empty text has no spans, and nulls are preserved. Duplicate rows count as separate documents
    and get the same result. Ids do not affect the result. Empty input produces no rows.

    Args:
        docs: The input documents. All of them contribute to the corpus statistics.
        max_disclosure: The fraction of an entity's information content at or above which a term reveals it.
        smoothing: The pseudocount added to a term's document frequency if it co-occurs with the entity
            only once. With the defaults, a pair that occurs nowhere else reaches the threshold in a
            corpus of 58 documents or more. With 0, it reaches the threshold in any corpus.
        everywhere: Whether to also mask revealing terms in documents that contain no identifiers, and
            therefore have none that could be inferred.

    Returns:
        One row per input row with ``doc_id``, ``document``, ``clean_text`` and ``spans``. Spans are sorted by
        ``start`` and have an exclusive ``end`` (both in code points), a ``kind`` and a ``replacement``.
    """
    if not 0 < max_disclosure <= 1 or smoothing < 0:
        raise ValueError(
            "max_disclosure must be above 0 and at most 1, and smoothing at least 0."
        )
    documents = as_documents(docs)
    scanned = evaluate_once(
        documents.select("key", "text"), identifiers=find_identifiers(col("text"))
    )
    pii_docs = materialize(scanned.filter(size("identifiers") > 0))
    revealing = _find_revealing_forms(documents, pii_docs, max_disclosure, smoothing)

    pii_spans = pii_docs.select("key", inline("identifiers")).select(
        "key",
        "start",
        "end",
        "kind",
        format_string("[%s]", upper("kind")).alias("replacement"),
    )
    spans = pii_spans.unionByName(
        _find_term_spans(
            scanned if everywhere else pii_docs, _build_replacements(revealing)
        )
    )
    sorted_spans = sort_array(
        collect_set(struct("start", "end", "kind", "replacement"))
    )
    with_spans = documents.join(
        materialize(spans.groupBy("key").agg(sorted_spans.alias("spans"))),
        "key",
        "left",
    )
    return with_spans.select(
        "doc_id",
        "document",
        replace_spans(col("document.text").cast("string"), col("spans")).alias(
            "clean_text"
        ),
        coalesce("spans", array()).alias("spans"),
    )


def _generalise_term(term: Column) -> Column:
    return concat(left(term, lit(_STEM_CHARACTERS)), lit("*"))


def _extract_term_forms(text: Column) -> Column:
    """Extract a text's distinct term forms: each lowercase term and its generalisation."""
    terms = array_distinct(regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0))
    return bind(
        terms,
        lambda distinct: concat(
            distinct, array_distinct(transform(distinct, _generalise_term))
        ),
    )


def _document_term_forms(pii_docs: DataFrame) -> DataFrame:
    """Return one row per input row and distinct ``form``.

    ``is_cut`` flags forms that only appear after an identifier is removed from a longer term.
    """
    non_pii_text = array_join(
        gaps_between(col("text"), col("identifiers"))["text"], " "
    )
    tokenized = evaluate_once(
        pii_docs,
        whole=_extract_term_forms(col("text")),
        between=_extract_term_forms(non_pii_text),
    )
    forms = posexplode(concat("whole", array_except("between", "whole"))).alias(
        "position", "form"
    )
    exploded = tokenized.select("key", size("whole").alias("n_whole"), forms)
    return materialize(
        exploded.select(
            "key", "form", (col("position") >= col("n_whole")).alias("is_cut")
        )
    )


def _document_entities(pii_docs: DataFrame) -> DataFrame:
    """Return one row per ``key`` and ``entity``, with the entity's document frequency as ``n_entity``.

    Entities that occur in exactly the same documents are disclosed by the same terms, so they are
    deduplicated. A long list of addresses then produces no more pairs than a single address.
    """
    mentions = pii_docs.select(
        "key", explode(array_distinct("identifiers.entity")).alias("entity")
    )
    counts = materialize(
        mentions.groupBy("key", "entity").agg(count("*").alias("n_rows"))
    )
    doc_set_fingerprint = struct(F.min("key"), F.max("key"), bit_xor(xxhash64("key")))
    entities = counts.groupBy("entity").agg(
        F.sum("n_rows").alias("n_entity"), doc_set_fingerprint.alias("places")
    )
    deduplicated = (
        entities.groupBy("places", "n_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("places")
    )
    return materialize(
        salted_join(
            counts.drop("n_rows"),
            deduplicated,
            ["entity"],
            size="n_entity",
            spread_by="key",
        )
    )


def _find_revealing_forms(
    docs: DataFrame, pii_docs: DataFrame, max_disclosure: float, smoothing: float
) -> DataFrame:
    """Find the terms and generalisations that reach the disclosure threshold for any entity."""
    # Solving the threshold for n(t) gives an upper bound on a revealing form's document frequency.
    max_docs_per_cooccurrence = F.pow(
        docs.count() / col("n_entity"), 1 - max_disclosure
    )

    def is_revealing(n_both: Column) -> Column:
        return (
            col("n_documents") + when(n_both == 1, smoothing).otherwise(0)
            <= n_both * max_docs_per_cooccurrence
        )

    forms = _document_term_forms(pii_docs)
    entities = _document_entities(pii_docs)
    corpus_forms = docs.select(explode(_extract_term_forms(col("text"))).alias("form"))
    occurrences = corpus_forms.selectExpr(
        "form", "1 AS n_documents", "0 AS n_held"
    ).unionByName(forms.selectExpr("form", "int(is_cut) AS n_documents", "1 AS n_held"))
    frequencies = occurrences.groupBy("form").agg(
        *(F.sum(name).alias(name) for name in ("n_documents", "n_held"))
    )

    # A form's disclosure is highest for an entity that occurs in exactly the same PII documents, capped at the
    # maximum entity frequency. Forms whose upper bound is below the threshold are safe to prune before the join.
    (max_entity_freq,) = entities.agg(coalesce(F.max("n_entity"), lit(1))).first()
    upper_bounds = frequencies.withColumn(
        "n_entity", nullifzero(least("n_held", lit(max_entity_freq)))
    )
    candidates, fits_in_memory = materialize_and_check_size(
        upper_bounds.filter(is_revealing(col("n_entity"))).drop("n_entity"),
        octet_length("form"),
    )
    if fits_in_memory:
        candidate_occurrences = forms.join(broadcast(candidates), "form")
    else:
        candidate_occurrences = salted_join(
            forms, candidates, ["form"], size="n_held", spread_by="key"
        )
    pairs = (
        candidate_occurrences.join(entities, "key")
        .filter(is_revealing(least("n_held", "n_entity")))
        .groupBy("entity", "form", "n_entity", "n_documents")
        .agg(count("*").alias("n_both"))
    )
    return materialize(
        pairs.filter(is_revealing(col("n_both"))).select("form").distinct()
    )


def _build_replacements(revealing_forms: DataFrame) -> DataFrame:
    """Map each revealing term to its generalisation, or to an empty string if that is also revealing."""
    terms = revealing_forms.filter(~col("form").endswith("*")).withColumn(
        "stem", _generalise_term(col("form"))
    )
    stems = revealing_forms.select(col("form").alias("stem"), lit("").alias("nothing"))
    replacements = terms.join(stems, "stem", "left").select(
        "form", coalesce("nothing", "stem").alias("replacement")
    )
    return broadcast_if_small(replacements, octet_length("form"))


def _find_term_spans(scanned: DataFrame, replacements: DataFrame) -> DataFrame:
    """Find every occurrence of a revealing term outside the identifier spans."""
    gaps = scanned.select("key", inline(gaps_between(col("text"), col("identifiers"))))
    terms = gaps.select(
        "key",
        col("start").alias("offset"),
        inline(find_all(col("text"), _TERM_PATTERN)),
    )
    return terms.join(replacements, lower("value") == col("form")).select(
        "key",
        (col("offset") + col("start")).alias("start"),
        (col("offset") + col("end")).alias("end"),
        lit(TERM_KIND).alias("kind"),
        "replacement",
    )
