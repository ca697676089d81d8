"""All addresses, names and numbers in these tests are synthetic."""

import hashlib
import math
import re
import unicodedata
from collections import Counter
from random import Random

from tests.llm.corpus import (
    to_multiset,
    documents,
    create_df,
    random_text,
    write_corpus,
)
from tests.support import collect_by_key
from tripwise.llm import broadcasts, jobs
from tripwise.llm.sanitization import sanitize


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


REFERENCE_MATCHERS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
EDGE_CASE_IDENTIFIER_TEXTS = [
    "a@b.c_d@e.f x@y x@@y.z é.a@b.co. 😀 me@x.y..z",
    "1.2.3.4.5.6.7.8 256.1.1.1 1.1.1.1000 0000000000001.2.3.4 99999999999999999999.1.1.1",
    "4111 1111 1111 1111; 4111-1111-1111-1112; 4111 1111 1111 1111 1 2 3 4; 4111  1111 1111 1111",
    "+1 (555) 010-0199. +12345678 +4222222222222 +1.22.33.144.55",
]


def plain_findings(doc):
    text = doc["text"] or ""
    spans = {
        kind: (
            [
                f"{kind}:{match.start()}:{match.end()}"
                for match in re.finditer(pattern, text)
                if is_valid(match[0])
            ]
            if kind != "email" or "@" in text
            else []
        )
        for kind, (pattern, is_valid) in REFERENCE_MATCHERS.items()
    }
    serialized_spans = ",".join(
        span for kind_spans in spans.values() for span in kind_spans
    )
    return (
        doc["doc_id"],
        *map(len, spans.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def reference_terms(text):
    word_mask = "".join(
        "w" if unicodedata.category(character)[0] in "LMN" else " "
        for character in text
    )
    return {
        match.span(): text[slice(*match.span())].lower()
        for match in re.finditer("w+", word_mask)
    }


def reference_findings_with_terms(docs):
    findings = list(map(plain_findings, docs))
    non_pii_terms = []
    entity_counts = Counter()
    term_counts = Counter()
    pair_counts = Counter()
    for doc, (*_, serialized_spans) in zip(docs, findings):
        text = masked_text = doc["text"] or ""
        entities = set()
        for kind, *bounds in re.findall(r"(\w+):(\d+):(\d+)", serialized_spans):
            start, end = map(int, bounds)
            entities.add(
                (
                    kind,
                    (
                        text[start:end].lower()
                        if kind in ("email", "ip")
                        else str(extract_digits(text[start:end]))
                    ),
                )
            )
            masked_text = masked_text[:start].ljust(end) + masked_text[end:]
        non_pii_terms.append(reference_terms(masked_text))
        terms = {*reference_terms(text).values(), *non_pii_terms[-1].values()}
        entity_counts.update(entities)
        term_counts.update(terms)
        pair_counts.update((entity, term) for entity in entities for term in terms)
    sensitive_terms = {
        term
        for (entity, term), n in pair_counts.items()
        if math.log(
            len(docs) * n / entity_counts[entity] / (term_counts[term] + 0.5 * (n == 1))
        )
        >= 0.9 * math.log(len(docs) / entity_counts[entity])
    }
    for (*base_fields, serialized_spans), terms in zip(findings, non_pii_terms):
        term_spans = [
            f"term:{start}:{end}"
            for (start, end), term in terms.items()
            if term in sensitive_terms
        ]
        yield *base_fields, ",".join(filter(None, [serialized_spans, *term_spans]))


def test_pii_findings_match_reference_implementation(spark, tables, tmp_path):
    rng = Random(1)
    fragments = [
        "1",
        "25",
        "4111111111111111",
        ".",
        ".",
        "@",
        "+",
        " ",
        "-",
        "a",
        "_",
        "(",
        "é",
        "b.c",
        "1.2.3",
    ]
    fuzz_texts = ["".join(rng.choices(fragments, k=120)) for _ in range(100)]
    docs = tables["documents"] + documents(
        *EDGE_CASE_IDENTIFIER_TEXTS, *fuzz_texts, first_id=2000
    )
    actual = jobs.find_personal_data(
        spark, write_corpus(tmp_path, clashing=True, documents=docs)
    ).collect()
    assert to_multiset(map(tuple, actual)) == to_multiset(
        reference_findings_with_terms(docs)
    )


def test_handles_long_tokens_and_many_matches(spark):
    texts = (
        "7" * 300_000,
        "a" * 300_000 + "@",
        "a@b" + ".c" * 100_000,
        "mail é@ x@example.org now " * 20_000,
    )
    actual = collect_by_key("doc_id", sanitize(create_df(spark, documents(*texts))))
    assert [len(actual[doc_id].spans) for doc_id in range(3)] == [0, 0, 1]
    assert actual[3].clean_text == "mail é@ [EMAIL] now " * 20_000


def test_sensitive_terms_are_generalized_or_removed(
    spark, many_partitions, monkeypatch
):
    docs = documents(
        "Zyxwill of Harbourne wrote from zw@example.org today",
        "😀 write to ZW@example.org or see zyxwill in Harbourne",
        *["a rarity stands by 10.0.0.1 in copies of one text"] * 2,
        "zyxwill again, with nothing to infer",
        None,
        *(f"hardly anyone wrote today {random_text(seed, 5)}" for seed in range(300)),
    )
    actual = collect_by_key("doc_id", sanitize(create_df(spark, docs)))
    # In this corpus even "of", "from" and "in" occur only with an identifier.
    assert [actual[doc_id].clean_text for doc_id in range(6)] == [
        "  har* wrote  [EMAIL] today",
        "😀  to [EMAIL]     har*",
        *["    [IP]     "] * 2,
        docs[4]["text"],
        None,
    ]
    term_spans = [(0, 7, "term"), (8, 10, "term"), (11, 20, "term"), (27, 31, "term")]
    assert [span[:3] for span in actual[0].spans] == [*term_spans, (32, 46, "email")]
    assert not any(actual[doc_id].spans for doc_id in range(4, len(docs)))

    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)
    masked_everywhere = collect_by_key(
        "doc_id", sanitize(create_df(spark, docs), everywhere=True)
    )
    assert [
        doc_id for doc_id in actual if masked_everywhere[doc_id] != actual[doc_id]
    ] == [4]
    assert masked_everywhere[4].clean_text == " again, with nothing to infer"


def test_masks_name_that_cooccurs_once_with_email(spark):
    docs = documents(
        "Zyxwill wrote from zw@example.org today",
        *["nobody wrote from home today"] * 57,
    )
    assert (
        collect_by_key("doc_id", sanitize(create_df(spark, docs)))[0].clean_text
        == " wrote from [EMAIL] today"
    )


def test_smoothing_discounts_single_cooccurrence_in_small_corpus(spark):
    docs_df = create_df(
        spark,
        documents(
            "Zyxwill wrote from zw@example.org", *["nobody wrote from home"] * 56
        ),
    )
    assert (
        collect_by_key("doc_id", sanitize(docs_df))[0].clean_text
        == "Zyxwill wrote from [EMAIL]"
    )
    assert (
        collect_by_key("doc_id", sanitize(docs_df, smoothing=0))[0].clean_text
        == " wrote from [EMAIL]"
    )


def test_masks_name_far_from_signature_email(spark):
    bodies = random_text(1), random_text(2)
    docs = documents(
        *(f"Zyxwill {body} zw@example.org" for body in bodies), *bodies * 30
    )
    actual = collect_by_key("doc_id", sanitize(create_df(spark, docs)))
    assert [actual[doc_id].clean_text for doc_id in range(2)] == [
        f" {body} [EMAIL]" for body in bodies
    ]


def test_masks_every_name_in_long_contact_list(spark):
    contacts_text = " ".join(f"name{i} at box{i}@example.org" for i in range(5000))
    actual = collect_by_key(
        "doc_id",
        sanitize(create_df(spark, documents(contacts_text, *["no name at all"] * 60))),
    )
    assert actual[0].clean_text == " ".join(["nam* at [EMAIL]"] * 5000)


def test_terms_adjacent_to_identifier_are_counted_normally(spark):
    docs = documents("zyxwill10.0.1.1", *(f"host10.0.0.{i}" for i in range(60)))
    assert to_multiset(
        sanitize(create_df(spark, docs)).select("clean_text").collect()
    ) == {("[IP]",): 1, ("host[IP]",): 60}


def test_disclosure_threshold_matches_pmi_formula(spark):
    rng = Random(2)
    words = [f"w{first}{second}" for first in "abcdefgh" for second in "abcdefgh"]
    rows = [
        (rng.sample(words, 4), rng.choice([None, None, *"pqrs"])) for _ in range(150)
    ]
    docs = documents(
        *(
            " ".join(terms) + (f" {name}@example.org" if name else "")
            for terms, name in rows
        )
    )
    rows, docs = rows + rows[:20], docs + docs[:20]
    term_counts = Counter(term for terms, _ in rows for term in terms)
    entity_counts = Counter(name for _, name in rows)
    pair_counts = Counter(
        (name, term) for terms, name in rows if name for term in terms
    )
    sensitive_terms = {
        term
        for (name, term), n in pair_counts.items()
        if math.log(
            len(rows) * n / entity_counts[name] / (term_counts[term] + 0.5 * (n == 1))
        )
        >= 0.55 * math.log(len(rows) / entity_counts[name])
    }
    actual = sanitize(create_df(spark, docs), max_disclosure=0.55).collect()
    masked_terms = {
        row.document.text[start:end]
        for row in actual
        for start, end, kind, _ in row.spans
        if kind == "term"
    }
    assert set() < masked_terms == sensitive_terms < set(words)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert jobs.find_personal_data(spark, empty_dir).collect() == []


def test_detects_sensitive_name_in_document_without_identifier(spark, tmp_path):
    docs = documents(
        *["Zyxwill wrote from zw@example.org"] * 5,
        "home from Zyxwill",
        *["nobody wrote from home"] * 60,
    )
    actual = collect_by_key(
        "doc_id", jobs.find_personal_data(spark, write_corpus(tmp_path, documents=docs))
    )
    assert (actual[0].spans, actual[5].spans, actual[6].spans) == (
        "email:19:33,term:0:7",
        "term:10:17",
        "",
    )
