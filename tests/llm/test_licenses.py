import pytest

from tests.llm.corpus import (
    to_multiset,
    documents,
    create_df,
    plain_words,
    random_text,
    write_corpus,
)
from tripwise.llm import jobs
from tripwise.llm.license_templates import TEMPLATES, Template
from tripwise.llm.licenses import build_license_index, scan_licenses

FAMILIES = {
    "mit": ["mit", "license"],
    "apache": ["apache", "license"],
    "gpl": ["general", "public", "license"],
}
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "licensed to you under the\n# Apache License (Version 2.0)": [
        "apache",
        "apache-2.0",
    ],
    "Licensed under the Apache License, Version 1.1": ["apache"],
    "This work is licensed under the GNU General Public License, version 3.": [
        "gpl",
        "gpl-3.0",
    ],
    "GNU Lesser General Public License version 3": ["gpl", "lgpl-3.0"],
    "Licensed under CC BY-NC 4.0. All rights reserved.": [
        "all-rights-reserved",
        "cc-by-nc-4.0",
    ],
    "// SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Redistribution and use in source and binary forms, with or without any changes, are permitted provided "
    "that the following conditions are met": ["bsd"],
    "Redistribution and use in source and binary forms, with or without modification, are not permitted": [],
    "mit dem license; license mit; submit license; mit licensed; public general license": [],
}


def scan_texts(spark, texts):
    docs = create_df(spark, documents(*texts))
    return sorted(
        scan_licenses(docs, build_license_index(docs)).drop("document").collect()
    )


def test_license_family_detection_matches_brute_force_scan(spark, tables, tmp_path):
    def build_expected_row(doc):
        words = plain_words(doc["text"])
        matches = [
            (i, family)
            for i in range(len(words))
            for family, phrase in FAMILIES.items()
            if words[i : i + len(phrase)] == phrase
        ]
        starts = [i for i, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc["doc_id"],
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    repetitive_text = (
        "mit mit license license apache-license general general public license " * 3000
    )
    docs = tables["documents"] + documents(
        *NOTICES, repetitive_text, "public license mit", "MİT license", first_id=2000
    )
    rows = jobs.find_licenses(
        spark, write_corpus(tmp_path, clashing=True, documents=docs)
    ).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        map(build_expected_row, docs)
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert all(0 < row.score <= 1 if row.labels else row.score == 0 for row in rows)


def test_fuzzy_matching_requires_exact_key_phrases(spark):
    rows = scan_texts(
        spark,
        [f"{random_text(1, 30)}\n{notice}\n{random_text(2, 30)}" for notice in NOTICES],
    )
    assert [row.labels for row in rows] == list(NOTICES.values())
    assert [(match.label, match.start) for match in rows[1].matches] == [
        ("apache", 33),
        ("apache-2.0", 30),
    ]
    assert 0.5 < rows[8].score < rows[1].score == 1


def test_each_template_matches_its_own_text_once(spark):
    for index, row in enumerate(
        scan_texts(spark, [template.text for template in TEMPLATES])
    ):
        assert [
            (match.start, match.score)
            for match in row.matches
            if match.template == index
        ] == [(0, 1)]


def test_indexes_rarest_required_words(spark):
    template = Template(
        "own",
        "unheard: free for the whole zoo",
        key_phrases=("free for the whole zoo",),
    )
    index = build_license_index(
        create_df(spark, documents("the for whole", "the for", "free the")), [template]
    )
    assert index.indexed_words(template) == [(5, "zoo"), (1, "free"), (4, "whole")]
    with pytest.raises(ValueError, match="not part of"):
        index.indexed_words(Template("own", "free for all", key_phrases=("free all",)))


def test_handles_empty_corpus(spark, empty_dir):
    assert jobs.find_licenses(spark, empty_dir).collect() == []
