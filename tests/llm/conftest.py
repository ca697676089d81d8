import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, write_corpus
from tests.support import read_rows


@pytest.fixture(scope="session")
def tables(small_dir):
    """Return the sample tables plus edge-case texts, near-duplicates, nulls in every column and duplicate ids/rows."""
    sample = {
        name: read_rows(small_dir, name)
        for name in ("documents", "pages", "labels", "benchmark")
    }
    first_doc, second_doc = sample["documents"][:2]
    sample["documents"] += [
        *documents(*EDGE_CASE_TEXTS, first_id=1000, lang=None, source=None),
        *documents(None, first_id=-5, lang="en", source="only empty texts"),
        *documents(
            *(f"{random_text('near', 600)} {random_text(n, n)}" for n in range(12)),
            first_id=1100,
            source="src1",
        ),
        first_doc,
        first_doc,
        second_doc | {"doc_id": None},
        second_doc | {"doc_id": None, "text": random_text("no id")},
        second_doc | {"text": random_text("reused id")},
    ]
    largest_page = max(sample["pages"], key=lambda page: len(page["html"]))
    payloads = [
        None,
        "",
        "small",
        "small",
        *["é" * 500] * 3,
        *["a" * 999] * 2,
        "\r\n\r\nWARC/1.1\r\n" * 200_000,
    ]
    sample["pages"] += [
        *(
            {"page_id": page_id, "url": None, "html": html}
            for page_id, html in enumerate(payloads, 1000)
        ),
        *[
            largest_page
            | {"page_id": -1, "url": "http://example.org/a b\r\nWARC-Type: forged"}
        ]
        * 2,
        largest_page | {"page_id": None},
    ]
    sample["labels"] += [
        {"doc_id": None, "quality": 0},
        {"doc_id": 1001, "quality": None},
        sample["labels"][0],
    ]
    sample["benchmark"] += [
        {"item_id": 100, "text": None},
        {"item_id": 101, "text": "?!"},
        {"item_id": 102, "text": "TWO, words."},
        {"item_id": 103, "text": "la " * 12},
        sample["benchmark"][0],
    ]
    return sample


@pytest.fixture(scope="session")
def corpus_dir(tables, tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("corpus"), clashing=True, **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty"))
