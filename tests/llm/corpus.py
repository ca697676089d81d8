"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import re
import string
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    },
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}

# The operators' output and intermediate column names, used to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "document key words size count n hash position offset start end shard slot hops kept score spans labels "
    "fingerprint component_id contaminated copies target taken payload original window is_bad held_out n_words a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "123 456 -- !!",
    "nul\x00inside, no\u00a0break, next\x85line, line\u2028separator and unit\x1fseparator",
    "\ufeffÉCOLE İstanbul ΟΔΟΣ straße e\u0301 \u0301alone \U0001f600 漢字かな",
    "it's <|endoftext|> they'LL<|startoftext|>go",
    "same line\nsame line\n\n \nsame line\r\nother line\n" * 4,
    "la " * 40,
    "x" * 70_000,
    " ".join(f"w{i % 7919}" for i in range(40_000)),
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text):
    return (text or "").translate(_TO_LOWER)


def spaced_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def random_text(seed, n_words=60):
    """Generate a text of random words. Texts from different seeds have no passage in common."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def documents(*texts, first_id=0, **columns):
    return [
        {"doc_id": doc_id, "text": text} | columns
        for doc_id, text in enumerate(texts, first_id)
    ]


def as_table(name, rows, clashing=False):
    table = pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))
    for column in CONFLICTING_COLUMN_NAMES if clashing else ():
        table = table.append_column(
            column,
            pa.array([[(column, 1)]] * len(table), pa.map_(pa.string(), pa.int32())),
        )
    return table


def create_df(spark, rows, name="documents", clashing=False):
    return spark.createDataFrame(as_table(name, rows, clashing))


def write_corpus(folder, clashing=False, **tables):
    """Write all four tables as two Parquet part files each. Omitted tables are written empty."""
    for name in SCHEMAS:
        rows = tables.get(name, [])
        path = Path(folder, f"{name}.parquet")
        path.mkdir(parents=True)
        for part in range(2):
            pq.write_table(
                as_table(name, rows[part::2], clashing), path / f"part-{part}.parquet"
            )
    return str(folder)


def to_multiset(rows):
    """Convert rows to a multiset, so that comparisons ignore order but count duplicates."""
    return Counter(map(tuple, rows))
