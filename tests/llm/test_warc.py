import gzip
import hashlib
import io
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.llm.corpus import to_multiset, create_df
from tests.support import collect_by_key
from tripwise.exceptions import InputError
from tripwise.llm import broadcasts, jobs, warc
from tripwise.llm.warc_format import parse_records

LARGE = "<p>grüß\r\n\r\n</p>" * 100
PAGES = [
    {"page_id": n, "url": f"http://example.org/{n}", "html": html}
    for n, html in enumerate([LARGE, "<p>", LARGE])
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("warc") / "with space")
    manifest = warc.write_archives(
        create_df(spark, PAGES, "pages"),
        path,
        captured_at=datetime(2020, 1, 2, tzinfo=UTC),
    )
    assert tuple(manifest.groupBy().sum("n_records", "n_revisits").first()) == (3, 1)
    return path


def read_archive_bytes(folder):
    return b"".join(
        gzip.decompress(file.read_bytes())
        for file in sorted(Path(folder).glob("*.warc.gz"))
    )


def test_edge_case_pages_round_trip_and_revisits_reference_max_page_id(
    spark, tables, corpus_dir, many_partitions, monkeypatch
):
    monkeypatch.setattr(broadcasts, "MAX_BROADCAST_BYTES", 0)

    def build_expected_row(page):
        payload = (page["html"] or "").encode()
        duplicate_ids = [
            other["page_id"]
            for other in tables["pages"]
            if (other["html"] or "").encode() == payload
        ]
        max_page_id = max(page_id for page_id in duplicate_ids if page_id is not None)
        type_and_reference = (
            ("revisit", max_page_id)
            if len(payload) >= 1000 and page["page_id"] != max_page_id
            else ("response", None)
        )
        return (
            page["page_id"],
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    actual = jobs.archive_pages(spark, corpus_dir).collect()
    assert to_multiset(actual) == to_multiset(map(build_expected_row, tables["pages"]))
    assert sum(row.record_type == "revisit" for row in actual) == 5


def test_payload_is_deduplicated_and_restored_for_every_page(spark, folder):
    assert read_archive_bytes(folder).count(LARGE.encode()) == 1
    records = collect_by_key(
        "page_id", warc.resolve_revisits(warc.read_archives(spark, folder))
    )
    assert [(records[n].url, records[n].payload.decode()) for n in range(3)] == [
        (p["url"], p["html"]) for p in PAGES
    ]
    assert records[0].refers_to_record == records[2].record_id != records[0].record_id


def test_revisit_has_standard_headers(folder):
    (revisit,) = (
        record
        for record in read_archive_bytes(folder).split(b"WARC/1.1\r\n")
        if b"WARC-Type: revisit" in record
    )
    assert {
        b"WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        b"WARC-Target-URI: http://example.org/0",
        b"WARC-Refers-To-Target-URI: http://example.org/2",
        b"WARC-Refers-To-Date: 2020-01-02T00:00:00Z",
    } <= set(revisit.split(b"\r\n"))


def test_revisit_with_missing_original_stays_unresolved(spark, folder, tmp_path):
    (tmp_path / "uncompressed.warc").write_bytes(read_archive_bytes(folder))
    records = collect_by_key(
        "page_id",
        warc.resolve_revisits(
            warc.read_archives(spark, str(tmp_path)).filter("page_id < 2")
        ),
    )
    assert (records[0].record_type, records[0].payload, records[0].refers_to) == (
        "revisit",
        None,
        None,
    )


# These corruption cases are synthetic.
@pytest.mark.parametrize(
    "damage",
    [lambda x: x[:-9], lambda x: x.replace(b"<p>", b"<b>"), lambda x: b"junk\n" + x],
)
def test_parse_rejects_corrupt_archive(folder, damage):
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(damage(read_archive_bytes(folder)))))


def test_write_rejects_existing_directory(spark, folder):
    with pytest.raises(InputError):
        warc.write_archives(create_df(spark, PAGES, "pages"), folder)


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert jobs.archive_pages(spark, empty_dir).collect() == []
