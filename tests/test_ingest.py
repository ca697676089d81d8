"""Tests for CSV ingestion. All CSV lines here, valid or malformed, are synthetic."""

from datetime import date
from pathlib import Path

import pytest
from tests.support import make_export_lines, read_csv, session_settings, write_tables
from tripwise.config import Config
from tripwise.exceptions import InputError
from tripwise.plans import ingest
from tripwise.schema import POST_DEPARTURE_COLUMNS
from tripwise.sources import inputs
from tripwise.sources.inputs import read_numbered_lines


def test_missing_input_error_includes_file_name(spark, tmp_path):
    with pytest.raises(InputError, match="export_lines.parquet"):
        ingest.load_flight_csv(spark, str(tmp_path))


def test_reports_rejected_files_and_lines(spark, tmp_path, output):
    lines = make_export_lines(
        1, "FL_DATE,ORIGIN", "2018-10-01,QAA", '"open', "", "a,b,c"
    ) + make_export_lines(2, "DAY,ORIGIN", "x,y")
    flights_df = ingest.load_flight_csv(
        spark, write_tables(tmp_path, export_lines=lines), output
    )
    assert flights_df.select("file_id", "line_no", "origin", "dest").collect() == [
        (1, 2, "QAA", None)
    ]
    assert read_csv(output, "refused_files") == [
        {"file_id": "2", "columns_found": "DAY,ORIGIN"}
    ]
    rejection_reasons = {
        row["line_no"]: row["reason"] for row in read_csv(output, "rejected_lines")
    }
    assert rejection_reasons == {"3": "bad_quoting", "5": "too_many_fields"}


def test_extract_is_sorted_and_overwrites_previous_output(
    spark, medium_dir, output, many_partitions
):
    ingest.extract_date_range(spark, medium_dir, output)
    spring_config = Config(
        extract_start=date(2018, 3, 1), extract_end=date(2018, 4, 30)
    )
    n_rows = ingest.extract_date_range(spark, medium_dir, output, spring_config).count()
    dates = [row["fl_date"] for row in read_csv(output, "flights_subset")]
    assert len(dates) == n_rows and dates == sorted(dates)
    assert "2018-03-01" <= dates[0] < dates[-1] <= "2018-04-30"


def test_extract_preserves_whitespace_and_special_characters(spark, tmp_path):
    texts = [" padded\t", " ", 'a,"b"', '"', "back\\slash\\", '\\"', "#note"]
    texts += ["a\rb", "a\nb", "a\r\nb", "\ufeffx", "a\0b"]
    quoted_lines = ['2018-10-01,"{}"'.format(text.replace('"', '""')) for text in texts]
    data_dir = write_tables(
        tmp_path, export_lines=make_export_lines(1, "FL_DATE,ORIGIN", *quoted_lines)
    )
    assert sorted(
        row.origin for row in ingest.extract_date_range(spark, data_dir).collect()
    ) == sorted(texts)


@pytest.mark.parametrize(
    ("header", "complaint"),
    [("FL_DATE", "No delivered flight is dated"), ("FLIGHT_DAY", "FLIGHT_DAY")],
)
def test_empty_extract_raises_and_writes_no_output(
    spark, tmp_path, output, header, complaint
):
    data_dir = write_tables(
        tmp_path, export_lines=make_export_lines(1, header, "2017-10-01")
    )
    with pytest.raises(InputError, match=complaint):
        ingest.extract_date_range(spark, data_dir, output)
    assert not Path(output).exists()
    with pytest.raises(InputError):
        ingest.extract_coverage_report(spark, data_dir)


def test_saved_splits_exclude_post_departure_columns(spark, small_dir, output):
    ingest.csv_to_split_tables(spark, small_dir, output)
    for split in ("train", "test"):
        split_df = spark.read.parquet(f"{output}/split/side={split}")
        assert split_df.count() > 0 and not set(split_df.columns) & set(
            POST_DEPARTURE_COLUMNS
        )


def test_line_numbers_are_preserved_across_input_partitions(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "".join(f"a{n}\r\n" for n in range(1, 501)), newline=""
    )
    (tmp_path / "b.csv").write_text("b1\n\nb3")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines = sorted(read_numbered_lines(spark, str(tmp_path)).collect())
    assert lines == [(1, n, f"a{n}") for n in range(1, 501)] + [
        (2, 1, "b1"),
        (2, 2, ""),
        (2, 3, "b3"),
    ]


def test_rejected_file_recovery_is_idempotent(spark, tmp_path, output):
    lines = [
        *make_export_lines(1, "FLIGHT_DAY,FL_DATE", "2018-11-11,2018-10-01"),
        *make_export_lines(
            2,
            "ORIGIN,FLIGHT_DAY",
            " qaa,2018-10-02",
            " qaa,2018-10-02",
            "QAA,2018-09-30",
            '"open',
        ),
        *make_export_lines(3, "flight_day", "2018-10-03"),
    ]
    data_dir = write_tables(tmp_path, export_lines=lines)
    for _ in range(2):
        result_df = ingest.recover_refused_deliveries(spark, data_dir, output)
        assert sorted(
            result_df.select(
                "file_id", "line_no", "date_column", "fl_date", "origin"
            ).collect()
        ) == [
            (1, 2, "FL_DATE", date(2018, 10, 1), None),
            (2, 2, "FLIGHT_DAY", date(2018, 10, 2), " qaa"),
            (2, 3, "FLIGHT_DAY", date(2018, 10, 2), " qaa"),
        ]
    assert spark.read.parquet(f"{output}/recovery/extract_lines").count() == 3
    rejected_files, rejected_lines = (
        read_csv(output, "recovery", x, "pass=recovery")
        for x in ("refused_files", "rejected_lines")
    )
    assert rejected_files == [{"file_id": "3", "columns_found": "flight_day"}]
    assert rejected_lines == [{"file_id": "2", "line_no": "5", "reason": "bad_quoting"}]


def test_date_column_is_configurable_and_recovery_allows_one_empty_pass(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        export_lines=make_export_lines(1, "DAY", "2018-10-01")
        + make_export_lines(2, "FL_DATE", "never"),
    )
    assert (
        ingest.extract_date_range(
            spark, data_dir, config=Config(date_column="DAY")
        ).count()
        == 1
    )
    assert (
        ingest.recover_refused_deliveries(
            spark, data_dir, other_date_column="DAY"
        ).count()
        == 1
    )
    with pytest.raises(InputError, match="No delivered flight"):
        ingest.recover_refused_deliveries(spark, data_dir)
