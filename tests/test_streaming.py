"""Streaming jobs must produce the same tables regardless of arrival order, micro-batch boundaries or restarts."""

import shutil
from datetime import date, datetime
from functools import partial
from operator import itemgetter
from pathlib import Path

import pytest

from tests.support import (
    append_part_file,
    assert_same_rows,
    make_export_lines,
    make_flight,
    read_csv,
    read_rows,
    run_sql,
    write_tables,
)
from tripwise.catalog import JOBS
from tripwise.config import Config
from tripwise.models.base import PROBABILITY_COLUMNS
from tripwise.operators.flight_state import newest
from tripwise.plans.forecasting import score_upcoming_flights
from tripwise.schema import FLIGHT_KEY
from tripwise.sources.keyed_table import KeyedTable
from tripwise.sources.tables import create_local_table
from tripwise.streaming import deliveries, feed, listings, predictions

SOURCES = {
    "stream_extract_date_range": "export_lines",
    "stream_prepare_feed": "flight_feed",
    "stream_daily_delay_rates": "flight_feed",
    "stream_audit_counters": "flight_feed",
    "stream_featurize_upcoming": "upcoming_flights",
    "stream_unseen_categories": "upcoming_flights",
    "stream_daily_error_rates": "predictions",
}


def delete_last_commit(output):
    """Delete the latest checkpoint commit to simulate a crash just after a micro-batch writes its output."""
    (commits_dir,) = Path(output, "checkpoints").glob("*/commits")
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in commits_dir.iterdir():
        if file.name.lstrip(".").split(".")[0] == str(last_batch_id):
            file.unlink()


def run_with_restart(spark, job, source, awkward_dir, input_dir, output):
    """Process a third of the source, simulate a crash, then restart with the rest as two more micro-batches."""
    rows = read_rows(awkward_dir, source)
    split_by_file = source == "export_lines"
    batches = [
        (
            [row for row in rows if row["file_id"] % 3 == n]
            if split_by_file
            else rows[n::3]
        )
        for n in range(3)
    ]
    data_dir = write_tables(
        input_dir, flights=read_rows(awkward_dir, "flights"), **{source: batches[1]}
    )
    job(spark, data_dir, output)
    delete_last_commit(output)
    append_part_file(input_dir, source, batches[2])
    append_part_file(input_dir, source, batches[0])
    return job(spark, data_dir, output, Config(files_per_batch=1))


@pytest.mark.parametrize("name", SOURCES)
def test_stream_recovers_from_crash_and_handles_late_data(
    spark, awkward_dir, tmp_path, output, name
):
    result_df = run_with_restart(
        spark, JOBS[name], SOURCES[name], awkward_dir, tmp_path, output
    )
    assert_same_rows(result_df.toArrow(), run_sql(awkward_dir, name))


def test_keeps_forecast_of_latest_listing_per_flight(
    spark, awkward_dir, tmp_path, output
):
    forecasts = {
        row.listing_id: row
        for row in score_upcoming_flights(spark, awkward_dir).collect()
    }
    ordered = sorted(
        read_rows(awkward_dir, "upcoming_flights"),
        key=itemgetter("published_at", "listing_id"),
    )
    latest = {
        tuple(map(row.get, FLIGHT_KEY)): row["listing_id"]
        for row in ordered
        if row["listing_id"] in forecasts
    }
    expected = sorted(
        listing_id for key, listing_id in latest.items() if None not in key
    )

    job = listings.stream_score_upcoming
    actual = run_with_restart(
        spark, job, "upcoming_flights", awkward_dir, tmp_path, output
    ).collect()
    assert sorted(row.listing_id for row in actual) == expected
    for row in actual:
        assert all(
            row[c] == pytest.approx(forecasts[row.listing_id][c], abs=1e-6)
            for c in PROBABILITY_COLUMNS
        )


@pytest.mark.parametrize("name", SOURCES)
def test_empty_stream_returns_empty_table(spark, awkward_dir, tmp_path, name):
    data_dir = write_tables(
        tmp_path, flights=read_rows(awkward_dir, "flights"), **{SOURCES[name]: []}
    )
    assert JOBS[name](spark, data_dir).collect() == []


def test_retracting_only_outcome_removes_daily_rate(spark, tmp_path, output):
    def process_message(hour, delay):
        message = make_flight(
            message_id=hour, sent_at=datetime(2019, 1, 1, hour), arr_delay=delay
        )
        append_part_file(tmp_path, "flight_feed", [message])
        return [
            row[2:]
            for row in feed.stream_daily_delay_rates(
                spark, str(tmp_path), output
            ).collect()
        ]

    assert process_message(5, 70.0) == [(1, 100.0, 100.0)]
    assert process_message(9, None) == []
    assert process_message(7, 20.0) == []


def test_deduplicates_files_across_batches(spark, tmp_path, output):
    # Synthetic CSV lines, one of which is malformed.
    lines = make_export_lines(1, "FL_DATE", "2018-10-01", "2018-10-01", '"open')
    for batch in (lines, lines + make_export_lines(2, "DAY", "2018-10-01")):
        append_part_file(tmp_path, "export_lines", batch)
        actual = deliveries.stream_extract_date_range(
            spark, str(tmp_path), output
        ).collect()
        assert actual == [(date(2018, 10, 1), 2, 0, 1)]
    assert (
        len(read_csv(output, "rejected_lines"))
        == len(read_csv(output, "refused_files"))
        == 1
    )


def test_deduplicates_files_within_batch(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        export_lines=make_export_lines(1, "FL_DATE", "2018-10-01", "2018-10-01") * 2,
    )
    assert deliveries.stream_extract_date_range(spark, data_dir).collect() == [
        (date(2018, 10, 1), 2, 0, 1)
    ]


def test_micro_batches_clean_up_intermediate_tables(spark, tmp_path, output):
    for hour in range(10):
        append_part_file(
            tmp_path,
            "flight_feed",
            [make_flight(message_id=hour, sent_at=datetime(2019, 1, 1, hour))],
        )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_dirs_before = set(checkpoint_dir.glob("tripwise/scratch-*"))
    assert (
        feed.stream_daily_delay_rates(
            spark, str(tmp_path), output, Config(files_per_batch=1)
        ).count()
        == 1
    )
    assert set(checkpoint_dir.glob("tripwise/scratch-*")) == scratch_dirs_before


def test_batch_row_ids_are_pushed_down_as_range_filters(spark, output):
    spark.range(100_000).toDF("row_id").write.parquet(output)
    batch_df = create_local_table(spark, [(5,), (9,), (99_000,)], "row_id bigint")
    scan_df = spark.read.parquet(output).filter(
        predictions.row_id_range_filter(batch_df, 5, 99_000)
    )
    assert sorted(row.row_id for row in scan_df.collect()) == [5, 6, 7, 8, 9, 99_000]
    assert (
        "PushedFilters: [Or(And(GreaterThanOrEqual(row_id"
        in scan_df._jdf.queryExecution().executedPlan().toString()
    )


def test_crash_during_partition_overwrite_loses_no_rows(spark, output, monkeypatch):
    def make_df(*versions):
        records = [(date(2018, 1, day), key, version) for day, key, version in versions]
        return create_local_table(spark, records, "day date, key int, version int")

    def crash_after_deleting(*_):
        shutil.rmtree(Path(output, "rows", "day=2018-01-01"))
        raise ConnectionError

    reopen = partial(
        KeyedTable.open,
        output,
        partition="day",
        resolve=partial(newest, keys=["key"], order=["version"]),
    )
    table = reopen(make_df((1, 1, 0), (1, 2, 0), (2, 3, 0)))
    untouched_files = set(Path(output, "rows", "day=2018-01-02").iterdir())
    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(KeyedTable, "_write", crash_after_deleting)
        table.upsert(make_df((1, 1, 5)))
    assert (
        sorted(reopen(make_df()).read().collect())
        == make_df((1, 1, 5), (1, 2, 0), (2, 3, 0)).collect()
    )
    assert set(Path(output, "rows", "day=2018-01-02").iterdir()) == untouched_files
