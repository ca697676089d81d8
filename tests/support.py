"""Test helpers for building input tables and comparing results with their SQL definitions."""

import csv
import math
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from tripwise.schema import EXPORT_TYPES, STREAM_SCHEMAS, to_ddl
from tripwise.sql_definitions import sql_for

_SCHEMAS = {
    **STREAM_SCHEMAS,
    "predictions_rerun": STREAM_SCHEMAS["predictions"],
    "flights": f"row_id bigint, {to_ddl(EXPORT_TYPES)}, unnamed_27 double",
}
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}


@contextmanager
def scattered(spark):
    """Force multiple shuffle partitions and shuffle joins so small inputs execute like large ones."""
    settings = {
        "spark.sql.shuffle.partitions": "13",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_actions(spark):
    """Record the ``plan``, input ``files`` and output ``path`` (if any) of each collect or Parquet write."""
    dataframe_cls, actions = type(spark.range(0)), []
    original_collect = dataframe_cls.collect
    original_write = DataFrameWriter.parquet

    def record_action(df, path=None):
        actions.append(
            {"plan": get_executed_plan(df), "files": df.inputFiles(), "path": path}
        )

    def record_and_collect(df):
        record_action(df)
        return original_collect(df)

    def record_and_write(writer, path, **options):
        record_action(writer._df, path)
        original_write(writer, path, **options)

    with patch.object(dataframe_cls, "collect", record_and_collect), patch.object(
        DataFrameWriter, "parquet", record_and_write
    ):
        yield actions


def date_string(day_offset):
    """Return the ISO date string ``day_offset`` days after 2018-01-01."""
    return (date(2018, 1, 1) + timedelta(days=day_offset)).isoformat()


def make_flight(**overrides):
    """Build a typical synthetic flight record with optional field overrides."""
    return {
        "fl_date": date_string(0),
        "op_carrier": "Q1",
        "op_carrier_fl_num": 1,
        "origin": "QAA",
        "dest": "QBB",
        "crs_dep_time": 900,
        "crs_arr_time": 1100,
        "arr_delay": 0.0,
        "crs_elapsed_time": 120.0,
        "distance": 600.0,
    } | overrides


def with_row_ids(records):
    return [
        record | {"row_id": row_id} for row_id, record in enumerate(records, start=1)
    ]


def make_export_lines(file_id, *lines):
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": line}
        for line_no, line in enumerate(lines, start=1)
    ]


def append_part_file(folder, table_name, rows, without=()):
    """Append one Parquet part file to a table, simulating a new file in a streaming source."""
    columns = [column.split() for column in _SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[dtype])
            for column, dtype in columns
            if column not in without
        ]
    )
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(folder, **tables):
    for table_name, rows in tables.items():
        append_part_file(folder, table_name, rows)
    return str(folder)


def read_rows(folder, table_name):
    return pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()


def read_csv(*path_parts):
    """Read the rows of all CSV files under a directory, recursively and in sorted path order."""
    rows = []
    for file in sorted(Path(*path_parts).rglob("*.csv")):
        with file.open(newline="", encoding="utf-8") as lines:
            rows += csv.DictReader(lines)
    return rows


def run_sql(data_dir, query_name):
    """Run a SQL definition in DuckDB against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_name in _SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql_for(query_name)).arrow())


def _sort_key(row):
    return [
        (value is not None, round(value, 7) if isinstance(value, float) else value)
        for value in row.values()
    ]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns and rows, ignoring row order and within float tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=_sort_key),
        sorted(expected.to_pylist(), key=_sort_key),
    ):
        assert all(
            _values_match(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def collect_by_key(key_column, df):
    """Collect a DataFrame into a dict of rows keyed by ``key_column``, whose values must be unique."""
    return {row[key_column]: row for row in df.collect()}
