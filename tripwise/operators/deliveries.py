"""Parse delivered CSV files whose column layouts differ from file to file.

The input is a DataFrame of lines: ``file_id``, ``line_no`` and ``line_text``. Each file's header is
converted to a list of field positions and joined to the file's lines. Lines are then parsed
independently, so one large file parallelizes as well as many small ones.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    explode,
    get,
    lit,
    size,
    transform,
    when,
)

from tripwise.functions.csv_fields import split_fields, cast_field
from tripwise.functions.numbers import total
from tripwise.operators.joins import salted_join
from tripwise.operators.prepare import flight_day
from tripwise.schema import EXPORT_TYPES, POST_DEPARTURE_COLUMNS, SCHEDULE_COLUMNS

_LINE_STATUSES = ("refused", "empty", "rejected", "loaded")
_LINE_METADATA_COLUMNS = ("file_id", "line_no", "fate", "n_fields", "n_columns")


def parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``n_lines`` and header column ``names`` (empty if the header is missing or malformed)."""
    header_lines_df = lines_df.filter(
        (col("line_no") == 1) & (col("line_text") != "")
    ).dropDuplicates(["file_id"])
    line_counts_df = lines_df.groupBy("file_id").agg(count("*").alias("n_lines"))
    names = coalesce(split_fields(col("line_text")), array().cast("array<string>"))
    return line_counts_df.join(header_lines_df, "file_id", "left").select(
        "file_id", "n_lines", names.alias("names")
    )


def with_standard_names(
    headers_df: DataFrame, input_names: Mapping[str, str]
) -> DataFrame:
    """Map source column names in the parsed headers to their standard names, using exact matching."""
    for column, source_name in input_names.items():
        if source_name != column.upper():
            name_map = create_map(
                *map(
                    lit,
                    (
                        source_name,
                        column.upper(),
                        column.upper(),
                        f"{column.upper()} (unused)",
                    ),
                )
            )
            headers_df = headers_df.withColumn(
                "names", transform("names", lambda name: coalesce(name_map[name], name))
            )
    return headers_df


def header_has_column(column: str) -> Column:
    """Return whether the header contains the column. Headers are upper case and must match exactly."""
    return array_contains("names", column.upper())


def header_report(headers_df: DataFrame) -> DataFrame:
    """Check each parsed header for required columns and count its post-departure columns."""
    missing_columns = concat_ws(
        ",",
        *(
            when(~header_has_column(name), name.upper())
            for name in sorted(SCHEDULE_COLUMNS)
        ),
    )
    return headers_df.select(
        "file_id",
        size("names").alias("n_columns"),
        header_has_column("fl_date").alias("has_date"),
        header_has_column("arr_delay").alias("has_delay"),
        missing_columns.alias("missing_schedule"),
        total(
            header_has_column(name).cast("int") for name in POST_DEPARTURE_COLUMNS
        ).alias("n_forbidden"),
        (header_has_column("arr_delay") & (missing_columns == "")).alias("usable"),
    )


def files_missing_column(headers_df: DataFrame, column: str) -> DataFrame:
    """Return the files whose header lacks ``column``, along with the columns found."""
    return headers_df.filter(~header_has_column(column)).select(
        "file_id", array_join("names", ",").alias("columns_found")
    )


def split_lines(lines_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Split each line into ``fields`` and record its parse status in ``fate``.

    The status is 'header', 'refused' (the file's header lacks the date column), 'empty', 'rejected'
    (bad quoting or more fields than the header) or 'loaded'.
    """
    positions = [
        array_position("names", name.upper()).cast("int") - 1 for name in EXPORT_TYPES
    ]
    layouts_df = headers_df.select(
        "file_id",
        "n_lines",
        size("names").alias("n_columns"),
        header_has_column("fl_date").alias("has_date"),
        array(*positions).alias("positions"),
    )
    # Use explode so each line is split exactly once. With a plain projection, predicate pushdown
    # would duplicate the split expression in every filter on a parsed column.
    split_df = salted_join(
        lines_df, layouts_df, ["file_id"], size="n_lines", spread_by="line_no"
    ).withColumn("fields", explode(array(split_fields(col("line_text")))))
    n_fields = array_size("fields")
    status = (
        when(col("line_no") == 1, "header")
        .when(~col("has_date"), "refused")
        .when(col("line_text") == "", "empty")
        .when(n_fields <= col("n_columns"), "loaded")
        .otherwise("rejected")
    )
    return split_df.withColumns({"fate": status, "n_fields": n_fields}).select(
        *_LINE_METADATA_COLUMNS, "fields", "positions"
    )


def cast_fields(split_df: DataFrame) -> DataFrame:
    """Cast the fields from ``split_lines`` to typed flight columns. Only loaded lines have meaningful values."""
    typed_columns = (
        cast_field(get("fields", col("positions")[index]), data_type).alias(name)
        for index, (name, data_type) in enumerate(EXPORT_TYPES.items())
    )
    return split_df.select(*_LINE_METADATA_COLUMNS, *typed_columns)


def is_loaded() -> Column:
    """Return whether a line was loaded as a flight record."""
    return col("fate") == "loaded"


def loaded_flights(typed_df: DataFrame) -> DataFrame:
    """Return the loaded flight records from ``cast_fields``, with their source file and line number."""
    return typed_df.filter(is_loaded()).select("file_id", "line_no", *EXPORT_TYPES)


def rejected_lines(split_df: DataFrame) -> DataFrame:
    """Return the malformed lines with their rejection reason."""
    reason = when(col("n_fields").isNull(), "bad_quoting").otherwise("too_many_fields")
    return split_df.filter(col("fate") == "rejected").select(
        "file_id", "line_no", reason.alias("reason")
    )


def parse_report(typed_df: DataFrame) -> DataFrame:
    """Count each file's data lines by parse status, and the loaded lines that are short or unusable for training."""
    return typed_df.groupBy("file_id").agg(
        count_if(col("fate") != "header").alias("n_lines"),
        *(
            count_if(col("fate") == status).alias(f"n_{status}")
            for status in _LINE_STATUSES
        ),
        count_if(is_loaded() & (col("n_fields") < col("n_columns"))).alias("n_short"),
        count_if(is_loaded() & flight_day().isNull()).alias("n_bad_date"),
        count_if(is_loaded() & col("arr_delay").isNull()).alias("n_no_outcome"),
    )
