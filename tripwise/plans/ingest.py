"""Jobs that ingest CSV deliveries."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array_contains, array_join, col, count_if, lit

from tripwise.config import DEFAULTS, Config
from tripwise.exceptions import InputError
from tripwise.operators import deliveries, extract, split
from tripwise.operators.capping import count_rows_per_day
from tripwise.operators.duplicates import deduplicate
from tripwise.operators.prepare import flight_day, usable_rows
from tripwise.schema import EXPORT_TYPES, EXTRACT_SCHEMA
from tripwise.sources.inputs import read_export_lines
from tripwise.sources.reports import OutputFolder, log_report
from tripwise.sources.storage import materialize, materialize_with_metrics

__all__ = [
    "export_header_check",
    "export_parse_report",
    "load_flight_csv",
    "extract_coverage_report",
    "extract_date_range",
    "recover_refused_deliveries",
    "csv_to_split_tables",
]

log = logging.getLogger(__name__)


def _standardized_headers(lines: DataFrame, config: Config) -> DataFrame:
    return deliveries.with_standard_names(
        deliveries.parse_headers(lines), config.input_names
    )


def export_header_check(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Check each input file's header for required and post-departure columns before loading."""
    return deliveries.header_report(
        deliveries.parse_headers(read_export_lines(spark, data_dir))
    )


def export_parse_report(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Report parse results covering every line of each input file, to catch silent data loss."""
    lines = read_export_lines(spark, data_dir)
    return deliveries.parse_report(
        deliveries.cast_fields(
            deliveries.split_lines(lines, _standardized_headers(lines, config))
        )
    )


def load_flight_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Load CSV deliveries with different schemas into one typed flight table.

    Writes ``parsed_lines``, whose ``fate=loaded`` partition holds that table, and the CSV reports
    ``refused_files`` and ``rejected_lines``.
    """
    lines = read_export_lines(spark, data_dir)
    out = OutputFolder.open(spark, output, "load_flight_csv")
    files = materialize(_standardized_headers(lines, config))
    parsed_df = out.save_table(
        "parsed_lines",
        deliveries.cast_fields(deliveries.split_lines(lines, files)),
        "fate",
    )
    rejected_files = deliveries.files_missing_column(files, "fl_date")
    out.save_reports(
        refused_files=rejected_files,
        rejected_lines=deliveries.rejected_lines(parsed_df),
    )
    log_report(
        f"Files refused because they have no {config.date_column} column",
        rejected_files,
        logging.WARNING,
    )
    flights = deliveries.loaded_flights(parsed_df)
    log.info(
        "Loaded %d rows with %d flight columns.", flights.count(), len(EXPORT_TYPES)
    )
    return flights


def extract_coverage_report(
    spark: SparkSession, data_dir: str, config: Config = DEFAULTS
) -> DataFrame:
    """Report what a date-range extract would cover and whether its test period is long enough."""
    lines = read_export_lines(spark, data_dir)
    typed_df = deliveries.cast_fields(
        deliveries.split_lines(lines, _standardized_headers(lines, config))
    )
    daily_counts = dict(
        deliveries.loaded_flights(typed_df).groupBy(flight_day()).count().collect()
    )
    counts_in_range = {
        day: n
        for day, n in daily_counts.items()
        if day and config.extract_start <= day <= config.extract_end
    }
    extract.require_non_empty_range(
        len(counts_in_range), config.extract_start, config.extract_end
    )
    return extract.coverage_report(
        spark, sum(daily_counts.values()), counts_in_range, config.test_share
    )


def extract_date_range(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Filter the deliveries to the configured date range and write them as CSV sorted by date.

    The range is ``config.extract_start`` to ``config.extract_end``. Returns the rows written to
    ``flights_subset``.
    """
    lines = read_export_lines(spark, data_dir)
    out = OutputFolder.open(spark, output, "extract_date_range")
    files = materialize(_standardized_headers(lines, config))
    return write_extract(lines, files, out, config)


def write_extract(
    lines: DataFrame, files: DataFrame, out: OutputFolder, config: Config
) -> DataFrame:
    """Write in-range flights to ``flights_subset`` and read them back. Nothing is written if validation fails."""
    start = config.extract_start
    end = config.extract_end
    if files.filter(deliveries.header_has_column("fl_date")).isEmpty():
        examples = [file.names for file in files.select("names").distinct().take(3)]
        raise InputError(
            f"No delivered file has the column {config.date_column}. Among their headers are: {examples}"
        )
    observation = Observation()
    parsed_df = deliveries.split_lines(lines, files).observe(
        observation, count_if(deliveries.is_loaded()).alias("rows")
    )
    in_range_df = materialize(extract.flights_in_range(parsed_df, start, end))
    counts_in_range = count_rows_per_day(in_range_df)
    extract.require_non_empty_range(len(counts_in_range), start, end)
    # Break ties on file_id and line_no so the sort can spread a skewed date across several output files.
    out.save_csv(
        "flights_subset",
        in_range_df.orderBy("fl_date", "file_id", "line_no").select(*EXPORT_TYPES),
    )
    coverage = extract.coverage_report(
        out.spark, observation.get["rows"], counts_in_range, config.test_share
    ).first()
    log.info("Extract: %s", coverage.asDict())
    if coverage.short_test:
        log.warning(
            "The extract leaves only %d test days; consider a longer range.",
            coverage.n_test_days,
        )
    if coverage.single_month:
        log.warning(
            "The extract covers a single month, so the month cannot help a model."
        )
    return out.read_csv("flights_subset", EXTRACT_SCHEMA)


def recover_refused_deliveries(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
    other_date_column: str = "FLIGHT_DAY",
) -> DataFrame:
    """Extract the date range, then reprocess the rejected files using an alternative date column name.

    Each pass overwrites only its own partition of ``extract_lines``, ``taken_files``, ``refused_files``
    and ``rejected_lines`` in the ``recovery`` folder, so passes are idempotent: a rerun neither drops
    nor duplicates rows. Returns the union of both passes.
    """
    lines = read_export_lines(spark, data_dir)
    out = OutputFolder(
        spark,
        OutputFolder.open(spark, output, "recover_refused_deliveries").claim(
            "recovery"
        ),
    )
    first_pass_df, rejected_files = run_extract(
        lines, materialize(deliveries.parse_headers(lines)), out, "first", config
    )
    recovered_df, _ = run_extract(
        lines,
        rejected_files,
        out,
        "recovery",
        replace(config, date_column=other_date_column),
    )
    extracted_df = first_pass_df.unionByName(recovered_df)
    extract.require_non_empty_range(
        extracted_df.count(), config.extract_start, config.extract_end
    )
    return extracted_df


def run_extract(
    lines: DataFrame,
    files: DataFrame,
    out: OutputFolder,
    pass_name: str,
    config: Config,
) -> tuple[DataFrame, DataFrame]:
    """Write the in-range flights from the ``files`` whose header has the date column. Other files are not parsed.

    Returns the written rows and the headers of the rejected files.
    """
    has_date = array_contains("names", config.date_column)
    accepted_files, metrics = materialize_with_metrics(
        deliveries.with_standard_names(files.filter(has_date), config.input_names)
    )
    rejected_files = files.filter(~has_date)
    parsed_df = deliveries.split_lines(lines, accepted_files)
    in_range_df = extract.flights_in_range(
        parsed_df, config.extract_start, config.extract_end
    )
    lineage_columns = "file_id", "line_no", lit(config.date_column).alias("date_column")
    saved_df = out.save_table(
        f"extract_lines/pass={pass_name}",
        in_range_df.select(*lineage_columns, *EXPORT_TYPES),
    )
    reports = {
        "taken_files": accepted_files.select("file_id", "n_lines"),
        "refused_files": rejected_files.select(
            "file_id", array_join("names", ",").alias("columns_found")
        ),
        "rejected_lines": deliveries.rejected_lines(parsed_df),
    }
    out.save_reports(
        **{f"{table}/pass={pass_name}": df for table, df in reports.items()}
    )
    log.info(
        "Took %d file(s) with the date in %s.", metrics["n_rows"], config.date_column
    )
    log_report(f"Files without {config.date_column}", reports["refused_files"])
    return saved_df, rejected_files


def csv_to_split_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    config: Config = DEFAULTS,
) -> DataFrame:
    """Extract the date range from CSV deliveries, deduplicate it, and write the train and test tables.

    Writes ``flights_subset``, ``incomplete_files`` and the ``side=train`` and ``side=test`` partitions
    of ``split``. Returns daily counts of written flights and removed duplicates.
    """
    lines = read_export_lines(spark, data_dir)
    out = OutputFolder.open(spark, output, "csv_to_split_tables")
    files = materialize(_standardized_headers(lines, config))
    extracted_df = write_extract(lines, files, out, config)
    out.save_csv(
        "incomplete_files",
        deliveries.header_report(files).filter(~(col("has_date") & col("has_delay"))),
    )

    deduped_df = materialize(deduplicate(usable_rows(extracted_df), config))
    split_df = out.save_table(
        "split",
        split.with_split(deduped_df, split.find_cutoff(deduped_df, config.test_share)),
        "side",
    )
    daily_counts = split.daily_counts(split_df)
    log.info("Split: %s", split.validate_split(daily_counts).asDict())
    return daily_counts
