"""Helpers for writing job results to an output folder and logging report previews."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripwise.concurrency import run_concurrently
from tripwise.exceptions import InputError
from tripwise.sources.storage import exists, new_folder, subfolder, write_json

log = logging.getLogger(__name__)

# Use RFC 4180 quoting without trimming so that text round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
# Limit the file size because multiline CSV is not splittable: each file is read by a single task.
_CSV_ROWS_PER_FILE = 2_000_000
_LOGGED_ROWS = 50


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder. Each table has its own subfolder, and saving it overwrites only that table."""

    spark: SparkSession
    root: str

    @classmethod
    def open(cls, spark: SparkSession, path: str | None, job_name: str) -> OutputFolder:
        """Open the folder at ``path``, defaulting to a new one for this job under the shared folder."""
        folder = cls(spark, path or new_folder(spark, job_name))
        log.info("%s writes to %s", job_name, folder.root)
        return folder

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return subfolder(self.root, name)

    def claim(self, name: str) -> str:
        """Mark the named table as job output and return its path. Fails if it exists but was not written by a job."""
        table = name.partition("/")[0]
        marker = subfolder(self.root, "_written_by_tripwise", table)
        if not exists(self.spark, marker):
            if exists(self.spark, self.path(table)):
                raise InputError(
                    f"{self.path(table)} is not the output of an earlier run and will not be replaced."
                )
            write_json(self.spark, marker, True)
        return self.path(name)

    def save_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a DataFrame as Parquet and read it back."""
        df.write.option("partitionOverwriteMode", "static").parquet(
            self.claim(name), "overwrite", partition_by
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def save_csv(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Write a DataFrame as CSV with a header. Sort order is preserved across the numbered part files."""
        writer = df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
        writer.save(
            self.claim(name),
            "csv",
            "overwrite",
            partition_by,
            partitionOverwriteMode="static",
        )

    def save_reports(
        self, partition_by: str | None = None, **tables: DataFrame
    ) -> None:
        """Write several tables as CSV concurrently."""
        run_concurrently(
            self.spark,
            [
                partial(self.save_csv, name, df, partition_by)
                for name, df in tables.items()
            ],
        )

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read a table written by ``save_csv``, failing on any record that does not match the schema."""
        reader = self.spark.read.schema(schema).options(
            **_CSV_OPTIONS, multiLine=True, mode="FAILFAST"
        )
        return reader.csv(self.path(name))


def log_report(title: str, report: DataFrame, level: int = logging.INFO) -> None:
    """Log the first rows of a report. The DataFrame is evaluated only if the log level is enabled."""
    if not log.isEnabledFor(level):
        return
    rows = report.take(_LOGGED_ROWS + 1)
    lines = [
        ", ".join(f"{name}={value}" for name, value in row.asDict().items())
        for row in rows[:_LOGGED_ROWS]
    ]
    if len(rows) > _LOGGED_ROWS:
        lines.append("...")
    if lines:
        log.log(level, "%s:\n  %s", title, "\n  ".join(lines))
