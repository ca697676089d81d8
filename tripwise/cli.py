"""Command-line interface: list jobs, run a job, or run the pipeline up to a given stage."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
import tomllib
from collections.abc import Sequence
from dataclasses import fields
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tripwise.catalog import JOBS
from tripwise.config import Config
from tripwise.exceptions import TripwiseError
from tripwise.plans.dataset import Dataset
from tripwise.plans.staged import STAGES, StagedRun
from tripwise.session import session_builder
from tripwise.sources.reports import OutputFolder


def _validate_folder(text: str) -> str:
    if not text:
        raise argparse.ArgumentTypeError("the path is empty")
    return text


def _build_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--data",
        required=True,
        type=_validate_folder,
        help="folder with the input tables",
    )
    options.add_argument(
        "--output", required=True, type=_validate_folder, help="folder for the results"
    )
    options.add_argument("--config", type=Path, help="TOML file with settings")
    options.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="one setting in TOML syntax; beats --config",
    )
    options.add_argument(
        "--spark-log-level", default="WARN", choices=["INFO", "WARN", "ERROR"]
    )

    parser = argparse.ArgumentParser(
        prog="tripwise", description="Flight delay analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run_parser = commands.add_parser("run", parents=[options], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    stage_parser = commands.add_parser(
        "stage", parents=[options], help="run a stage and those before it that it lacks"
    )
    stage_parser.add_argument("stage", choices=STAGES)
    return parser


def _parse_override(override: str) -> dict[str, object]:
    """Parse a ``NAME=VALUE`` override. Invalid TOML falls back to a string, so bare words need no quotes."""
    name, separator, value = override.partition("=")
    if not separator:
        raise ValueError(f"{override!r} is not of the form NAME=VALUE.")
    try:
        return tomllib.loads(override)
    except tomllib.TOMLDecodeError:
        return {name: value}


def read_config(path: Path | None, overrides: Sequence[str]) -> Config:
    """Build a config from the defaults, applying an optional TOML file and then ``NAME=VALUE`` overrides."""
    settings = tomllib.loads(path.read_text("utf-8")) if path else {}
    for override in overrides:
        settings |= _parse_override(override)
    valid_keys = [field.name for field in fields(Config)]
    if unknown_keys := sorted(settings.keys() - valid_keys):
        raise ValueError(f"Unknown settings {unknown_keys}; choose from {valid_keys}.")
    return Config(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in settings.items()
        }
    )


def run_job(
    spark: SparkSession, name: str, data_dir: str, output: str, config: Config
) -> DataFrame:
    """Run a job and save its result to ``results/<name>``."""
    job_params = inspect.signature(JOBS[name]).parameters
    kwargs = {
        key: value
        for key, value in {"output": output, "config": config}.items()
        if key in job_params
    }
    return OutputFolder(spark, output).save_table(
        f"results/{name}", JOBS[name](spark, data_dir, **kwargs)
    )


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in JOBS.items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        config = read_config(args.config, args.set)
    except (OSError, TypeError, ValueError) as exc:
        parser.error(f"invalid settings: {exc}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripwise").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    spark.sparkContext.setLogLevel(args.spark_log_level)
    try:
        if args.command == "run":
            result_df = run_job(spark, args.job, args.data, args.output, config)
        else:
            pipeline = StagedRun(
                Dataset(spark, args.data, config), OutputFolder(spark, args.output)
            )
            result_df = pipeline.run(args.stage)
    except TripwiseError as exc:
        print(f"tripwise: {exc}", file=sys.stderr)
        return 1
    result_df.show(truncate=40)
    return 0
