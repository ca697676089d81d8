"""CLI entry point for the corpus jobs: ``python -m tripwise.llm JOB --data FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from tripwise.llm import jobs
from tripwise.session import session_builder
from tripwise.sources.reports import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, writing its result table to ``results/<job>`` and any archives or records to ``files/<job>``."""
    parser = argparse.ArgumentParser(
        prog="python -m tripwise.llm", description="Prepare text for language models."
    )
    parser.add_argument("job", choices=jobs.__all__)
    parser.add_argument("--data", required=True, help="folder with the input tables")
    parser.add_argument("--output", required=True, help="folder for the results")
    args = parser.parse_args(argv)

    job = getattr(jobs, args.job)
    out = OutputFolder.open(session_builder().getOrCreate(), args.output, args.job)
    job_kwargs = (
        {"output": out.claim(f"files/{args.job}")}
        if "output" in inspect.signature(job).parameters
        else {}
    )
    out.save_table(f"results/{args.job}", job(out.spark, args.data, **job_kwargs))


if __name__ == "__main__":
    main()
