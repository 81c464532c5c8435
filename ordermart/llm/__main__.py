"""Command-line entry point: ``python -m ordermart.llm <job> <source_dir> <output_dir>``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from ordermart.catalog import get_package_jobs
from ordermart.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="ordermart.llm", description="Run one operator on a table of documents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_package_jobs("llm").items():
        job_parser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "source_dir",
            help="the folder that holds documents.parquet and benchmark.parquet",
        )
        job_parser.add_argument(
            "output_dir", help="a new folder for the result, as Parquet"
        )
    args = parser.parse_args(argv)
    args.job(build_session(), args.source_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
