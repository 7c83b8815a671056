"""Run a ready-made corpus job, or build the derivatives of WARC files."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from kentro.catalog import get_module_jobs, run_and_save_job, get_job_summary
from kentro.errors import KentroError
from kentro.llm import queries
from kentro.llm.derivatives import build_derivatives
from kentro.llm.warc import read_warc, write_warc
from kentro.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    jobs = get_module_jobs(queries)
    summaries = {name: get_job_summary(job) for name, job in jobs.items()}
    summaries["derivatives"] = (
        "Turn the responses in WARC files into metadata and text records."
    )
    parser = argparse.ArgumentParser(prog="python -m kentro.llm", description=__doc__)
    parser.add_argument(
        "--master", help="a Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, summary in summaries.items():
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--data", required=True, help="the folder of tables or of WARC files"
        )
        subparser.add_argument(
            "--output", required=True, help="a folder that does not exist yet"
        )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    try:
        if args.job in jobs:
            result = run_and_save_job(spark, jobs[args.job], args.data, args.output)
        else:
            result = write_warc(
                build_derivatives(read_warc(spark, args.data)), args.output
            )
    except KentroError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    print(f"{result.count()} rows in {args.output}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
