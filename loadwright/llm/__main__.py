"""Run a corpus job: ``python -m loadwright.llm JOB --source-base FOLDER``."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence

from loadwright.llm.jobs import JOBS
from loadwright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to Parquet or show a preview."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m loadwright.llm",
        epilog="\n".join(
            f"{name:22}{inspect.getdoc(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "--source-base", required=True, help="folder that holds the tables"
    )
    parser.add_argument(
        "--settings", type=json.loads, default={}, help="more arguments, as JSON"
    )
    parser.add_argument(
        "--output", help="new folder for the result; else a preview is shown"
    )
    parser.add_argument("--master", help="Spark master; by default the launcher's")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    allowed_settings = list(inspect.signature(jobs[args.job]).parameters)[2:]
    if not set(args.settings) <= set(allowed_settings):
        parser.error(f"{args.job} takes the settings {allowed_settings}")

    spark = build_session(args.master, args.shuffle_partitions)
    result = jobs[args.job](spark, args.source_base, **args.settings)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
