"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from typing import get_args

from reelrank.jobs import Job, get_all_jobs
from reelrank.session import build_session


def main(argv: Sequence[str] | None = None, jobs: dict[str, Job] | None = None) -> None:
    """Run a job, optionally write its result to Parquet, and show the first rows."""
    jobs = jobs or get_all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    result_path = options.pop("result")
    n_rows = options.pop("show")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)

    spark = build_session(f"reelrank {name}")
    result = jobs[name](spark, **options)
    if result_path:
        result.write.parquet(result_path)
        result = spark.read.parquet(result_path)
    if n_rows:
        result.show(n_rows)


def _build_parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="reelrank", description="Run a job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in sorted(jobs.items()):
        summary = inspect.getdoc(job).partition("\n")[0].replace("%", "%%")
        command = subparsers.add_parser(
            name, help=summary, description=inspect.getdoc(job)
        )
        command.add_argument(
            "data_dir", nargs="?", default=".", help="folder of the input tables"
        )
        for parameter in list(inspect.signature(job).parameters.values())[2:]:
            arg_type, *_ = get_args(parameter.annotation) or [parameter.annotation]
            option = "--" + parameter.name.replace("_", "-")
            command.add_argument(option, type=arg_type, default=parameter.default)
        command.add_argument(
            "--result", metavar="PATH", help="new folder to save the result in"
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="N", help="rows to print"
        )
    return parser
