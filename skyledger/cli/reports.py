"""Command for running a named job on a data directory."""

import argparse
import inspect
from datetime import datetime

from pyspark.sql import SparkSession

from skyledger.cli import options
from skyledger.plans import Job, get_all_jobs


def add_commands(subparsers) -> None:
    jobs = get_all_jobs()
    parser = options.add_command(subparsers, "run", run)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "jobs:\n" + "\n".join(
        f"  {name:30}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the job's cutoff or check time, if it has one",
    )
    parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of printing it",
    )
    parser.add_argument(
        "--rows", type=int, default=options.DEFAULT_SHOW_ROWS, help="rows to print"
    )


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job on a data directory."""
    job = get_all_jobs()[args.job]
    result_df = job(
        spark, args.data, **(_get_time_kwargs(job, args.at) if args.at else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        options.show(result_df, args.rows)


def _get_time_kwargs(job: Job, at: datetime) -> dict[str, datetime]:
    """Return kwargs that override the job's datetime parameter. A naive ``at`` inherits the default's time zone."""
    for name, parameter in inspect.signature(job).parameters.items():
        if isinstance(parameter.default, datetime):
            return {name: at.replace(tzinfo=at.tzinfo or parameter.default.tzinfo)}
    raise SystemExit(f"the job {job.__name__} takes no --at")
