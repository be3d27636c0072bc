"""Run a report on the text tables in a data directory and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from skyledger.llm import reports
from skyledger.session import build_session

REPORTS = (
    reports.near_duplicate_groups,
    reports.exact_copies,
    reports.repeated_passages,
    reports.texts_without_repeats,
    reports.benchmark_contamination,
    reports.quality_scores,
    reports.predicted_languages,
    reports.license_findings,
    reports.source_mix,
    reports.mix_schedule,
    reports.token_lengths,
    reports.formatted_chats,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder with the tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    args.report(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
