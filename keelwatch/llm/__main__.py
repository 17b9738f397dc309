"""Run a corpus report: `python -m keelwatch.llm NAME --source FOLDER [--output FOLDER]`."""

import argparse
import inspect
from collections.abc import Sequence

from keelwatch.llm.queries import REPORTS
from keelwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="keelwatch.llm", description="Prepare training corpora on Spark."
    )
    subparsers = parser.add_subparsers(metavar="NAME", required=True)
    for report in REPORTS:
        subparser = subparsers.add_parser(
            report.__name__, help=report.__doc__, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument(
            "--source",
            metavar="FOLDER",
            required=True,
            help="folder of <table>.parquet inputs",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="new folder for the whole result, as Parquet",
        )
        for option in inspect.getfullargspec(report).kwonlyargs:
            subparser.add_argument(f"--{option}", metavar="FOLDER")
    args = vars(parser.parse_args(argv))
    report, source, output = map(args.pop, ("report", "source", "output"))
    result = report(build_session(), source, **args)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
