"""Run a corpus job: ``python -m tallyhouse.llm <job> <input directory> <new output directory>``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallyhouse.llm import queries
from tallyhouse.llm.arc import convert_to_warc, read_arc
from tallyhouse.llm.warc import mark_revisits, write_warc
from tallyhouse.session import build_session

QUERIES = {
    name.replace("_", "-"): function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def convert_archives(spark: SparkSession, source: str, output: str) -> None:
    """Convert a directory of ARC files to WARC under ``warc``, and report corrupt records under ``damage``."""
    records = read_arc(spark, source)
    write_warc(mark_revisits(convert_to_warc(records)), f"{output}/warc")
    records.filter("status != 'ok'").select(
        "archive", "offset", "status"
    ).write.parquet(f"{output}/damage")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in ``argv``, reusing the active SparkSession if there is one."""
    parser = argparse.ArgumentParser("tallyhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, dest="job", metavar="job")
    for name, job in {**QUERIES, "convert-archives": convert_archives}.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        job_parser.add_argument(
            "input",
            help=(
                "folder of Parquet tables" if name in QUERIES else "folder of ARC files"
            ),
        )
        job_parser.add_argument("output", help="the new folder that the job writes to")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    if args.job in QUERIES:
        QUERIES[args.job](spark, args.input).write.parquet(args.output)
    else:
        convert_archives(spark, args.input, args.output)


if __name__ == "__main__":
    main()
