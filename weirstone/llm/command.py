"""Command-line helpers for running a job on a data directory."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weirstone.session import build_session
from weirstone.workspace import scratch_scope


def build_job_parser(description: str) -> ArgumentParser:
    parser = ArgumentParser(description=description)
    parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    return parser


@scratch_scope()
def write_result(
    job: Callable[[SparkSession, str], DataFrame], options: Namespace
) -> None:
    """Run the job, write its result as Parquet, and clean up its intermediate results."""
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(conf.split("=", 1) for conf in options.conf)
    )
    job(spark, options.data).write.parquet(options.output)
