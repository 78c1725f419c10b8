"""Commands that read from a folder and do not require an environment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperloom.cli.arguments import argument, output_option
from paperloom.jobs.chunking import read_chunk_lengths
from paperloom.operators.lengths import (
    length_boxplot,
    length_buckets,
    length_histogram,
    length_summary,
)
from paperloom.plans import available_plans

_LENGTH_REPORTS = {
    "summary": length_summary,
    "buckets": length_buckets,
    "histogram": length_histogram,
    "boxplot": length_boxplot,
}


@argument("folder", help="folder of JSON files, one parsed document each")
@argument("--report", default="summary", choices=list(_LENGTH_REPORTS))
@output_option
def lengths(spark: SparkSession, folder: str, report: str) -> DataFrame:
    """Report the distribution of text chunk lengths in parsed documents."""
    return _LENGTH_REPORTS[report](read_chunk_lengths(spark, folder))


@argument(
    "name",
    choices=sorted(available_plans()),
    metavar="name",
    help="one of: %(choices)s",
)
@argument("folder", help="folder that holds the tables as <name>.parquet")
@output_option
def plan(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Run a predefined query on a dataset."""
    return available_plans()[name](spark, folder)


COMMANDS = (lengths, plan)
