"""Apply one corpus operator to the tables in a data folder and write the full result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lakewright import Warehouse, build_session
from lakewright.catalog import get_module_queries
from lakewright.llm import queries

JOBS = {
    name: query
    for name, query in get_module_queries(queries).items()
    if query is not queries.read_table
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, which defaults to the command-line arguments."""
    jobs_help = "\n".join(
        f"{name}\n    {inspect.getdoc(job)}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        "lakewright.llm",
        description=__doc__,
        epilog=jobs_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder that holds the tables as <name>.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    args = parser.parse_args(argv)

    spark = SparkSession.getActiveSession() or build_session(f"lakewright {args.job}")
    job = JOBS[args.job]
    if job is queries.pseudonymised_documents and not spark.conf.get(
        queries.PSEUDONYM_SECRET_SETTING, None
    ):
        parser.error(
            f"set {queries.PSEUDONYM_SECRET_SETTING}, or anyone could undo the pseudonyms"
        )
    with Warehouse(spark, args.output).working():
        job(spark, args.data).write.parquet(args.output)
