"""Entry points that run the call jobs from scratch on the ``landing_files`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators.slicing import split_by_time
from lakewright.plans.calls.billing import BillingFeed
from lakewright.plans.calls.gate import gate_call_files
from lakewright.plans.calls.normalise import normalise_calls
from lakewright.sources.landing import LANDING_FILES
from lakewright.sources.warehouse import Warehouse


def call_records_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated calls from all switch formats, with UTC times and international-format numbers."""
    return normalise_calls(
        LANDING_FILES.read(spark, data_dir), Warehouse.scratch(spark, "calls")
    )


def call_format_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files blocked by format validation and the records released to billing, per switch and day."""
    return gate_call_files(
        LANDING_FILES.read(spark, data_dir), Warehouse.scratch(spark, "calls")
    )


def call_billing_feed(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Validate and load call files in batches by arrival time, then return monthly usage per caller."""
    feed = BillingFeed(Warehouse.scratch(spark, "calls"))
    for files in split_by_time(
        LANDING_FILES.read(spark, data_dir), "arrived_at", num_runs
    ):
        feed.run(files)
    return feed.usage.read()
