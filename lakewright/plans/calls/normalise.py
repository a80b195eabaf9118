"""Build the calls table: valid, deduplicated calls with UTC timestamps and phone numbers in international format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import utc_date
from lakewright.operators.layout import rebalance_for_write
from lakewright.plans.calls.records import (
    CALL_COLUMNS,
    parse_call_records,
    read_call_files,
)
from lakewright.session import cached, run_concurrently
from lakewright.sources.warehouse import Warehouse

# Deduplication keeps the record of each call that sorts first by these columns.
CALL_PRECEDENCE = ("started_at", "caller", "callee", "duration_seconds", "switch_id")


def deduplicate_calls(records: DataFrame) -> DataFrame:
    """Deduplicate valid records by ``call_id``, keeping the one with the earliest start time."""
    earliest = F.min(F.struct(*CALL_PRECEDENCE))
    per_call = (
        records.filter(F.isnull("reason"))
        .groupBy("call_id")
        .agg(earliest.alias("first"))
    )
    return per_call.select("call_id", "first.*").select(*CALL_COLUMNS)


def invalid_records(records: DataFrame) -> DataFrame:
    """Return the file path, raw line and rejection reason of each invalid record."""
    return rebalance_for_write(
        records.filter(F.isnotnull("reason")).select("file_path", "line", "reason")
    )


def normalise_calls(landing: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild the date-partitioned calls table, write rejects with their file and reason, and return the calls."""
    calls = warehouse.table("silver/calls", partition_by="call_date")
    rejects = warehouse.table("rejects/calls")
    with cached(parse_call_records(read_call_files(landing))) as records:
        calls_by_day = rebalance_for_write(
            deduplicate_calls(records).withColumn("call_date", utc_date("started_at")),
            "call_date",
        )
        run_concurrently(
            warehouse.spark,
            lambda: calls.replace(calls_by_day),
            lambda: rejects.replace(invalid_records(records)),
        )
    return calls.read().drop("call_date")
