"""Data quality gate between landed call files and billing. A file that fails validation is blocked entirely."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import utc_date
from lakewright.operators import rules
from lakewright.operators.joins import lookup_join
from lakewright.operators.shaping import with_audit_columns
from lakewright.plans.calls.records import (
    CALL_COLUMNS,
    FIELDS,
    parse_call_records,
    read_call_files,
)
from lakewright.session import cached, run_concurrently
from lakewright.sources.warehouse import Warehouse

MAX_INVALID_PCT = 10


def validate_files(
    files: DataFrame, records: DataFrame, max_invalid_pct: int = MAX_INVALID_PCT
) -> DataFrame:
    """Return each file's missing and extra columns, record counts and ``block_reason`` (null if it passes)."""
    header_checks = files.filter("part = 0").select(
        "file_path",
        "arrived_at",
        "switch_id",
        utc_date("arrived_at").alias("arrival_date"),
        F.array_except(F.lit(list(FIELDS)), "header").alias("missing_columns"),
        F.array_except("header", F.lit([*FIELDS, ""])).alias("extra_columns"),
    )
    counts = records.groupBy("file_path").agg(
        F.count("*").alias("record_count"), F.count("reason").alias("invalid_records")
    )
    file_rules = rules.RuleSet(
        rules.Rule("missing_columns", "size(missing_columns) = 0"),
        rules.Rule(
            "too_many_invalid_records",
            f"invalid_records * 100 <= record_count * {max_invalid_pct}",
        ),
    )
    file_stats = header_checks.join(counts, "file_path", "left").fillna(
        0, ["record_count", "invalid_records"]
    )
    return file_stats.withColumn("block_reason", file_rules.first_failure())


def released_records(records: DataFrame, blocked_files: DataFrame) -> DataFrame:
    """Return the valid records, excluding those from ``blocked_files``."""
    return lookup_join(
        records.filter(F.isnull("reason")),
        blocked_files.select("file_path"),
        ["file_path"],
        "left_anti",
    )


def gate_call_files(
    landing: DataFrame, warehouse: Warehouse, max_invalid_pct: int = MAX_INVALID_PCT
) -> DataFrame:
    """Publish valid records from passing files to billing, write an alert per blocked file, and return a summary."""
    checks_table = warehouse.table("checks/call_files")
    files = read_call_files(landing)
    with cached(parse_call_records(files).drop("line")) as records:
        checks_table.replace(validate_files(files, records, max_invalid_pct))
        blocked_files = checks_table.read().filter(F.isnotnull("block_reason"))
        released = released_records(records, blocked_files)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table("billing/calls").replace(
                released.select(*CALL_COLUMNS, "file_path")
            ),
            lambda: warehouse.table("alerts/call_files").replace(
                with_audit_columns(blocked_files)
            ),
        )
    return summarise_validation(checks_table.read())


def summarise_validation(file_checks: DataFrame) -> DataFrame:
    """Count files, records and validation failures per switch and arrival date, flagging those with blocked files."""
    released_count = F.when(
        F.isnull("block_reason"), F.col("record_count") - F.col("invalid_records")
    ).otherwise(0)
    return file_checks.groupBy("switch_id", "arrival_date").agg(
        F.count("*").alias("file_count"),
        F.count("block_reason").alias("blocked_files"),
        F.count_if(F.size("missing_columns") > 0).alias("files_missing_columns"),
        F.count_if(F.size("extra_columns") > 0).alias("files_extra_columns"),
        F.sum("record_count").alias("record_count"),
        F.sum("invalid_records").alias("invalid_records"),
        F.sum(released_count).alias("released_records"),
        (F.count("block_reason") > 0).alias("alert"),
    )
