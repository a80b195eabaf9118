"""Route each landing file to its department or to quarantine based on its percentage of valid records."""

from collections.abc import Callable
from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.operators.joins import lookup_join
from lakewright.operators.shaping import union_by_name
from lakewright.plans.calls.records import (
    CALL_COLUMNS,
    CALLS_FOLDER,
    parse_call_records,
    read_call_files,
)
from lakewright.plans.listings.reading import (
    LISTINGS_FOLDER,
    parse_listing_records,
    read_listing_files,
)
from lakewright.plans.listings.silver import LISTING_RULES
from lakewright.session import cached, run_concurrently
from lakewright.sources.landing import department
from lakewright.sources.warehouse import Warehouse

QUARANTINE = "quarantine"

# Minimum percentage of valid records for each accepted tier, in descending order.
ACCEPTED_TIER_THRESHOLDS = {"high": 95, "medium": 80}


def _validate_listings(landing: DataFrame) -> DataFrame:
    return parse_listing_records(read_listing_files(landing), located=True).withColumn(
        "is_valid", LISTING_RULES.passed()
    )


def _validate_calls(landing: DataFrame) -> DataFrame:
    records = parse_call_records(read_call_files(landing))
    return records.select(
        *CALL_COLUMNS, "file_path", "record_no", F.isnull("reason").alias("is_valid")
    )


# Each validator parses one department's files and applies that department's rules. It returns the records with
# ``file_path``, ``record_no`` and ``is_valid``.
DEPARTMENT_VALIDATORS: dict[str, Callable[[DataFrame], DataFrame]] = {
    LISTINGS_FOLDER: _validate_listings,
    CALLS_FOLDER: _validate_calls,
}


class QualityRouter:
    """Maintains one table of valid records per department and a quarantine log of rejected files.

    Records are upserted by file path and record number, so routing a file again creates no duplicates.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.routes = warehouse.table("manifests/landing_routes")
        self.quarantine = warehouse.table(
            "quarantine/landing_file_log", keys=["file_path"]
        )
        self.tables = {
            name: warehouse.table(
                f"departments/{name}", keys=["file_path", "record_no"]
            )
            for name in DEPARTMENT_VALIDATORS
        }

    def route(self, landing: DataFrame) -> DataFrame:
        """Route all files and return each file's record counts, quality tier and destination."""
        with ExitStack() as stack:
            validated = {
                name: stack.enter_context(cached(validate(landing)))
                for name, validate in DEPARTMENT_VALIDATORS.items()
            }
            self.routes.append(
                _score_file_quality(
                    landing,
                    union_by_name(
                        df.select("file_path", "is_valid") for df in validated.values()
                    ),
                )
            )
            routes = self.routes.read_last_batch()
            rejected_files = routes.filter(F.col("destination") == QUARANTINE)
            run_concurrently(
                self.warehouse.spark,
                *(
                    partial(self._deliver, name, records, rejected_files)
                    for name, records in validated.items()
                ),
                partial(self._log, rejected_files, resolved=False, reprocessed=False),
            )
        return routes

    def mark_resolved(self, file_paths: DataFrame) -> None:
        """Mark the quarantined files in ``file_paths`` as resolved after they have been fixed in the landing zone."""
        resolved_files = (
            self.quarantine.read()
            .filter("NOT resolved")
            .join(file_paths, "file_path", "left_semi")
        )
        self._log(resolved_files, resolved=True, reprocessed=False)

    def reprocess_resolved(self, landing: DataFrame) -> DataFrame:
        """Reprocess files marked as resolved. Files that fail again are reset to unresolved."""
        pending_files = self.quarantine.read().filter("resolved AND NOT reprocessed")
        routes = self.route(landing.join(pending_files, "file_path", "left_semi"))
        self._log(
            routes.filter(F.col("destination") != QUARANTINE),
            resolved=True,
            reprocessed=True,
        )
        return routes

    def _deliver(
        self, name: str, records: DataFrame, rejected_files: DataFrame
    ) -> None:
        valid = records.filter("is_valid").drop("is_valid")
        self.tables[name].upsert(
            lookup_join(
                valid, rejected_files.select("file_path"), ["file_path"], "left_anti"
            )
        )

    def _log(self, routes: DataFrame, resolved: bool, reprocessed: bool) -> None:
        status = {
            "resolved": F.lit(resolved),
            "reprocessed": F.lit(reprocessed),
            "logged_at": F.current_timestamp(),
        }
        self.quarantine.upsert(routes.withColumns(status))


def _score_file_quality(landing: DataFrame, records: DataFrame) -> DataFrame:
    files_and_records = union_by_name([landing.select("file_path"), records])
    record_counts = files_and_records.groupBy("file_path").agg(
        department().alias("department"),
        F.count("is_valid").alias("record_count"),
        F.count_if("is_valid").alias("valid_records"),
    )
    is_accepted = F.col("quality_tier").isin(*ACCEPTED_TIER_THRESHOLDS)
    scored = record_counts.withColumn(
        "quality_tier", _quality_tier(F.col("valid_records"), F.col("record_count"))
    )
    return scored.withColumn(
        "destination", F.when(is_accepted, F.col("department")).otherwise(QUARANTINE)
    )


def _quality_tier(valid_count: Column, record_count: Column) -> Column:
    tier = F.when(record_count == 0, "empty")
    for name, min_pct in ACCEPTED_TIER_THRESHOLDS.items():
        tier = tier.when(valid_count * 100 >= record_count * min_pct, name)
    return tier.otherwise("low")
