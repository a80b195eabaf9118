"""SCD Type 2 history of shipment status, for point-in-time audits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.history import build_versions, count_daily_states
from lakewright.operators.joins import lookup_join
from lakewright.operators.skew import apply_with_hot_key_isolation
from lakewright.plans.shipments.records import (
    MODIFIED_COLUMN,
    SHIPMENT_RULES,
    standardise,
)
from lakewright.session import cached
from lakewright.sources.warehouse import Warehouse

# Reports for a hot key are split into chunks of this many rows, regardless of how close their timestamps are.
HOT_KEY_CHUNK_ROWS = 5000

_KEY = ["shipment_id"]


def extract_status_reports(records: DataFrame) -> DataFrame:
    """Return the shipment ID, modification time and standardised status of each valid record."""
    return standardise(SHIPMENT_RULES.keep(records)).select(
        *_KEY, MODIFIED_COLUMN, "status"
    )


def build_status_versions(reports: DataFrame) -> DataFrame:
    """Build one version per status change, breaking timestamp ties by the maximum status value."""

    def build_subset_versions(df: DataFrame, has_hot_keys: bool) -> DataFrame:
        return build_versions(
            _deduplicate_reports(df),
            _KEY,
            MODIFIED_COLUMN,
            "status",
            HOT_KEY_CHUNK_ROWS if has_hot_keys else None,
        )

    versions_df = apply_with_hot_key_isolation(reports, _KEY, build_subset_versions)
    is_current = F.isnull("valid_to").alias("is_current")
    return versions_df.select(
        *_KEY, "version_no", "status", "valid_from", "valid_to", is_current
    )


def compute_daily_status_counts(versions: DataFrame) -> DataFrame:
    """Count the shipments in each status at the end of each day, and how many of them entered it that day."""
    return count_daily_states(versions, "status").withColumnsRenamed(
        {"in_force": "shipments", "entered": "entered_that_day"}
    )


class StatusHistory:
    """Maintains the status history table. Extracts can be merged in any order.

    Versions alone are not enough to handle late-arriving changes: reports A, A collapse into one version, which a
    late B between them must split into three. Every status report is therefore stored too, and the versions of each
    shipment in an extract are rebuilt from all of its reports.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.reports = warehouse.table(
            "silver/shipment_status_reports", keys=[*_KEY, MODIFIED_COLUMN, "status"]
        )
        self.versions = warehouse.table(
            "silver/shipment_status_history", keys=[*_KEY, "version_no"]
        )

    def merge(self, extract: DataFrame) -> None:
        """Merge one extract idempotently, updating the history atomically in the final step.

        The history's batch ID is the version of the reports table it was built from. Any later version of the
        reports table comes from a failed merge and is rolled back first.
        """
        last_merged_version = self.versions.current().last_batch or 0
        if self.reports.current().number != last_merged_version:
            self.reports.restore(self.reports.version(last_merged_version))
        with self.warehouse.working(), cached(
            _deduplicate_reports(extract_status_reports(extract))
        ) as incoming_df:
            reports_version = self.reports.upsert(incoming_df)
            affected_keys_df = incoming_df.select(*_KEY).distinct()
            reports_df = lookup_join(
                self.reports.read_near(incoming_df), affected_keys_df, _KEY, "left_semi"
            )
            self.versions.upsert(
                build_status_versions(reports_df),
                delete=affected_keys_df,
                batch=reports_version.number,
            )


def _deduplicate_reports(reports: DataFrame) -> DataFrame:
    return reports.groupBy(*_KEY, MODIFIED_COLUMN).agg(F.max("status").alias("status"))
