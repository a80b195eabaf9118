"""Nightly incremental load: upsert the records changed since the last run into the shipment table."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import total
from lakewright.functions.times import from_epoch_micros, timestamp_literal
from lakewright.loads.incremental import latest_time
from lakewright.operators.shaping import with_audit_columns
from lakewright.operators.slicing import changed_since, periods
from lakewright.operators.summaries import value_counts
from lakewright.plans.shipments.records import (
    CURRENT_SHIPMENTS,
    FILTER_COLUMNS,
    MODIFIED_COLUMN,
    SHIPMENT_LOGS,
    SHIPMENT_RULES,
    filter_by_extract_date,
)
from lakewright.session import run_concurrently
from lakewright.sources.control import INITIAL_WATERMARK, NO_NEW_RECORDS
from lakewright.sources.journal import Record
from lakewright.sources.versions import Version
from lakewright.sources.warehouse import Warehouse

RUN_LOG_TYPES = {
    "extract_date": "date",
    "rows_late": "bigint",
    "rows_staged": "bigint",
    "dropped_null_id": "bigint",
    "dropped_weight": "bigint",
    "dropped_dates": "bigint",
    "rows_clean": "bigint",
    "rows_inserted": "bigint",
    "rows_updated": "bigint",
    "table_rows": "bigint",
    "watermark_before": "timestamp",
    "watermark_after": "timestamp",
}


class NightlyLoad:
    """Incrementally loads nightly extracts into the shipment table. All state is persisted in the warehouse.

    The watermark is advanced last and the upsert is idempotent, so a run that fails at any point can safely be
    retried.
    """

    def __init__(self, warehouse: Warehouse, retained_versions: int | None = None):
        self.warehouse = warehouse
        self.shipments = warehouse.table(
            "silver/shipments",
            keys=["shipment_id"],
            cluster_by=FILTER_COLUMNS,
            retained_versions=retained_versions,
        )
        self.staging = warehouse.table("staging/shipments", retained_versions=1)
        self.validations = warehouse.table("checks/shipments_by_status")
        self.log = warehouse.run_log("shipments", RUN_LOG_TYPES)
        self.watermarks = warehouse.watermarks()
        self.watermarks.seed({SHIPMENT_LOGS.name: "Incremental"})

    @property
    def watermark(self) -> datetime:
        """The latest modification time that has been loaded."""
        return self.watermarks.get(SHIPMENT_LOGS.name)

    def run(self, source: DataFrame, extract_date: date) -> Record:
        """Load one nightly extract and return its run log record."""
        watermark = self.watermark
        extract_df = filter_by_extract_date(source, extract_date)
        with self.log.run(
            extract_date=extract_date,
            watermark_before=watermark,
            watermark_after=watermark,
        ) as run:
            staged_version, run["rows_late"], rows_before = run_concurrently(
                self.warehouse.spark,
                lambda: self._stage(
                    changed_since(extract_df, MODIFIED_COLUMN, watermark)
                ),
                changed_since(
                    extract_df, MODIFIED_COLUMN, None, ceiling=watermark
                ).count,
                lambda: self._validate(extract_date),
            )
            metrics = dict(staged_version.measures)
            new_watermark = from_epoch_micros(metrics.pop("latest_clean"))
            run.update(
                metrics,
                rows_staged=staged_version.rows_written,
                rows_inserted=0,
                rows_updated=0,
                table_rows=rows_before,
            )
            if not staged_version.rows_written:
                run["run_status"] = NO_NEW_RECORDS
            elif run["rows_clean"]:
                upserted_version = self._upsert(
                    _prepare_upsert_rows(self.staging.read(), watermark), extract_date
                )
                run["table_rows"] = self._validate(extract_date)
                run["rows_inserted"] = run["table_rows"] - rows_before
                run["rows_updated"] = (
                    upserted_version.rows_written - run["rows_inserted"]
                )
                run["watermark_after"] = self._advance(new_watermark)
        return run

    def run_all(self, source: DataFrame) -> None:
        """Load every extract in ``source``, oldest first. Create an empty table if nothing has been loaded."""
        for extract_date in periods(source, "extract_date"):
            self.run(source, extract_date)
        self.create_table(source)

    def create_table(self, source: DataFrame) -> None:
        """Create an empty shipment table if it does not exist."""
        if not self.shipments.exists():
            self.shipments.create(
                _prepare_upsert_rows(source, INITIAL_WATERMARK).schema
            )

    def restore(self, version: Version) -> None:
        """Roll back to an earlier version, resetting the watermark first so that later extracts can be reloaded."""
        latest_modified = latest_time(self.shipments.read(version), MODIFIED_COLUMN)
        self.watermarks.reset(SHIPMENT_LOGS.name, latest_modified or INITIAL_WATERMARK)
        self.shipments.restore(version)

    def status_summary(self) -> DataFrame:
        """Return row and shipment counts, total weight and latest modification time by status, plus the watermark."""
        return (
            self.shipments.read()
            .groupBy("status")
            .agg(
                F.count("*").alias("shipments"),
                F.count_distinct("shipment_id").alias("distinct_shipments"),
                total("weight_kg").alias("total_weight_kg"),
                F.max(MODIFIED_COLUMN).alias("latest_modified"),
                timestamp_literal(self.watermark).alias("watermark"),
            )
        )

    def _stage(self, changes: DataFrame) -> Version:
        """Write the changed records to staging, collecting data quality metrics during the write."""
        is_valid = SHIPMENT_RULES.passed()
        measures = {
            **SHIPMENT_RULES.drop_counts(),
            "rows_clean": F.count(F.when(is_valid, 1)),
            "latest_clean": F.max(F.when(is_valid, F.unix_micros(MODIFIED_COLUMN))),
        }
        return self.staging.replace(changes, measures=measures)

    def _upsert(self, df: DataFrame, extract_date: date) -> Version:
        return self.shipments.upsert(df, business_date=extract_date)

    def _advance(self, new_watermark: datetime) -> datetime:
        return self.watermarks.advance(SHIPMENT_LOGS.name, new_watermark)

    def _validate(self, extract_date: date) -> int:
        """Record row counts by status, once per table version, and return the total row count."""
        version = self.shipments.current()
        if version.number and not self.validations.current().includes(version.number):
            status_counts_df = value_counts(
                self.shipments.read(version), ["status"], "shipments"
            )
            validation_df = with_audit_columns(
                status_counts_df,
                extract_date=extract_date,
                table_version=version.number,
            )
            self.validations.append(
                validation_df,
                batch=version.number,
                measures={"total": F.sum("shipments")},
            )
        return self.validations.current().measures.get("total") or 0


def _prepare_upsert_rows(df: DataFrame, watermark: datetime) -> DataFrame:
    return with_audit_columns(
        CURRENT_SHIPMENTS.refine(df),
        "load_timestamp",
        watermark_start=timestamp_literal(watermark),
    )
