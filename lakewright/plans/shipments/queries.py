"""Entry points for the shipment jobs. Each runs from scratch on the ``shipment_logs`` table in a data directory."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.operators.slicing import periods
from lakewright.plans.shipments import monitoring, status_history, time_travel
from lakewright.plans.shipments.nightly import RUN_LOG_TYPES, NightlyLoad
from lakewright.plans.shipments.records import SHIPMENT_LOGS, filter_by_extract_date
from lakewright.plans.shipments.recovery import run_recovery_drill
from lakewright.plans.shipments.stream import LiveShipments
from lakewright.sources.browsing import list_versions
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.replay import replay_deliveries


def shipments_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load for each extract and return the shipment table."""
    return _load_all_extracts(spark, data_dir).shipments.read()


def shipments_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly run log: rows staged, dropped per rule, inserted and updated, and old and new watermarks."""
    metric_columns = [name for name in RUN_LOG_TYPES if name != "extract_date"]
    log_df = _load_all_extracts(spark, data_dir).log.read()
    return log_df.select(
        "extract_date",
        "run_status",
        *metric_columns,
        "run_timestamp",
        "duration_seconds"
    )


def shipments_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the shipment table by status after injecting failures into two nightly runs and retrying them."""
    warehouse = Warehouse.scratch(spark, "shipments")
    return run_recovery_drill(
        SHIPMENT_LOGS.read(spark, data_dir), warehouse
    ).status_summary()


def shipments_table_as_of(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 28)
) -> DataFrame:
    """Compare the shipment table as of ``day`` with its final state, then restore the earlier version, if any."""
    load = _load_all_extracts(spark, data_dir)
    load.warehouse.table("checks/shipment_versions").replace(
        list_versions(load.shipments)
    )
    earlier_version = load.shipments.version_as_of(day)
    comparison_df = time_travel.compare_with_current(load.shipments, earlier_version)
    if earlier_version:
        load.restore(earlier_version)
    return comparison_df


def shipments_stream_upsert(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Replay the extracts out of order through a resumed stream and return the latest valid record per shipment."""
    job = LiveShipments(Warehouse.scratch(spark, "shipments"))
    source_df = SHIPMENT_LOGS.read(spark, data_dir)
    delivery_index = F.pmod(F.unix_date("extract_date"), F.lit(deliveries))
    replay_deliveries(
        (source_df.filter(delivery_index == i) for i in range(deliveries)),
        job.start,
        job.warehouse,
    )
    return job.shipments.read()


def shipments_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extracts one at a time and return the SCD Type 2 status history of each shipment."""
    history = status_history.StatusHistory(Warehouse.scratch(spark, "shipments"))
    source_df = SHIPMENT_LOGS.read(spark, data_dir)
    extracts = [
        filter_by_extract_date(source_df, day)
        for day in periods(source_df, "extract_date")
    ]
    for extract_df in extracts or [source_df]:
        history.merge(extract_df)
    return history.versions.read()


def shipments_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shipments in each status at the end of each day."""
    reports_df = status_history.extract_status_reports(
        SHIPMENT_LOGS.read(spark, data_dir)
    )
    return status_history.compute_daily_status_counts(
        status_history.build_status_versions(reports_df)
    )


def shipments_next_delta(
    spark: SparkSession,
    data_dir: str,
    watermark: datetime = datetime(2025, 3, 26, 23, 59, 59, tzinfo=UTC),
) -> DataFrame:
    """Store ``watermark`` and summarise the size of the next incremental load."""
    watermarks = Warehouse.scratch(spark, "shipments").watermarks()
    watermarks.seed({SHIPMENT_LOGS.name: "Incremental"}, watermark)
    return monitoring.summarise_next_delta(
        SHIPMENT_LOGS.read(spark, data_dir), watermarks.get(SHIPMENT_LOGS.name)
    )


def shipments_recently_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recently modified shipments."""
    return monitoring.get_recently_modified(SHIPMENT_LOGS.read(spark, data_dir))


def _load_all_extracts(spark: SparkSession, data_dir: str) -> NightlyLoad:
    retained_versions = 3653  # Ten years of nightly loads.
    load = NightlyLoad(
        Warehouse.scratch(spark, "shipments"), retained_versions=retained_versions
    )
    load.run_all(SHIPMENT_LOGS.read(spark, data_dir))
    return load
