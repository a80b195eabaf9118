"""Job entry points for schedulers. Each runs a single step against a persistent warehouse.

Each function is exposed as a CLI subcommand, and each of its parameters as an option.
"""

import json
import logging
from datetime import date
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators import layout
from lakewright.operators.shaping import create_literal_df
from lakewright.operators.slicing import is_before_day
from lakewright.plans.calls.billing import BillingFeed
from lakewright.plans.calls.gate import MAX_INVALID_PCT, gate_call_files
from lakewright.plans.calls.normalise import normalise_calls
from lakewright.plans.carriers.delays import DEFAULT_THRESHOLD_PCT, publish_delay_alerts
from lakewright.plans.carriers.load import CarrierLoader
from lakewright.plans.carriers.snapshots import CARRIER_RESPONSES
from lakewright.plans.gaming.events import EVENTS
from lakewright.plans.gaming.stream import PlayerSessions, PlayerStats
from lakewright.plans.healthcare.bronze import BronzeLayer
from lakewright.plans.healthcare.medallion import LAYERS, MedallionPipeline, Sources
from lakewright.plans.healthcare.no_show_model import NoShowModel
from lakewright.plans.healthcare.patients import PATIENTS, get_promotable_rows
from lakewright.plans.healthcare.silver import SilverLayer
from lakewright.plans.landing.router import QualityRouter
from lakewright.plans.ledger.balances import reconcile_balances
from lakewright.plans.ledger.entries import ACCOUNTS, LEDGER_ENTRIES
from lakewright.plans.ledger.migration import LedgerMigration
from lakewright.plans.ledger.rates import FX_RESPONSES, publish_rates
from lakewright.plans.ledger.valuation import value_in_usd
from lakewright.plans.listings.folder_load import get_file_history, load_folder
from lakewright.plans.listings.layouts import LAYOUTS
from lakewright.plans.listings.mappings import ListingMappings
from lakewright.plans.listings.quarantine import Quarantine
from lakewright.plans.listings.stream import ListingStream
from lakewright.plans.market.closed_windows import ClosedWindowStream
from lakewright.plans.market.stream import LivePrices, PriceAlerts
from lakewright.plans.market.ticks import MARKET_TICKS
from lakewright.plans.meters.exemptions import SpikeExemptions
from lakewright.plans.meters.quality import MeterQualityChecker
from lakewright.plans.meters.readings import METER_READINGS
from lakewright.plans.meters.spikes import SUSPECT_METERS_TABLE, quarantine_spikes
from lakewright.plans.payments.gates import MAX_QUARANTINED_PCT, PaymentQualityGates
from lakewright.plans.payments.quarantine import PaymentQuarantine
from lakewright.plans.privacy import erasure
from lakewright.plans.privacy.access import FacilityAccess
from lakewright.plans.privacy.masking import mask_for_role
from lakewright.plans.privacy.pseudonyms import SaltVault, export_claims
from lakewright.plans.privacy.research import (
    MIN_GROUP_SIZE,
    publish_anonymous_aggregate,
)
from lakewright.plans.privacy.scan import publish_classification
from lakewright.plans.retail.categories import PRODUCT_CATEGORIES, CategoryTree
from lakewright.plans.retail.currencies import ORDER_CURRENCIES, get_order_pricing
from lakewright.plans.retail.inventory import STOCK_COUNTS, InventoryFact
from lakewright.plans.retail.order_database import OrderDatabase
from lakewright.plans.retail.star import RetailStarSchema
from lakewright.plans.shipments.nightly import NightlyLoad
from lakewright.plans.shipments.records import SHIPMENT_LOGS, filter_by_extract_date
from lakewright.plans.shipments.status_history import StatusHistory
from lakewright.plans.shipments.stream import LiveShipments
from lakewright.plans.trackers.live_feed import LiveFatigue, LiveFeed
from lakewright.plans.trackers.readings import TRACKER_MESSAGES
from lakewright.plans.trackers.workflow import run_match_workflow
from lakewright.sources.browsing import list_tables, list_versions, run_sql
from lakewright.sources.control import FAILED
from lakewright.sources.jdbc import DatabaseTable
from lakewright.sources.landing import LANDING_FILES, read_landing_area
from lakewright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Streaming job name -> (job class, input dataset).
STREAMS = {
    "shipments": (LiveShipments, SHIPMENT_LOGS),
    "listings": (ListingStream, LANDING_FILES),
    "prices": (LivePrices, MARKET_TICKS),
    "closed-windows": (ClosedWindowStream, MARKET_TICKS),
    "price-alerts": (PriceAlerts, MARKET_TICKS),
    "player-stats": (PlayerStats, EVENTS),
    "player-sessions": (PlayerSessions, EVENTS),
    "coaching-feed": (LiveFeed, TRACKER_MESSAGES),
    "fatigue": (LiveFatigue, TRACKER_MESSAGES),
}

MEGABYTE = 1024 * 1024

_FILE_FORMATS = [file_layout.extension for file_layout in LAYOUTS]
OPTION_CHOICES = {
    "job": STREAMS,
    "layer": LAYERS,
    "file_format": _FILE_FORMATS,
    "read_as": _FILE_FORMATS,
}
OPTION_HELP = {
    "appointments": "the folder with the CSV export of appointments",
    "batch_mb": "work off a backlog in batches of about this size",
    "claims": "the folder with the CSV export of claims",
    "connections": "how many connections read at once",
    "cutoff": "the first day to score; the model learns from the days before",
    "data": "the folder that holds the input tables as <name>.parquet",
    "database": "a JSON file with the JDBC url, the table and any properties, such as user and password",
    "extract_date": "the night of the extract",
    "failed": "only the runs that failed",
    "file": "the file's path in the landing area, such as listings/march.txt",
    "file_format": "the format of the files that the entry applies to",
    "file_mb": "the size of the new files",
    "grants": "a Parquet table with a user_id and a facility_id for each grant",
    "history_until": "rows recorded before this day are copied in batches, later ones are synced",
    "inbox": "the folder in which Parquet files appear",
    "interval": "keep running, with a batch this often (such as '5 seconds'); otherwise catch up and end",
    "job": "the streaming job",
    "landing": "the folder in which each department delivers its files to a folder of its own",
    "layer": "run only this layer",
    "least_group_size": "groups of fewer patients are left out",
    "limits": "a Parquet table with new or changed limits per meter",
    "max_batches": "copy no more than this many months, and neither sync nor cut over",
    "max_invalid_pct": "a file with a greater share of invalid records is blocked",
    "max_quarantined_pct": "a batch with a greater share of quarantined entries fails",
    "meters": "a Parquet table with the meter_id of each meter",
    "read_as": "read the file in this format, whatever its extension",
    "reload": "take all files as new, also those that earlier runs handled",
    "requests": "a Parquet table with the patient_id of each request",
    "resolved": "a Parquet table with the file_path of each repaired file; only those are routed again",
    "resume": "go on from the first layer that is not complete",
    "retained_versions": "how many versions of the table stay readable from now on",
    "role": "the reader's role in the masking policy",
    "source": "the field, code or spelling as it is delivered",
    "statement": "Spark SQL that names tables in braces, such as {gold/fact_claims} or {silver/shipments@2025-03-28}",
    "strict": "fail if a claim has no dimension member",
    "table": "the table's name in the warehouse, such as silver/shipments",
    "target": "the column, country or property type that it stands for",
    "threshold_pct": "a greater share of delayed legs raises an alert",
    "user": "who acts or reads, as named in logs and grants",
    "vault": "where the secret salts are kept, apart from the warehouse",
    "warehouse": "the folder in which the jobs keep their tables",
    "z_order": "interleave the cluster columns",
}


def load_shipments(
    warehouse: Warehouse,
    data: str,
    extract_date: date,
    retained_versions: int | None = None,
) -> DataFrame:
    """Run the nightly shipment load for one extract date."""
    loader = NightlyLoad(warehouse, retained_versions)
    run = loader.run(SHIPMENT_LOGS.read(warehouse.spark, data), extract_date)
    return loader.log.read().filter(F.col("run_id") == run["run_id"])


def restore_shipments(warehouse: Warehouse, extract_date: date) -> DataFrame:
    """Roll back the shipment table and its watermark to their state as of an extract date."""
    loader = NightlyLoad(warehouse)
    version = loader.shipments.version_as_of(extract_date)
    if version is None:
        raise LookupError(
            f"The shipment table has no readable version as of {extract_date}"
        )
    loader.restore(version)
    return loader.status_summary()


def merge_status_history(warehouse: Warehouse, data: str, extract_date: date) -> None:
    """Merge one nightly extract into the shipment status history."""
    StatusHistory(warehouse).merge(
        filter_by_extract_date(SHIPMENT_LOGS.read(warehouse.spark, data), extract_date)
    )


def load_carriers(
    warehouse: Warehouse, data: str, threshold_pct: Decimal = DEFAULT_THRESHOLD_PCT
) -> DataFrame:
    """Load the carrier responses fetched since the last run and refresh the delay alerts."""
    loader = CarrierLoader(warehouse)
    loader.run(CARRIER_RESPONSES.read(warehouse.spark, data))
    return publish_delay_alerts(
        loader.legs_with_shipments(), warehouse, threshold_pct
    ).filter("breached")


def load_listings(
    warehouse: Warehouse, landing: str, reload: bool = False
) -> DataFrame:
    """Load new and resolved listing files from the landing area and rebuild silver."""
    return load_folder(
        read_landing_area(warehouse.spark, landing), warehouse, reload=reload
    )


def resolve_listing_file(
    warehouse: Warehouse, file: str, user: str, read_as: str | None = None
) -> None:
    """Mark a quarantined listing file as resolved so that the next load ingests it."""
    file_paths = create_literal_df(warehouse.spark, [[file]], {"file_path": "string"})
    if not Quarantine(warehouse).resolve(file_paths, user, read_as):
        raise LookupError(f"{file} is not waiting in quarantine")


def listing_files(warehouse: Warehouse) -> DataFrame:
    """List the processing status of each listing file, latest first."""
    return get_file_history(warehouse).orderBy(F.desc("arrived_at"))


def map_listing_column(
    warehouse: Warehouse, file_format: str, source: str, target: str | None = None
) -> None:
    """Map a listing source field to a target column, or to no column, for future loads."""
    ListingMappings(warehouse).add_column(file_format, source, target)


def map_listing_country(
    warehouse: Warehouse, file_format: str, source: str, target: str
) -> None:
    """Map a listing country code to a country name for future loads."""
    ListingMappings(warehouse).add_country(file_format, source, target)


def map_property_type(warehouse: Warehouse, source: str, target: str) -> None:
    """Map a source value to a standard property type for future loads."""
    ListingMappings(warehouse).add_property_type(source, target)


def watch_listings(
    warehouse: Warehouse,
    landing: str,
    interval: str | None = None,
    batch_mb: int = 1024,
) -> None:
    """Stream listing files from the landing area, ingesting each file exactly once."""
    ListingStream(warehouse).watch(
        landing, interval, batch_mb * MEGABYTE
    ).awaitTermination()


def route_files(
    warehouse: Warehouse, landing: str, resolved: str | None = None
) -> DataFrame:
    """Route each landed file to its department or to quarantine."""
    router = QualityRouter(warehouse)
    files = read_landing_area(warehouse.spark, landing)
    if resolved is None:
        return router.route(files)
    router.mark_resolved(warehouse.spark.read.parquet(resolved))
    return router.reprocess_resolved(files)


def load_calls(warehouse: Warehouse, landing: str) -> DataFrame:
    """Rebuild the normalised call table from all switch files."""
    return normalise_calls(read_landing_area(warehouse.spark, landing), warehouse)


def gate_calls(
    warehouse: Warehouse, landing: str, max_invalid_pct: int = MAX_INVALID_PCT
) -> DataFrame:
    """Release call files that pass the quality gate to billing and raise an alert for each blocked file."""
    return gate_call_files(
        read_landing_area(warehouse.spark, landing), warehouse, max_invalid_pct
    )


def bill_calls(
    warehouse: Warehouse, landing: str, max_invalid_pct: int = MAX_INVALID_PCT
) -> DataFrame:
    """Validate and load new call files, then update monthly usage per caller."""
    feed = BillingFeed(warehouse, max_invalid_pct)
    feed.run(read_landing_area(warehouse.spark, landing))
    return feed.usage.read()


def load_patients(
    warehouse: Warehouse, database: str, connections: int = 8
) -> DataFrame:
    """Extract changed patient records from the source database and upsert them into bronze."""
    source = DatabaseTable(
        watermark_column="last_modified_date", **json.loads(Path(database).read_text())
    )
    bronze = BronzeLayer(warehouse)
    bronze.load_patients(bronze.extract_patients(source, connections))
    return bronze.patient_runs.read()


def medallion(
    warehouse: Warehouse,
    data: str | None = None,
    claims: str | None = None,
    appointments: str | None = None,
    layer: str | None = None,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame | None:
    """Build the healthcare bronze, silver and gold layers. Only bronze needs the three sources."""
    sources = None
    if data and claims and appointments:
        sources = Sources(
            get_promotable_rows(PATIENTS.read(warehouse.spark, data)),
            claims,
            appointments,
        )
    pipeline = MedallionPipeline(warehouse, sources, strict)
    if layer:
        pipeline.run_layer(layer)
        return None
    pipeline.run(resume)
    return pipeline.ledger()


def score_no_shows(warehouse: Warehouse, cutoff: date) -> DataFrame:
    """Train the no-show model on silver appointments before the cutoff and write risk scores for the rest."""
    appointments = SilverLayer(warehouse).appointments.read()
    model = NoShowModel(warehouse)
    is_training = is_before_day("scheduled_date_time", cutoff)
    model.train(appointments.filter(is_training))
    return warehouse.store(
        "gold/no_show_risks",
        model.score(appointments.filter(~is_training), "appointment_id"),
    )


def masked_patients(warehouse: Warehouse, role: str) -> DataFrame:
    """Return silver patients with role-based column masking applied."""
    return mask_for_role(SilverLayer(warehouse).patients.read(), role)


def grant_facilities(warehouse: Warehouse, grants: str) -> DataFrame:
    """Replace the facility grants on claims and summarise each user's resulting access."""
    access = FacilityAccess(warehouse)
    access.set_grants(warehouse.spark.read.parquet(grants))
    return access.review(SilverLayer(warehouse).claims.read())


def visible_claims(warehouse: Warehouse, user: str) -> DataFrame:
    """Return silver claims for the facilities that a user has been granted access to."""
    return FacilityAccess(warehouse).visible_claims(
        SilverLayer(warehouse).claims.read(), user
    )


def export_pseudonymised_claims(warehouse: Warehouse, vault: str) -> DataFrame:
    """Export silver claims with the patient id replaced by a salted hash."""
    return export_claims(
        SilverLayer(warehouse).claims.read(),
        SaltVault(Warehouse(warehouse.spark, vault)),
        warehouse,
    )


def export_research_data(
    warehouse: Warehouse, least_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Export silver claims aggregated by generalised patient attributes."""
    silver = SilverLayer(warehouse)
    return publish_anonymous_aggregate(
        silver.claims.read(), silver.patients.read(), warehouse, least_group_size
    )


def scan_for_personal_data(warehouse: Warehouse) -> DataFrame:
    """Classify every string column in the warehouse and list those that contain PII."""
    dfs_by_table = {
        name: warehouse.table(name).read() for name in warehouse.table_names()
    }
    return publish_classification(dfs_by_table, warehouse).filter("has_pii")


def erase_patients(warehouse: Warehouse, requests: str) -> DataFrame:
    """Apply patient erasure requests to every warehouse table with a patient_id column."""
    targets = [
        table
        for table in map(warehouse.table, warehouse.table_names())
        if "patient_id" in table.columns()
    ]
    return erasure.erase_patients(
        targets, warehouse.spark.read.parquet(requests), warehouse
    )


def reconcile_ledger(warehouse: Warehouse, data: str) -> DataFrame:
    """Reconcile the ledger with the account master."""
    ledger = LEDGER_ENTRIES.read(warehouse.spark, data)
    accounts = ACCOUNTS.read(warehouse.spark, data)
    return warehouse.store("gold/reconciliation", reconcile_balances(ledger, accounts))


def value_ledger(warehouse: Warehouse, data: str) -> DataFrame:
    """Rebuild the versioned exchange rates and convert every ledger entry to USD."""
    rates = publish_rates(FX_RESPONSES.read(warehouse.spark, data), warehouse)
    return warehouse.store(
        "gold/valued_entries",
        value_in_usd(LEDGER_ENTRIES.read(warehouse.spark, data), rates),
    )


def migrate_ledger(
    warehouse: Warehouse, data: str, history_until: date, max_batches: int | None = None
) -> DataFrame | None:
    """Backfill pending months, sync newer rows, and cut over if every month reconciles."""
    migration = LedgerMigration(
        LEDGER_ENTRIES.read(warehouse.spark, data), warehouse, history_until
    )
    migration.copy_history(max_batches)
    if max_batches is not None:
        return None
    migration.sync()
    return migration.cut_over()


def gate_payments(
    warehouse: Warehouse, data: str, max_quarantined_pct: int = MAX_QUARANTINED_PCT
) -> DataFrame:
    """Run data quality checks on all payments and rebuild the gold and quarantine tables."""
    return PaymentQualityGates(warehouse, max_quarantined_pct).run(
        LEDGER_ENTRIES.read(warehouse.spark, data)
    )


def retry_payments(warehouse: Warehouse, data: str | None = None) -> None:
    """Load any new payments, then release quarantined payments that are valid after remediation."""
    quarantine = PaymentQuarantine(warehouse)
    if data:
        quarantine.load(LEDGER_ENTRIES.read(warehouse.spark, data))
    warehouse.report(quarantine.gold, released=quarantine.retry())


def filter_spikes(warehouse: Warehouse, data: str) -> DataFrame:
    """Quarantine spurious spikes in meter readings and list the meters to investigate."""
    quarantine_spikes(METER_READINGS.read(warehouse.spark, data), warehouse)
    return warehouse.table(SUSPECT_METERS_TABLE).read()


def exempt_meters(warehouse: Warehouse, meters: str) -> DataFrame:
    """Exempt meters from the spike quarantine and release their quarantined readings."""
    exemptions = SpikeExemptions(warehouse)
    exemptions.add(warehouse.spark.read.parquet(meters))
    exemptions.release()
    return exemptions.summary().filter("is_exempt")


def score_meters(
    warehouse: Warehouse, data: str, limits: str | None = None
) -> DataFrame:
    """Validate every reading against its meter's stored limits."""
    checker = MeterQualityChecker(warehouse)
    if limits:
        checker.set_limits(warehouse.spark.read.parquet(limits))
    return checker.score(METER_READINGS.read(warehouse.spark, data))


def report_matches(warehouse: Warehouse, data: str) -> DataFrame:
    """Run the athlete tracking workflow and build the post-match report."""
    return run_match_workflow(TRACKER_MESSAGES.read(warehouse.spark, data), warehouse)


def build_retail_star(warehouse: Warehouse, data: str) -> None:
    """Convert the order database into a star schema with sales and returns in USD, inventory and a category tree."""
    spark = warehouse.spark
    star = RetailStarSchema(warehouse)
    rates = publish_rates(FX_RESPONSES.read(spark, data), warehouse)
    stock_counts = STOCK_COUNTS.read(spark, data)
    pricing = get_order_pricing(ORDER_CURRENCIES.read(spark, data), rates)
    star.rebuild(
        OrderDatabase.read(spark, data), pricing, stock_counts.select("stock_date")
    )
    InventoryFact(star).rebuild(stock_counts)
    CategoryTree(star).rebuild(PRODUCT_CATEGORIES.read(spark, data))


def stream(
    warehouse: Warehouse,
    job: str,
    inbox: str,
    interval: str | None = None,
    batch_mb: int = 1024,
) -> None:
    """Start or resume a streaming job that reads Parquet files from an input directory."""
    job_class, dataset = STREAMS[job]
    stream_df = dataset.read_stream(warehouse.spark, inbox, batch_mb * MEGABYTE)
    job_class(warehouse).start(stream_df, interval).awaitTermination()


def runs(warehouse: Warehouse, failed: bool = False) -> DataFrame:
    """List all job runs, latest first."""
    runs_df = warehouse.runs().orderBy(F.desc("run_timestamp"))
    return runs_df.filter(F.col("run_status") == FAILED) if failed else runs_df


def watermarks(warehouse: Warehouse) -> DataFrame:
    """List the watermark history of each source, latest first."""
    return warehouse.watermarks().history().orderBy(F.desc("set_at"))


def measurements(warehouse: Warehouse) -> DataFrame:
    """List job metrics, such as rows dropped per rule, latest first."""
    return warehouse.measurements().orderBy(F.desc("measured_at"), "measure")


def tables(warehouse: Warehouse) -> DataFrame:
    """List the warehouse tables with their file, size, row and column statistics."""
    return list_tables(warehouse)


def history(warehouse: Warehouse, table: str) -> DataFrame:
    """List the retained versions of a table."""
    return list_versions(warehouse.table(table))


def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run Spark SQL against the warehouse tables, with optional time travel by date."""
    return run_sql(warehouse, statement)


def compact(
    warehouse: Warehouse,
    table: str,
    file_mb: int = 256,
    retained_versions: int | None = None,
    z_order: bool = False,
) -> None:
    """Compact a table into sorted files and log the directories that no retained version references."""
    target_table = warehouse.table(table, retained_versions=retained_versions)
    warehouse.compact(
        target_table, file_mb * MEGABYTE, layout.z_order if z_order else layout.cluster
    )
    for unreferenced_dir in target_table.vacuum():
        logger.info("No readable version uses %s", unreferenced_dir)
