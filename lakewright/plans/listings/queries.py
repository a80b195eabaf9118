"""Entry points for the listings jobs. Each runs from scratch on the ``landing_files`` table in a data directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lakewright.functions.times import utc_month
from lakewright.operators.shaping import drop_audit_columns
from lakewright.operators.slicing import filter_by_month, periods
from lakewright.plans.listings import reports
from lakewright.plans.listings.bronze import get_bronze_table, overwrite_regions
from lakewright.plans.listings.folder_load import load_folder
from lakewright.plans.listings.layouts import APAC, EUROPE, USA, Layout
from lakewright.plans.listings.quarantine import RESOLUTION_SCHEMA, Quarantine
from lakewright.plans.listings.reading import (
    parse_listing_records,
    read_listing_files,
    check_schema_conformity,
)
from lakewright.plans.listings.silver import (
    SILVER_LISTINGS,
    audit_rejected_listings,
    rebuild_silver,
)
from lakewright.plans.listings.stream import ListingStream
from lakewright.sources.landing import DELIVERY_KEY, LANDING_FILES
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.replay import replay


def listings_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end listings load once and return the outcome for each file."""
    return load_folder(
        LANDING_FILES.read(spark, data_dir), Warehouse.scratch(spark, "listings")
    )


def listings_ingest_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the US CSV files and return the bronze table."""
    return _ingest(spark, data_dir, USA)


def listings_ingest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the European JSON files, converting areas, dates and country codes, and return the bronze table."""
    return _ingest(spark, data_dir, EUROPE)


def listings_ingest_excel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the APAC Excel files, including their three extra columns, and return the bronze table."""
    return _ingest(spark, data_dir, APAC)


def listings_quarantine_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unsupported or unreadable files and return the quarantine log."""
    quarantine = Quarantine(Warehouse.scratch(spark, "listings"))
    quarantine.set_aside(
        read_listing_files(LANDING_FILES.read(spark, data_dir)),
        run_id=str(uuid.uuid4()),
    )
    return quarantine.log.read().drop(*RESOLUTION_SCHEMA, *DELIVERY_KEY)


def listings_replace_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one batch per arrival month and return the bronze table. The last batch is rerun to show idempotency."""
    warehouse = Warehouse.scratch(spark, "listings")
    landing = LANDING_FILES.read(spark, data_dir)
    months = periods(landing, utc_month("arrived_at"))
    batches = [
        parse_listing_records(
            read_listing_files(filter_by_month(landing, "arrived_at", month))
        )
        for month in months
    ]
    for records in batches + batches[-1:] or [
        parse_listing_records(read_listing_files(landing))
    ]:
        overwrite_regions(records, warehouse)
    return get_bronze_table(warehouse).read()


def listings_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay file arrivals as a stream that is stopped and resumed, and return a summary of each loaded file."""
    job = ListingStream(Warehouse.scratch(spark, "listings"))
    replay(LANDING_FILES.read(spark, data_dir), "arrived_at", job.start, job.warehouse)
    return job.file_summary()


def listings_bronze_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile price, area and date ranges per region, before data quality rules are applied."""
    return reports.bronze_profile(_read_records(spark, data_dir))


def listings_bronze_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each region's records by status, property type and country, before data quality rules are applied."""
    return reports.bronze_breakdowns(_read_records(spark, data_dir))


def silver_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver table, keeping each listing's latest record that passes the data quality rules."""
    warehouse = Warehouse.scratch(spark, "listings")
    overwrite_regions(_read_records(spark, data_dir), warehouse)
    return drop_audit_columns(rebuild_silver(warehouse).read())


def listings_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained records, duplicates and failures of each data quality rule per region."""
    return audit_rejected_listings(
        _read_records(spark, data_dir), Warehouse.scratch(spark, "listings")
    )


def listings_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listing counts and price statistics by region, by property type and by status."""
    return reports.price_stats(SILVER_LISTINGS.refine(_read_records(spark, data_dir)))


def listings_top_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten cities with the most listings."""
    return reports.top_cities(SILVER_LISTINGS.refine(_read_records(spark, data_dir)))


def listings_column_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values in each region-specific column per region."""
    return reports.column_coverage(
        SILVER_LISTINGS.refine(_read_records(spark, data_dir))
    )


def landing_schema_conformity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing and extra columns of each listing file."""
    return check_schema_conformity(
        read_listing_files(LANDING_FILES.read(spark, data_dir))
    )


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_listing_records(
        read_listing_files(LANDING_FILES.read(spark, data_dir))
    )


def _ingest(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    warehouse = Warehouse.scratch(spark, "listings")
    files = read_listing_files(LANDING_FILES.read(spark, data_dir), layouts=[layout])
    overwrite_regions(parse_listing_records(files, [layout]), warehouse)
    return get_bronze_table(warehouse).read()
