"""Exactly-once streaming ingestion of listing files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.numbers import total
from lakewright.operators.shaping import union_by_name, with_audit_columns
from lakewright.plans.listings.folder_load import build_manifest_rows
from lakewright.plans.listings.mappings import ListingMappings
from lakewright.plans.listings.reading import (
    LISTINGS_FOLDER,
    parse_listing_records,
    read_listing_files,
)
from lakewright.session import cached, run_concurrently
from lakewright.sources.landing import (
    DELIVERY_KEY,
    read_delivered_files,
    select_folder_files,
    list_files,
    find_pending_files,
    stream_non_empty_files,
)
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.batches import append_batch, start_job


class ListingStream:
    """Appends records from incoming files to a bronze table. A bad file triggers an alert without failing the stream."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.bronze = warehouse.table("bronze/listing_arrivals")
        self.manifest = warehouse.table("manifests/listing_arrivals")
        self.alerts = warehouse.table("alerts/listing_files")

    def start(
        self, landing_files: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of landing files. Processed files are not reread after a restart."""
        listing_files = select_folder_files(landing_files, LISTINGS_FOLDER)
        return start_job(
            listing_files,
            self.apply_batch,
            self.warehouse,
            "listing_arrivals",
            interval,
        )

    def watch(
        self, root: str, interval: str | None = None, batch_bytes: int | None = None
    ) -> StreamingQuery:
        """Start or resume the query on new files under ``root``, including empty files."""
        spark = self.warehouse.spark
        empty_file_manifest = self.warehouse.table("manifests/empty_listing_arrivals")

        def apply_with_empty_files(files: DataFrame, batch_id: int) -> None:
            with self.warehouse.working():
                empty_files = select_folder_files(
                    list_files(spark, root), LISTINGS_FOLDER
                ).filter("file_size_bytes = 0")
                # Record the empty files under the batch ID so that a retried batch sees the same set.
                empty_files = append_batch(
                    find_pending_files(
                        empty_files.select(*DELIVERY_KEY), empty_file_manifest
                    ),
                    empty_file_manifest,
                    batch_id,
                )
                self.apply_batch(
                    read_delivered_files(root, union_by_name([files, empty_files])),
                    batch_id,
                )

        # Stream only the file names, so that each batch can read large files in splits.
        listing_files = select_folder_files(
            stream_non_empty_files(spark, root, batch_bytes), LISTINGS_FOLDER
        ).select(*DELIVERY_KEY)
        return start_job(
            listing_files,
            apply_with_empty_files,
            self.warehouse,
            "listing_arrivals",
            interval,
        )

    def apply_batch(self, landing_files: DataFrame, batch_id: int) -> None:
        """Load one micro-batch. The manifest is written last, so every file it lists is fully processed."""
        layouts = ListingMappings(self.warehouse).layouts()
        with cached(read_listing_files(landing_files, layouts=layouts)) as files:
            alerts = files.select(
                "file_path", "arrived_at", "quarantine_reason"
            ).dropna(subset="quarantine_reason")
            run_concurrently(
                self.warehouse.spark,
                lambda: self.bronze.append(
                    parse_listing_records(files, layouts), batch=batch_id
                ),
                lambda: self.alerts.append(with_audit_columns(alerts), batch=batch_id),
            )
            self.manifest.append(
                with_audit_columns(build_manifest_rows(files)), batch=batch_id
            )

    def file_summary(self) -> DataFrame:
        """Return the record, distinct listing and null date counts and the total price for each loaded file."""
        return (
            self.bronze.read()
            .groupBy("source_file", "source_region")
            .agg(
                F.count("*").alias("record_count"),
                F.count_distinct("listing_id").alias("distinct_listings"),
                F.count_if(F.isnull("list_date")).alias("null_dates"),
                total("listing_price").alias("total_price"),
            )
        )
