"""End-to-end incremental load of the listings landing folder. Files stay in place and are tracked in a manifest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.shaping import union_by_name, with_audit_columns
from lakewright.operators.summaries import measure, value_counts
from lakewright.plans.listings.bronze import (
    append_new_files,
    get_bronze_table,
    overwrite_regions,
)
from lakewright.plans.listings.layouts import Layout
from lakewright.plans.listings.mappings import ListingMappings
from lakewright.plans.listings.quarantine import Quarantine
from lakewright.plans.listings.reading import (
    LISTINGS_FOLDER,
    parse_listing_records,
    read_listing_files,
    aggregate_file_parts,
)
from lakewright.plans.listings.silver import rebuild_silver, get_silver_table
from lakewright.session import cached, run_concurrently
from lakewright.sources.control import NO_NEW_RECORDS
from lakewright.sources.landing import find_pending_files, select_files
from lakewright.sources.warehouse import Warehouse

MANIFEST = "manifests/listing_files"
RUN_LOG_SCHEMA = {
    "files_found": "bigint",
    "files_processed": "bigint",
    "files_quarantined": "bigint",
    "rows_loaded": "bigint",
}


def load_folder(
    landing: DataFrame,
    warehouse: Warehouse,
    folder: str = LISTINGS_FOLDER,
    reload: bool = False,
) -> DataFrame:
    """Process the pending files in a landing folder: load bronze, quarantine bad files and rebuild silver.

    New files overwrite their region partitions. Records from resolved quarantined files are appended.
    Set ``reload`` to treat all files as new, for example after a mapping change.

    The run is logged even if it fails. The manifest is written after both tables, so a failed run is redone in full.
    Returns one row per file in the run, with its route, outcome, and bronze and silver row counts.
    """
    quarantine = Quarantine(warehouse)
    manifest = warehouse.table(MANIFEST)
    with warehouse.run_log("listings", RUN_LOG_SCHEMA).run(
        **dict.fromkeys(RUN_LOG_SCHEMA, 0)
    ) as run:
        layouts = ListingMappings(warehouse).layouts()
        resolved = quarantine.awaiting_reload()
        pending = _union_resolved_files(
            landing if reload else find_pending_files(landing, manifest),
            landing,
            resolved,
        )
        with cached(read_listing_files(pending, folder, layouts)) as files:
            file_count = F.count_if(F.col("part") == 0)
            quarantined_count = F.count("quarantine_reason")
            run.update(
                measure(
                    files,
                    {"files_found": file_count, "files_quarantined": quarantined_count},
                )
            )
            run["files_processed"] = run["files_found"] - run["files_quarantined"]
            if run["files_found"] or reload or not get_silver_table(warehouse).exists():
                run["rows_loaded"], _ = run_concurrently(
                    warehouse.spark,
                    lambda: _load_tables(
                        files, layouts, warehouse, any_resolved=resolved is not None
                    ),
                    lambda: quarantine.set_aside(files, run["run_id"]),
                )
            else:
                run["run_status"] = NO_NEW_RECORDS
            manifest.append(
                with_audit_columns(build_manifest_rows(files), run_id=run["run_id"])
            )
            if resolved is not None:
                quarantine.mark_reloaded(files.filter("is_resolved"))

    silver_counts = value_counts(
        get_silver_table(warehouse).read(), ["source_file"], "silver_rows"
    )
    file_summary = (
        manifest.read_last_batch()
        .join(silver_counts, "source_file", "left")
        .fillna({"silver_rows": 0})
    )
    return file_summary.select(
        "source_file", "file_route", "outcome", "bronze_rows", "silver_rows"
    )


def build_manifest_rows(files: DataFrame) -> DataFrame:
    """Build one manifest row per file, with an outcome of ``processed``, ``quarantined`` or ``resolved``."""
    outcome = F.when(F.isnotnull("quarantine_reason"), "quarantined")
    if "is_resolved" in files.columns:
        outcome = outcome.when(F.col("is_resolved"), "resolved")
    return aggregate_file_parts(files).select(
        F.col("file_name").alias("source_file"),
        "file_path",
        "arrived_at",
        "file_route",
        outcome.otherwise("processed").alias("outcome"),
        F.col("record_count").alias("bronze_rows"),
    )


def get_file_history(warehouse: Warehouse) -> DataFrame:
    """Return each file's first arrival, latest outcome, row counts and quarantine history across all runs."""
    load_history = (
        warehouse.table(MANIFEST)
        .read()
        .groupBy("source_file")
        .agg(
            F.min("arrived_at").alias("arrived_at"),
            F.max_by("outcome", "_loaded_at").alias("outcome"),
            F.sum("bronze_rows").alias("rows_loaded"),
        )
    )
    quarantine_log = Quarantine(warehouse).log.read()
    quarantine_history = quarantine_log.groupBy(
        F.col("file_name").alias("source_file")
    ).agg(
        F.count("*").alias("quarantine_entries"),
        F.max_by("resolved_by", "resolved_ts").alias("resolved_by"),
        F.max("resolved_ts").alias("resolved_ts"),
    )
    bronze_counts = value_counts(
        get_bronze_table(warehouse).read(), ["source_file"], "bronze_rows"
    )
    joined = load_history.join(quarantine_history, "source_file", "left").join(
        bronze_counts, "source_file", "left"
    )
    return joined.fillna(0, ["quarantine_entries", "bronze_rows"])


def _union_resolved_files(
    new: DataFrame, landing: DataFrame, resolved: DataFrame | None
) -> DataFrame:
    """Union new and resolved files, flagged by ``is_resolved``. A file fixed in place counts as resolved, not new."""
    if resolved is None:
        return new.withColumn("is_resolved", F.lit(False))
    new_files = select_files(new, resolved, "left_anti").withColumn(
        "is_resolved", F.lit(False)
    )
    resolved_files = select_files(landing, resolved).join(resolved, "file_path", "left")
    return union_by_name(
        [new_files, resolved_files.withColumn("is_resolved", F.lit(True))]
    )


def _load_tables(
    files: DataFrame,
    layouts: Sequence[Layout],
    warehouse: Warehouse,
    any_resolved: bool,
) -> int:
    rows_loaded = overwrite_regions(
        parse_listing_records(files.filter("NOT is_resolved"), layouts), warehouse
    )
    if any_resolved:
        rows_loaded += append_new_files(
            parse_listing_records(files.filter("is_resolved"), layouts), warehouse
        )
    rebuild_silver(warehouse)
    return rows_loaded
