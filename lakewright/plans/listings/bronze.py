"""The bronze listings table. Each delivery overwrites the partitions of the regions it contains."""

from pyspark.sql import DataFrame

from lakewright.operators.merge import filter_by_keys
from lakewright.operators.profiling import null_count_exprs
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse


def get_bronze_table(warehouse: Warehouse) -> Table:
    """Return the bronze table, partitioned by region."""
    return warehouse.table("bronze/listings", partition_by="source_region")


def overwrite_regions(records: DataFrame, warehouse: Warehouse) -> int:
    """Overwrite the region partitions present in ``records`` and return the number of rows written.

    Each office always delivers a full snapshot, so the load is idempotent and leaves other partitions untouched.
    Null counts are reported per column because a spike indicates a change in the source format.
    """
    bronze = get_bronze_table(warehouse)
    version = bronze.replace_partitions(
        records, measures=null_count_exprs(records.columns)
    )
    warehouse.report(bronze, rows_loaded=version.rows_written, **version.measures)
    return version.rows_written


def append_new_files(records: DataFrame, warehouse: Warehouse) -> int:
    """Append records from files not yet in the table and return the number of rows written."""
    bronze = get_bronze_table(warehouse)
    return bronze.append(
        filter_by_keys(
            records, bronze.read(), ["source_file", "ingested_at"], "left_anti"
        )
    ).rows_written
