"""Small-file compaction for the shipment table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import total
from lakewright.operators.layout import cluster, z_order
from lakewright.plans.shipments.records import FILTER_COLUMNS
from lakewright.sources.table import DEFAULT_FILE_BYTES, FILE_COLUMN, Table
from lakewright.sources.warehouse import Warehouse


def compact_shipments(
    shipments: Table,
    warehouse: Warehouse,
    file_bytes: int = DEFAULT_FILE_BYTES,
    use_z_order: bool = False,
) -> DataFrame:
    """Compact the table into files of about ``file_bytes`` and report file, byte and row counts before and after.

    Rows are sorted lexicographically by the table's cluster columns, or Z-ordered if ``use_z_order`` is set. Returns
    the row count, total weight and number of files to scan before and after compaction, per status and origin port.
    """
    before_df = shipments.read(with_file=True)
    warehouse.compact(shipments, file_bytes, z_order if use_z_order else cluster)
    file_stats_df = _aggregate_by_file(before_df, compacted=False).unionByName(
        _aggregate_by_file(shipments.read(with_file=True), compacted=True)
    )
    is_compacted = F.col("compacted")
    return file_stats_df.groupBy(*FILTER_COLUMNS).agg(
        F.sum(F.when(is_compacted, F.col("row_count"))).alias("row_count"),
        total(F.when(is_compacted, F.col("weight_kg"))).alias("total_weight_kg"),
        F.count_if(~is_compacted).alias("files_before"),
        F.count_if(is_compacted).alias("files_after"),
    )


def _aggregate_by_file(df: DataFrame, compacted: bool) -> DataFrame:
    return df.groupBy(*FILTER_COLUMNS, FILE_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.sum("weight_kg").alias("weight_kg"),
        F.lit(compacted).alias("compacted"),
    )
