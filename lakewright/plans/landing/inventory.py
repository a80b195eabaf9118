"""Landing zone inventory, built from file metadata only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import utc_month
from lakewright.sources.landing import department, file_extension, file_name


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Aggregate file counts and sizes by department, extension and month to help detect missing or changed feeds.

    ``files`` must have ``file_path``, ``arrived_at`` and ``file_size_bytes``, as returned by ``list_files``.
    """
    group_keys = department().alias("department"), file_extension(file_name()).alias(
        "file_extension"
    )
    return files.groupBy(
        *group_keys, utc_month("arrived_at").alias("arrival_month")
    ).agg(
        F.count("*").alias("file_count"),
        F.count_if(F.col("file_size_bytes") == 0).alias("empty_files"),
        F.sum("file_size_bytes").alias("total_bytes"),
        F.max("file_size_bytes").alias("largest_file_bytes"),
        F.max("arrived_at").alias("last_arrival"),
    )
