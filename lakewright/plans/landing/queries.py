"""Landing zone job entry points. Each runs from scratch on the ``landing_files`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.plans.landing.inventory import build_file_inventory
from lakewright.plans.landing.router import QualityRouter
from lakewright.sources.landing import LANDING_FILES
from lakewright.sources.warehouse import Warehouse


def landing_quality_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each landing file and return its quality tier and destination."""
    return QualityRouter(Warehouse.scratch(spark, "landing")).route(
        LANDING_FILES.read(spark, data_dir)
    )


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file counts and sizes by department, extension and month."""
    size_bytes = F.octet_length("file_bytes").cast("bigint")
    return build_file_inventory(
        LANDING_FILES.read(spark, data_dir).withColumn("file_size_bytes", size_bytes)
    )
