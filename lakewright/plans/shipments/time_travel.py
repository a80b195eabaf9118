"""Time travel queries on the shipment table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.plans.shipments.records import MODIFIED_COLUMN
from lakewright.sources.table import Table
from lakewright.sources.versions import Version


def compare_with_current(shipments: Table, version: Version | None) -> DataFrame:
    """Compare each shipment in ``version`` with its current state. Return no rows if ``version`` is None."""
    current_df = shipments.read()
    before_df = (
        shipments.read(version) if version else current_df.filter(F.lit(False))
    ).select(
        "shipment_id",
        F.col("status").alias("status_then"),
        F.col("weight_kg").alias("weight_kg_then"),
        F.col(MODIFIED_COLUMN).alias("modified_then"),
    )
    after_df = current_df.select(
        "shipment_id",
        F.col("status").alias("status_now"),
        F.col(MODIFIED_COLUMN).alias("modified_now"),
    )
    comparison_df = before_df.join(after_df, "shipment_id", "left")
    return comparison_df.withColumn(
        "changed_since", ~F.equal_null("modified_then", "modified_now")
    )
