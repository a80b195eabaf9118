"""Monitoring queries on the raw shipment source, run before or between loads. No data quality rules are applied."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null
from lakewright.functions.times import timestamp_literal
from lakewright.operators.dedup import get_latest_per_key
from lakewright.operators.summaries import top_n
from lakewright.plans.shipments.records import MODIFIED_COLUMN


def summarise_next_delta(source: DataFrame, watermark: datetime) -> DataFrame:
    """Summarise the next load in one row: source modification time range, pending rows, new and updated shipments."""
    watermark_lit = timestamp_literal(watermark)
    per_shipment_df = source.groupBy("shipment_id").agg(
        F.min(MODIFIED_COLUMN).alias("earliest"),
        F.max(MODIFIED_COLUMN).alias("latest"),
        F.count_if(F.col(MODIFIED_COLUMN) > watermark_lit).alias("pending"),
    )
    has_changes = F.isnotnull("shipment_id") & (F.col("pending") > 0)
    return per_shipment_df.agg(
        watermark_lit.alias("watermark"),
        F.min("earliest").alias("earliest_modified"),
        F.max("latest").alias("watermark_ceiling"),
        zero_if_null(F.sum("pending")).alias("rows_in_next_delta"),
        F.count_if(has_changes & (F.col("earliest") > watermark_lit)).alias(
            "new_shipments"
        ),
        F.count_if(has_changes & (F.col("earliest") <= watermark_lit)).alias(
            "updated_shipments"
        ),
    )


def get_recently_modified(source: DataFrame, count: int = 10) -> DataFrame:
    """Return the ``count`` most recently modified shipments with their raw status values."""
    non_null_id_df = source.filter(F.isnotnull("shipment_id")).select(
        "shipment_id", "status", MODIFIED_COLUMN
    )
    latest_df = get_latest_per_key(
        non_null_id_df, ["shipment_id"], [MODIFIED_COLUMN, "status"]
    )
    return top_n(latest_df, count, F.desc(MODIFIED_COLUMN), F.asc("shipment_id"))
