"""Streaming upsert of changed records into a shipment table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.operators.dedup import get_latest_per_key
from lakewright.plans.shipments.records import (
    CURRENT_SHIPMENTS,
    FILTER_COLUMNS,
    MODIFIED_COLUMN,
)
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.batches import start_job


class LiveShipments:
    """Upserts each micro-batch of changed records.

    Incoming records are deduplicated against each shipment's existing row, so out-of-order records are not dropped
    as late data and cannot overwrite newer ones. The target table is the only state.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.shipments = warehouse.table(
            "silver/live_shipments", keys=["shipment_id"], cluster_by=FILTER_COLUMNS
        )

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query. Shipment records may arrive in any order."""
        return start_job(
            changes, self.apply_batch, self.warehouse, "live_shipments", interval
        )

    def apply_batch(self, changes: DataFrame, batch_id: int) -> None:
        """Upsert the latest valid record for each shipment in the micro-batch."""
        latest_df = CURRENT_SHIPMENTS.refine(changes)
        if self.shipments.exists():
            # Skip existing rows older than every record in the batch, since they cannot take precedence.
            candidates_df = self.shipments.read_near(changes).filter(
                F.col(MODIFIED_COLUMN) >= changes.agg(F.min(MODIFIED_COLUMN)).scalar()
            )
            existing_df = candidates_df.join(
                changes.select("shipment_id").distinct(), "shipment_id", "left_semi"
            )
            latest_df = get_latest_per_key(
                existing_df.unionByName(latest_df),
                ["shipment_id"],
                CURRENT_SHIPMENTS.precedence,
            )
        self.shipments.upsert(latest_df, batch=batch_id)
