"""Incremental load of carrier responses into shipment, leg and event tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.loads.incremental import append_until, latest_time
from lakewright.operators.layout import rebalance_for_write
from lakewright.operators.slicing import changed_since
from lakewright.plans.carriers import snapshots
from lakewright.plans.carriers.snapshots import CARRIER_RESPONSES, PRECEDENCE
from lakewright.session import cached, run_concurrently
from lakewright.sources.warehouse import Warehouse


class CarrierLoader:
    """Loads the responses fetched since the last run.

    Every write is idempotent and the watermark advances last, so an interrupted run can safely be retried.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.bronze = warehouse.table("bronze/carrier_responses")
        self.unusable = warehouse.table("quarantine/carrier_responses")
        self.shipments = warehouse.table(
            "silver/carrier_shipments", keys=["shipment_id"]
        )
        self.legs = warehouse.table(
            "silver/carrier_legs", keys=["shipment_id", "leg_no"]
        )
        self.events = warehouse.table(
            "silver/carrier_events", keys=["shipment_id", "leg_no", "event_no"]
        )
        self.watermarks = warehouse.watermarks()
        self.watermarks.seed({CARRIER_RESPONSES.name: "Incremental"}, watermark=None)

    def run(self, responses: DataFrame) -> None:
        """Append new responses to bronze, quarantine the invalid ones, and upsert snapshots from the valid ones."""
        watermark = self.watermarks.get(CARRIER_RESPONSES.name)
        new_watermark = latest_time(
            changed_since(responses, "fetched_at", watermark), "fetched_at"
        )
        new_responses = changed_since(responses, "fetched_at", watermark, new_watermark)
        if new_watermark is None:
            if not self.shipments.exists():
                self._apply(
                    snapshots.get_latest_snapshots(
                        snapshots.parse_responses(new_responses.limit(0))
                    )
                )
            return
        with cached(snapshots.parse_responses(new_responses)) as parsed:
            invalid = rebalance_for_write(
                parsed.filter(F.isnotnull("reason")).select(
                    *new_responses.columns, "reason"
                )
            )
            run_concurrently(
                self.warehouse.spark,
                partial(
                    append_until,
                    self.bronze,
                    new_responses,
                    "fetched_at",
                    new_watermark,
                ),
                partial(
                    append_until, self.unusable, invalid, "fetched_at", new_watermark
                ),
                partial(self._apply, snapshots.get_latest_snapshots(parsed)),
            )
        self.watermarks.advance(CARRIER_RESPONSES.name, new_watermark)

    def legs_with_shipments(self) -> DataFrame:
        """Return every stored leg joined with its shipment's carrier, status and update time."""
        return self.legs.read().join(self.shipments.read(), "shipment_id")

    def flattened(self) -> DataFrame:
        """Join the three tables into one row per event, keeping legs without events and shipments without legs."""
        shipments = self.shipments.read().drop("response_id")
        legs = self.legs.read()
        events = self.events.read()
        joined = shipments.join(legs, "shipment_id", "left").join(
            events, ["shipment_id", "leg_no"], "left"
        )
        return joined.select(
            *self.events.keys,
            *(name for name in joined.columns if name not in self.events.keys)
        )

    def _apply(self, incoming: DataFrame) -> None:
        """Upsert snapshots at least as recent as the stored ones. Ties are reapplied in case a run was interrupted."""
        if self.shipments.exists():
            existing = self.shipments.read().select(
                "shipment_id", F.struct(*PRECEDENCE).alias("stored")
            )
            joined = incoming.join(existing, "shipment_id", "left")
            incoming = joined.filter(
                F.isnull("stored") | (F.struct(*PRECEDENCE) >= F.col("stored"))
            ).drop("stored")
        with cached(incoming) as updates:
            # A snapshot replaces all legs and events of its shipment, even if it has fewer or none.
            run_concurrently(
                self.warehouse.spark,
                partial(self.shipments.upsert, snapshots.extract_shipments(updates)),
                partial(
                    self.legs.upsert, snapshots.explode_legs(updates), delete=updates
                ),
                partial(
                    self.events.upsert,
                    snapshots.explode_events(updates),
                    delete=updates,
                ),
            )
