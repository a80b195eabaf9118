"""Incremental ingestion of tracker readings, with schema evolution when firmware adds a field."""

from collections.abc import Mapping
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import from_epoch_micros
from lakewright.operators.dedup import find_new_rows
from lakewright.operators.drift import field_names, fields_to_columns
from lakewright.operators.layout import rebalance_for_write
from lakewright.operators.merge import filter_by_keys
from lakewright.operators.shaping import conform_to_schema
from lakewright.plans.trackers.readings import (
    READING_TYPES,
    RENAMED_FIELDS,
    TRACKER_MESSAGES,
    select_valid_readings,
    deduplicate_readings,
    select_malformed_readings,
)
from lakewright.session import cached, run_concurrently
from lakewright.sources.warehouse import Warehouse


class TrackerIngest:
    """Loads batches of tracker messages into the readings table.

    Schema changes never rewrite existing files: older rows read as null in new columns and retain their
    values in columns that later firmware no longer populates. Each reading retains its ``payload``, which is
    the tiebreaker between readings with the same tracker and timestamp.
    """

    def __init__(
        self, warehouse: Warehouse, renames: Mapping[str, str] = RENAMED_FIELDS
    ):
        self.renames = renames
        self.readings = warehouse.table(
            "silver/tracker_readings",
            keys=["sent_at", "tracker_id"],
            period=timedelta(days=1),
        )
        self.unusable = warehouse.table("quarantine/tracker_messages")
        self.watermarks = warehouse.watermarks()
        self.watermarks.seed({TRACKER_MESSAGES.name: "Incremental"}, watermark=None)

    def load(self, messages: DataFrame) -> None:
        """Load all messages for a time range and quarantine malformed readings.

        A range that starts after the watermark is appended. When loads overlap, incoming and existing readings
        are deduplicated by the same rule used within a load, so the result is independent of load order.
        """
        sent_at_micros = F.unix_micros("sent_at")
        min_ts, max_ts = map(
            from_epoch_micros,
            messages.agg(F.min(sent_at_micros), F.max(sent_at_micros)).first(),
        )
        watermark = self.watermarks.get(TRACKER_MESSAGES.name)
        is_reload = min_ts is not None and watermark is not None and min_ts <= watermark
        # Advance the watermark before writing so that retrying an interrupted load is treated as a reload.
        self.watermarks.advance(TRACKER_MESSAGES.name, max_ts)

        malformed_df = select_malformed_readings(messages)
        if is_reload and self.unusable.exists():
            malformed_df = find_new_rows(malformed_df, self.unusable.read())
        run_concurrently(
            messages.sparkSession,
            partial(
                self._store,
                select_valid_readings(messages),
                is_reload and self.readings.exists(),
            ),
            partial(self.unusable.append, rebalance_for_write(malformed_df)),
        )

    def read_known(self) -> DataFrame:
        """Return the stored readings conformed to the known schema, including fields no firmware has sent yet."""
        return conform_to_schema(self.readings.read(), READING_TYPES)

    def _store(self, incoming_df: DataFrame, may_overlap: bool) -> None:
        if may_overlap:
            existing_df = filter_by_keys(
                self.readings.read_near(incoming_df), incoming_df, self.readings.keys
            )
            incoming_df = deduplicate_readings(
                incoming_df.unionByName(existing_df.select(*incoming_df.columns))
            )
        with cached(incoming_df) as deduped_df:
            fields = field_names(deduped_df, "payload")
            readings = fields_to_columns(
                deduped_df.withColumn("_fields", F.col("payload")),
                "_fields",
                fields,
                self.renames,
            )
            (self.readings.upsert if may_overlap else self.readings.append)(readings)
