"""An append-only archive of one-minute VWAP windows, each published exactly once after it closes."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.times import (
    from_epoch_micros,
    timestamp_literal,
    duration_to_micros,
    to_epoch_micros,
    utc_date,
)
from lakewright.loads.incremental import appended_until
from lakewright.operators.slicing import changed_since
from lakewright.plans.market.ticks import (
    MAX_DELAY,
    TICK_RULES,
    is_too_late,
    filter_traded_after,
)
from lakewright.plans.market.vwap import with_vwap, aggregate_windows
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.batches import append_deduplicated, start_job

_WINDOW_DURATION = timedelta(minutes=1)


class ClosedWindowStream:
    """Publishes finalised windows for consumers that, unlike those of live prices, cannot handle updates.

    The event-time watermark lags the latest trade by the allowed lateness, and a window closes once the watermark
    passes it. A trade timestamped after its arrival is included in its window but only advances the watermark based
    on its arrival time, so clock skew at a venue cannot close windows early. If ticks are processed in arrival order,
    no on-time tick falls in a closed window. Valid ticks that are left out are written to ``excluded`` with a reason.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.ticks = warehouse.table(
            "silver/closed_price_ticks", partition_by="trade_date"
        )
        self.excluded = warehouse.table("quarantine/closed_price_ticks")
        self.archive = warehouse.table("archive/closed_price_windows")

    def start(self, ticks: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of ticks in arrival order."""
        return start_job(
            ticks, self.apply_batch, self.warehouse, "closed_price_windows", interval
        )

    def read(self) -> DataFrame:
        """Return the windows that have closed so far."""
        return self.archive.read()

    def apply_batch(self, ticks: DataFrame, batch_id: int) -> None:
        """Append the micro-batch's new ticks and archive any newly closed windows.

        The archive's batch ID is the last microsecond of the archived windows, so data and progress commit atomically.
        """
        valid_ticks = TICK_RULES.keep(ticks).withColumn(
            "trade_date", utc_date("traded_at")
        )
        max_event_time = F.max(
            F.when(~is_too_late(), F.unix_micros(F.least("traded_at", "received_at")))
        )
        new_ticks = append_deduplicated(
            valid_ticks, self.ticks, "received_at", batch_id, {"latest": max_event_time}
        )
        self.archive.create(_aggregate_minute_windows(new_ticks).schema)

        archived_until = appended_until(self.archive)
        is_closed = (
            F.col("traded_at") <= timestamp_literal(archived_until)
            if archived_until
            else F.lit(False)
        )
        reason = F.when(is_too_late(), "too late").when(is_closed, "window closed")
        self.excluded.append(
            new_ticks.withColumn("reason", reason).filter(F.isnotnull("reason")),
            batch=batch_id,
        )

        if (max_event_micros := self.ticks.current().measures["latest"]) is not None:
            watermark = max_event_micros - duration_to_micros(MAX_DELAY)
            closed_until = from_epoch_micros(
                watermark - watermark % duration_to_micros(_WINDOW_DURATION) - 1
            )
            ticks_to_archive = changed_since(
                filter_traded_after(self.ticks, archived_until),
                "traded_at",
                None,
                closed_until,
            )
            self.archive.append(
                _aggregate_minute_windows(ticks_to_archive),
                batch=to_epoch_micros(closed_until),
            )


def _aggregate_minute_windows(ticks: DataFrame) -> DataFrame:
    return with_vwap(
        aggregate_windows(
            ticks.filter(~is_too_late()), [_WINDOW_DURATION // timedelta(minutes=1)]
        )
    ).drop("window_minutes")
