"""Live prices and price alerts from the tick stream."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.times import (
    bucket_start,
    from_epoch_micros,
    duration_to_micros,
    utc_date,
)
from lakewright.operators.joins import lookup_join
from lakewright.operators.slicing import changed_since
from lakewright.plans.market.ticks import TICK_RULES, is_too_late, filter_traded_after
from lakewright.plans.market.vwap import (
    MERGE_FUNCTIONS,
    WINDOW_KEY,
    WINDOW_MINUTES,
    with_vwap,
    vwap,
    aggregate_windows,
)
from lakewright.session import run_concurrently
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.batches import merge_totals, append_deduplicated, start_job

REFERENCE_MINUTES = 5
MAX_DEVIATION = Decimal("0.02")

# Windows and alerts are partitioned by this interval, so a batch rewrites only the most recent partitions.
PARTITION_INTERVAL = timedelta(hours=1)


class LivePrices:
    """Merges each micro-batch of ticks into a table of window aggregates, and quarantines ticks that arrive too late.

    Aggregates are stored in the table rather than in streaming state, so open windows are visible immediately and
    an on-time tick is never dropped because its window has closed.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        widths: Sequence[int] = WINDOW_MINUTES,
        name: str = "live_prices",
    ):
        self.warehouse = warehouse
        self.widths = widths
        self.name = name
        self.ticks = warehouse.table(f"silver/{name}_ticks", partition_by="trade_date")
        self.late_ticks = warehouse.table(f"quarantine/{name}_late_ticks")
        key_columns = ["window_start", "symbol", "window_minutes"]
        self.windows = warehouse.table(
            f"gold/{name}_windows",
            keys=key_columns,
            period=PARTITION_INTERVAL,
            cluster_by=key_columns,
        )

    def start(self, ticks: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of ticks, which may be out of order."""
        return start_job(ticks, self.apply_batch, self.warehouse, self.name, interval)

    def read(self) -> DataFrame:
        """Return all windows so far with their VWAP."""
        return with_vwap(self.windows.read())

    def apply_batch(self, ticks: DataFrame, batch_id: int) -> datetime | None:
        """Validate, deduplicate and merge a micro-batch; return the earliest trade time of its new on-time ticks."""
        valid_ticks = TICK_RULES.keep(ticks).withColumn(
            "trade_date", utc_date("traded_at")
        )
        min_event_time = F.min(F.when(~is_too_late(), F.unix_micros("traded_at")))
        metric_exprs = {
            "earliest": min_event_time,
            "late": F.count(F.when(is_too_late(), 1)),
        }
        new_ticks = append_deduplicated(
            valid_ticks, self.ticks, "received_at", batch_id, metric_exprs
        )
        metrics = self.ticks.current().measures
        min_traded_at = from_epoch_micros(metrics["earliest"])
        self.late_ticks.create(new_ticks.schema)
        run_concurrently(
            self.warehouse.spark,
            lambda: self._add_to_windows(
                new_ticks.filter(~is_too_late()), min_traded_at, batch_id
            ),
            lambda: (
                self.late_ticks.append(new_ticks.filter(is_too_late()), batch=batch_id)
                if metrics["late"]
                else None
            ),
        )
        return min_traded_at

    def _add_to_windows(
        self, ticks: DataFrame, min_traded_at: datetime | None, batch_id: int
    ) -> None:
        totals = aggregate_windows(ticks, self.widths)
        if self.windows.exists():
            if min_traded_at is None:
                return
            recent_windows = _read_after(
                self.windows, min_traded_at - timedelta(minutes=max(self.widths))
            )
            totals = merge_totals(recent_windows, totals, WINDOW_KEY, MERGE_FUNCTIONS)
        self.windows.upsert(totals, batch=batch_id)


class PriceAlerts:
    """Alerts on trades that deviate from their symbol's VWAP in the preceding five-minute window.

    That window accepts delayed ticks for another ten minutes. Waiting that long would make alerts useless, so each
    trade is evaluated immediately and re-evaluated if its reference window changes. Stale alerts are deleted.
    """

    def __init__(self, warehouse: Warehouse, max_deviation: Decimal = MAX_DEVIATION):
        self.warehouse = warehouse
        self.max_deviation = max_deviation
        self.references = LivePrices(
            warehouse, widths=[REFERENCE_MINUTES], name="reference_prices"
        )
        self.alerts = warehouse.table(
            "alerts/price_deviations",
            keys=["traded_at", "tick_id"],
            period=PARTITION_INTERVAL,
        )

    def start(self, ticks: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of ticks, which may be out of order."""
        return start_job(
            ticks, self.apply_batch, self.warehouse, "price_alerts", interval
        )

    def apply_batch(self, ticks: DataFrame, batch_id: int) -> None:
        """Update the reference windows, then evaluate trades that are new or whose reference may have changed."""
        min_traded_at = self.references.apply_batch(ticks, batch_id)
        if min_traded_at is None and self.alerts.exists():
            return
        # Only trades at or after the batch's earliest trade time can be new or have a changed reference window.
        since = min_traded_at and min_traded_at - timedelta(microseconds=1)
        trades = filter_traded_after(self.references.ticks, since).filter(
            ~is_too_late()
        )
        windows = _read_after(
            self.references.windows,
            since and since - timedelta(minutes=2 * REFERENCE_MINUTES),
        )
        stale_alerts = _read_after(self.alerts, since) if self.alerts.exists() else None
        self.alerts.upsert(
            find_price_deviations(trades, windows, self.max_deviation),
            delete=stale_alerts,
            batch=batch_id,
        )


def find_price_deviations(
    trades: DataFrame, windows: DataFrame, max_deviation: Decimal = MAX_DEVIATION
) -> DataFrame:
    """Return trades whose price differs from the preceding reference window's VWAP by more than ``max_deviation``."""
    window_duration = timedelta(minutes=REFERENCE_MINUTES)
    reference_start = bucket_start(
        F.timestamp_micros(
            F.unix_micros("traded_at") - duration_to_micros(window_duration)
        ),
        window_duration,
    )
    reference_windows = windows.filter(F.col("window_minutes") == REFERENCE_MINUTES)
    joined = lookup_join(
        trades.withColumn("window_start", reference_start),
        reference_windows,
        ["symbol", "window_start"],
        "inner",
    )
    # Compare exact decimals so that rounding errors cannot flag a trade that is exactly at the threshold.
    turnover_diff = F.col("price") * F.col("total_volume") - F.col("turnover")
    return joined.filter(
        F.abs(turnover_diff) > F.col("turnover") * F.lit(max_deviation)
    ).select(
        "tick_id",
        "symbol",
        "traded_at",
        "price",
        vwap().alias("reference_vwap"),
        (turnover_diff.cast("double") / F.col("turnover").cast("double")).alias(
            "deviation"
        ),
    )


def _read_after(table: Table, since: datetime | None) -> DataFrame:
    """Read the rows after ``since`` from a time-partitioned table, or all rows if it is None."""
    return changed_since(table.read(since=since), table.keys[0], since)
