"""The market jobs, run from scratch over the ``market_ticks`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.market.closed_windows import ClosedWindowStream
from lakewright.plans.market.stream import LivePrices, PriceAlerts
from lakewright.plans.market.ticks import MARKET_TICKS, clean_ticks
from lakewright.plans.market.vwap import with_vwap, aggregate_windows
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.replay import replay


def vwap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP per symbol over 1, 5 and 15-minute windows from all valid ticks, including late arrivals."""
    return with_vwap(
        aggregate_windows(
            clean_ticks(MARKET_TICKS.read(spark, data_dir).drop("received_at"))
        )
    )


def vwap_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute VWAP windows incrementally across a stream restart, excluding ticks beyond the allowed lateness."""
    job = LivePrices(Warehouse.scratch(spark, "market"))
    replay(MARKET_TICKS.read(spark, data_dir), "received_at", job.start, job.warehouse)
    return job.read().drop("low_price", "high_price")


def vwap_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one-minute VWAP windows closed by the watermark, each published exactly once across a restart."""
    job = ClosedWindowStream(Warehouse.scratch(spark, "market"))
    replay(
        MARKET_TICKS.read(spark, data_dir),
        "received_at",
        job.start,
        job.warehouse,
        deliveries=2,
    )
    return job.read()


def price_deviation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streaming alerts for trades that deviate more than 2% from the recent VWAP."""
    job = PriceAlerts(Warehouse.scratch(spark, "market"))
    replay(MARKET_TICKS.read(spark, data_dir), "received_at", job.start, job.warehouse)
    return job.alerts.read()
