"""Volume-weighted average prices over several window sizes. Windows store exact sums, so they can be merged."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import total
from lakewright.functions.times import bucket_start, floor_to_multiple

WINDOW_MINUTES = (1, 5, 15)
WINDOW_KEY = ("symbol", "window_minutes", "window_start")

# The function that merges partial aggregates for each window metric.
MERGE_FUNCTIONS = {
    "ticks": F.sum,
    "total_volume": F.sum,
    "low_price": F.min,
    "high_price": F.max,
    "turnover": total,
}


def tick_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute a window's metrics from its ticks."""
    return [
        F.count("*").alias("ticks"),
        F.sum("volume").alias("total_volume"),
        F.min("price").alias("low_price"),
        F.max("price").alias("high_price"),
        total(F.col("price") * F.col("volume")).alias("turnover"),
    ]


def aggregate_windows(
    ticks: DataFrame, widths: Sequence[int] = WINDOW_MINUTES
) -> DataFrame:
    """Aggregate tick count, volume, price range and turnover per symbol and window.

    Ticks are scanned once and pre-aggregated by minute, then rolled up into the larger windows.
    """
    minute = bucket_start("traded_at", timedelta(minutes=1)).alias("minute")
    per_minute = ticks.groupBy("symbol", minute).agg(*tick_aggregates())
    window_start = F.timestamp_seconds(
        floor_to_multiple(F.unix_seconds("minute"), F.col("window_minutes") * 60)
    )
    windowed = per_minute.withColumn(
        "window_minutes", F.explode(F.lit(list(widths)))
    ).withColumn("window_start", window_start)
    return windowed.groupBy(*WINDOW_KEY).agg(
        *(merge_fn(name).alias(name) for name, merge_fn in MERGE_FUNCTIONS.items())
    )


def vwap() -> Column:
    """Return turnover divided by volume, clamped to the window's price range to guard against floating-point error."""
    raw_vwap = (F.col("turnover") * 100).cast("double") / (
        F.col("total_volume") * 100.0
    )
    return F.greatest(
        F.least(raw_vwap, F.col("high_price").cast("double")),
        F.col("low_price").cast("double"),
    )


def with_vwap(windows: DataFrame) -> DataFrame:
    """Add ``vwap`` to the window aggregates and drop ``turnover``."""
    return windows.withColumn("vwap", vwap()).drop("turnover")
