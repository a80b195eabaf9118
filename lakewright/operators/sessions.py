"""Sessionization: group each key's events into sessions separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.times import duration_to_micros


def build_partial_sessions(
    events: DataFrame,
    key: str,
    time_column: str,
    gap: timedelta,
    sum_columns: Sequence[str],
) -> DataFrame:
    """Aggregate events into one partial session per key and ``gap``-sized tumbling window, summing ``sum_columns``.

    Events in the same window are less than ``gap`` apart, so they belong to the same session. A plain groupBy allows
    partial aggregation before the shuffle, and even a hot key yields at most one row per window.
    """
    windowed = events.groupBy(
        key,
        F.window(time_column, f"{duration_to_micros(gap)} microseconds").alias("_slot"),
    )
    bounds = F.min(time_column).alias("session_start"), F.max(time_column).alias(
        "session_end"
    )
    return windowed.agg(
        *bounds, *(F.sum(name).alias(name) for name in sum_columns)
    ).drop("_slot")


def merge_sessions(
    sessions: DataFrame, key: str, gap: timedelta, sum_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's partial or full sessions that overlap or are at most ``gap`` apart, summing ``sum_columns``."""
    window = Window.partitionBy(key).orderBy("session_start", "session_end")
    max_prev_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = sessions.withColumn(
        "_opens",
        F.when(F.col("session_start") <= max_prev_end + F.lit(gap), 0).otherwise(1),
    )
    grouped = flagged.withColumn("_session", F.sum("_opens").over(window)).groupBy(
        key, "_session"
    )
    bounds = F.min("session_start").alias("session_start"), F.max("session_end").alias(
        "session_end"
    )
    return grouped.agg(
        *bounds, *(F.sum(name).alias(name) for name in sum_columns)
    ).drop("_session")
