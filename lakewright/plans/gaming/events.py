"""Game event schema and cleaning. Timestamps are timezone-naive and are never converted between time zones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.sources.datasets import Dataset

EVENTS = Dataset(
    "events",
    {
        "event_id": "bigint",
        "ts": "timestamp_ntz",
        "user_id": "bigint",
        "event_type": "string",
        "value": "double",
        "props": "string",
    },
)


def clean_player_events(events: DataFrame) -> DataFrame:
    """Drop events with a null ``user_id`` or ``ts`` and add ``event_date``."""
    return events.filter("user_id IS NOT NULL AND ts IS NOT NULL").withColumn(
        "event_date", F.col("ts").cast("date")
    )
