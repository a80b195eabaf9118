"""Meter reading schema and deduplication."""

from pyspark.sql import DataFrame

from lakewright.operators.dedup import get_latest_per_key
from lakewright.sources.datasets import Dataset

METER_READINGS = Dataset(
    "meter_readings",
    {
        "meter_id": "bigint",
        "read_at": "timestamp",
        "received_at": "timestamp",
        "kwh": "decimal(12,3)",
        "meter_class": "string",
        "rated_kw": "int",
    },
)


def get_latest_valid_readings(raw_readings: DataFrame) -> DataFrame:
    """Return the latest record per meter and reading time, dropping the reading if that value is null or negative."""
    latest = get_latest_per_key(
        raw_readings, ["meter_id", "read_at"], ["received_at", "kwh"]
    )
    return latest.filter("kwh >= 0").select("meter_id", "read_at", "kwh")
