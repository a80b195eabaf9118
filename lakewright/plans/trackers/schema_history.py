"""SCD Type 2 history of each tracker's payload schema and firmware."""

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions import is_true
from lakewright.functions.parsing import is_full_match
from lakewright.operators.drift import classify_drift
from lakewright.operators.history import build_versions, get_versions_as_of
from lakewright.operators.skew import has_hot_keys
from lakewright.operators.summaries import alias_columns
from lakewright.plans.trackers.readings import (
    READING_KEY,
    RENAMED_FIELDS,
    select_valid_readings,
)
from lakewright.sources.warehouse import Warehouse

# Time bucket size used to split a hot tracker's readings and reduce skew.
HOT_KEY_SPAN = timedelta(minutes=1)


def build_schema_versions(
    messages: DataFrame, renames: Mapping[str, str] = RENAMED_FIELDS
) -> DataFrame:
    """Return one row per tracker schema change, listing the added, renamed and dropped fields."""
    field_names = F.sort_array(F.array_distinct(F.json_object_keys("payload"))).alias(
        "field_names"
    )
    schemas_df = select_valid_readings(messages).select(*READING_KEY, field_names)
    versions_df = build_versions(
        schemas_df,
        ["tracker_id"],
        "sent_at",
        "field_names",
        _choose_hot_key_span(messages),
    )
    drift_cols = classify_drift(
        F.coalesce("previous", F.array()), F.col("field_names"), renames
    )
    reading_count = F.col("observations").alias("readings")
    return versions_df.select(
        "tracker_id",
        "version_no",
        "valid_from",
        "valid_to",
        reading_count,
        "field_names",
        *alias_columns(drift_cols)
    )


def build_firmware_versions(messages: DataFrame) -> DataFrame:
    """Return one row per change in a tracker's reported firmware, flagging downgrades as rollbacks."""
    firmware_df = select_valid_readings(messages).select(*READING_KEY, "firmware")
    versions_df = build_versions(
        firmware_df,
        ["tracker_id"],
        "sent_at",
        "firmware",
        _choose_hot_key_span(messages),
    )
    return versions_df.select(
        "tracker_id",
        "version_no",
        "firmware",
        "valid_from",
        "valid_to",
        F.col("observations").alias("readings"),
        is_true(
            _parse_firmware_version("firmware") < _parse_firmware_version("previous")
        ).alias("is_rollback"),
    )


class SchemaHistory:
    """Stores schema versions so that historical readings can be interpreted with their point-in-time schema."""

    def __init__(self, warehouse: Warehouse):
        self.versions = warehouse.table("silver/tracker_schema_versions")

    def rebuild(
        self, messages: DataFrame, renames: Mapping[str, str] = RENAMED_FIELDS
    ) -> DataFrame:
        """Overwrite the stored versions with those built from all ``messages`` and return them."""
        return self.versions.read(
            self.versions.replace(build_schema_versions(messages, renames))
        )

    def fields_at(self, tracker_id: int, as_of: datetime) -> list[str] | None:
        """Return a tracker's field names at ``as_of``, or ``None`` if that precedes its first reading."""
        version = get_versions_as_of(
            self.versions.read().filter(F.col("tracker_id") == tracker_id), as_of
        ).first()
        return version["field_names"] if version else None


def _choose_hot_key_span(messages: DataFrame) -> timedelta | None:
    return HOT_KEY_SPAN if has_hot_keys(messages, ["tracker_id"]) else None


def _parse_firmware_version(col_name: str) -> Column:
    """Parse a dotted version into an integer array so that 1.10 sorts after 1.9. Other formats yield null."""
    return F.when(
        is_full_match(col_name, r"\d{1,9}(?:\.\d{1,9})*+"),
        F.split(col_name, r"\.").try_cast("array<int>"),
    )
