"""Parse tracker messages into readings. The schema comes from the payload's fields, not the firmware label."""

from pyspark.sql import DataFrame

from lakewright.functions.documents import is_json_object
from lakewright.operators.dedup import get_latest_per_key
from lakewright.operators.drift import fields_to_columns
from lakewright.sources.datasets import Dataset

TRACKER_MESSAGES = Dataset(
    "tracker_messages",
    {
        "tracker_id": "bigint",
        "match_id": "bigint",
        "sent_at": "timestamp",
        "message_kind": "string",
        "firmware": "string",
        "payload": "string",
    },
)

# Maps legacy field names to the names used by later firmware.
RENAMED_FIELDS = {"spd": "speed", "hr": "heart_rate"}

# Fields known to the analytics jobs. Ingestion also preserves unknown fields.
KNOWN_FIELDS = ("x", "y", "speed", "heart_rate", "accel", "batt", "skin_temp")

READING_KEY = ("tracker_id", "sent_at")
HEADER_COLUMNS = (*READING_KEY, "match_id", "firmware")
READING_TYPES = {
    name: TRACKER_MESSAGES.types[name] for name in HEADER_COLUMNS
} | dict.fromkeys(KNOWN_FIELDS, "double")

_IS_READING = "message_kind = 'reading'"


def select_valid_readings(messages: DataFrame) -> DataFrame:
    """Return valid readings, deduplicated by tracker and timestamp, with ``payload`` left unparsed."""
    valid_df = messages.filter(_IS_READING).filter(is_json_object("payload"))
    return deduplicate_readings(valid_df.select(*HEADER_COLUMNS, "payload"))


def select_malformed_readings(messages: DataFrame) -> DataFrame:
    """Return readings whose payload is not a single well-formed JSON object."""
    return messages.filter(_IS_READING).filter(~is_json_object("payload"))


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one reading per tracker and timestamp, breaking ties by content so arrival order does not matter."""
    return get_latest_per_key(
        readings, READING_KEY, ["payload", "match_id", "firmware"]
    )


def parse_known_fields(readings: DataFrame) -> DataFrame:
    """Extract each known payload field into a column under its current name."""
    return fields_to_columns(readings, "payload", KNOWN_FIELDS, RENAMED_FIELDS)
