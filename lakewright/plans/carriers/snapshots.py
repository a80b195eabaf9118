"""Parse carrier responses. Each response is a full snapshot of one shipment, including its legs and their events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.documents import parse_json_document
from lakewright.functions.parsing import empty_to_null, to_timestamp
from lakewright.operators import rules
from lakewright.operators.dedup import get_latest_per_key
from lakewright.operators.layout import repartition_small_input
from lakewright.operators.shaping import with_column_computed_once
from lakewright.sources.datasets import Dataset

CARRIER_RESPONSES = Dataset(
    "carrier_responses",
    {
        "response_id": "bigint",
        "carrier_name": "string",
        "fetched_at": "timestamp",
        "body": "string",
    },
)

_EVENT_SCHEMA = "struct<code: string, at: string, note: string>"
_LEG_SCHEMA = f"""struct<
    from: string, to: string, mode: string, planned_arrival: string, actual_arrival: string, events: array<{_EVENT_SCHEMA}>
>"""
_BODY_SCHEMA = f"struct<shipment: struct<id: string, updated_at: string, status: string, legs: array<{_LEG_SCHEMA}>>>"

RESPONSE_RULES = rules.RuleSet(
    rules.required("no_shipment_id", "shipment_id"),
    rules.required("no_update_time", "updated_at"),
)

# Ordering columns that determine a shipment's latest snapshot. Fetch time is deliberately excluded.
PRECEDENCE = ("updated_at", "response_id")


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse the shipment ID, update time, status and legs from each response's JSON body.

    Invalid responses get a rejection ``reason`` and retain their ``body``. Both are null for valid responses.
    """
    shipment = parse_json_document("body", _BODY_SCHEMA)["shipment"]
    parsed = with_column_computed_once(
        repartition_small_input(responses, "response_id"), "shipment", shipment
    ).select(
        *responses.columns,
        empty_to_null("shipment.id").alias("shipment_id"),
        to_timestamp("shipment.updated_at").alias("updated_at"),
        empty_to_null("shipment.status").alias("shipment_status"),
        "shipment.legs",
    )
    return parsed.withColumns(
        {
            "reason": RESPONSE_RULES.first_failure(),
            "body": F.when(~RESPONSE_RULES.passed(), F.col("body")),
        }
    )


def get_latest_snapshots(parsed_responses: DataFrame) -> DataFrame:
    """Return the latest valid response for each shipment."""
    return get_latest_per_key(
        RESPONSE_RULES.keep(parsed_responses).drop("body", "reason"),
        ["shipment_id"],
        PRECEDENCE,
    )


def extract_shipments(snapshots: DataFrame) -> DataFrame:
    """Return one row per shipment, without its legs."""
    return snapshots.select(
        "shipment_id", "response_id", "carrier_name", "updated_at", "shipment_status"
    )


def explode_legs(snapshots: DataFrame, *parent_columns: str) -> DataFrame:
    """Return one row per leg, numbered from 1, with ``parent_columns`` carried over from its snapshot."""
    return snapshots.select(
        "shipment_id", *parent_columns, F.posexplode("legs").alias("leg_index", "leg")
    ).select(
        "shipment_id",
        (F.col("leg_index") + 1).alias("leg_no"),
        *parent_columns,
        empty_to_null("leg.from").alias("from_port"),
        empty_to_null("leg.to").alias("to_port"),
        empty_to_null("leg.mode").alias("transport_mode"),
        to_timestamp("leg.planned_arrival").alias("planned_arrival"),
        to_timestamp("leg.actual_arrival").alias("actual_arrival"),
    )


def explode_events(snapshots: DataFrame) -> DataFrame:
    """Return one row per event, numbered from 1 within its leg."""
    legs = snapshots.select(
        "shipment_id", F.posexplode("legs").alias("leg_index", "leg")
    )
    return legs.select(
        "shipment_id",
        "leg_index",
        F.posexplode("leg.events").alias("event_index", "event"),
    ).select(
        "shipment_id",
        (F.col("leg_index") + 1).alias("leg_no"),
        (F.col("event_index") + 1).alias("event_no"),
        empty_to_null("event.code").alias("event_code"),
        to_timestamp("event.at").alias("event_at"),
        empty_to_null("event.note").alias("event_note"),
    )
