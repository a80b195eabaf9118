"""Schema, data quality rules and cleansing for shipment records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.text import title
from lakewright.loads.refinement import CleansingPipeline
from lakewright.operators import rules
from lakewright.sources.datasets import Dataset

SHIPMENT_LOGS = Dataset(
    "shipment_logs",
    {
        "shipment_id": "string",
        "customer_name": "string",
        "origin_port": "string",
        "origin_country": "string",
        "origin_region": "string",
        "origin_port_code": "string",
        "destination_port": "string",
        "destination_country": "string",
        "destination_region": "string",
        "destination_port_code": "string",
        "cargo_type": "string",
        "cargo_description": "string",
        "weight_kg": "decimal(12,2)",
        "declared_value_usd": "decimal(14,2)",
        "container_count": "int",
        "container_type": "string",
        "carrier_name": "string",
        "vessel_name": "string",
        "status": "string",
        "delay_reason": "string",
        "departure_date": "timestamp",
        "estimated_arrival": "timestamp",
        "actual_arrival": "timestamp",
        "last_modified_date": "timestamp",
        "extract_date": "date",
    },
)

MODIFIED_COLUMN = "last_modified_date"

# The columns that reports filter shipments by.
FILTER_COLUMNS = ("status", "origin_port")

SHIPMENT_RULES = rules.RuleSet(
    rules.required("null_id", "shipment_id"),
    rules.positive("weight", "weight_kg"),
    rules.before("dates", "departure_date", "estimated_arrival"),
)


def filter_by_extract_date(source: DataFrame, extract_date: date) -> DataFrame:
    """Return the records in the nightly extract for ``extract_date``."""
    return source.filter(F.col("extract_date") == extract_date)


def standardise(records: DataFrame) -> DataFrame:
    """Normalise ``status`` to title case and fill null delay reasons with ``N/A``."""
    return records.withColumns(
        {
            "status": title("status"),
            "delay_reason": F.coalesce("delay_reason", F.lit("N/A")),
        }
    )


CURRENT_SHIPMENTS = CleansingPipeline(
    key="shipment_id",
    rules=SHIPMENT_RULES,
    precedence=(MODIFIED_COLUMN, *SHIPMENT_LOGS.columns),
    prepare=standardise,
)
