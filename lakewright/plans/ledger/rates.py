"""Parse hourly JSON responses into exchange rate quotes and build rate versions with validity intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.documents import JSON_OBJECT, json_text, parse_json_document
from lakewright.functions.parsing import to_number, to_timestamp
from lakewright.operators import rules
from lakewright.operators.dedup import get_latest_per_key
from lakewright.operators.history import build_versions
from lakewright.operators.layout import estimate_input_bytes, repartition_small_input
from lakewright.operators.shaping import with_column_computed_once
from lakewright.session import run_concurrently
from lakewright.sources.datasets import Dataset
from lakewright.sources.warehouse import Warehouse

FX_RESPONSES = Dataset(
    "fx_responses",
    {"response_id": "bigint", "fetched_at": "timestamp", "body": "string"},
)

BASE_CURRENCY = "USD"
RATE_TYPE = "decimal(18,6)"

# Currency is a low-cardinality key, so split a long history into time buckets to increase parallelism.
LONG_HISTORY_BYTES = 16 * 1024 * 1024
LONG_HISTORY_SPAN = timedelta(days=7)

RESPONSE_RULES = rules.RuleSet(
    rules.required("not_json", "answer"),
    rules.Rule("wrong_base", f"answer.base = '{BASE_CURRENCY}'"),
    rules.required("no_time", "as_of"),
)


def extract_quotes(responses: DataFrame) -> DataFrame:
    """Extract every positive ``rate`` (units per USD) from valid responses, including superseded quotes."""
    exploded_rates = F.explode("answer.rates").alias("currency", "value")
    raw_quotes = RESPONSE_RULES.keep(_parse_responses(responses)).select(
        "as_of", "fetched_at", "response_id", exploded_rates
    )
    text_quotes = raw_quotes.withColumn("value", json_text(F.col("value")))
    return (
        with_column_computed_once(text_quotes, "rate", to_number("value", RATE_TYPE))
        .filter("rate > 0")
        .drop("value")
    )


def build_rate_versions(quotes: DataFrame) -> DataFrame:
    """Build one row per currency rate change, valid until the next. Later fetches supersede earlier ones."""
    latest_quotes = get_latest_per_key(
        quotes, ["currency", "as_of"], ["fetched_at", "response_id"]
    ).drop("response_id")
    bucket_span = (
        LONG_HISTORY_SPAN if estimate_input_bytes(quotes) > LONG_HISTORY_BYTES else None
    )
    versions = build_versions(latest_quotes, ["currency"], "as_of", "rate", bucket_span)
    return versions.select(
        "currency",
        "valid_from",
        "valid_to",
        "rate",
        F.col("fetched_at").alias("known_since"),
    )


def publish_rates(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Rebuild and return the versioned rate table, quarantining invalid responses with their failure reason."""
    validated = _parse_responses(responses).select(
        *responses.columns, RESPONSE_RULES.first_failure().alias("reason")
    )
    versions, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.store(
            "silver/fx_rate_versions", build_rate_versions(extract_quotes(responses))
        ),
        lambda: warehouse.table("quarantine/fx_responses").replace(
            validated.filter(F.isnotnull("reason"))
        ),
    )
    return versions


def _parse_responses(responses: DataFrame) -> DataFrame:
    payload = parse_json_document(
        "body", f"struct<base: string, as_of: string, rates: {JSON_OBJECT}>"
    )
    parsed = with_column_computed_once(
        repartition_small_input(responses, "response_id"), "answer", payload
    )
    return parsed.withColumn("as_of", to_timestamp("answer.as_of"))
