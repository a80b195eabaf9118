"""Look up each order's currency and exchange rate so amounts can be aggregated across currencies."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import ratio
from lakewright.functions.text import code
from lakewright.operators.as_of import as_of_join
from lakewright.operators.shaping import union_by_name
from lakewright.plans.ledger.rates import BASE_CURRENCY, RATE_TYPE
from lakewright.sources.datasets import Dataset

ORDER_CURRENCIES = Dataset(
    "order_currencies",
    {"order_id": "bigint", "currency": "string", "ingested_at": "timestamp"},
)


def get_order_pricing(
    order_currencies: DataFrame, rate_versions: DataFrame
) -> DataFrame:
    """Return a ``pricing`` struct per input order: its currency and the exchange rate as of ingestion, if any."""
    orders = order_currencies.select(
        "order_id", code("currency").alias("currency"), "ingested_at"
    )
    rates = rate_versions.withColumn("version", F.struct("valid_from", "rate"))
    dated = orders.filter(F.isnotnull("ingested_at"))
    undated = orders.filter(F.isnull("ingested_at"))
    with_rates = union_by_name(
        [
            as_of_join(
                dated, rates, ["currency"], "ingested_at", "valid_from", ["version"]
            ),
            undated,
        ]
    )
    return with_rates.select(
        "order_id", F.struct("currency", "version.rate").alias("pricing")
    )


def build_usd_valuation_columns() -> dict[str, Column]:
    """Build ``currency``, ``rate`` and ``amount_usd`` for a line's ``amount``. Null ``pricing`` defaults to USD."""
    currency = F.when(F.isnull("pricing"), BASE_CURRENCY).otherwise(
        F.col("pricing.currency")
    )
    rate = F.when(currency == BASE_CURRENCY, F.lit(1).cast(RATE_TYPE)).otherwise(
        F.col("pricing.rate")
    )
    return {
        "currency": currency,
        "rate": rate,
        "amount_usd": ratio("amount", rate, scale=2, precision=38),
    }
