"""Convert ledger entries to USD at the booking-time FX rate and detect valuations that need restating."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import ratio
from lakewright.functions.text import code
from lakewright.operators.as_of import as_of_join
from lakewright.operators.shaping import union_by_name
from lakewright.plans.ledger.entries import deduplicate_entries
from lakewright.plans.ledger.rates import BASE_CURRENCY, RATE_TYPE


def value_in_usd(ledger: DataFrame, rate_versions: DataFrame) -> DataFrame:
    """Return each entry with the rate effective at booking time and ``amount_usd``, both null if no rate matches."""
    entries = _prepare_entries(ledger, "account_id", "booked_at", "currency", "amount")
    rates = rate_versions.filter(F.col("currency") != BASE_CURRENCY).withColumn(
        "version", F.struct("valid_from", "rate")
    )
    joined = as_of_join(
        entries, rates, ["currency"], "booked_at", "valid_from", ["version"]
    )
    rate = F.when(
        F.col("currency") == BASE_CURRENCY, F.lit(1).cast(RATE_TYPE)
    ).otherwise(F.col("version.rate"))
    with_rates = joined.select(
        *entries.columns,
        rate.alias("rate"),
        F.col("version.valid_from").alias("rate_valid_from")
    )
    return with_rates.withColumn("amount_usd", _convert_to_usd("rate"))


def find_restatements(ledger: DataFrame, all_quotes: DataFrame) -> DataFrame:
    """Return entries whose rate as known at booking differs from the rate known now, with both USD values.

    In the current view, a quote is effective from its ``as_of`` time. In the point-in-time view, it must also have
    been fetched. A single as-of join resolves both views, each using the effective quote with the latest ``as_of``.
    """
    entries = _prepare_entries(ledger, "currency", "booked_at", "amount").filter(
        F.col("currency") != BASE_CURRENCY
    )
    quote = F.struct("as_of", "fetched_at", "response_id", "rate")
    current_view = all_quotes.withColumns(
        {"applies_from": F.col("as_of"), "now": quote}
    )
    point_in_time_view = all_quotes.withColumns(
        {"applies_from": F.greatest("as_of", "fetched_at"), "then": quote}
    )
    both_views = union_by_name([current_view, point_in_time_view])
    joined = as_of_join(
        entries, both_views, ["currency"], "booked_at", "applies_from", ["then", "now"]
    )
    return joined.filter(F.col("then.rate") != F.col("now.rate")).select(
        "entry_id",
        "currency",
        "booked_at",
        F.col("then.rate").alias("rate_then"),
        F.col("now.rate").alias("rate_now"),
        _convert_to_usd("then.rate").alias("usd_then"),
        _convert_to_usd("now.rate").alias("usd_now"),
    )


def _prepare_entries(ledger: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_entries(
        ledger.withColumn("currency", code("currency")), *columns
    )


def _convert_to_usd(rate_col: str) -> Column:
    return ratio("amount", rate_col, scale=2, precision=38)
