"""Enrich ledger rows with account attributes, handling skew on the join key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.operators.joins import salted_join

ENRICHED_COLUMNS = ("entry_id", "account_id", "booked_at", "amount")


def with_accounts(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add account attributes to each ledger row. The attributes are null when ``account_found`` is false.

    The account master grows with the business and may become too large to broadcast, so hot keys are salted to
    distribute their rows across tasks.
    """
    account_master = accounts.select(
        "account_id",
        "holder_name",
        "segment",
        "jurisdiction",
        F.col("currency").alias("account_currency"),
        F.lit(True).alias("account_found"),
    )
    entries = ledger.select(*ENRICHED_COLUMNS)
    enriched = salted_join(entries, account_master, ["account_id"]).fillna(
        {"account_found": False}
    )
    return enriched.select(*entries.columns, *account_master.drop("account_id").columns)
