"""Ledger and account master dataset definitions, and entry deduplication."""

from pyspark.sql import DataFrame

from lakewright.sources.datasets import Dataset

LEDGER_ENTRIES = Dataset(
    "ledger_entries",
    {
        "entry_id": "bigint",
        "account_id": "bigint",
        "booked_at": "timestamp",
        "recorded_at": "timestamp",
        "amount": "decimal(18,2)",
        "currency": "string",
        "beneficiary_iban": "string",
        "beneficiary_country": "string",
        "memo": "string",
    },
)

ACCOUNTS = Dataset(
    "accounts",
    {
        "account_id": "bigint",
        "parent_account_id": "bigint",
        "holder_name": "string",
        "segment": "string",
        "jurisdiction": "string",
        "currency": "string",
        "opening_balance": "decimal(18,2)",
        "closing_balance": "decimal(18,2)",
    },
)


def deduplicate_entries(ledger: DataFrame, *columns: str) -> DataFrame:
    """Return one row per entry, with ``entry_id`` and ``columns``.

    Entries are immutable, so a redelivery is an exact duplicate. Only the selected columns are compared and shuffled,
    and partial aggregation removes duplicates within each partition before the shuffle.
    """
    return ledger.select("entry_id", *columns).distinct()
