"""Ledger reconciliation against the account master, and point-in-time balances.

Entries are aggregated by account before joining to the master, so high-volume accounts do not skew the join.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null, total
from lakewright.operators.slicing import is_before_day
from lakewright.plans.ledger.entries import deduplicate_entries


def reconcile_balances(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare the ledger total with the stated balance change for every account in either input."""
    ledger_totals = (
        deduplicate_entries(ledger, "account_id", "amount")
        .groupBy("account_id")
        .agg(F.count("*").alias("entry_count"), total("amount").alias("ledger_total"))
    )
    stated_change = (F.col("closing_balance") - F.col("opening_balance")).cast(
        "decimal(38,2)"
    )
    stated_changes = accounts.select(
        "account_id",
        stated_change.alias("stated_change"),
        F.lit(True).alias("in_master"),
    )
    comparison = ledger_totals.join(stated_changes, "account_id", "full").withColumns(
        {
            "entry_count": zero_if_null("entry_count"),
            "ledger_total": zero_if_null("ledger_total"),
            "difference": zero_if_null("ledger_total") - F.col("stated_change"),
        }
    )
    outcome = (
        F.when(F.isnull("in_master"), "unknown_account")
        .when(F.isnull("stated_change"), "no_balance")
        .when(F.col("difference") != 0, "mismatch")
        .when(F.col("entry_count") == 0, "no_entries")
        .otherwise("matched")
    )
    return comparison.withColumn("outcome", outcome).drop("in_master")


def balances_as_of(
    ledger: DataFrame, accounts: DataFrame, cutoffs: Sequence[date]
) -> DataFrame:
    """Return account balances at the start of each cutoff date, as known then and as restated for late entries."""
    entries = deduplicate_entries(
        ledger, "account_id", "amount", "booked_at", "recorded_at"
    )
    movements = entries.groupBy("account_id").agg(
        F.array(*map(_movement_before, cutoffs)).alias("movements")
    )
    exploded_cutoffs = F.posexplode(F.lit(list(cutoffs))).alias(
        "position", "cutoff_date"
    )
    account_cutoffs = accounts.join(movements, "account_id", "left").select(
        "*", exploded_cutoffs
    )
    movement = F.get("movements", "position")
    return account_cutoffs.select(
        "account_id",
        "cutoff_date",
        (F.col("opening_balance") + zero_if_null(movement["known"])).alias(
            "balance_as_known"
        ),
        (F.col("opening_balance") + zero_if_null(movement["booked"])).alias(
            "balance_restated"
        ),
        zero_if_null(movement["late_entries"]).alias("late_entries"),
    )


def _movement_before(cutoff: date) -> Column:
    is_booked = is_before_day("booked_at", cutoff)
    is_recorded = is_before_day("recorded_at", cutoff)
    return F.struct(
        total(F.when(is_booked & is_recorded, F.col("amount"))).alias("known"),
        total(F.when(is_booked, F.col("amount"))).alias("booked"),
        F.count_if(is_booked & ~is_recorded).alias("late_entries"),
    )
