"""Ledger job entry points, run from scratch on ``ledger_entries``, ``accounts`` and ``fx_responses`` in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators.profiling import build_skew_report
from lakewright.plans.ledger import balances, ownership, rates, valuation
from lakewright.plans.ledger.enrichment import with_accounts
from lakewright.plans.ledger.entries import ACCOUNTS, LEDGER_ENTRIES
from lakewright.plans.ledger.migration import LedgerMigration
from lakewright.plans.ledger.rates import FX_RESPONSES
from lakewright.session import run_concurrently
from lakewright.sources.warehouse import Warehouse

REPORTING_DAYS = (date(2025, 2, 1), date(2025, 4, 1), date(2025, 6, 1))


def ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each account's ledger total against its balance change."""
    reconciled = balances.reconcile_balances(
        LEDGER_ENTRIES.read(spark, data_dir), ACCOUNTS.read(spark, data_dir)
    )
    return _create_scratch_warehouse(spark).store("gold/reconciliation", reconciled)


def ledger_point_in_time(
    spark: SparkSession, data_dir: str, cutoffs: tuple[date, ...] = REPORTING_DAYS
) -> DataFrame:
    """Return account balances at each cutoff date, both as known at the time and as restated."""
    return balances.balances_as_of(
        LEDGER_ENTRIES.read(spark, data_dir), ACCOUNTS.read(spark, data_dir), cutoffs
    )


def fx_rate_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exchange rate table, with a validity interval for each rate."""
    return rates.publish_rates(
        FX_RESPONSES.read(spark, data_dir), _create_scratch_warehouse(spark)
    )


def ledger_usd_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each entry to USD at the rate in effect when it was booked."""
    return valuation.value_in_usd(
        LEDGER_ENTRIES.read(spark, data_dir), fx_rate_versions(spark, data_dir)
    )


def ledger_fx_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return entries whose exchange rate was corrected or arrived after they were booked."""
    quotes = _create_scratch_warehouse(spark).store(
        "silver/fx_quotes", rates.extract_quotes(FX_RESPONSES.read(spark, data_dir))
    )
    return valuation.find_restatements(LEDGER_ENTRIES.read(spark, data_dir), quotes)


def account_hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's root, depth and path in the ownership hierarchy."""
    return ownership.flatten_ownership(ACCOUNTS.read(spark, data_dir))


def account_group_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up entry counts and USD amounts over each account and its descendants."""
    hierarchy, valued_entries = run_concurrently(
        spark,
        lambda: account_hierarchy_flatten(spark, data_dir),
        lambda: ledger_usd_valuation(spark, data_dir),
    )
    return ownership.roll_up_group_activity(hierarchy, valued_entries)


def ledger_batched_migration(
    spark: SparkSession, data_dir: str, history_until: date = date(2025, 6, 1)
) -> DataFrame:
    """Run a migration that stops after one batch, resumes and syncs, then return its monthly validation report."""
    source = LEDGER_ENTRIES.read(spark, data_dir)
    warehouse = _create_scratch_warehouse(spark)
    LedgerMigration(source, warehouse, history_until).copy_history(max_batches=1)
    resumed = LedgerMigration(source, warehouse, history_until)
    resumed.copy_history()
    resumed.sync()
    return resumed.cut_over()


def ledger_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 accounts by row count and their skew relative to a typical account."""
    return build_skew_report(
        LEDGER_ENTRIES.read(spark, data_dir), "account_id", count=20
    )


def ledger_skewed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ledger row with its account attributes."""
    return with_accounts(
        LEDGER_ENTRIES.read(spark, data_dir), ACCOUNTS.read(spark, data_dir)
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "ledger")
