"""The payment jobs, run from scratch over the ``ledger_entries`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.ledger.entries import LEDGER_ENTRIES
from lakewright.plans.payments.gates import PaymentQualityGates
from lakewright.plans.payments.quarantine import PaymentQuarantine
from lakewright.sources.warehouse import Warehouse


def payments_quality_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly batch's failure count per expectation, pass/fail status and gold row count."""
    return PaymentQualityGates(Warehouse.scratch(spark, "payments")).run(
        LEDGER_ENTRIES.read(spark, data_dir)
    )


def payments_compliance_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the payments quarantined by the gates, by month, beneficiary country and failed expectation."""
    gates = PaymentQualityGates(Warehouse.scratch(spark, "payments"))
    gates.run(LEDGER_ENTRIES.read(spark, data_dir))
    return gates.compliance_report()


def payments_quarantine_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry quarantined payments and return each with its original failure, repaired IBAN and any remaining failure."""
    quarantine = PaymentQuarantine(Warehouse.scratch(spark, "payments"))
    quarantine.load(LEDGER_ENTRIES.read(spark, data_dir))
    quarantine.retry()
    return quarantine.held.read().select(
        "entry_id", "first_fault", "repaired_iban", "remaining_fault", "resolved"
    )
