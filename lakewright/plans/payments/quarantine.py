"""Quarantine invalid payments and release those that pass validation after remediation."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.text import compact_code
from lakewright.operators import rules
from lakewright.plans.ledger.entries import LEDGER_ENTRIES
from lakewright.plans.payments.gates import IBAN_FORMAT
from lakewright.session import run_concurrently
from lakewright.sources.warehouse import Warehouse

QUARANTINE_RULES = rules.RuleSet(
    rules.Rule("missing_iban", "beneficiary_iban != ''"),
    rules.matches_pattern("malformed_iban", "beneficiary_iban", IBAN_FORMAT),
    rules.Rule("invalid_amount", "amount != 0"),
)


def tidy_iban(entries: DataFrame) -> DataFrame:
    """Normalise IBANs to electronic format (upper case, no spaces). This is the default remediation."""
    return entries.withColumn("beneficiary_iban", compact_code("beneficiary_iban"))


class PaymentQuarantine:
    """Routes payments to gold or quarantine. Quarantine retains each invalid entry as received, even after release."""

    def __init__(self, warehouse: Warehouse):
        self.gold = warehouse.table("gold/payments", keys=["entry_id"])
        self.held = warehouse.table("quarantine/payments", keys=["entry_id"])

    def load(self, ledger: DataFrame) -> None:
        """Upsert valid entries into gold and quarantine the rest. Redelivery does not reset a quarantined entry."""
        invalid_entries = ledger.filter(~QUARANTINE_RULES.passed()).distinct()
        if self.held.exists():
            invalid_entries = invalid_entries.join(
                self.held.read(), "entry_id", "left_anti"
            )
        status_columns = {
            "first_fault": QUARANTINE_RULES.first_failure(),
            "repaired_iban": F.lit(None).cast("string"),
            "remaining_fault": QUARANTINE_RULES.first_failure(),
            "resolved": F.lit(False),
        }
        run_concurrently(
            ledger.sparkSession,
            lambda: self.gold.upsert(QUARANTINE_RULES.keep(ledger).distinct()),
            lambda: self.held.upsert(invalid_entries.withColumns(status_columns)),
        )

    def retry(self, remediate: Callable[[DataFrame], DataFrame] = tidy_iban) -> int:
        """Apply ``remediate`` to unresolved entries, revalidate them, and return the number released to gold.

        Gold is written before entries are marked resolved, so a failure in between only repeats an idempotent upsert.
        """
        unresolved = (
            self.held.read()
            .filter("NOT resolved")
            .withColumn("received", F.struct(*LEDGER_ENTRIES.columns))
        )
        remediated = remediate(unresolved).withColumn(
            "remaining_fault", QUARANTINE_RULES.first_failure()
        )
        write_result = self.gold.upsert(
            QUARANTINE_RULES.keep(remediated).select(*LEDGER_ENTRIES.columns)
        )
        self.held.upsert(
            remediated.select(
                "received.*",
                "first_fault",
                F.col("beneficiary_iban").alias("repaired_iban"),
                "remaining_fault",
                F.isnull("remaining_fault").alias("resolved"),
            )
        )
        return write_result.rows_written
