"""Payment expectations at three severity levels: warn on an entry, drop it, or fail its whole batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import utc_month
from lakewright.operators import rules
from lakewright.operators.shaping import with_audit_columns, drop_audit_columns
from lakewright.operators.slicing import periods
from lakewright.session import cached, run_concurrently
from lakewright.sources.warehouse import Warehouse

# A country code, two check digits and the national account number.
IBAN_FORMAT = "[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}"

DROP_RULES = rules.RuleSet(
    rules.matches_pattern("failed_iban", "beneficiary_iban", IBAN_FORMAT),
    rules.Rule("failed_amount", "amount != 0"),
)
WARN_RULES = rules.RuleSet(
    rules.matches_pattern("warned_currency", "currency", "[A-Z]{3}")
)

# A drop rate above this percentage suggests a broken feed, so the whole batch is kept out of gold.
MAX_QUARANTINED_PCT = 20


class PaymentQualityGates:
    """Rebuilds gold and quarantine from the ledger in monthly batches by ``recorded_at``, and records metrics."""

    def __init__(
        self, warehouse: Warehouse, max_quarantined_pct: int = MAX_QUARANTINED_PCT
    ):
        self.max_quarantined_pct = max_quarantined_pct
        self.gold = warehouse.table("gold/gated_payments")
        self.quarantine = warehouse.table("quarantine/gated_payments")
        self.metrics = warehouse.table("governance/payment_gate_metrics")

    def run(self, ledger: DataFrame) -> DataFrame:
        """Validate each entry against all expectations, and return this run's counts per batch for compliance."""
        check_columns = {
            "batch_month": utc_month("recorded_at"),
            "failed": DROP_RULES.failures(),
            "warned": WARN_RULES.failures(),
        }
        with cached(ledger.distinct().withColumns(check_columns)) as entries:
            self.metrics.append(with_audit_columns(self._count(entries)))
            counts = drop_audit_columns(self.metrics.read_last_batch())
            in_failed_batch = F.col("batch_month").isin(
                periods(counts.filter("batch_failed"), "batch_month")
            )
            is_invalid = F.size("failed") > 0
            run_concurrently(
                ledger.sparkSession,
                lambda: self.gold.replace(
                    entries.filter(~is_invalid & ~in_failed_batch).drop("failed")
                ),
                lambda: self.quarantine.replace(entries.filter(is_invalid)),
            )
        return counts

    def compliance_report(self) -> DataFrame:
        """Summarise the quarantine table by month, beneficiary country and failed expectation."""
        failures = self.quarantine.read().withColumn("expectation", F.explode("failed"))
        return failures.groupBy(
            "batch_month", "beneficiary_country", "expectation"
        ).agg(
            F.count("*").alias("entries"),
            F.count_distinct("account_id").alias("accounts"),
            F.min("recorded_at").alias("first_recorded"),
            F.max("recorded_at").alias("last_recorded"),
        )

    def _count(self, entries: DataFrame) -> DataFrame:
        violations = F.concat("failed", "warned")
        counts = entries.groupBy("batch_month").agg(
            F.count("*").alias("entry_count"),
            *(
                F.count_if(F.array_contains(violations, name)).alias(name)
                for name in DROP_RULES.names + WARN_RULES.names
            ),
            F.count_if(F.size("failed") > 0).alias("quarantined"),
        )
        batch_failed = (
            F.col("quarantined") * 100 > F.col("entry_count") * self.max_quarantined_pct
        )
        gold_entries = F.when(batch_failed, 0).otherwise(
            F.col("entry_count") - F.col("quarantined")
        )
        return counts.withColumns(
            {"batch_failed": batch_failed, "gold_entries": gold_entries}
        )
