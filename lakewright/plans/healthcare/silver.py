"""Silver layer: one typed, validated row per patient, claim and appointment."""

from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.loads.refinement import DROPPED_BY, CleansingPipeline
from lakewright.operators.rules import RuleSet
from lakewright.operators.shaping import create_literal_df, drop_audit_columns
from lakewright.operators.skew import has_hot_keys
from lakewright.plans.healthcare.appointments import SILVER_APPOINTMENTS
from lakewright.plans.healthcare.claims import SILVER_CLAIMS
from lakewright.plans.healthcare.patients import CURRENT_PATIENTS, SILVER_PATIENTS
from lakewright.session import run_concurrently
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse

_REPORT_SCHEMA = {
    "table_name": "string",
    "rule_no": "int",
    "rule_name": "string",
    "rows_in": "bigint",
    "rows_dropped": "bigint",
    "rows_out": "bigint",
}


class SilverLayer:
    """Fully refreshes the three silver tables from bronze data and reports their rejected row counts."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.patients = warehouse.table("silver/silver_patients")
        self.claims = warehouse.table("silver/silver_claims")
        self.appointments = warehouse.table("silver/silver_appointments")

    def rebuild(
        self, patients: DataFrame, claims: DataFrame, appointments: DataFrame
    ) -> list[DataFrame]:
        """Rebuild all three tables concurrently and return their DataFrames in argument order."""
        return run_concurrently(
            self.warehouse.spark,
            partial(self.rebuild_patients, patients),
            partial(self.rebuild_claims, claims),
            partial(self.rebuild_appointments, appointments),
        )

    def rebuild_patients(self, bronze_df: DataFrame) -> DataFrame:
        """Rebuild and return silver patients. The input must already be typed and deduplicated by patient."""
        return self._rebuild(SILVER_PATIENTS, bronze_df, self.patients)

    def rebuild_claims(self, bronze_df: DataFrame) -> DataFrame:
        """Rebuild and return silver claims from the string-typed export."""
        return self._rebuild(SILVER_CLAIMS, bronze_df, self.claims)

    def rebuild_appointments(self, bronze_df: DataFrame) -> DataFrame:
        """Rebuild and return silver appointments from the string-typed export."""
        return self._rebuild(SILVER_APPOINTMENTS, bronze_df, self.appointments)

    def _rebuild(
        self, refinement: CleansingPipeline, bronze_df: DataFrame, table: Table
    ) -> DataFrame:
        self.warehouse.report(table, **refinement.rebuild(bronze_df, table))
        return drop_audit_columns(table.read())


def audit_rejected_rows(
    patients: DataFrame,
    claims: DataFrame,
    appointments: DataFrame,
    warehouse: Warehouse,
) -> DataFrame:
    """Write each raw row excluded from silver with its reject reason, and return input and output counts per rule."""
    sources = {
        "patients": (patients, CURRENT_PATIENTS, SILVER_PATIENTS.rules),
        "claims": (claims, SILVER_CLAIMS),
        "appointments": (appointments, SILVER_APPOINTMENTS),
    }
    tasks = (
        partial(_write_and_count_rejects, warehouse.table(f"rejects/{name}"), *source)
        for name, source in sources.items()
    )
    return create_literal_df(
        warehouse.spark,
        chain.from_iterable(run_concurrently(warehouse.spark, *tasks)),
        _REPORT_SCHEMA,
    )


def _write_and_count_rejects(
    rejects: Table,
    raw: DataFrame,
    refinement: CleansingPipeline,
    last_rules: RuleSet | None = None,
) -> list[tuple]:
    """Write the rejected rows and return one report row per rule.

    ``last_rules`` applies only to the rows retained by ``refinement``.
    """
    is_skewed = has_hot_keys(raw.filter(F.col(refinement.key) != ""), [refinement.key])
    flagged_df, reasons = refinement.explain(raw, is_skewed), refinement.drop_reasons
    if last_rules:
        flagged_df = flagged_df.withColumn(
            DROPPED_BY, F.coalesce(DROPPED_BY, last_rules.first_failure())
        )
        reasons = reasons + last_rules.names
    count_exprs = {
        reason: F.count_if(F.col(DROPPED_BY) == reason) for reason in reasons
    }
    reject_counts = rejects.replace(
        flagged_df.filter(F.isnotnull(DROPPED_BY)), measures=count_exprs
    ).measures
    report_rows, rows_in = [], raw.count()
    for rule_no, reason in enumerate(reasons, start=1):
        report_rows.append(
            (
                rejects.name,
                rule_no,
                reason,
                rows_in,
                reject_counts[reason],
                rows_in - reject_counts[reason],
            )
        )
        rows_in -= reject_counts[reason]
    return report_rows
