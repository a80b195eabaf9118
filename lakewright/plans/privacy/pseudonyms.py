"""Pseudonymised claims export. Pseudonyms cannot be linked back to patient IDs without the salt vault."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.operators.joins import lookup_join
from lakewright.operators.summaries import value_counts
from lakewright.session import cached
from lakewright.sources.warehouse import Warehouse

# Allowlist of claim columns to export alongside the claim ID and patient pseudonym.
EXPORTED_CLAIM_COLUMNS = ("service_date", "diagnosis_code", "billed_amount")


class SaltVault:
    """Stores one secret salt per patient in a separate warehouse that export recipients cannot read.

    Patient IDs are easy to enumerate, so an unsalted hash would offer no protection. With per-patient salts, a
    leaked salt exposes only one patient.
    """

    def __init__(self, vault: Warehouse):
        self.salts = vault.table("patient_salts", keys=["patient_id"])

    def with_pseudonyms(self, patients: DataFrame) -> DataFrame:
        """Add ``patient_pseudonym``, generating salts for new patients. The input must have one row per patient.

        Salts are persisted before use, so a task retry cannot give a patient two different pseudonyms.
        """
        new_patients = (
            patients.join(self.salts.read(), "patient_id", "left_anti")
            if self.salts.exists()
            else patients
        )
        self.salts.upsert(
            new_patients.select("patient_id", _generate_salt().alias("salt"))
        )
        pseudonym = F.sha2(F.concat("salt", F.col("patient_id").cast("binary")), 256)
        return (
            patients.join(self.salts.read(), "patient_id")
            .withColumn("patient_pseudonym", pseudonym)
            .drop("salt")
        )


def export_claims(
    claims: DataFrame, vault: SaltVault, warehouse: Warehouse
) -> DataFrame:
    """Write and return the pseudonymised claims, each with its patient's total claim count.

    The patient-to-pseudonym mapping is held in memory only and never written.
    """
    with (
        cached(
            claims.select("claim_id", "patient_id", *EXPORTED_CLAIM_COLUMNS)
        ) as facts,
        cached(
            vault.with_pseudonyms(value_counts(facts, ["patient_id"], "patient_claims"))
        ) as patients,
    ):
        # Materialise the cache so the lookup can choose a join strategy from the actual size of the mapping.
        patients.count()
        joined = lookup_join(facts, patients, ["patient_id"], "inner")
        export = joined.select(
            "claim_id", "patient_pseudonym", "patient_claims", *EXPORTED_CLAIM_COLUMNS
        )
        return warehouse.store("exports/claims", export)


def _generate_salt() -> Column:
    """Generate 32 bytes with Java's secure RNG. Spark's ``uuid`` and ``rand`` expose their seed in the query plan."""
    uuids = (F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID")) for _ in range(2))
    return F.unhex(F.translate(F.concat(*uuids), "-", ""))
