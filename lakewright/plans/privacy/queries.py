"""Entry points that run the privacy jobs from scratch on the tables in a data directory."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.healthcare.appointments import APPOINTMENTS
from lakewright.plans.healthcare.claims import CLAIMS
from lakewright.plans.healthcare.inputs import clean_claims, clean_patients
from lakewright.plans.healthcare.patients import PATIENTS
from lakewright.plans.ledger.entries import LEDGER_ENTRIES
from lakewright.plans.privacy.encryption import (
    KEY_BYTES,
    PROTECTED_PATIENT_COLUMNS,
    EncryptedTable,
)
from lakewright.plans.privacy.masking import (
    PATIENT_MASKING_POLICY,
    list_roles,
    mask_for_roles,
)
from lakewright.plans.privacy.pseudonyms import (
    EXPORTED_CLAIM_COLUMNS,
    SaltVault,
    export_claims,
)
from lakewright.plans.privacy.research import publish_anonymous_aggregate
from lakewright.plans.privacy.scan import publish_classification
from lakewright.sources.warehouse import Warehouse

SCANNED_TABLES = (PATIENTS, CLAIMS, APPOINTMENTS, LEDGER_ENTRIES)


def patient_column_encryption(
    spark: SparkSession,
    data_dir: str,
    key: bytes | None = None,
    reader: str = "privacy officer",
) -> DataFrame:
    """Write patients with the SSN and member ID encrypted, then read them back as an authorised reader.

    If ``key`` is omitted, an ephemeral key is generated for this run.
    """
    key = secrets.token_bytes(KEY_BYTES) if key is None else key
    table = EncryptedTable(
        _create_scratch_warehouse(spark),
        "protected/patients",
        "patient_id",
        PROTECTED_PATIENT_COLUMNS,
        {reader},
    )
    table.write(
        clean_patients(spark, data_dir).select(
            "patient_id", "state", *PROTECTED_PATIENT_COLUMNS
        ),
        key,
    )
    return table.read(reader, key)


def patient_role_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every patient record masked for the clinician, billing and analyst roles."""
    return mask_for_roles(
        clean_patients(spark, data_dir), list_roles(PATIENT_MASKING_POLICY)
    )


def claims_pseudonymise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export claims with each patient ID replaced by a salted hash."""
    claims = clean_claims(
        spark, data_dir, "claim_id", "patient_id", *EXPORTED_CLAIM_COLUMNS
    )
    return export_claims(
        claims,
        SaltVault(Warehouse.scratch(spark, "vault")),
        _create_scratch_warehouse(spark),
    )


def pii_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the string columns of the healthcare and ledger tables for email addresses, SSNs and phone numbers."""
    tables = {table.name: table.read(spark, data_dir) for table in SCANNED_TABLES}
    return publish_classification(tables, _create_scratch_warehouse(spark))


def research_anonymous_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate claims by generalised demographics, suppressing groups with fewer than five patients."""
    claims = clean_claims(spark, data_dir, "patient_id", "billed_amount")
    return publish_anonymous_aggregate(
        claims, clean_patients(spark, data_dir), _create_scratch_warehouse(spark)
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "privacy")
