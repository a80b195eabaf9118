"""Clean and deduplicate the string-typed billing export into one row per claim."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.parsing import (
    to_date,
    to_money,
    to_timestamp,
    to_whole_number,
)
from lakewright.functions.text import title
from lakewright.loads.refinement import CleansingPipeline
from lakewright.operators import rules
from lakewright.operators.shaping import parse_columns
from lakewright.plans.healthcare.diagnoses import looks_like_icd10
from lakewright.sources.datasets import Dataset

CLAIMS = Dataset.of_text(
    "claims",
    """
    claim_id patient_id mrn patient_name patient_dob insurance_payer insurance_payer_code insurance_member_id
    provider_id provider_name provider_specialty facility_id facility_name facility_type service_date
    submission_date processed_date cpt_code cpt_description procedure_category diagnosis_code diagnosis_description
    billed_amount approved_amount denied_amount patient_responsibility claim_status denial_reason length_of_stay
    is_inpatient last_modified_date
    """,
)

CLAIM_PARSERS = {
    **dict.fromkeys(["service_date", "submission_date", "processed_date"], to_date),
    **dict.fromkeys(
        ["billed_amount", "approved_amount", "denied_amount", "patient_responsibility"],
        to_money,
    ),
    "length_of_stay": to_whole_number,
    "last_modified_date": to_timestamp,
}

CLAIM_RULES = rules.RuleSet(
    rules.required("null_id", "claim_id"),
    rules.required("null_patient", "patient_id"),
    rules.positive("invalid_billed", "billed_amount"),
    rules.capped("approved_over_billed", "approved_amount", cap="billed_amount"),
)

_IS_DENIED = "claim_status <=> 'Denied'"


def _prepare(raw: DataFrame) -> DataFrame:
    parsed = parse_columns(raw.select(*CLAIMS.columns), CLAIM_PARSERS).withColumn(
        "claim_status", title("claim_status")
    )
    reason_or_default = F.coalesce("denial_reason", F.lit("Reason not specified"))
    return parsed.withColumn(
        "denial_reason", F.when(F.expr(_IS_DENIED), reason_or_default).otherwise("N/A")
    )


def _add_derived_columns(claims: DataFrame) -> DataFrame:
    return claims.withColumns(
        {
            "icd10_valid": looks_like_icd10("diagnosis_code"),
            "is_denied": F.expr(_IS_DENIED),
            "claim_lag_days": F.date_diff("submission_date", "service_date"),
        }
    )


# Validation runs before deduplication, so the previous version is kept when a correction is rejected.
SILVER_CLAIMS = CleansingPipeline(
    key="claim_id",
    rules=CLAIM_RULES,
    precedence=("last_modified_date", *CLAIMS.columns),
    prepare=_prepare,
    finish=_add_derived_columns,
)
