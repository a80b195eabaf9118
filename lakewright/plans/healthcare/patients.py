"""Patient register: parse, validate and deduplicate string-typed staging data into one row per patient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.parsing import (
    to_date,
    to_flag,
    empty_to_null,
    to_timestamp,
    to_whole_number,
)
from lakewright.functions.text import code, standardise, title
from lakewright.functions.times import from_epoch_micros
from lakewright.loads.refinement import CleansingPipeline
from lakewright.operators import rules
from lakewright.operators.shaping import parse_columns
from lakewright.plans.healthcare.diagnoses import looks_like_icd10
from lakewright.sources.control import INITIAL_WATERMARK
from lakewright.sources.datasets import Dataset
from lakewright.sources.warehouse import Warehouse

PATIENTS = Dataset.of_text(
    "patients",
    """
    patient_id mrn first_name last_name date_of_birth age gender ssn phone_number email address_line1 city state
    zip_code blood_type ethnicity marital_status employment_status insurance_payer insurance_payer_code
    insurance_type insurance_member_id primary_diagnosis primary_diagnosis_desc specialty comorbidity_code
    comorbidity_desc primary_facility_id primary_facility_name registration_date is_active last_modified_date
    """,
)

PATIENT_PARSERS = {
    "date_of_birth": to_date,
    "age": to_whole_number,
    "registration_date": to_timestamp,
    "is_active": lambda name: F.coalesce(empty_to_null(name), F.lit("Y")),
    "last_modified_date": to_timestamp,
}

PATIENT_ID_RULE = rules.required("null_id", "patient_id")
AGE_RANGE_RULE = rules.in_range("invalid_age", "age", 0, 120)
ACTIVE_FLAG_RULE = rules.one_of("invalid_is_active", "is_active", "Y", "y", "N", "n")
PROMOTION_RULES = rules.RuleSet(
    PATIENT_ID_RULE, rules.required("null_modified", "last_modified_date")
)


def type_patients(staging: DataFrame) -> DataFrame:
    """Cast staging columns to their target types. A missing ``is_active`` defaults to active."""
    return parse_columns(staging, PATIENT_PARSERS)


def _standardise(patients: DataFrame) -> DataFrame:
    gender_mapping = {"Male": "Male", "Female": "Female"}
    return patients.select(*PATIENTS.columns).withColumns(
        {
            "gender": standardise(
                F.trim("gender"), gender_mapping, default="Unknown", ignore_case=True
            ),
            "state": code("state"),
            "insurance_type": title("insurance_type"),
            "is_active": to_flag("is_active"),
            "icd10_valid": looks_like_icd10("primary_diagnosis"),
        }
    )


# Reproduces the result of incremental loads into bronze, which skip rows at or before the initial watermark.
CURRENT_PATIENTS = CleansingPipeline(
    key="patient_id",
    rules=rules.RuleSet(
        PATIENT_ID_RULE,
        rules.Rule(
            "null_modified", f"last_modified_date > TIMESTAMP '{INITIAL_WATERMARK}'"
        ),
    ),
    precedence=("last_modified_date", *PATIENTS.columns),
    prepare=type_patients,
)

# Validate age after deduplication so that an older version never replaces a latest version with an invalid age.
SILVER_PATIENTS = CleansingPipeline(
    key="patient_id", rules=rules.RuleSet(AGE_RANGE_RULE), finish=_standardise
)


def build_silver_patients(staging: DataFrame) -> DataFrame:
    """Build silver patients from staging data without writing the intermediate layers."""
    return SILVER_PATIENTS.refine(CURRENT_PATIENTS.refine(staging))


def profile_staging(staging: DataFrame) -> DataFrame:
    """Return one row of data quality counts for reviewing a staging load before promotion."""
    selected_df = staging.select("patient_id", "age", "is_active", "last_modified_date")
    return parse_columns(selected_df, {"age": to_whole_number}).agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count_if(PATIENT_ID_RULE.failed()).alias("null_patient_ids"),
        F.count_if(AGE_RANGE_RULE.failed()).alias("invalid_ages"),
        F.count_if(F.isnull("last_modified_date")).alias("null_watermarks"),
        F.count_if(ACTIVE_FLAG_RULE.failed()).alias("invalid_is_active"),
    )


def get_promotable_rows(staging: DataFrame) -> DataFrame:
    """Return typed staging rows that have the key and modification timestamp required for incremental loads."""
    return PROMOTION_RULES.keep(type_patients(staging))


def promote_staging(staging: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write and return the typed patient register, reporting its row count and modification timestamp range."""
    register = warehouse.table("staging/patient_register")
    modified_micros = F.unix_micros("last_modified_date")
    version = register.replace(
        get_promotable_rows(staging),
        measures={"earliest": F.min(modified_micros), "latest": F.max(modified_micros)},
    )
    modified_range = {
        f"{name}_modified": from_epoch_micros(value)
        for name, value in version.measures.items()
    }
    warehouse.report(register, rows=version.rows_written, **modified_range)
    return register.read(version)
