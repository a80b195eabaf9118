"""Clean and deduplicate the string-typed scheduling export into one row per appointment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import ratio
from lakewright.functions.parsing import (
    to_flag,
    to_money,
    to_timestamp,
    to_whole_number,
)
from lakewright.functions.text import decode, title
from lakewright.loads.refinement import CleansingPipeline
from lakewright.operators import rules
from lakewright.operators.shaping import parse_columns
from lakewright.sources.datasets import Dataset

APPOINTMENTS = Dataset.of_text(
    "appointments",
    """
    appointment_id patient_id mrn patient_name patient_dob patient_age insurance_payer provider_id provider_name
    provider_specialty provider_role facility_id facility_name facility_type facility_state appointment_type
    appointment_status scheduled_date_time scheduled_end_date_time actual_end_date_time duration_scheduled_mins
    duration_actual_mins wait_time_mins diagnosis_code diagnosis_description medical_specialty referral_source
    is_telemedicine follow_up_required follow_up_days copay_amount notes last_modified_date
    """,
)

_TIMESTAMP_COLUMNS = [
    "scheduled_date_time",
    "scheduled_end_date_time",
    "actual_end_date_time",
    "last_modified_date",
]
_INTEGER_COLUMNS = [
    "patient_age",
    "duration_scheduled_mins",
    "duration_actual_mins",
    "wait_time_mins",
    "follow_up_days",
]
APPOINTMENT_PARSERS = {
    **dict.fromkeys(_TIMESTAMP_COLUMNS, to_timestamp),
    **dict.fromkeys(_INTEGER_COLUMNS, to_whole_number),
    **dict.fromkeys(["is_telemedicine", "follow_up_required"], to_flag),
    "copay_amount": to_money,
}

APPOINTMENT_RULES = rules.RuleSet(
    rules.required("null_id", "appointment_id"),
    rules.required("null_patient", "patient_id"),
    rules.required("null_scheduled", "scheduled_date_time"),
    rules.non_negative("negative_duration", "duration_scheduled_mins"),
)

IS_COMPLETED = "appointment_status = 'Completed'"
IS_NO_SHOW = "appointment_status <=> 'No-show'"


def standardise_labels(appointments: DataFrame) -> DataFrame:
    """Standardise appointment type and status labels, e.g. ``no-show`` and ``NO SHOW`` both become ``No-show``."""
    status = decode(title("appointment_status"), {"No Show": "No-show"})
    return appointments.withColumns(
        {"appointment_type": title("appointment_type"), "appointment_status": status}
    )


def _prepare(raw: DataFrame) -> DataFrame:
    return standardise_labels(
        parse_columns(raw.select(*APPOINTMENTS.columns), APPOINTMENT_PARSERS)
    )


def _add_derived_columns(appointments: DataFrame) -> DataFrame:
    efficiency = F.when(
        F.expr(IS_COMPLETED),
        ratio("duration_actual_mins", "duration_scheduled_mins", scale=2),
    )
    return appointments.withColumns(
        {"is_no_show": F.expr(IS_NO_SHOW), "efficiency_ratio": efficiency}
    )


SILVER_APPOINTMENTS = CleansingPipeline(
    key="appointment_id",
    rules=APPOINTMENT_RULES,
    precedence=("last_modified_date", *APPOINTMENTS.columns),
    prepare=_prepare,
    finish=_add_derived_columns,
)
