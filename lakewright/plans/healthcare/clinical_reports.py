"""Reports on silver appointments and patients, including visit-to-claim reconciliation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import mean, percentage, sum_or_zero
from lakewright.functions.times import utc_date
from lakewright.operators.shaping import union_by_name
from lakewright.operators.summaries import (
    aggregate_by_each,
    pct_of_total,
    top_n,
    value_counts,
)
from lakewright.plans.healthcare.appointments import IS_COMPLETED

PATIENT_BREAKDOWN_COLUMNS = (
    "is_active",
    "insurance_payer",
    "gender",
    "insurance_type",
    "icd10_valid",
)


def appointment_shares(appointments: DataFrame) -> DataFrame:
    """Compute the percentage of appointments by status and, separately, by telemedicine versus in-person."""
    counts = aggregate_by_each(
        appointments,
        ["appointment_status", "is_telemedicine"],
        {"appointments": F.count("*")},
    )
    return counts.withColumn(
        "share_pct", pct_of_total("appointments", within=["split_by"])
    )


def appointment_kpis(appointments: DataFrame) -> DataFrame:
    """Return a single row with the no-show rate and statistics on the ratio of actual to scheduled duration."""
    return appointments.agg(
        F.count("*").alias("total_appointments"),
        F.count_if("is_no_show").alias("no_shows"),
        percentage(F.count_if("is_no_show"), F.count("*")).alias("no_show_rate_pct"),
        F.count("efficiency_ratio").alias("rated_appointments"),
        mean("efficiency_ratio", 2).alias("avg_efficiency"),
        F.min("efficiency_ratio").alias("min_efficiency"),
        F.max("efficiency_ratio").alias("max_efficiency"),
    )


def wait_and_copay_by_type(appointments: DataFrame) -> DataFrame:
    """Compute the average wait time and copay of completed appointments by type."""
    return (
        appointments.filter(IS_COMPLETED)
        .groupBy("appointment_type")
        .agg(
            F.count("*").alias("appointments"),
            mean("wait_time_mins", 1).alias("avg_wait_mins"),
            mean("copay_amount", 2).alias("avg_copay"),
        )
    )


def facility_operations(appointments: DataFrame) -> DataFrame:
    """Compute operational KPIs per facility: no-show and telemedicine rates, and average wait time and efficiency."""
    is_completed = F.expr(IS_COMPLETED)
    return appointments.groupBy("facility_id").agg(
        F.count("*").alias("appointments"),
        F.count_if(is_completed).alias("completed"),
        percentage(F.count_if("is_no_show"), F.count("*")).alias("no_show_rate_pct"),
        percentage(F.count_if("is_telemedicine"), F.count("*")).alias(
            "telemedicine_pct"
        ),
        mean(F.when(is_completed, F.col("wait_time_mins")), 1).alias("avg_wait_mins"),
        mean("efficiency_ratio", 2).alias("avg_efficiency"),
    )


def top_primary_diagnoses(patients: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top primary diagnoses by patient count."""
    diagnosis_columns = ("primary_diagnosis", "primary_diagnosis_desc")
    counts = value_counts(patients, diagnosis_columns, "patients")
    return top_n(
        counts, limit, F.desc("patients"), *map(F.asc_nulls_last, diagnosis_columns)
    )


def patient_breakdowns(patients: DataFrame) -> DataFrame:
    """Count patients separately by active status, payer, gender, insurance type and diagnosis code validity."""
    return aggregate_by_each(
        patients, PATIENT_BREAKDOWN_COLUMNS, {"patients": F.count("*")}
    )


def visits_with_claims(appointments: DataFrame, claims: DataFrame) -> DataFrame:
    """Count appointments and claims per patient, provider and date, and reconcile completed visits with claims.

    The inputs are unioned and aggregated instead of joined, which avoids a fan-out of claims when there are several
    appointments on the same day.
    """
    encounter_key = ["patient_id", "provider_id", "encounter_date"]
    dated_appointments = appointments.withColumn(
        "encounter_date", utc_date("scheduled_date_time")
    )
    dated_claims = claims.withColumn("encounter_date", F.col("service_date"))
    combined = union_by_name(
        [
            dated_appointments.select(
                *encounter_key, "appointment_id", "appointment_status"
            ),
            dated_claims.select(*encounter_key, "claim_id", "billed_amount"),
        ]
    )
    counts = (
        combined.dropna(subset=encounter_key)
        .groupBy(*encounter_key)
        .agg(
            F.count("appointment_id").alias("appointments"),
            F.count_if(F.expr(IS_COMPLETED)).alias("completed"),
            F.count("claim_id").alias("claims"),
            sum_or_zero("billed_amount").alias("total_billed"),
        )
    )
    has_visit = F.col("completed") > 0
    has_claim = F.col("claims") > 0
    finding = (
        F.when(has_visit & has_claim, "billed_visit")
        .when(has_visit, "unbilled_visit")
        .when(has_claim, "claim_without_visit")
        .otherwise("no_visit")
    )
    return counts.withColumn("finding", finding)
