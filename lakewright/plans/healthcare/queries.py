"""Healthcare jobs that run from scratch on the ``patients``, ``claims`` and ``appointments`` in a data directory.

Jobs that build a table also write it. Reports do not require persisted layers: they cleanse their inputs on read.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakewright.functions.parsing import to_timestamp
from lakewright.operators.calendar import build_calendar, summarize_calendar_years
from lakewright.operators.profiling import build_cast_report
from lakewright.operators.shaping import drop_audit_columns
from lakewright.operators.slicing import is_before_day
from lakewright.plans.healthcare import (
    clinical_reports,
    finance_reports,
    gold,
    patients,
)
from lakewright.plans.healthcare.appointments import APPOINTMENTS
from lakewright.plans.healthcare.claims import CLAIM_PARSERS, CLAIMS
from lakewright.plans.healthcare.gold import ClaimsStarSchema
from lakewright.plans.healthcare.inputs import (
    clean_appointments,
    clean_claims,
    clean_patients,
)
from lakewright.plans.healthcare.no_show_model import BOOKING_COLUMNS, NoShowModel
from lakewright.plans.healthcare.patients import (
    CURRENT_PATIENTS,
    PATIENTS,
    build_silver_patients,
)
from lakewright.plans.healthcare.silver import SilverLayer, audit_rejected_rows
from lakewright.session import run_concurrently, staged
from lakewright.sources.warehouse import Warehouse


def patients_staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of data quality counts for the patient staging load."""
    return patients.profile_staging(PATIENTS.read(spark, data_dir))


def patients_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed patient register from staging rows with a key and a parseable modification timestamp."""
    return patients.promote_staging(
        PATIENTS.read(spark, data_dir), _create_scratch_warehouse(spark)
    )


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver patients table: keep each patient's latest version, drop invalid ages and standardise."""
    return SilverLayer(_create_scratch_warehouse(spark)).rebuild_patients(
        CURRENT_PATIENTS.refine(PATIENTS.read(spark, data_dir))
    )


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver claims table from the latest version of each claim that passes the financial rules."""
    return SilverLayer(_create_scratch_warehouse(spark)).rebuild_claims(
        CLAIMS.read(spark, data_dir)
    )


def silver_appointments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver appointments table from the latest valid versions, adding the no-show flag and efficiency."""
    return SilverLayer(_create_scratch_warehouse(spark)).rebuild_appointments(
        APPOINTMENTS.read(spark, data_dir)
    )


def silver_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected rows and return input and output row counts for each silver rule."""
    raw_dfs = (
        dataset.read(spark, data_dir) for dataset in (PATIENTS, CLAIMS, APPOINTMENTS)
    )
    return audit_rejected_rows(*raw_dfs, _create_scratch_warehouse(spark))


def claims_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing values and cast failures for each parsed claim column."""
    return build_cast_report(CLAIMS.read(spark, data_dir), CLAIM_PARSERS)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension spanning all service and appointment dates. The fiscal year starts in October."""
    star_schema = ClaimsStarSchema(_create_scratch_warehouse(spark))
    star_schema.rebuild_calendar(*_read_calendar_inputs(spark, data_dir))
    return star_schema.calendar.read()


def dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the patient dimension, excluding contact details."""
    dimension = ClaimsStarSchema(_create_scratch_warehouse(spark)).patients
    dimension.rebuild(clean_patients(spark, data_dir).select(*gold.PATIENT_ATTRIBUTES))
    return dimension.read()


def dim_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the provider dimension from claims."""
    dimension = ClaimsStarSchema(_create_scratch_warehouse(spark)).providers
    dimension.rebuild(
        gold.extract_providers(
            clean_claims(spark, data_dir, *gold.PROVIDER_SOURCE_COLUMNS)
        )
    )
    return dimension.read()


def dim_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facility dimension from claims, taking each facility's state from appointments."""
    dimension = ClaimsStarSchema(_create_scratch_warehouse(spark)).facilities
    claims = clean_claims(spark, data_dir, *gold.FACILITY_SOURCE_COLUMNS)
    dimension.rebuild(
        gold.extract_facilities(
            claims, clean_appointments(spark, data_dir, "facility_id", "facility_state")
        )
    )
    return dimension.read()


def dim_patient_refresh(
    spark: SparkSession, data_dir: str, initial_load_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Build the patient dimension as of ``initial_load_date``, refresh it in place and return each row's outcome."""
    tracked_columns = (
        "patient_id",
        "age",
        "state",
        "zip_code",
        "insurance_payer",
        "is_active",
    )
    dimension = ClaimsStarSchema(_create_scratch_warehouse(spark)).patients
    staging = PATIENTS.read(spark, data_dir)
    initial_snapshot = staging.filter(
        is_before_day(to_timestamp("last_modified_date"), initial_load_date)
    )
    dimension.rebuild(build_silver_patients(initial_snapshot).select(*tracked_columns))
    return dimension.refresh(build_silver_patients(staging).select(*tracked_columns))


def fact_claims(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Build the claims fact table with surrogate keys from the four stored dimensions."""
    return drop_audit_columns(_build_star_schema(spark, data_dir, strict).fact.read())


def fact_orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned claims for each foreign key in the fact table."""
    columns = dict.fromkeys(
        ["patient_id", *gold.PROVIDER_SOURCE_COLUMNS, *gold.FACILITY_SOURCE_COLUMNS]
    )
    star_schema, claims = _build_star_dimensions(spark, data_dir, *columns)
    return gold.summarise_fact_orphans(star_schema.with_keys(claims))


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days and claims per fiscal quarter, plus the claims not covered by the calendar."""
    daily_activity = staged(
        gold.activity_by_day(*_read_calendar_inputs(spark, data_dir))
    )
    return finance_reports.calendar_coverage(
        build_calendar(daily_activity, "full_date"), daily_activity
    )


def calendar_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and the weekday and weekend day counts for each year in the date dimension."""
    return summarize_calendar_years(dim_date(spark, data_dir))


def revenue_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, approved, net and denied amounts per payer."""
    claims = clean_claims(
        spark, data_dir, "patient_id", *finance_reports.AMOUNT_COLUMNS
    )
    return finance_reports.revenue_by_payer(claims, clean_patients(spark, data_dir))


def revenue_by_fiscal_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed, approved, net and denied amounts per fiscal quarter and specialty from the stored star schema."""
    return finance_reports.revenue_by_fiscal_quarter(
        _build_star_schema(spark, data_dir)
    )


def claims_by_facility_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts and billed amounts by facility state and type."""
    claims = clean_claims(
        spark, data_dir, *gold.FACILITY_SOURCE_COLUMNS, "billed_amount"
    )
    facilities = gold.extract_facilities(
        claims, clean_appointments(spark, data_dir, "facility_id", "facility_state")
    )
    return finance_reports.claims_by_facility_state(claims, facilities)


def monthly_claim_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts with billed and denied amounts per month."""
    claims = clean_claims(
        spark, data_dir, "service_date", "billed_amount", "denied_amount"
    )
    return finance_reports.monthly_trend(claims)


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five diagnoses by claim count."""
    claims = clean_claims(
        spark, data_dir, "diagnosis_code", "diagnosis_description", "billed_amount"
    )
    return finance_reports.top_diagnoses(claims)


def claim_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return claim counts with total and mean amounts per status."""
    claims = clean_claims(
        spark, data_dir, "claim_status", "billed_amount", "approved_amount"
    )
    return finance_reports.status_summary(claims)


def denial_rate_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the claim denial rate per payer."""
    return finance_reports.denial_rate_by_payer(clean_claims(spark, data_dir))


def denial_reasons_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return denied claim counts and amounts per payer and denial reason."""
    return finance_reports.denial_reasons(clean_claims(spark, data_dir))


def claim_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the lag in days between service and claim submission."""
    return finance_reports.lag_stats(clean_claims(spark, data_dir))


def approx_patients_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct patient counts per provider and overall, computed from raw claims."""
    return finance_reports.approx_patients_per_provider(CLAIMS.read(spark, data_dir))


def appointment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of appointments by status and by telemedicine flag."""
    appointments = clean_appointments(
        spark, data_dir, "appointment_status", "is_telemedicine"
    )
    return clinical_reports.appointment_shares(appointments)


def appointment_headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the no-show rate and visit efficiency."""
    return clinical_reports.appointment_kpis(clean_appointments(spark, data_dir))


def wait_and_copay_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean wait time and copay of completed appointments per appointment type."""
    columns = (
        "appointment_type",
        "appointment_status",
        "wait_time_mins",
        "copay_amount",
    )
    return clinical_reports.wait_and_copay_by_type(
        clean_appointments(spark, data_dir, *columns)
    )


def facility_operations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return no-show, telemedicine, wait time and efficiency metrics per facility."""
    return clinical_reports.facility_operations(clean_appointments(spark, data_dir))


def patients_top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five primary diagnoses by patient count."""
    return clinical_reports.top_primary_diagnoses(clean_patients(spark, data_dir))


def patient_base_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patient counts broken down by each of five attributes."""
    return clinical_reports.patient_breakdowns(clean_patients(spark, data_dir))


def visits_with_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all encounters, flagging unbilled visits and claims with no matching visit."""
    join_keys = ("patient_id", "provider_id")
    return clinical_reports.visits_with_claims(
        clean_appointments(
            spark,
            data_dir,
            "appointment_id",
            *join_keys,
            "scheduled_date_time",
            "appointment_status"
        ),
        clean_claims(
            spark, data_dir, "claim_id", *join_keys, "service_date", "billed_amount"
        ),
    )


def no_show_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Train on appointments before ``cutoff`` and return the no-show risk and outcome of those on or after it."""
    appointments = staged(
        clean_appointments(spark, data_dir).select(
            "appointment_id", "is_no_show", *BOOKING_COLUMNS
        )
    )
    model = NoShowModel(_create_scratch_warehouse(spark))
    is_before_cutoff = is_before_day("scheduled_date_time", cutoff)
    model.train(appointments.filter(is_before_cutoff))
    return model.score(
        appointments.filter(~is_before_cutoff), "appointment_id", "is_no_show"
    )


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.scratch(spark, "healthcare")


def _read_calendar_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the claim and appointment columns required to build the date dimension."""
    return clean_claims(spark, data_dir, "service_date"), clean_appointments(
        spark, data_dir, "scheduled_date_time"
    )


def _build_star_dimensions(
    spark: SparkSession, data_dir: str, *claim_columns: str
) -> tuple[ClaimsStarSchema, DataFrame]:
    """Write the dimensions, then return the star schema and the silver claims needed for its fact table."""
    star_schema = ClaimsStarSchema(_create_scratch_warehouse(spark))
    store = star_schema.warehouse.store
    claims, appointments = run_concurrently(
        spark,
        lambda: store("silver/claims", clean_claims(spark, data_dir, *claim_columns)),
        lambda: store(
            "silver/appointments",
            clean_appointments(spark, data_dir, *gold.APPOINTMENT_SOURCE_COLUMNS),
        ),
    )
    star_schema.rebuild_dimensions(
        clean_patients(spark, data_dir), claims, appointments
    )
    return star_schema, claims


def _build_star_schema(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> ClaimsStarSchema:
    star_schema, claims = _build_star_dimensions(spark, data_dir)
    star_schema.rebuild_fact(claims, strict)
    return star_schema
