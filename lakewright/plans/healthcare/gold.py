"""Gold layer: a star schema with a claims fact table and patient, provider, facility and date dimensions."""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from lakewright.functions.times import utc_date
from lakewright.loads.dimensions import (
    Dimension,
    IntegrityError,
    check_orphan_counts,
    orphan_count_exprs,
    build_orphan_report,
    resolve_surrogate_keys,
)
from lakewright.operators.calendar import build_calendar
from lakewright.operators.dedup import get_latest_per_key, get_mode_per_key
from lakewright.operators.shaping import with_audit_columns
from lakewright.session import cached, run_concurrently, staged
from lakewright.sources.warehouse import Warehouse

# Contact details and the social security number are not propagated beyond silver.
PATIENT_ATTRIBUTES = """
    patient_id mrn first_name last_name date_of_birth age gender blood_type ethnicity state zip_code insurance_payer
    insurance_payer_code insurance_type primary_diagnosis primary_diagnosis_desc specialty is_active
""".split()

# Claim and appointment columns required to build the dimensions.
PROVIDER_SOURCE_COLUMNS = (
    "claim_id",
    "service_date",
    "provider_id",
    "provider_name",
    "provider_specialty",
)
FACILITY_SOURCE_COLUMNS = (
    "claim_id",
    "service_date",
    "facility_id",
    "facility_name",
    "facility_type",
)
APPOINTMENT_SOURCE_COLUMNS = ("facility_id", "facility_state", "scheduled_date_time")

FACT_COLUMNS = """
    claim_id patient_key provider_key facility_key date_key patient_id provider_id facility_id service_date
    billed_amount approved_amount denied_amount patient_responsibility net_revenue_amount denial_impact_amount
    length_of_stay claim_lag_days claim_status is_denied denial_reason cpt_code cpt_description procedure_category
    diagnosis_code diagnosis_description icd10_valid is_inpatient submission_date processed_date
""".split()

# Maps each foreign key in the fact table to the claim column used to look it up.
FOREIGN_KEYS = {
    "patient_key": "patient_id",
    "provider_key": "provider_id",
    "facility_key": "facility_id",
    "date_key": "service_date",
}


def extract_providers(claims: DataFrame) -> DataFrame:
    """Return one row per provider, with attributes from their latest claim."""
    return _get_latest_attributes(
        claims, "provider_id", "provider_name", "provider_specialty"
    )


def extract_facilities(claims: DataFrame, appointments: DataFrame) -> DataFrame:
    """Return one row per facility in claims, with its latest attributes and most frequent state in appointments."""
    states = get_mode_per_key(appointments, ["facility_id"], "facility_state")
    return _get_latest_attributes(
        claims, "facility_id", "facility_name", "facility_type"
    ).join(states, "facility_id", "left")


def activity_by_day(claims: DataFrame, appointments: DataFrame) -> DataFrame:
    """Count claims for each service or appointment date. Undated claims are grouped under a null ``full_date``."""
    service_dates = claims.select(
        F.col("service_date").alias("full_date"), F.lit(1).alias("claims")
    )
    appointment_dates = appointments.select(
        utc_date("scheduled_date_time").alias("full_date"), F.lit(0).alias("claims")
    )
    return (
        service_dates.unionByName(appointment_dates)
        .groupBy("full_date")
        .agg(F.sum("claims").alias("claims"))
    )


def net_revenue() -> Column:
    """Return the amount the payer owes on a claim: approved amount minus patient responsibility."""
    return F.col("approved_amount") - F.col("patient_responsibility")


def summarise_fact_orphans(fact: DataFrame, max_examples: int = 5) -> DataFrame:
    """Summarise orphaned claims per foreign key, with the cause and the first few claim IDs as examples."""
    return build_orphan_report(
        fact, FOREIGN_KEYS, "claim_id", max_examples
    ).withColumnRenamed("examples", "example_claim_ids")


class ClaimsStarSchema:
    """Builds the gold fact table and its four dimensions from silver data."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.patients = Dimension.at(
            warehouse, "gold/dim_patient", "patient_id", "patient_key"
        )
        self.providers = Dimension.at(
            warehouse, "gold/dim_provider", "provider_id", "provider_key"
        )
        self.facilities = Dimension.at(
            warehouse, "gold/dim_facility", "facility_id", "facility_key"
        )
        self.calendar = Dimension.at(
            warehouse, "gold/dim_date", "full_date", "date_key"
        )
        self.fact = warehouse.table(
            "gold/fact_claims",
            cluster_by=["diagnosis_code", "claim_status", "service_date"],
        )

    @property
    def dimensions(self) -> list[Dimension]:
        return [self.patients, self.providers, self.facilities, self.calendar]

    def rebuild_dimensions(
        self, patients: DataFrame, claims: DataFrame, appointments: DataFrame
    ) -> None:
        """Rebuild the four dimensions concurrently."""
        run_concurrently(
            self.warehouse.spark,
            partial(self.patients.rebuild, patients.select(*PATIENT_ATTRIBUTES)),
            partial(self.providers.rebuild, extract_providers(claims)),
            partial(self.facilities.rebuild, extract_facilities(claims, appointments)),
            partial(self.rebuild_calendar, claims, appointments),
        )

    def rebuild_calendar(self, claims: DataFrame, appointments: DataFrame) -> None:
        """Write a date dimension spanning all service and appointment dates, and verify that none is missing."""
        with cached(activity_by_day(claims, appointments)) as daily_activity:
            self.calendar.store(build_calendar(daily_activity, "full_date"))
            missing_day = (
                daily_activity.dropna()
                .join(self.calendar.read(), "full_date", "left_anti")
                .first()
            )
        if missing_day:
            raise IntegrityError(f"The calendar lacks {missing_day['full_date']}")

    def with_keys(self, claims: DataFrame) -> DataFrame:
        """Add surrogate keys from the stored dimensions, keeping one row per claim. Unmatched keys are null."""
        return resolve_surrogate_keys(
            claims.withColumn("full_date", F.col("service_date")), self.dimensions
        )

    def rebuild_fact(self, claims: DataFrame, strict: bool = False) -> None:
        """Overwrite the fact table. Orphaned claims log a warning or, if ``strict``, abort before the overwrite.

        The joined rows are staged so the dimension joins run only once. Orphans are counted during the staging
        write, and the sort reads from the staged copy.
        """
        derived_amounts = {
            "net_revenue_amount": net_revenue(),
            "denial_impact_amount": F.col("denied_amount"),
        }
        fact_df = (
            self.with_keys(claims).withColumns(derived_amounts).select(*FACT_COLUMNS)
        )
        observation = Observation()
        count_exprs = orphan_count_exprs(list(FOREIGN_KEYS))
        with self.warehouse.working():
            staged_df = staged(
                fact_df.observe(
                    observation,
                    *(expr.alias(name) for name, expr in count_exprs.items()),
                )
            )
            check_orphan_counts(self.fact.name, observation.get, strict)
            self.fact.replace(with_audit_columns(staged_df))
        self.warehouse.report(
            self.fact, **observation.get, **self.fact.stats()._asdict()
        )


def _get_latest_attributes(claims: DataFrame, key: str, *attributes: str) -> DataFrame:
    candidates = claims.filter(F.isnotnull(key)).select(
        key, *attributes, "service_date", "claim_id"
    )
    return get_latest_per_key(candidates, [key], ["service_date", "claim_id"]).select(
        key, *attributes
    )
