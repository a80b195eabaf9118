"""Row-level security that restricts each user to claims from their granted facilities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null, total
from lakewright.operators.joins import lookup_join
from lakewright.session import staged
from lakewright.sources.warehouse import Warehouse


class FacilityAccess:
    """Stores facility grants and uses them to filter claims."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.grants = warehouse.table("governance/facility_grants")

    def set_grants(self, grants: DataFrame) -> None:
        """Overwrite all (``user_id``, ``facility_id``) grants. A null facility lists the user but grants no access."""
        self.grants.replace(
            grants.filter(F.isnotnull("user_id"))
            .select("user_id", "facility_id")
            .distinct()
        )

    def visible_claims(self, claims: DataFrame, user_id: str) -> DataFrame:
        """Return the claims the user can access, or no rows for an unknown user."""
        granted_facilities = (
            self.grants.read().filter(F.col("user_id") == user_id).select("facility_id")
        )
        return lookup_join(
            claims, granted_facilities, ["facility_id"], "left_semi"
        ).select(*claims.columns)

    def review(self, claims: DataFrame) -> DataFrame:
        """Write and return per-user access totals: facilities, claims, distinct patients and billed amount.

        Joining claims to grants would fan out each facility's claims across its users. Claim counts and amounts are
        additive across facilities, so they are aggregated per facility before the join.
        """
        with self.warehouse.working():
            return self.warehouse.store(
                "governance/access_review",
                _compute_visible_totals(self.grants.read(), claims),
            )


def _compute_visible_totals(grants: DataFrame, claims: DataFrame) -> DataFrame:
    grouped_claims = claims.filter(F.isnotnull("facility_id")).groupBy(
        "facility_id", "patient_id"
    )
    facility_patients = staged(
        grouped_claims.agg(
            F.count("*").alias("claims"), total("billed_amount").alias("billed")
        )
    )
    facility_totals = facility_patients.groupBy("facility_id").agg(
        F.count("*").alias("patients"),
        F.sum("claims").alias("claims"),
        F.sum("billed").alias("billed"),
    )
    users = staged(
        _aggregate_by_user(lookup_join(grants, facility_totals, ["facility_id"]))
    )
    extra_patients = _count_patients_outside_largest_facility(
        users, grants, staged(_build_cohorts(facility_patients))
    )
    return lookup_join(users, staged(extra_patients), ["grant_set"]).select(
        "user_id",
        "granted_facilities",
        zero_if_null("claims").alias("visible_claims"),
        (zero_if_null("largest.patients") + zero_if_null("further_patients")).alias(
            "visible_patients"
        ),
        zero_if_null("billed").alias("visible_billed"),
    )


def _hash_facility_set() -> Column:
    """Aggregate any number of distinct facility IDs into an order-independent 128-bit hash."""
    hashes = (
        F.when(F.isnotnull("facility_id"), F.xxhash64(F.lit(seed), "facility_id"))
        for seed in (1, 2)
    )
    return F.concat_ws(
        "/", *(F.sum(hash_col.cast("decimal(20,0)")) for hash_col in hashes)
    )


def _aggregate_by_user(grant_totals: DataFrame) -> DataFrame:
    """Compute each user's totals, ``largest`` facility by patient count, and ``grant_set`` hash."""
    return grant_totals.groupBy("user_id").agg(
        F.count("facility_id").alias("granted_facilities"),
        F.sum("claims").alias("claims"),
        total("billed").alias("billed"),
        F.max(F.struct("patients", "facility_id")).alias("largest"),
        _hash_facility_set().alias("grant_set"),
    )


def _build_cohorts(facility_patients: DataFrame) -> DataFrame:
    """Group patients into cohorts by the set of facilities they attend. Return one row per cohort and facility."""
    patient_cohorts = facility_patients.groupBy("patient_id").agg(
        _hash_facility_set().alias("cohort")
    )
    cohorts = patient_cohorts.groupBy("cohort").agg(
        F.count("*").alias("patients"), F.min("patient_id").alias("patient_id")
    )
    return facility_patients.join(cohorts, "patient_id").select(
        "facility_id", "cohort", "patients"
    )


def _count_patients_outside_largest_facility(
    users: DataFrame, grants: DataFrame, cohorts: DataFrame
) -> DataFrame:
    """Count the distinct patients in each grant set who do not attend its largest facility.

    Distinct patient counts are not additive across facilities, but a cohort is either fully visible or not visible
    at all. Grant sets are therefore joined to cohorts rather than patients, and single-facility users skip the join.
    """
    multi_facility_users = users.filter("granted_facilities > 1").withColumn(
        "largest_id", F.col("largest.facility_id")
    )
    one_user_per_set = multi_facility_users.groupBy("grant_set", "largest_id").agg(
        F.min("user_id").alias("user_id")
    )
    other_facilities = (
        grants.join(one_user_per_set, "user_id")
        .filter("facility_id != largest_id")
        .drop("user_id")
    )
    candidates = lookup_join(cohorts, other_facilities, ["facility_id"], "inner")
    counted = cohorts.select(F.col("facility_id").alias("largest_id"), "cohort")
    uncounted = lookup_join(
        candidates, counted, ["largest_id", "cohort"], "left_anti"
    ).select("grant_set", "cohort", "patients")
    return (
        uncounted.distinct()
        .groupBy("grant_set")
        .agg(F.sum("patients").alias("further_patients"))
    )
