"""Reports on claims. Most join on natural keys, so they run on the gold fact and dimensions or directly on silver.

Claims are pre-aggregated to one row per join key, so high-volume patients or facilities do not skew the joins.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import mean, zero_if_null, percentage, total
from lakewright.loads.dimensions import join_dimension_attributes
from lakewright.operators.calendar import month_name
from lakewright.operators.shaping import union_by_name
from lakewright.operators.summaries import top_n
from lakewright.plans.healthcare.gold import ClaimsStarSchema, net_revenue

# Claim amount columns summed by the revenue reports.
AMOUNT_COLUMNS = (
    "billed_amount",
    "approved_amount",
    "denied_amount",
    "patient_responsibility",
)

# HyperLogLog sketches have up to 2**14 registers, which gives a standard error of 0.8%.
HLL_PRECISION_BITS = 14


def revenue_by_payer(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Sum billed, approved, net and denied amounts by the patient's payer, and compute the denial rate by amount."""
    payers = patients.select("patient_id", "insurance_payer")
    patient_totals = _sum_amounts_by(claims, "patient_id").join(payers, "patient_id")
    return _aggregate_revenue(patient_totals, "insurance_payer").orderBy(
        F.desc("total_billed"), "insurance_payer"
    )


def revenue_by_fiscal_quarter(star_schema: ClaimsStarSchema) -> DataFrame:
    """Aggregate revenue by fiscal quarter and provider specialty, joining the stored star schema on surrogate keys."""
    attributes = {
        star_schema.calendar: ["fiscal_year", "fiscal_quarter"],
        star_schema.providers: ["provider_specialty"],
    }
    group_columns = ("fiscal_year", "fiscal_quarter", "provider_specialty")
    return _aggregate_revenue(
        _sum_amounts_by(
            join_dimension_attributes(star_schema.fact.read(), attributes),
            *group_columns
        ),
        *group_columns
    )


def denial_reasons(silver_claims: DataFrame) -> DataFrame:
    """Aggregate denied claim counts and amounts by payer and denial reason."""
    denials = silver_claims.filter("is_denied").groupBy(
        "insurance_payer", "denial_reason"
    )
    return denials.agg(
        F.count("*").alias("denied_claims"),
        total("billed_amount").alias("total_billed"),
        total("denied_amount").alias("total_denied"),
        mean("denied_amount", 2).alias("avg_denied"),
    )


def claims_by_facility_state(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Aggregate claim counts and billed amounts by facility state and type."""
    return (
        _aggregate_claim_volume(claims, "facility_id")
        .join(facilities, "facility_id")
        .groupBy("facility_state", "facility_type")
        .agg(
            F.sum("claims").alias("claims"), total("total_billed").alias("total_billed")
        )
    )


def monthly_trend(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and billed and denied amounts by month of service."""
    with_month = claims.filter(F.isnotnull("service_date")).withColumn(
        "month", F.trunc("service_date", "month")
    )
    monthly_totals = with_month.groupBy("month").agg(
        F.year("month").alias("calendar_year"),
        F.month("month").alias("month_no"),
        month_name("month").alias("month_name"),
        F.count("*").alias("claims"),
        total("billed_amount").alias("total_billed"),
        total("denied_amount").alias("total_denied"),
    )
    return monthly_totals.orderBy("month").drop("month")


def top_diagnoses(claims: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top diagnoses by claim count."""
    diagnosis_columns = ("diagnosis_code", "diagnosis_description")
    return top_n(
        _aggregate_claim_volume(claims, *diagnosis_columns),
        limit,
        F.desc("claims"),
        *map(F.asc_nulls_last, diagnosis_columns)
    )


def status_summary(claims: DataFrame) -> DataFrame:
    """Aggregate claim counts and total and average amounts by status."""
    return claims.groupBy("claim_status").agg(
        F.count("*").alias("claims"),
        total("billed_amount").alias("total_billed"),
        mean("billed_amount", 2).alias("avg_billed"),
        mean("approved_amount", 2).alias("avg_approved"),
    )


def denial_rate_by_payer(silver_claims: DataFrame) -> DataFrame:
    """Compute the denial rate by claim count, grouped by the payer on the claim."""
    counts = silver_claims.groupBy("insurance_payer").agg(
        F.count("*").alias("total_claims"),
        F.count_if("is_denied").alias("denied_claims"),
    )
    return counts.withColumn(
        "denial_rate_pct", percentage("denied_claims", "total_claims")
    )


def lag_stats(claims: DataFrame) -> DataFrame:
    """Compute statistics on days from service to submission. Negative lags are excluded as data entry errors."""
    return claims.filter("claim_lag_days >= 0").agg(
        F.count("*").alias("claims"),
        mean("claim_lag_days", 1).alias("avg_lag_days"),
        F.min("claim_lag_days").alias("min_lag_days"),
        F.max("claim_lag_days").alias("max_lag_days"),
    )


def calendar_coverage(calendar: DataFrame, claims_per_day: DataFrame) -> DataFrame:
    """Count days and claims per fiscal quarter. Claims with no matching calendar date fall under a null quarter."""
    days = calendar.join(claims_per_day, "full_date", "full")
    calendar_date = F.when(F.isnotnull("date_key"), F.col("full_date"))
    return days.groupBy("fiscal_year", "fiscal_quarter").agg(
        F.min(calendar_date).alias("first_date"),
        F.max(calendar_date).alias("last_date"),
        F.count("date_key").alias("day_count"),
        F.count_if("is_weekend").alias("weekend_days"),
        F.sum(zero_if_null("claims")).alias("claims"),
        F.count_if(F.isnotnull("date_key") & (zero_if_null("claims") == 0)).alias(
            "days_without_claims"
        ),
    )


def approx_patients_per_provider(raw_claims: DataFrame) -> DataFrame:
    """Count claim rows and estimate distinct patients per provider, plus a grand total row with a null provider.

    HyperLogLog sketches merge across partitions and providers, so no patient IDs are shuffled. Sketches start at a few
    bytes, whereas ``approx_count_distinct`` would shuffle kilobytes for each provider in each partition.
    """
    claims_with_ids = raw_claims.filter("provider_id != '' AND patient_id != ''")
    per_provider = claims_with_ids.groupBy("provider_id").agg(
        F.count("*").alias("claim_rows"),
        F.hll_sketch_agg("patient_id", HLL_PRECISION_BITS).alias("sketch"),
    )
    overall = per_provider.agg(
        zero_if_null(F.sum("claim_rows")).alias("claim_rows"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # An unmerged sketch's estimate depends on update order, so union it with itself to make the result deterministic.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return union_by_name([per_provider, overall]).select(
        "provider_id", "claim_rows", estimate.alias("approx_patients")
    )


def _sum_amounts_by(claims: DataFrame, *group_columns: str) -> DataFrame:
    return claims.groupBy(*group_columns).agg(
        F.count("*").alias("total_claims"),
        F.sum("billed_amount").alias("total_billed"),
        F.sum("approved_amount").alias("total_approved"),
        F.sum(net_revenue()).alias("net_revenue"),
        F.sum("denied_amount").alias("total_denied"),
    )


def _aggregate_revenue(amounts: DataFrame, *group_columns: str) -> DataFrame:
    sum_exprs = (
        total(name).alias(name)
        for name in ("total_billed", "total_approved", "net_revenue", "total_denied")
    )
    totals = amounts.groupBy(*group_columns).agg(
        F.sum("total_claims").alias("total_claims"), *sum_exprs
    )
    return totals.withColumn(
        "denial_rate_pct", percentage("total_denied", "total_billed")
    )


def _aggregate_claim_volume(claims: DataFrame, *group_columns: str) -> DataFrame:
    return claims.groupBy(*group_columns).agg(
        F.count("*").alias("claims"), total("billed_amount").alias("total_billed")
    )
