"""An anonymised dataset for research partners."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import ratio
from lakewright.functions.times import floor_to_multiple
from lakewright.sources.warehouse import Warehouse

MIN_GROUP_SIZE = 5
AGE_BAND_YEARS = 20


def build_anonymous_aggregate(
    claims: DataFrame, patients: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Aggregate claims by state, gender and age band, suppressing small groups to limit re-identification risk."""
    per_patient = claims.groupBy("patient_id").agg(
        F.count("*").alias("claims"), F.sum("billed_amount").alias("billed")
    )
    demographics = patients.select(
        "patient_id",
        "state",
        "gender",
        floor_to_multiple("age", AGE_BAND_YEARS).alias("age_band"),
    )
    groups = (
        per_patient.join(demographics, "patient_id")
        .groupBy("state", "gender", "age_band")
        .agg(
            F.count("*").alias("patients"),
            F.sum("claims").alias("claims"),
            ratio(F.sum("billed"), F.sum("claims"), scale=2).alias("avg_billed"),
        )
    )
    return groups.filter(F.col("patients") >= min_group_size)


def publish_anonymous_aggregate(
    claims: DataFrame,
    patients: DataFrame,
    warehouse: Warehouse,
    min_group_size: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Write and return the anonymised research dataset."""
    return warehouse.store(
        "exports/research_claims",
        build_anonymous_aggregate(claims, patients, min_group_size),
    )
