"""Build silver DataFrames directly from the raw tables in a data directory, for jobs without persisted layers."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.healthcare.appointments import APPOINTMENTS, SILVER_APPOINTMENTS
from lakewright.plans.healthcare.claims import CLAIMS, SILVER_CLAIMS
from lakewright.plans.healthcare.patients import PATIENTS, build_silver_patients


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver patients without writing a table."""
    return build_silver_patients(PATIENTS.read(spark, data_dir))


def clean_claims(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return silver claims without writing a table. Pass the required source ``columns`` to skip casting the rest."""
    raw = CLAIMS.read(spark, data_dir)
    return SILVER_CLAIMS.pick(raw, columns) if columns else SILVER_CLAIMS.refine(raw)


def clean_appointments(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return silver appointments without writing a table, optionally limited to the given source ``columns``."""
    raw = APPOINTMENTS.read(spark, data_dir)
    return (
        SILVER_APPOINTMENTS.pick(raw, columns)
        if columns
        else SILVER_APPOINTMENTS.refine(raw)
    )
