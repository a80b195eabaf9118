"""Diagnosis code format checks."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def looks_like_icd10(column: str) -> Column:
    """Check for an ICD-10 prefix (an uppercase letter, then a digit). Used only to flag rows, never to drop them."""
    return F.rlike(column, F.lit("^[A-Z][0-9]"))
