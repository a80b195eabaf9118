"""Detect columns that contain PII, including PII embedded in free text."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.operators.shaping import create_literal_df, union_by_name
from lakewright.sources.warehouse import Warehouse

# One regex per PII type, unanchored so it matches anywhere in a value.
EMAIL_PATTERN = r"[A-Za-z0-9]@[A-Za-z0-9.-]+\.[A-Za-z]{2}"
SSN_PATTERN = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
PHONE_PATTERN = r"(?<![0-9])[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])"

# Cheap pre-filter: SSNs and phone numbers share this minimum length and suffix, which rules out most values.
_MIN_NUMBER_LENGTH = 11
_NUMBER_SUFFIX_PATTERN = "[ .-][0-9]{4}(?![0-9])"


def classify_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-empty count, match count per pattern and ``has_pii`` flag for each table's string columns."""
    counts = union_by_name(
        _count_matches(df).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
    return counts.withColumn(
        "has_pii", F.greatest("email_values", "ssn_values", "phone_values") > 0
    )


def publish_classification(
    tables: Mapping[str, DataFrame], warehouse: Warehouse
) -> DataFrame:
    """Write and return the column classification. It contains only counts, never the matched values."""
    return warehouse.store("governance/column_classification", classify_columns(tables))


def _count_matches(df: DataFrame) -> DataFrame:
    """Count matches per string column in one pass. A null placeholder per column keeps empty tables in the output."""
    string_columns = [name for name, data_type in df.dtypes if data_type == "string"]
    schema = {"position": "int", "value": "string"}
    placeholders = create_literal_df(
        df.sparkSession,
        [(position, None) for position in range(len(string_columns))],
        schema,
    )
    cells = (
        df.select(F.posexplode(F.array(*string_columns)).alias(*schema))
        .filter("value != ''")
        .unionByName(placeholders)
    )
    value = F.col("value")
    counts = (
        cells.withColumn("number", F.when(_may_contain_ssn_or_phone(value), value))
        .groupBy("position")
        .agg(
            F.get(F.lit(string_columns).cast("array<string>"), "position").alias(
                "column_name"
            ),
            F.count(value).alias("filled_values"),
            F.count(F.when(value.contains("@") & value.rlike(EMAIL_PATTERN), 1)).alias(
                "email_values"
            ),
            F.count(F.when(F.col("number").rlike(SSN_PATTERN), 1)).alias("ssn_values"),
            F.count(F.when(F.col("number").rlike(PHONE_PATTERN), 1)).alias(
                "phone_values"
            ),
        )
    )
    return counts.drop("position")


def _may_contain_ssn_or_phone(value: Column) -> Column:
    return (F.octet_length(value) >= _MIN_NUMBER_LENGTH) & value.rlike(
        _NUMBER_SUFFIX_PATTERN
    )
