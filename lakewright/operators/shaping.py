"""Column parsing, schema alignment and unions for sources with different schemas."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ColumnParser = Callable[[str], Column]

LOADED_AT = "_loaded_at"


def parse_columns(raw_df: DataFrame, parsers: Mapping[str, ColumnParser]) -> DataFrame:
    """Apply ``parsers`` to an all-string DataFrame, converting empty strings to null in the remaining columns."""
    exprs = (
        f"`{name}`" if name in parsers else f"nullif(`{name}`, '') AS `{name}`"
        for name in raw_df.columns
    )
    return raw_df.selectExpr(*exprs).withColumns(
        {name: parse(name) for name, parse in parsers.items()}
    )


def with_column_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, ensuring it is evaluated only once per row.

    When Spark pushes a filter below a projection, it inlines the expression at every reference. Wrapping the
    expression in a generator prevents this, even if the generator yields a single row.
    """
    return rows.withColumn(name, F.explode(F.array(expr)))


def conform_to_schema(rows: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select exactly the columns in ``schema``, in order, filling missing ones with typed nulls."""
    existing = set(rows.columns)
    columns = (
        name if name in existing else F.lit(None).cast(dtype).alias(name)
        for name, dtype in schema.items()
    )
    return rows.select(*columns)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Create a small DataFrame from rows embedded in the query plan, so it runs without a Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema, row, strict=True)) for row in rows], default=str
    )
    fields = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{fields}>>"))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_audit_columns(
    rows: DataFrame, load_time_column: str = LOADED_AT, **constants: Any
) -> DataFrame:
    """Add constant lineage columns, followed by the load timestamp."""
    audit_columns = {name: F.lit(value) for name, value in constants.items()}
    return rows.withColumns({**audit_columns, load_time_column: F.current_timestamp()})


def drop_audit_columns(rows: DataFrame) -> DataFrame:
    """Drop the audit columns, identified by a leading underscore."""
    return rows.drop(*(name for name in rows.columns if name.startswith("_")))


def evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Return the existing schema with new columns appended. Raise ``TypeError`` if a column's type changes."""
    existing_types = {
        field.name.lower(): field.dataType.simpleString() for field in existing
    }
    for field in incoming:
        data_type = field.dataType.simpleString()
        if existing_types.get(field.name.lower(), data_type) != data_type:
            raise TypeError(
                f"Column {field.name} is stored as {existing_types[field.name.lower()]}, not as {data_type}"
            )
    return StructType(
        [
            *existing,
            *(field for field in incoming if field.name.lower() not in existing_types),
        ]
    )
