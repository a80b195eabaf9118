"""Helpers for creating small test DataFrames and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.sources.datasets import Dataset


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def create_input_df(
    spark: SparkSession, dataset: Dataset, records: Iterable[Mapping], **defaults
) -> DataFrame:
    """Create a DataFrame with the dataset's schema. Missing columns use ``defaults`` or fall back to null."""
    filled = [{**defaults, **record} for record in records]
    assert all(record.keys() <= dataset.types.keys() for record in filled)
    return create_df(
        spark,
        dataset.schema,
        [[record.get(name) for name in dataset.columns] for record in filled],
    )


def records(rows: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries, with timestamps in UTC."""
    return rows.toArrow().to_pylist()


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    return in_order(
        tuple(record.values())
        for record in records(rows.select(*columns) if columns else rows)
    )


def values(rows: DataFrame, column: str) -> list:
    return [value for (value,) in to_sorted_tuples(rows, column)]


def in_order(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (
                value is not None,
                float(f"{value:.7g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a small tolerance."""
    actual = in_order(actual)
    expected = in_order(expected)
    for actual_row, expected_row in zip(actual, expected):
        if not all(map(_is_close, actual_row, expected_row)):
            raise AssertionError(f"\nactual   {actual_row}\nexpected {expected_row}")
    assert len(actual) == len(expected)


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(
    rows: DataFrame, sql: str, data_dir: str, ignore_columns: Sequence[str] = ()
) -> None:
    """Assert that the rows match the DuckDB query result, excluding the nondeterministic ``ignore_columns``."""
    expected = run_duckdb_sql(sql, data_dir)
    actual_df = rows.drop(*ignore_columns)
    assert set(ignore_columns) <= set(rows.columns)
    assert actual_df.columns == expected.column_names
    assert_same_rows(
        to_sorted_tuples(actual_df),
        (tuple(record.values()) for record in expected.to_pylist()),
    )


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
