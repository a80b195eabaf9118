"""Counts, breakdowns and rankings for reports and load checks."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import percentage
from lakewright.operators.shaping import union_by_name


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def measure(df: DataFrame, aggregates: Mapping[str, Column]) -> dict[str, Any]:
    """Compute aggregates over all rows in one job and return them by name."""
    return df.agg(*alias_columns(aggregates)).first().asDict()


def value_counts(df: DataFrame, columns: Sequence[str], count_column: str) -> DataFrame:
    """Count the rows for each combination of values, treating null as a distinct value."""
    return df.groupBy(*columns).agg(F.count("*").alias(count_column))


def aggregate_by_each(
    df: DataFrame,
    columns: Sequence[str],
    aggregates: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate by each column in one pass, with its name in ``split_by`` and its string value in ``split_value``."""
    splits = (
        F.struct(
            F.lit(name).alias("split_by"),
            F.col(name).cast("string").alias("split_value"),
        )
        for name in columns
    )
    unpivoted = df.select("*", F.inline(F.array(*splits)))
    return unpivoted.groupBy(*within, "split_by", "split_value").agg(
        *alias_columns(aggregates)
    )


def pct_of_total(count_column: str, within: Sequence[str]) -> Column:
    """Return ``count_column`` as a percentage of its group total. Intended for already aggregated rows."""
    return percentage(
        count_column, F.sum(count_column).over(Window.partitionBy(*within))
    )


def top_n(df: DataFrame, n: int, *order_by: Column) -> DataFrame:
    """Return the top ``n`` rows with ``rank_no`` as the first column. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias("rank_no"), "*")
    )


def count_rows_and_keys(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return ``row_count`` and ``distinct_keys`` per ``table_name``, given each table's DataFrame and key column."""
    return union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.count_distinct(key).alias("distinct_keys"),
        )
        for name, (df, key) in tables.items()
    )
