"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.operators.skew import random_salt


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by ``order_by`` descending, with nulls last.

    Include enough columns to break every tie, or the result depends on the input order. Spark selects the top row
    within each partition before the shuffle, so a hot key shuffles only one row per partition.
    """
    return (
        df.withColumn("_rank", _rank(keys, order_by)).filter("_rank = 1").drop("_rank")
    )


def flag_latest(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    flag_col: str,
    handle_skew: bool = True,
) -> DataFrame:
    """Return all rows, with ``flag_col`` true on the row that ``get_latest_per_key`` selects for each key.

    Superseded rows are retained, so they must be shuffled too. With ``handle_skew``, rows are first ranked within
    salted groups, and only the top row of each group is ranked again in a single task. This adds a second shuffle.
    """
    if not handle_skew:
        return df.withColumn(flag_col, _rank(keys, order_by) == 1)
    salted = df.withColumn("_heat", random_salt(df))
    salted = salted.withColumn(
        "_heat", F.when(_rank([*keys, "_heat"], order_by) > 1, F.col("_heat"))
    )
    return salted.withColumn(
        flag_col, F.isnull("_heat") & (_rank([*keys, "_heat"], order_by) == 1)
    ).drop("_heat")


def find_new_rows(df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the distinct rows not in ``existing_df``. Unlike ``subtract``, this deduplicates before the shuffle."""
    combined = df.unionByName(
        existing_df.withColumn("_known", F.lit(True)), allowMissingColumns=True
    )
    return (
        combined.groupBy(*df.columns)
        .agg(F.count("_known").alias("_known"))
        .filter("_known = 0")
        .drop("_known")
    )


def get_mode_per_key(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null ``value_col`` per key, breaking ties by the smallest value."""
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_count"))
    )
    most_frequent = F.min(F.struct(F.negative("_count"), value_col))
    return counts.groupBy(*keys).agg(most_frequent[value_col].alias(value_col))


def _rank(keys: Sequence[str], order_by: Sequence[str]) -> Column:
    partition_clause = ", ".join(f"`{name}`" for name in keys)
    order_clause = ", ".join(
        f"`{name}` DESC" for name in dict.fromkeys(order_by) if name not in keys
    )
    return F.expr(
        f"row_number() OVER (PARTITION BY {partition_clause} ORDER BY {order_clause})"
    )
