"""Data profiling: cast failures, null counts, key skew and reconciliation checksums."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.parsing import empty_to_null
from lakewright.operators.shaping import ColumnParser, create_literal_df
from lakewright.operators.summaries import top_n, value_counts


def null_count_exprs(columns: Sequence[str]) -> dict[str, Column]:
    """Return an aggregate expression named ``null_<column>`` that counts the nulls in each column."""
    return {f"null_{name}": F.count_if(F.isnull(name)) for name in columns}


def build_cast_report(
    raw_df: DataFrame, parsers: Mapping[str, ColumnParser]
) -> DataFrame:
    """Report each parsed column's missing, valid and invalid value counts, and its most frequent invalid value."""
    cell_structs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.isnotnull(parse(name)).alias("readable"),
            empty_to_null(name).alias("text"),
        )
        for name, parse in parsers.items()
    )
    parse_results = raw_df.select(F.inline(F.array(*cell_structs))).withColumn(
        "text", F.expr("IF(readable, NULL, text)")
    )
    counts = value_counts(parse_results, ["column_name", "readable", "text"], "cells")
    column_names_df = create_literal_df(
        raw_df.sparkSession, [(name,) for name in parsers], {"column_name": "string"}
    )
    return (
        counts.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.expr(
                "sum(IF(NOT readable AND text IS NULL, cells, 0)) AS missing_values"
            ),
            F.expr("sum(IF(readable, cells, 0)) AS readable_values"),
            F.expr("sum(IF(text IS NOT NULL, cells, 0)) AS unreadable_values"),
            F.expr(
                "min_by(text, struct(-cells, text)) FILTER (WHERE text IS NOT NULL) AS top_unreadable"
            ),
        )
    )


def build_skew_report(df: DataFrame, key: str, count: int) -> DataFrame:
    """Report the ``count`` most frequent keys with their share of all rows and their ratio to the median row count.

    The exact median is cheap: it is taken over per-key row counts, and n rows allow only about sqrt(2n) distinct ones.
    """
    key_counts = value_counts(df, [key], "row_count")
    overall_stats = key_counts.agg(
        F.struct(
            F.sum("row_count").alias("rows"), F.median("row_count").alias("median")
        )
    ).scalar()
    top_keys = top_n(
        key_counts, count, F.desc("row_count"), F.asc_nulls_last(key)
    ).withColumn("overall", overall_stats)
    return top_keys.withColumns(
        {
            "row_share": F.col("row_count") / F.col("overall.rows"),
            "cumulative_share": F.sum("row_count").over(Window.orderBy("rank_no"))
            / F.col("overall.rows"),
            "times_median": F.col("row_count") / F.col("overall.median"),
        }
    ).drop("overall")


def checksum(columns: Sequence[str]) -> Column:
    """Return an order-independent aggregate checksum that detects changed, missing or duplicated rows.

    Row hashes are summed, since duplicate pairs would cancel out under XOR. Spark's hash skips nulls, so the null
    mask is hashed too; otherwise a value shifted into an adjacent null column would go undetected.
    """
    row_hash = F.xxhash64(*columns, *(F.isnull(name) for name in columns))
    return F.sum(row_hash.cast("decimal(38,0)")).cast("string")
