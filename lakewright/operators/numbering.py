"""Consecutive row numbers without a single-partition sort."""

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions import ColumnOrName
from lakewright.session import staged

# ``monotonically_increasing_id`` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, output_col: str, *order_by: ColumnOrName, start: int = 1
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers from ``start``, ordered by ``order_by``.

    Rows are range-partitioned, and each partition is offset by the row count of those before it. Range bounds are
    sampled and could change on recomputation, so the sorted rows are materialized before they are counted.
    """
    position = F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    sorted_df = staged(
        df.orderBy(*order_by).withColumns(
            {"_range": F.spark_partition_id(), "_position": position}
        )
    )
    row_counts = dict(sorted_df.groupBy("_range").count().collect())
    offsets = F.lit(
        list(
            accumulate(
                (
                    row_counts.get(index, 0)
                    for index in range(max(row_counts, default=0))
                ),
                initial=start,
            )
        )
    )
    return sorted_df.select(
        (F.get(offsets, "_range") + F.col("_position")).alias(output_col), *df.columns
    )
