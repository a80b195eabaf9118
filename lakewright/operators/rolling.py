"""Rolling windows over per-key time series, without sorting all of a key's rows in one task."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null
from lakewright.functions.times import floor_to_multiple, duration_to_micros
from lakewright.operators.numbering import add_row_numbers


def with_trailing_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    reach: int,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a per-key rolling sum of each measure over the range from ``position - reach`` to ``position``.

    ``position`` is an integer, such as microseconds or a row number, and both bounds are inclusive. Sums ignore
    nulls and are null if the window has no values.

    Positions are split into blocks of size ``reach``, so a window is a suffix of one block plus a prefix of the next.
    Each row is replicated to the next block, where running sums in both directions give the suffix and prefix. The
    cost per row is independent of the window size, nothing is subtracted, so an outlier cannot reduce the precision
    of later sums, and no task needs more than two blocks of a key.
    """
    blocks = df.withColumns(
        {
            "_offset": F.pmod(position, F.lit(reach)),
            "_block": floor_to_multiple(position, reach),
        }
    )
    replicated = blocks.withColumn(
        "_visiting", F.explode(F.array(F.lit(False), F.lit(True)))
    )
    is_replica = F.col("_visiting")
    replicated = replicated.withColumn(
        "_block", F.col("_block") + F.when(is_replica, reach).otherwise(0)
    )
    block_window = Window.partitionBy(*keys, "_block")
    asc_window = block_window.orderBy("_offset")
    desc_window = block_window.orderBy(F.desc("_offset"))
    partial_sums = replicated.withColumns(
        {
            **{
                f"_head_{name}": F.sum(F.when(~is_replica, expr)).over(asc_window)
                for name, expr in measures.items()
            },
            **{
                f"_tail_{name}": F.sum(F.when(is_replica, expr)).over(desc_window)
                for name, expr in measures.items()
            },
        }
    )
    sums = (
        F.expr(
            f"coalesce(_tail_{name} + _head_{name}, _tail_{name}, _head_{name}) AS {name}"
        )
        for name in measures
    )
    return partial_sums.filter(~is_replica).select(*df.columns, *sums)


def with_preceding_sums(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    window_size: int,
    measures: Mapping[str, Column],
    block_size: int | None = None,
) -> DataFrame:
    """Add a per-key sum of each measure over up to ``window_size`` preceding rows, or 0 if there are none.

    Each sum is the difference of two running sums, so the cost is independent of the window size. Measures must
    therefore have exact types: integers or decimals. Set ``block_size`` if keys may be skewed; each task then gets at
    most that many of a key's rows, plus the ``window_size`` rows before them.
    """
    if block_size:
        numbered = add_row_numbers(df, "_position", *keys, time_col)
        blocks = _assign_overlapping_blocks(
            numbered, F.col("_position"), block_size, overlap=window_size
        )
        summed = with_preceding_sums(
            blocks, [*keys, "_block"], time_col, window_size, measures
        )
        return summed.filter("_at_home").select(*df.columns, *measures)
    window = Window.partitionBy(*keys).orderBy(time_col)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    running_sums = df.withColumns(
        {
            name: zero_if_null(F.sum(expr).over(preceding_window))
            for name, expr in measures.items()
        }
    )
    return running_sums.withColumns(
        {
            name: F.col(name) - F.lag(name, window_size, 0).over(window)
            for name in measures
        }
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    reach: timedelta,
    span: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Add ``previous``, a struct of ``value_cols`` from the key's preceding row, or null if none is within ``reach``.

    Rows are split into time blocks of ``span``; only those within ``reach`` of a block's end are replicated to the next.
    """
    blocks = _assign_overlapping_blocks(
        df,
        F.unix_micros(time_col),
        duration_to_micros(span),
        overlap=duration_to_micros(reach),
    )
    window = Window.partitionBy(*keys, "_block").orderBy(time_col)
    is_within_lookback = F.unix_micros(time_col) - F.unix_micros(
        F.lag(time_col).over(window)
    ) <= duration_to_micros(reach)
    lagged = blocks.withColumn(
        "previous",
        F.when(is_within_lookback, F.lag(F.struct(*value_cols)).over(window)),
    )
    return lagged.filter("_at_home").select(*df.columns, "previous")


def _assign_overlapping_blocks(
    df: DataFrame, position: Column, block_size: int, overlap: int
) -> DataFrame:
    """Assign each row a ``_block`` and replicate it to the next if within ``overlap``. ``_at_home`` flags originals."""
    if overlap > block_size:
        raise ValueError(f"A block of {block_size} cannot hold a window of {overlap}")
    first_block = floor_to_multiple(position, block_size)
    last_block = floor_to_multiple(position + overlap, block_size)
    blocks = df.withColumn(
        "_block", F.explode(F.sequence(first_block, last_block, F.lit(block_size)))
    )
    return blocks.withColumn("_at_home", F.col("_block") == first_block)
