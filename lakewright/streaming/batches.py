"""Exactly-once micro-batch writes to tables.

On restart, Spark replays the unfinished batch with the same batch ID. Each table records its last committed batch ID,
so a job that writes to several tables can simply rerun: committed writes are skipped and the rest are applied.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.operators.dedup import find_new_rows
from lakewright.operators.joins import prefilter_by_keys
from lakewright.operators.slicing import get_time_range
from lakewright.sources.table import Measures, Table
from lakewright.sources.warehouse import Warehouse


def start_job(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    warehouse: Warehouse,
    name: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a streaming query that calls ``process_batch`` with each micro-batch and its batch ID.

    The checkpoint is stored in the warehouse under ``name``. With a trigger ``interval`` such as ``"5 seconds"``, the
    query runs until stopped; otherwise it processes all available data and terminates.
    """
    checkpoint_path = warehouse.path(f"progress/{name}")
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def append_batch(
    df: DataFrame, table: Table, batch_id: int, measures: Measures = None
) -> DataFrame:
    """Append a batch to ``table`` and read it back, so that downstream steps do not recompute it."""
    table.append(df, batch=batch_id, measures=measures)
    return table.read_last_batch()


def append_deduplicated(
    df: DataFrame, table: Table, time_col: str, batch_id: int, measures: Measures = None
) -> DataFrame:
    """Append and return the batch's distinct rows that are not yet in ``table``, however late a duplicate arrives.

    Spark's streaming deduplication must either evict old rows or keep unbounded state, and shuffles all duplicates
    of a row to one task. Here they are dropped before the shuffle and compared with ``table``, which is partitioned by
    a date column of the rows. Duplicates share ``time_col``, so only the batch's days and time range are read.
    """
    if not table.exists():
        return append_batch(df.distinct(), table, batch_id, measures)
    time_range = get_time_range(df, time_col, day=table.partition_by)
    existing_df = prefilter_by_keys(
        table.read(partitions=time_range.days).filter(time_range.holds(time_col)),
        df,
        [time_col],
    )
    return append_batch(find_new_rows(df, existing_df), table, batch_id, measures)


def merge_totals(
    existing_df: DataFrame,
    delta_df: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return updated totals for the keys in ``delta_df``, aggregating each column with its existing value."""
    union_df = delta_df.withColumn("_changed", F.lit(True)).unionByName(
        existing_df, allowMissingColumns=True
    )
    totals = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    return (
        union_df.groupBy(*keys)
        .agg(*totals, F.max("_changed").alias("_changed"))
        .filter("_changed")
        .drop("_changed")
    )
