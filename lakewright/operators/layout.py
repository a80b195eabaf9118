"""Partitioning, clustering and file layout."""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lakewright.functions import ColumnOrName

# The minimum split size that Spark uses when reading files.
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# A small batch on a large cluster gets a few tasks, not one per core.
_MIN_PARTITIONS = 8
_MIN_PARTITION_BYTES = 128 * 1024

# Approximate uncompressed bytes that each task sorts when clustering into a fixed number of files.
SORT_BYTES_SETTING = "spark.lakewright.sort.bytes"
DEFAULT_SORT_BYTES = 128 * 1024 * 1024
_FIELD_BYTES = 8

_ZORDER_BITS = 6
_ZORDER_SAMPLE_ROWS = 4096


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the sources of ``rows`` from plan statistics, without running a job."""
    sources = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(index).stats().sizeInBytes())
        for index in range(sources.size())
    )


def has_known_size(rows: DataFrame) -> bool:
    """Return whether ``estimate_input_bytes`` is a real size, not Spark's default for a source without statistics."""
    return (
        estimate_input_bytes(rows)
        < rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )


def with_unknown_size(rows: DataFrame) -> DataFrame:
    """Make the planner treat ``rows`` as very large. Use for small inputs that expand later, such as file names."""
    spark = rows.sparkSession
    return rows.union(spark.createDataFrame(spark.sparkContext.emptyRDD(), rows.schema))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's estimate of the size, which filters do not lower, is within ``autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        <= threshold
    )


def repartition_small_input(
    rows: DataFrame,
    *partition_cols: ColumnOrName,
    bytes_per_core: int = MIN_SPLIT_BYTES,
) -> DataFrame:
    """Repartition an input that is expensive to parse but too small for Spark to split evenly across cores.

    An input with at least ``bytes_per_core`` for each core is already fully parallel and is not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_input_bytes(rows)
    if size_bytes >= num_cores * bytes_per_core:
        return rows
    return rows.repartition(
        min(num_cores, max(_MIN_PARTITIONS, size_bytes // _MIN_PARTITION_BYTES)),
        *partition_cols,
    )


def rebalance_for_write(rows: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows to avoid small files after a selective filter or in a write partitioned by ``columns``.

    The rebalance hint splits a skewed value over several tasks, but would coalesce a small input into a single task.
    """
    if estimate_input_bytes(rows) >= MIN_SPLIT_BYTES:
        return rows.hint("rebalance", *columns)
    return repartition_small_input(rows, *columns) if columns else rows


def cluster(
    rows: DataFrame, columns: Sequence[str], files: int | None = None
) -> DataFrame:
    """Range-partition and sort rows by ``columns`` to enable data skipping based on file statistics.

    The source partition ID breaks ties, so a skewed value can span several files instead of overloading one task.
    If ``files`` is not set, Spark chooses the number of partitions.

    A file's rows are many times larger once decoded. If ``files`` is set, the decoded size is therefore estimated
    first, and a file too large for one task to sort is split into runs that are sorted by separate tasks.
    """
    tagged = rows.withColumn("_origin", F.spark_partition_id())
    range_cols = [*columns, "_origin"]
    if files and (runs_per_file := _count_sort_runs_per_file(rows, files)) > 1:
        # The hash keeps runs balanced when one partition has more rows for a value than fit in a run.
        partitioned = tagged.repartitionByRange(
            files * runs_per_file,
            *range_cols,
            F.xxhash64(*_stringify_nested_columns(rows)),
        )
        return _concatenate_partitions(
            partitioned.drop("_origin").sortWithinPartitions(*columns),
            files,
            runs_per_file,
        )
    partitioned = (
        tagged.repartitionByRange(files, *range_cols)
        if files
        else tagged.repartitionByRange(*range_cols)
    )
    return partitioned.drop("_origin").sortWithinPartitions(*columns)


def z_order(
    rows: DataFrame, columns: Sequence[str], files: int | None = None
) -> DataFrame:
    """Cluster along a Z-order curve, so that data skipping works for any of ``columns``, not only the first.

    Each column is bucketed at the quantiles of a fixed-size sample, and the bits of the bucket numbers are
    interleaved. Sampling only affects the layout; no rows are dropped.
    """
    sample = rows.select(*columns).orderBy(F.rand(0)).limit(_ZORDER_SAMPLE_ROWS)
    sorted_values = sample.agg(
        *(F.sort_array(F.collect_list(name)) for name in columns)
    ).first()
    buckets = {
        f"_range_{name}": _quantile_bucket(name, values)
        for name, values in zip(columns, sorted_values)
    }
    bits = (
        F.shiftleft(
            F.getbit(name, F.lit(bit)).cast("bigint"), bit * len(buckets) + offset
        )
        for offset, name in enumerate(reversed(buckets))
        for bit in range(_ZORDER_BITS)
    )
    z_indexed = (
        rows.withColumns(buckets).withColumn("_z", reduce(add, bits)).drop(*buckets)
    )
    return cluster(z_indexed, ["_z", *columns], files).drop("_z")


def _count_sort_runs_per_file(rows: DataFrame, files: int) -> int:
    """Return the number of sort tasks per file. Schemas unsupported by Arrow get a single task, which may spill."""
    if not _is_arrow_compatible(rows.schema):
        return 1
    flat_df = rows.select(*_stringify_nested_columns(rows))
    lengths = (
        F.sum(F.octet_length(name))
        for name, data_type in flat_df.dtypes
        if data_type in ("string", "binary")
    )
    size_bytes = sum(
        filter(
            None,
            flat_df.agg(
                F.count("*") * (_FIELD_BYTES * len(flat_df.columns)), *lengths
            ).first(),
        )
    )
    return math.ceil(
        size_bytes
        / files
        / int(rows.sparkSession.conf.get(SORT_BYTES_SETTING, str(DEFAULT_SORT_BYTES)))
    )


def _is_arrow_compatible(schema: StructType) -> bool:
    try:
        round_tripped = from_arrow_schema(
            to_arrow_schema(schema), prefer_timestamp_ntz=True
        )
    except (TypeError, NotImplementedError):
        return False
    return round_tripped.simpleString() == schema.simpleString()


def _stringify_nested_columns(rows: DataFrame) -> Iterator[Column]:
    """Yield every column, casting nested types to string so that all can be measured and hashed."""
    for index, (name, data_type) in enumerate(rows.dtypes):
        column = F.col(f"`{name.replace('`', '``')}`")
        is_nested = data_type.startswith(("array", "map", "struct", "variant"))
        yield (column.cast("string") if is_nested else column).alias(f"_{index}")


def _concatenate_partitions(
    rows: DataFrame, files: int, runs_per_file: int
) -> DataFrame:
    """Concatenate every ``runs_per_file`` consecutive partitions, producing ``files`` partitions in the same order.

    Rows are shuffled as compressed Arrow blocks, so each task fetches and holds roughly its output file size and
    decodes one block at a time. ``coalesce`` would instead move all upstream work on the runs into that task.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        string_types = (pa.utf8(), pa.large_utf8())
        for batch in batches:
            columns = [
                array.dictionary_encode() if array.type in string_types else array
                for array in batch.columns
            ]
            encoded = pa.record_batch(columns, batch.schema.names)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, encoded.schema, options=options) as writer:
                writer.write(encoded)
            yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})

    def deserialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcReadOptions(use_threads=False)
        for block in (block for batch in batches for block in batch["block"]):
            encoded = pa.ipc.open_stream(
                block.as_buffer(), options=options
            ).read_next_batch()
            columns = [
                (
                    array.dictionary_decode()
                    if pa.types.is_dictionary(array.type)
                    else array
                )
                for array in encoded.columns
            ]
            yield pa.record_batch(columns, encoded.schema.names)

    renamed = rows.toDF(*(f"_{index}" for index in range(len(rows.columns))))
    block_metadata = {
        "file": (F.spark_partition_id() / runs_per_file).cast("int"),
        "position": F.monotonically_increasing_id(),
    }
    blocks = renamed.mapInArrow(serialize_batches, "block binary").withColumns(
        block_metadata
    )
    sorted_blocks = blocks.repartitionById(files, "file").sortWithinPartitions(
        "position"
    )
    return sorted_blocks.mapInArrow(deserialize_batches, renamed.schema).toDF(
        *rows.columns
    )


def _quantile_bucket(name: str, sorted_values: list) -> Column:
    """Return the value's quantile bucket index, found by binary search. Nulls go in the lowest bucket."""

    def search(low: int, high: int) -> Column:
        if high - low == 1 or not sorted_values:
            return F.lit(low)
        middle = (low + high) // 2
        boundary = sorted_values[middle * len(sorted_values) >> _ZORDER_BITS]
        return F.when(F.col(name) >= F.lit(boundary), search(middle, high)).otherwise(
            search(low, middle)
        )

    return search(0, 1 << _ZORDER_BITS)
