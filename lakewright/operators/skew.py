"""Data skew handling: hot key detection and salting."""

from collections.abc import Callable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.operators.layout import estimate_input_bytes
from lakewright.operators.merge import filter_by_keys

SALT = "_salt"

SkewAwareTransform = Callable[[DataFrame, bool], DataFrame]

# Up to these sizes, processing an input or a key in a single task is faster than distributing the work.
TRIVIAL_BYTES = 512 * 1024
MIN_HOT_KEY_ROWS = 10_000

# A key is hot if it exceeds one share, a quarter of an average shuffle partition. Each share is split into eight
# salt buckets: buckets are assigned to partitions at random, so it takes many small ones to balance the load.
_SHARES_PER_PARTITION = 4
_SALT_BUCKETS_PER_SHARE = 8


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def has_hot_keys(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether a window partitioned by ``keys`` would be heavily skewed.

    Salting a key requires extra shuffles of full rows, whereas this check reads only the key columns.
    """
    return _find_oversized_keys(rows, keys) is not None


def apply_with_hot_key_isolation(
    rows: DataFrame, keys: Sequence[str], step: SkewAwareTransform
) -> DataFrame:
    """Apply the per-key transform ``step`` separately to hot and other keys, passing ``True`` for the hot ones.

    Only hot keys incur the salting overhead, so a single hot key does not force all others onto the expensive path.
    """
    hot_keys = _find_oversized_keys(rows, keys)
    if hot_keys is None:
        return step(rows, False)
    return step(filter_by_keys(rows, hot_keys, keys, "left_anti"), False).unionByName(
        step(filter_by_keys(rows, hot_keys, keys), True)
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that would skew a shuffle, with each key's salt bucket count in ``_pieces``.

    The result is computed eagerly and embedded in the query plan, so salting is consistent across uses and retries.
    """
    return rows.sparkSession.createDataFrame(
        _find_hot_keys(rows, keys).drop_columns("_rows")
    )


def salt_hot_keys(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    key_source: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Add ``SALT`` to both join sides, bucketing a hot key's facts and replicating its dimension rows per bucket."""
    hot_keys = find_hot_keys(facts if key_source is None else key_source, keys)
    all_buckets = F.explode(F.sequence(F.lit(0), F.coalesce("_pieces", F.lit(1)) - 1))
    return add_salt(facts, hot_keys, keys), _with_salt(
        dimension, hot_keys, keys, all_buckets
    )


def add_salt(rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a ``SALT`` column: the row's salt bucket if its key is in ``hot_keys``, otherwise 0."""
    bucket = F.when(F.isnotnull("_pieces"), F.pmod(_row_hash(rows), "_pieces"))
    return _with_salt(rows, hot_keys, keys, bucket.otherwise(0))


def random_salt(rows: DataFrame) -> Column:
    """Return a salt for every row, regardless of key, with enough buckets to fill all shuffle partitions evenly."""
    return F.pmod(
        _row_hash(rows),
        F.lit(
            _SALT_BUCKETS_PER_SHARE
            * _SHARES_PER_PARTITION
            * get_shuffle_partitions(rows)
        ),
    )


def _row_hash(rows: DataFrame) -> Column:
    """Return a row hash that is stable across task retries. Includes the partition ID to spread exact duplicates."""
    hashable_columns = [
        name
        for name, data_type in rows.dtypes
        if "map<" not in data_type and "variant" not in data_type
    ]
    return F.xxhash64(F.spark_partition_id(), *hashable_columns)


def _find_oversized_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    if estimate_input_bytes(rows) <= TRIVIAL_BYTES:
        return None
    oversized_keys = _find_hot_keys(rows, keys).filter(
        pc.field("_rows") > MIN_HOT_KEY_ROWS
    )
    return (
        F.broadcast(rows.sparkSession.createDataFrame(oversized_keys))
        if oversized_keys.num_rows
        else None
    )


def _find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> pa.Table:
    """Collect the hot keys with their row counts (``_rows``) and salt bucket counts (``_pieces``).

    Fewer than n keys can each have more than 1/n of the rows, so the limit never drops a hot key. It bounds the
    result by the number of shuffle partitions, regardless of data volume.
    """
    total_shares = _SHARES_PER_PARTITION * get_shuffle_partitions(rows)
    key_counts = rows.groupBy(*keys).agg(F.count("*").alias("_rows"))
    shares = F.col("_rows") * total_shares / key_counts.agg(F.sum("_rows")).scalar()
    top_keys = (
        key_counts.orderBy(F.desc("_rows"))
        .limit(total_shares)
        .withColumn("_shares", shares)
    )
    num_buckets = F.ceil(F.col("_shares") * _SALT_BUCKETS_PER_SHARE)
    return (
        top_keys.filter("_shares > 1")
        .select(*keys, "_rows", num_buckets.alias("_pieces"))
        .toArrow()
    )


def _with_salt(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    renamed = hot_keys.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
    join_condition = [F.equal_null(key, f"_hot_{key}") for key in keys]
    return (
        rows.join(F.broadcast(renamed), join_condition, "left")
        .withColumn(SALT, salt)
        .drop(*renamed.columns)
    )
