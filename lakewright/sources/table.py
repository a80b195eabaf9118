"""Versioned Parquet tables with atomic commits: write a new folder, then commit the list of folders to read.

Plain Parquet has no ``MERGE`` and cannot be overwritten while it is read. Writes here never modify existing files,
so readers and failed jobs always see a complete version, and earlier versions stay readable. A version's folders
contain exactly its rows, so reads are plain scans with no merge step. Only one writer at a time is supported.
"""

import dataclasses
import math
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, date, datetime, timedelta
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.functions.times import floor_to_multiple
from lakewright.operators import merge
from lakewright.operators.layout import cluster, rebalance_for_write
from lakewright.operators.shaping import union_by_name, evolve_schema
from lakewright.session import cached
from lakewright.sources.folders import Folder
from lakewright.sources.journal import Journal
from lakewright.sources.versions import (
    VERSION_TYPES,
    Version,
    to_partition_names,
    partition_of,
    write_of,
)

DEFAULT_FILE_BYTES = 256 * 1024 * 1024
VERSIONS_FOLDER = "versions"

# Default bucket count for a new keyed table.
BUCKETS_SETTING = "spark.lakewright.table.buckets"
DEFAULT_BUCKETS = 8

# A task that writes more partitions than this falls back to sorting its remaining rows by partition.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = 64

FILE_COLUMN = "_file"
_WRITE, _KEY_PART = "_write", "_key_part"

Measures = Mapping[str, Column] | None
Check = Callable[[DataFrame], None] | None
LayoutStrategy = Callable[[DataFrame, Sequence[str], int], DataFrame]


class TableStats(NamedTuple):
    files: int
    bytes: int
    rows: int


class _WriteResult(NamedTuple):
    folders: list[str]
    rows: int
    measures: dict[str, int | None]


class Table:
    """A versioned Parquet table. The layout is stored in its metadata, so an existing table can be opened by path.

    Args:
        keys: the primary key columns; required for ``upsert``.
        partition_by: a low-cardinality partition column, with one folder per value.
        period: alternatively, partition by time intervals of the first key, which must be a timestamp.
        buckets: if neither is set, the number of buckets for hash partitioning on the first key. Applies only to
            a new keyed table; ``compact`` adds buckets as it grows.
        cluster_by: the columns that readers filter on; files are sorted by them.
        required: non-nullable columns; a null in any of them fails the write.
        defaults: a default SQL expression per column, used where the column is null or missing.
        retained_versions: the number of recent versions that stay readable; defaults to 30 for a new table.

    Writes accept ``measures``, integer aggregates of the written rows that are computed during the write and
    returned with the version. A ``check`` validates the written rows before the commit and may raise to abort it.
    Writes given an increasing ``batch`` ID skip batches that have already been applied, which makes retries
    idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        keys: Sequence[str] = (),
        partition_by: str | None = None,
        period: timedelta | None = None,
        buckets: int | None = None,
        cluster_by: Sequence[str] = (),
        required: Sequence[str] = (),
        defaults: Mapping[str, str] | None = None,
        retained_versions: int | None = None,
    ):
        if retained_versions is not None and retained_versions < 1:
            raise ValueError("A table must retain at least its current version")
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = self.path.rpartition("/")[2]
        self._data = Folder(spark, f"{self.path}/data")
        self._versions = Journal(spark, f"{self.path}/{VERSIONS_FOLDER}", VERSION_TYPES)
        self._own_writes: set[str] = set()
        stored = self.current()
        self.keys = list(keys or stored.keys)
        self.partition_by = partition_by or stored.partition_by
        self.period_seconds = (
            period // timedelta(seconds=1) if period else stored.period_seconds
        )
        self.cluster_by = list(cluster_by or stored.cluster_by)
        self.required = list(required or stored.required)
        self.defaults = dict(defaults or stored.defaults)
        self.retained_versions = retained_versions or stored.retained_versions
        self._first_buckets = None
        if self.keys and not self.partition_by and not self.period_seconds:
            self._first_buckets = buckets or int(
                spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))
            )
        immutable_layout = {
            name: getattr(stored, name)
            for name in ("keys", "partition_by", "period_seconds")
        }
        if stored.number and any(
            getattr(self, name) != value for name, value in immutable_layout.items()
        ):
            raise ValueError(f"{self.path} is laid out as {immutable_layout}")

    def exists(self) -> bool:
        return self._versions.last_number() > 0

    def current(self) -> Version:
        """Return the latest committed version."""
        return self.version(self._versions.last_number())

    def version(self, number: int) -> Version:
        return Version(**self._versions.entry(number)[0]) if number else Version()

    def versions(self) -> list[Version]:
        """Return the retained versions, oldest first."""
        current = self.current()
        return [
            self.version(number)
            for number in range(current.oldest_readable, current.number + 1)
        ]

    def version_as_of(self, as_of: date | datetime) -> Version | None:
        """Return the latest retained version as of a commit time (``datetime``) or business date (``date``)."""
        if isinstance(as_of, datetime):
            candidates = [
                v for v in self.versions() if v.committed_at <= as_of.astimezone(UTC)
            ]
        else:
            candidates = [
                v
                for v in self.versions()
                if v.business_date and v.business_date <= as_of
            ]
        return candidates[-1] if candidates else None

    def columns(self) -> list[str]:
        return self.current().schema.names

    def partitions(self) -> list[str]:
        """Return the partition values of the current version as strings."""
        return sorted(set(map(partition_of, self.current().folders)))

    def read(
        self,
        version: Version | None = None,
        *,
        partitions: Collection | None = None,
        since: datetime | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read a snapshot of a version, by default the current one. Later writes do not affect the DataFrame.

        ``partitions`` selects the partition values to read, and ``since`` prunes periods before the one containing it;
        pruned folders are never listed. ``with_file`` adds ``FILE_COLUMN`` with the source file of each row.
        """
        version = version or self.current()
        if not version.number:
            raise FileNotFoundError(f"No table has been written at {self.path}")
        folders = version.folders
        if partitions is not None:
            folders = _filter_folders_by_partition(
                folders, to_partition_names(partitions)
            )
        if since is not None:
            folders = [
                path
                for path in folders
                if int(partition_of(path)) + self.period_seconds > since.timestamp()
            ]
        return self._scan(version.schema, folders, with_file)

    def read_near(self, rows: DataFrame) -> DataFrame:
        """Read the full partitions that ``rows`` map to. ``rows`` needs only the first key or the partition column."""
        version = self.current()
        if not version.folders:
            return self.read(version)
        return self._scan(
            version.schema,
            _filter_folders_by_partition(
                version.folders, self._sizes_by_partition(version, rows)
            ),
        )

    def read_last_batch(self) -> DataFrame:
        """Read the rows added by the latest ``append``."""
        version = self.current()
        return self._scan(version.schema, version.batch_folders)

    def count(self, version: Version | None = None) -> int:
        """Return a version's row count from its metadata, falling back to a scan if none is recorded."""
        version = version or self.current()
        return (
            self.read(version).count()
            if version.row_count is None
            else version.row_count
        )

    def stats(self) -> TableStats:
        """Return the file count, size in bytes and row count of the current version."""
        version = self.current()
        return TableStats(*self._data.usage(*version.folders), self.count(version))

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(Version(), "create", schema_json=schema.json())

    def replace(
        self, rows: DataFrame, *, measures: Measures = None, check: Check = None
    ) -> Version:
        """Overwrite the table's data and schema."""
        base = self.current()
        rows = self._with_defaults(rows)
        if self.cluster_by:
            output_df = cluster(
                self._placed(base, rows),
                self._partition_columns(base) + self.cluster_by,
            )
        else:
            output_df = self._arranged(base, rows)
        return self._publish_whole(
            base, "replace", self._write(base, output_df, measures, check), rows.schema
        )

    def append(
        self, rows: DataFrame, *, batch: int | None = None, measures: Measures = None
    ) -> Version:
        """Append rows. In a keyed table, their keys must not already exist. New columns are null in existing rows."""
        base = self.current()
        rows = self._with_defaults(rows)
        if base.includes(batch):
            return base
        schema = evolve_schema(base.schema, rows.schema)
        result = self._write(base, self._arranged(base, rows), measures)
        return self._publish(
            base,
            "append",
            result,
            schema_json=schema.json(),
            folders=[*base.folders, *result.folders],
            batch_folders=result.folders,
            row_count=None if base.row_count is None else base.row_count + result.rows,
            last_batch=base.last_batch if batch is None else batch,
        )

    def replace_partitions(
        self, rows: DataFrame, *, measures: Measures = None
    ) -> Version:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if self.keys or not self.partition_by:
            raise ValueError(
                f"{self.path} must be partitioned and without keys to replace partitions"
            )
        base = self.current()
        rows = self._with_defaults(rows)
        schema = evolve_schema(base.schema, rows.schema)
        result = self._write(base, self._arranged(base, rows), measures)
        state = _build_overwrite_state(
            base, set(map(partition_of, result.folders)), result
        )
        return self._publish(
            base, "replace partitions", result, schema_json=schema.json(), **state
        )

    def upsert(
        self,
        rows: DataFrame,
        *,
        delete: DataFrame | None = None,
        batch: int | None = None,
        business_date: date | None = None,
        check: Check = None,
    ) -> Version:
        """Delete the existing rows matching ``delete``, then insert or update ``rows``, one per key.

        ``delete`` must contain the first key and is matched on all the key columns it has. Only the affected
        partitions are read and rewritten; the others keep their files.
        """
        if not self.keys:
            raise ValueError(f"{self.path} has no keys to upsert by")
        base = self.current()
        rows = self._with_defaults(rows)
        if base.includes(batch):
            return base
        schema = evolve_schema(base.schema, rows.schema)
        if base.folders:
            delete = delete and delete.select(
                *(key for key in self.keys if key in delete.columns)
            )
            with cached(rows), cached(delete) if delete else nullcontext():
                partition_counts, result = self._merge(base, rows, delete, check)
        else:
            result = self._write(base, self._arranged(base, rows), check=check)
            partition_counts = {"": result.rows}
        return self._publish(
            base,
            "upsert",
            schema_json=schema.json(),
            rows_written=sum(partition_counts.values()),
            measures=base.measures,
            business_date=business_date,
            last_batch=base.last_batch if batch is None else batch,
            **_build_overwrite_state(base, partition_counts, result),
        )

    def restore(self, version: Version) -> Version:
        """Restore an earlier version by committing it as the latest. No data is copied."""
        state = {
            name: getattr(version, name)
            for name in ("schema_json", "folders", "row_count")
        }
        return self._publish(
            self.current(), "restore", buckets=self._buckets(version), **state
        )

    def compact(
        self,
        target_file_bytes: int = DEFAULT_FILE_BYTES,
        arrange: LayoutStrategy = cluster,
    ) -> Version:
        """Rewrite the table into files of about ``target_file_bytes``, clustered by ``cluster_by`` or else the keys.

        A bucketed table gets at least one bucket per file, which limits the write amplification of upserts.
        """
        base = self.current()
        df = self.read(base)
        num_files = max(
            math.ceil(self._data.usage(*base.folders).bytes / target_file_bytes), 1
        )
        base = dataclasses.replace(
            base, buckets=base.buckets and max(base.buckets, num_files)
        )
        keyed_df = self._placed(base, df)
        cols = self._partition_columns(base) + (self.cluster_by or self.keys)
        with (
            _use_concurrent_writers(self.spark)
            if self._partition_columns(base)
            else nullcontext()
        ):
            result = self._write(
                base,
                (
                    arrange(keyed_df, cols, num_files)
                    if cols
                    else keyed_df.repartition(num_files)
                ),
            )
        return self._publish_whole(
            base, "compact", result._replace(measures=base.measures), base.schema
        )

    def forget_history(self) -> Version:
        """Expire all earlier versions, regardless of the retention setting."""
        base = self.current()
        return self._publish(
            base, "forget history", oldest_readable=base.number + 1, batch_folders=()
        )

    def vacuum(self) -> list[str]:
        """Delete the folders written by this instance that no retained version references.

        Returns the unreferenced folders of other runs. Deleting those is left to the storage owner.
        """
        referenced = {
            folder
            for version in self.versions()
            for folder in (*version.folders, *version.batch_folders)
        }
        active_writes, unreferenced = set(map(write_of, referenced)), []
        for write in self._data.subfolders() if self._data.exists() else ():
            paths = (
                [f"{write}/{name}" for name in self._data.subfolders(write)]
                if write in active_writes
                else [write]
            )
            unreferenced += [folder for folder in paths if folder not in referenced]
        for folder in unreferenced:
            if write_of(folder) in self._own_writes:
                self._data.remove(folder)
        return [
            f"{self._data.path}/{folder}"
            for folder in unreferenced
            if write_of(folder) not in self._own_writes
        ]

    def _buckets(self, version: Version) -> int | None:
        return version.buckets or self._first_buckets

    def _key_part(self, version: Version) -> Column | None:
        """Return the partition expression derived from the first key (period or hash bucket), if there is one."""
        if self.period_seconds:
            return floor_to_multiple(
                F.coalesce(F.unix_seconds(self.keys[0]), F.lit(0)), self.period_seconds
            )
        num_buckets = self._buckets(version) or 1
        return (
            F.pmod(F.xxhash64(self.keys[0]), F.lit(num_buckets))
            if num_buckets > 1
            else None
        )

    def _partition_columns(self, version: Version) -> list[str]:
        if self.partition_by:
            return [self.partition_by]
        return (
            [_KEY_PART]
            if self.period_seconds or (self._buckets(version) or 1) > 1
            else []
        )

    def _placed(self, version: Version, rows: DataFrame) -> DataFrame:
        partition_expr = self._key_part(version)
        return (
            rows
            if partition_expr is None
            else rows.withColumn(_KEY_PART, partition_expr)
        )

    def _arranged(self, version: Version, rows: DataFrame) -> DataFrame:
        """Apply the write layout. Bucketed rows are rebalanced first, as every task holds rows of every bucket."""
        partition_cols = self._partition_columns(version)
        df = self._placed(version, rows)
        if self._buckets(version) and partition_cols:
            df = rebalance_for_write(df, *partition_cols)
        return (
            df.sortWithinPartitions(*partition_cols, *self.cluster_by)
            if self.cluster_by
            else df
        )

    def _with_defaults(self, rows: DataFrame) -> DataFrame:
        for name, default in self.defaults.items():
            rows = rows.withColumn(
                name,
                F.expr(
                    f"coalesce(`{name}`, {default})"
                    if name in rows.columns
                    else default
                ),
            )
        return rows

    def _sizes_by_partition(
        self, version: Version, rows: DataFrame, *extra_dfs: DataFrame
    ) -> dict[str, int]:
        """Count ``rows`` per partition. Partitions that occur only in ``extra_dfs`` get a count of 0."""
        partition_cols = self._partition_columns(version)
        name_expr = (
            f"CAST(`{partition_cols[0]}` AS STRING) AS name"
            if partition_cols
            else "'' AS name"
        )
        indexed_dfs = enumerate(self._placed(version, df) for df in (rows, *extra_dfs))
        combined_df = union_by_name(
            df.selectExpr(name_expr, f"{int(not index)} AS size")
            for index, df in indexed_dfs
        )
        counts: dict[str, int] = {}
        for value, count in combined_df.groupBy("name").sum("size").collect():
            (partition_name,) = to_partition_names([value]) if partition_cols else [""]
            counts[partition_name] = counts.get(partition_name, 0) + count
        return counts

    def _merge(
        self, base: Version, rows: DataFrame, delete: DataFrame | None, check: Check
    ) -> tuple[dict[str, int], _WriteResult]:
        """Rewrite the affected partitions and return the incoming row count of each, plus the write result."""
        removal_dfs = [delete] if delete else []
        if self.partition_by and self.partition_by not in self.keys:
            # The key does not determine an existing row's partition, so scan the key columns of all partitions.
            removal_dfs = [
                merge.filter_by_keys(self.read(base), df, self.keys)
                for df in (rows, *removal_dfs)
            ]
        partition_counts = self._sizes_by_partition(base, rows, *removal_dfs)
        if not partition_counts:
            return partition_counts, _WriteResult([], 0, {})
        merged_df = merge.upsert(
            self._scan(
                base.schema,
                _filter_folders_by_partition(base.folders, partition_counts),
            ),
            rows,
            self.keys,
            delete,
        )
        if (self._buckets(base) or 1) == 1:
            # Rebalance so that small files do not accumulate in the partition with every merge.
            merged_df = merged_df.hint(
                "rebalance", *([self.partition_by] if self.partition_by else [])
            )
        return partition_counts, self._write(
            base, self._arranged(base, merged_df), check=check
        )

    def _scan(
        self, schema: StructType, folders: Sequence[str], with_file: bool = False
    ) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if folders:
            reader.option("basePath", self._data.path)
        df = reader.parquet(*(f"{self._data.path}/{folder}" for folder in folders))
        # Partition discovery appends a column per folder level; selecting the schema's columns restores their order.
        quoted_cols = [f"`{name.replace('`', '``')}`" for name in schema.names]
        return df.selectExpr(
            *quoted_cols,
            *([f"_metadata.file_path AS {FILE_COLUMN}"] if with_file else []),
        )

    def _write(
        self,
        base: Version,
        rows: DataFrame,
        measures: Measures = None,
        check: Check = None,
    ) -> _WriteResult:
        """Write ``rows`` to a new, uncommitted folder. They must already include any partition column."""
        folder = f"{_WRITE}=v{base.number + 1:010d}-{uuid.uuid4().hex[:12]}"
        partition_cols = self._partition_columns(base)
        self._own_writes.add(folder)
        observation = Observation()
        null_counts = {
            f"_null_{name}": F.count_if(F.isnull(name)) for name in self.required
        }
        aggregates = (
            measure.alias(name)
            for name, measure in {**null_counts, **(measures or {})}.items()
        )
        writer = rows.observe(
            observation, F.count("*").alias("_rows"), *aggregates
        ).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
        writer.parquet(f"{self._data.path}/{folder}", partitionBy=partition_cols)
        metrics = dict(observation.get)
        if cols_with_nulls := [
            name for name in self.required if metrics.pop(f"_null_{name}")
        ]:
            raise ValueError(f"{self.path} takes no null in {cols_with_nulls}")
        row_count = metrics.pop("_rows")
        if partition_cols:
            folders = [f"{folder}/{name}" for name in self._data.subfolders(folder)]
        else:
            folders = [folder] if row_count else []
        if check:
            check(self._scan(rows.drop(_KEY_PART).schema, folders))
        return _WriteResult(folders, row_count, metrics)

    def _publish_whole(
        self, base: Version, operation: str, result: _WriteResult, schema: StructType
    ) -> Version:
        state = {"folders": result.folders, "row_count": result.rows}
        return self._publish(
            base, operation, result, schema_json=schema.json(), **state
        )

    def _publish(
        self,
        base: Version,
        operation: str,
        result: _WriteResult | None = None,
        **changes: Any,
    ) -> Version:
        number = base.number + 1
        layout = (
            "keys",
            "partition_by",
            "period_seconds",
            "cluster_by",
            "required",
            "defaults",
            "retained_versions",
        )
        metadata = {
            **{name: getattr(self, name) for name in layout},
            "number": number,
            "operation": operation,
            "committed_at": datetime.now(UTC),
            "business_date": None,
            "buckets": self._buckets(base),
            "oldest_readable": max(
                base.oldest_readable, number - self.retained_versions + 1
            ),
            "rows_written": result.rows if result else 0,
            "measures": result.measures if result else {},
        }
        version = dataclasses.replace(base, **{**metadata, **changes})
        self._versions.write_entry(number, dataclasses.asdict(version))
        return version


@contextmanager
def _use_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Let each write task keep one file open per partition, to avoid buffering and re-sorting its rows."""
    previous_limit = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, int(previous_limit) or _OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, previous_limit)


def _filter_folders_by_partition(
    folders: Sequence[str], partitions: Collection[str]
) -> list[str]:
    return [folder for folder in folders if partition_of(folder) in partitions]


def _build_overwrite_state(
    base: Version, partitions: Collection[str], result: _WriteResult
) -> dict[str, Any]:
    """Return the table state after replacing ``partitions`` with the newly written folders."""
    unchanged_folders = [
        folder for folder in base.folders if partition_of(folder) not in partitions
    ]
    return {
        "folders": unchanged_folders + result.folders,
        "row_count": None if unchanged_folders else result.rows,
    }
