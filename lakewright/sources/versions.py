"""Table version metadata. Each version lists plain Parquet folders along with their schema and layout."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql.types import StructType

VERSION_TYPES = {
    "number": "bigint",
    "operation": "string",
    "committed_at": "timestamp",
    "business_date": "date",
    "last_batch": "bigint",
    "retained_versions": "bigint",
    "oldest_readable": "bigint",
    "row_count": "bigint",
    "rows_written": "bigint",
    "measures": "map<string,bigint>",
    "schema_json": "string",
    "required": "array<string>",
    "defaults": "map<string,string>",
    "keys": "array<string>",
    "partition_by": "string",
    "buckets": "bigint",
    "period_seconds": "bigint",
    "cluster_by": "array<string>",
    "folders": "array<string>",
    "batch_folders": "array<string>",
}

# Spark's partition name for null and empty values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table. Version 0 is the table before its first write.

    Attributes:
        row_count: the table's row count, or ``None`` if it is unknown without a scan.
        rows_written: the operation's input row count, excluding existing rows that an upsert rewrote unchanged.
        measures: the aggregates of the most recently written rows; preserved by compaction.
        folders: the table's data folders, each as ``<write>`` or ``<write>/<column>=<value>``.
        batch_folders: the folders added by the latest append.
    """

    number: int = 0
    operation: str = "none"
    committed_at: datetime | None = None
    business_date: date | None = None
    last_batch: int | None = None
    retained_versions: int = 30
    oldest_readable: int = 1
    row_count: int | None = 0
    rows_written: int = 0
    measures: Mapping[str, int | None] = field(default_factory=dict)
    schema_json: str = StructType().json()
    required: Sequence[str] = ()
    defaults: Mapping[str, str] = field(default_factory=dict)
    keys: Sequence[str] = ()
    partition_by: str | None = None
    buckets: int | None = None
    period_seconds: int | None = None
    cluster_by: Sequence[str] = ()
    folders: Sequence[str] = ()
    batch_folders: Sequence[str] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema_json))

    def includes(self, batch_id: int | None) -> bool:
        """Return whether the batch has already been applied."""
        return (
            batch_id is not None
            and self.last_batch is not None
            and batch_id <= self.last_batch
        )


def write_of(folder: str) -> str:
    """Return the ``<write>`` component of a folder path, which identifies the write that created it."""
    return folder.partition("/")[0]


def partition_of(folder: str) -> str:
    """Return a folder's partition value as a string; empty if the table is unpartitioned."""
    return unquote(folder.partition("/")[2].partition("=")[2])


def to_partition_names(values: Iterable) -> set[str]:
    """Convert partition values to the strings that ``partition_of`` returns for their folders."""
    return {_NULL_PARTITION if value in (None, "") else str(value) for value in values}
