"""Job control tables: source watermarks and the run log."""

import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakewright.sources.journal import Journal, Record

# Watermark for a source that has never been loaded.
INITIAL_WATERMARK = datetime(1900, 1, 1, tzinfo=UTC)

# Final run statuses.
SUCCESS = "Success"
NO_NEW_RECORDS = "No new records"
FAILED = "Failed"
MAX_ERROR_CHARACTERS = 500

_WATERMARK_TYPES = {
    "table_name": "string",
    "load_pattern": "string",
    "watermark": "timestamp",
    "set_at": "timestamp",
}
RUN_TYPES = {
    "run_id": "string",
    "run_timestamp": "timestamp",
    "run_status": "string",
    "duration_seconds": "bigint",
    "error_message": "string",
}


class Watermarks:
    """Tracks each source table's high watermark. Every change writes a full snapshot, which preserves history."""

    def __init__(self, spark: SparkSession, path: str):
        self._journal = Journal(
            spark,
            path,
            _WATERMARK_TYPES,
            required=("table_name", "load_pattern", "set_at"),
        )

    def seed(
        self,
        load_patterns: Mapping[str, str],
        watermark: datetime | None = INITIAL_WATERMARK,
    ) -> None:
        """Initialize watermarks for tables that have none. Existing watermarks are never overwritten."""
        seed_records = [
            {
                "table_name": name,
                "load_pattern": pattern,
                "watermark": watermark,
                "set_at": datetime.now(UTC),
            }
            for name, pattern in load_patterns.items()
        ]
        if load_patterns.keys() - _index_by_table(self._journal.last_entry()).keys():
            self._journal.revise(
                lambda records: _index_by_table([*seed_records, *records]).values()
            )

    def get(self, table_name: str) -> datetime | None:
        """Return the watermark of a seeded table."""
        return _index_by_table(self._journal.last_entry())[table_name]["watermark"]

    def advance(self, table_name: str, watermark: datetime | None) -> datetime | None:
        """Advance the watermark and return it. It never decreases, and ``None`` (an empty load) is a no-op."""
        current_watermark = self.get(table_name)
        if watermark is None or (
            current_watermark is not None and watermark <= current_watermark
        ):
            return current_watermark
        self.reset(table_name, watermark)
        return watermark

    def reset(self, table_name: str, watermark: datetime) -> None:
        """Set the watermark unconditionally, e.g. to rewind it after restoring a table to an earlier version."""
        updates = {"watermark": watermark, "set_at": datetime.now(UTC)}
        self._journal.revise(
            lambda records: [
                record | updates if record["table_name"] == table_name else record
                for record in records
            ]
        )

    def history(self) -> DataFrame:
        """Return every recorded watermark with its table and the time it was set."""
        return self._journal.read().distinct()


class RunLog:
    """Logs one row per job run, with the common columns plus the job-specific ones in ``extra_types``."""

    def __init__(self, spark: SparkSession, path: str, extra_types: Mapping[str, str]):
        self._journal = Journal(
            spark,
            path,
            {**RUN_TYPES, **extra_types},
            required=("run_id", "run_timestamp", "run_status"),
        )
        self._journal.create()

    @contextmanager
    def run(self, **fields) -> Iterator[Record]:
        """Log the enclosed run, yielding a row for the caller to populate. Errors are logged and re-raised."""
        start_time = time.monotonic()
        row = {
            "run_id": str(uuid.uuid4()),
            "run_timestamp": datetime.now(UTC),
            "run_status": SUCCESS,
            **fields,
        }
        try:
            yield row
        except BaseException as error:
            row.update(
                run_status=FAILED,
                error_message=f"{type(error).__name__}: {error}"[:MAX_ERROR_CHARACTERS],
            )
            raise
        finally:
            row["duration_seconds"] = round(time.monotonic() - start_time)
            self._journal.append(row)

    def last_run(self) -> Record | None:
        """Return the row of the most recently finished run, or ``None`` if the log is empty."""
        entry = self._journal.last_entry()
        return entry[0] if entry else None

    def read(self) -> DataFrame:
        return self._journal.read()


def _index_by_table(records: list[Record]) -> dict[str, Record]:
    """Index watermark records by table name, keeping the last record for each table."""
    return {record["table_name"]: record for record in records}
