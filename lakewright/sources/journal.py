"""Append-only control tables: logs, watermarks and lists of table versions."""

import json
import threading
from collections.abc import Callable, Iterable, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakewright.sources.datasets import to_schema_ddl
from lakewright.sources.folders import Folder

Record = dict[str, Any]

_DECODERS = {"timestamp": datetime.fromisoformat, "date": date.fromisoformat}
_APPEND_LOCK = threading.Lock()


class Journal:
    """An append-only table with a fixed schema that grows by a few rows per run.

    Each entry is a numbered JSON Lines file. Writing an entry or reading the latest one needs no Spark job, and
    the whole folder can be read as a DataFrame. Records with a null in a ``required`` column are rejected.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column_types: dict[str, str],
        required: Sequence[str] = (),
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._types = column_types
        self._required = required
        self._last_seen = 0

    def create(self) -> None:
        """Create an empty journal if it does not exist."""
        self._folder.create()

    def append(self, *records: Record) -> None:
        """Append the records as a single entry. Omitted columns are null."""
        self.revise(lambda _latest: records)

    def revise(self, update_fn: Callable[[list[Record]], Iterable[Record]]) -> None:
        """Apply ``update_fn`` to the latest entry and append the result. Re-read and retry on a write conflict."""
        with _APPEND_LOCK:
            while True:
                entry_number = self.last_number()
                records = update_fn(self.entry(entry_number) if entry_number else [])
                with suppress(FileExistsError):
                    return self.write_entry(entry_number + 1, *records)

    def write_entry(self, entry_number: int, *records: Record) -> None:
        """Write an entry with the given number. Raises ``FileExistsError`` if another writer already created it."""
        unknown_columns = {
            name for record in records for name in record
        } - self._types.keys()
        if unknown_columns:
            raise ValueError(
                f"{self._folder.path} has no columns {sorted(unknown_columns)}"
            )
        if null_columns := [
            name
            for name in self._required
            if any(record.get(name) is None for record in records)
        ]:
            raise ValueError(f"{self._folder.path} takes no null in {null_columns}")
        lines = (json.dumps(record, default=_encode) + "\n" for record in records)
        self._folder.publish_text(_entry_file_name(entry_number), "".join(lines))

    def last_number(self) -> int:
        """Return the latest entry number, or 0. Numbers are contiguous, so exponential search avoids a full listing."""
        entry_number, step = self._last_seen, 1
        while step:
            if self._folder.exists(_entry_file_name(entry_number + step)):
                entry_number, step = entry_number + step, step * 2
            else:
                step //= 2
        self._last_seen = entry_number
        return entry_number

    def entry(self, entry_number: int) -> list[Record]:
        lines = self._folder.read_text(_entry_file_name(entry_number)).splitlines()
        return [self._decode(json.loads(line)) for line in lines]

    def last_entry(self) -> list[Record]:
        entry_number = self.last_number()
        return self.entry(entry_number) if entry_number else []

    def records(self) -> list[Record]:
        """Return all records, oldest first. Intended for small journals."""
        return [
            record
            for entry_number in range(1, self.last_number() + 1)
            for record in self.entry(entry_number)
        ]

    def read(self) -> DataFrame:
        self.create()
        return self._spark.read.schema(to_schema_ddl(self._types)).json(
            self._folder.path
        )

    def _decode(self, raw_record: Record) -> Record:
        record = {name: raw_record.get(name) for name in self._types}
        for name, data_type in self._types.items():
            if data_type in _DECODERS and record[name] is not None:
                record[name] = _DECODERS[data_type](record[name])
        return record


def _encode(value: Any) -> str:
    return (
        value.astimezone(UTC).isoformat() if isinstance(value, datetime) else str(value)
    )


def _entry_file_name(entry_number: int) -> str:
    return f"{entry_number:010d}.json"
