"""Quarantine listing files that cannot be loaded so they do not block the remaining files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakewright.operators.dedup import get_latest_per_key
from lakewright.operators.layout import rebalance_for_write
from lakewright.operators.merge import filter_by_keys
from lakewright.operators.shaping import conform_to_schema, with_audit_columns
from lakewright.session import cached
from lakewright.sources.datasets import to_schema_ddl
from lakewright.sources.landing import copy_files
from lakewright.sources.warehouse import Warehouse

RESOLUTION_SCHEMA = {
    "resolved_by": "string",
    "resolved_ts": "timestamp",
    "read_as": "string",
    "reloaded": "boolean",
}
LOG_SCHEMA = {
    "file_name": "string",
    "file_extension": "string",
    "quarantine_reason": "string",
    "file_size_bytes": "bigint",
    "resolved": "boolean",
    "quarantine_id": "string",
    "run_id": "string",
    "quarantine_ts": "timestamp",
    "file_path": "string",
    "arrived_at": "timestamp",
    **RESOLUTION_SCHEMA,
}


class Quarantine:
    """Stores an exact copy of each bad file and logs why it was quarantined and who resolved it.

    The quarantine ID and copy location derive from the file's path and arrival time, so quarantining is idempotent.
    """

    def __init__(self, warehouse: Warehouse):
        self.folder = warehouse.path("quarantine/listing_files")
        self.log = warehouse.table(
            "quarantine/listing_file_log",
            keys=["quarantine_id"],
            buckets=1,
            required=[
                "quarantine_id",
                "run_id",
                "file_name",
                "file_path",
                "quarantine_reason",
                "quarantine_ts",
            ],
            defaults={"resolved": "false", "reloaded": "false"},
        )
        self.log.create(StructType.fromDDL(to_schema_ddl(LOG_SCHEMA)))

    def set_aside(self, files: DataFrame, run_id: str) -> int:
        """Copy and log the files that have a ``quarantine_reason``, and return the number quarantined.

        Files are copied first so the log never references a missing copy. A resolved file that fails again is reset
        to unresolved.
        """
        quarantine_id = F.sha2(
            F.concat_ws("/", F.unix_micros("arrived_at"), "file_path"), 256
        )
        with cached(
            files.filter(F.isnotnull("quarantine_reason")).drop(
                "columns", "records", "read_as"
            )
        ) as bad_files:
            copy_files(bad_files, self.folder, subfolder=quarantine_id)
            entries = with_audit_columns(
                bad_files, "quarantine_ts", quarantine_id=quarantine_id, run_id=run_id
            )
            return self.log.upsert(
                rebalance_for_write(conform_to_schema(entries, LOG_SCHEMA))
            ).rows_written

    def resolve(
        self, file_paths: DataFrame, user: str, read_as: str | None = None
    ) -> int:
        """Mark the files in ``file_paths`` as resolved by ``user`` and return the number of log entries updated.

        The next run rereads each file from the landing area. If set, ``read_as`` overrides the file's extension.
        """
        if not user:
            raise ValueError("A resolution must name its user")
        entries = filter_by_keys(
            self.log.read().filter("NOT resolved"), file_paths, ["file_path"]
        )
        resolution = {
            "resolved": True,
            "resolved_by": user,
            "read_as": F.lit(read_as).cast("string"),
        }
        return self.log.upsert(
            with_audit_columns(entries, "resolved_ts", **resolution)
        ).rows_written

    def awaiting_reload(self) -> DataFrame | None:
        """Return ``file_path`` and ``read_as`` for resolved files not yet reloaded, or ``None`` if there are none."""
        pending = self.log.read().filter("resolved AND NOT reloaded")
        if not self.log.current().folders or pending.isEmpty():
            return None
        return get_latest_per_key(
            pending, ["file_path"], ["resolved_ts", "read_as"]
        ).select("file_path", "read_as")

    def mark_reloaded(self, file_paths: DataFrame) -> None:
        entries = filter_by_keys(
            self.log.read().filter("resolved AND NOT reloaded"),
            file_paths,
            ["file_path"],
        )
        self.log.upsert(entries.withColumn("reloaded", F.lit(True)))
