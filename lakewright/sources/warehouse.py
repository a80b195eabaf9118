"""The warehouse: the root folder under which a job stores its tables."""

import hashlib
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.session import (
    get_active_staging_folders,
    new_scratch_folder,
    get_shared_folder,
    staging_in,
)
from lakewright.sources.control import RUN_TYPES, RunLog, Watermarks
from lakewright.sources.datasets import to_schema_ddl
from lakewright.sources.folders import Folder
from lakewright.sources.journal import Journal
from lakewright.sources.table import VERSIONS_FOLDER, LayoutStrategy, Table

logger = logging.getLogger(__name__)

_MEASUREMENT_TYPES = {
    "measured_at": "timestamp",
    "table_name": "string",
    "measure": "string",
    "value": "string",
}


class Warehouse:
    """Manages the tables, control tables and staging folders of one root. Names can be nested: ``silver/claims``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder, for a job that needs no prior state."""
        return cls(spark, new_scratch_folder(spark, prefix))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    @contextmanager
    def working(self) -> Iterator[None]:
        """Provide a temporary staging folder that is deleted on exit, even if the job fails.

        Staged rows may contain personal data. Anything needed afterwards must be written to a table before exit.
        """
        staging_folder = new_scratch_folder(self.spark, self._work_prefix())
        try:
            with staging_in(staging_folder):
                yield
        finally:
            Folder(self.spark, staging_folder).remove("")

    def abandoned_work(self) -> list[str]:
        """List the staging folders of other jobs on this warehouse, which are either still running or were killed."""
        shared_folder = Folder(self.spark, get_shared_folder(self.spark))
        folders = (
            f"{shared_folder.path}/{name}"
            for name in shared_folder.find(f"{self._work_prefix()}-*")
        )
        return [
            folder for folder in folders if folder not in get_active_staging_folders()
        ]

    def table(self, name: str, **layout: Any) -> Table:
        """Return the table ``name``, whether or not it exists yet; see ``Table`` for the layout options."""
        return Table(self.spark, self.path(name), **layout)

    def table_names(self) -> list[str]:
        """List the tables stored directly under the root or nested one folder deeper."""
        root = Folder(self.spark, self.root)
        version_folders = [
            *root.find(f"*/{VERSIONS_FOLDER}"),
            *root.find(f"*/*/{VERSIONS_FOLDER}"),
        ]
        return sorted(
            name.removesuffix(f"/{VERSIONS_FOLDER}") for name in version_folders
        )

    def store(self, name: str, df: DataFrame, **layout: Any) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name, **layout)
        return table.read(table.replace(df))

    def compact(
        self, table: Table, target_file_bytes: int, arrange: LayoutStrategy
    ) -> None:
        """Compact a table and report its file count, size and row count before and after."""
        stats_before = table.stats()
        table.compact(target_file_bytes, arrange)
        for phase, stats in (("before", stats_before), ("after", table.stats())):
            self.report(
                table,
                **{f"{name}_{phase}": value for name, value in stats._asdict().items()},
            )

    def journal(
        self, name: str, column_types: dict[str, str], required: Sequence[str] = ()
    ) -> Journal:
        """Return the control table ``name`` with the given schema."""
        return Journal(self.spark, self.path(f"control/{name}"), column_types, required)

    def run_log(self, job_name: str, column_types: Mapping[str, str]) -> RunLog:
        """Return a job's run log, creating it if it does not exist."""
        return RunLog(self.spark, self.path(f"control/{job_name}_runs"), column_types)

    def runs(self) -> DataFrame:
        """Read the run logs of all jobs in this warehouse, keeping only their common columns."""
        log_names = Folder(self.spark, self.path("control")).find("*_runs")
        df = self.spark.read.schema(to_schema_ddl(RUN_TYPES)).json(
            [self.path(f"control/{name}") for name in log_names]
        )
        return df.select(
            F.regexp_extract("_metadata.file_path", r"(\w+)_runs/[^/]*\z", 1).alias(
                "job"
            ),
            "*",
        )

    def watermarks(self) -> Watermarks:
        """Return the watermarks of all sources loaded into this warehouse."""
        return Watermarks(self.spark, self.path("control/watermarks"))

    def report(self, table: Table, **measures: Any) -> None:
        """Log table metrics (rows dropped, files written, ...) and append them to ``measurements``."""
        logger.info("%s: %s", table.name, measures)
        common_fields = {"measured_at": datetime.now(UTC), "table_name": table.name}
        records = (
            {**common_fields, "measure": name, "value": value}
            for name, value in measures.items()
        )
        self.journal("measurements", _MEASUREMENT_TYPES).append(*records)

    def measurements(self) -> DataFrame:
        """Read all metrics reported to this warehouse, with values as strings."""
        return self.journal("measurements", _MEASUREMENT_TYPES).read()

    def _work_prefix(self) -> str:
        return f"work-{hashlib.sha256(Folder(self.spark, self.root).uri().encode()).hexdigest()[:16]}"
