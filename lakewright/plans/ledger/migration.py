"""Zero-downtime ledger migration: backfill in monthly batches, sync incrementally, then validate and cut over."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import zero_if_null, total
from lakewright.functions.times import utc_month
from lakewright.loads.incremental import append_until, appended_until, latest_time
from lakewright.operators.profiling import checksum
from lakewright.operators.slicing import (
    changed_since,
    is_before_day,
    filter_by_month,
    periods,
)
from lakewright.sources.journal import Record
from lakewright.sources.warehouse import Warehouse

_STEP_LOG_SCHEMA = {
    "step": "string",
    "batch_month": "date",
    "rows_copied": "bigint",
    "finished_at": "timestamp",
}


class LedgerMigration:
    """Copies a ledger into a table partitioned by booking month. Every step is safe to interrupt and rerun.

    Rows recorded before ``history_until`` form a fixed backfill set. Later rows are loaded by ``sync``, even if
    their booking month has already been copied.
    """

    def __init__(self, source: DataFrame, warehouse: Warehouse, history_until: date):
        self.warehouse = warehouse
        self.target = warehouse.table(
            "migrated/ledger_entries", partition_by="batch_month"
        )
        self.steps = warehouse.journal("ledger_migration", _STEP_LOG_SCHEMA)
        self._columns = source.columns
        self._source = source.withColumn("batch_month", utc_month("booked_at"))
        self._is_history = is_before_day("recorded_at", history_until)

    def copy_history(self, max_batches: int | None = None) -> None:
        """Backfill pending months, oldest first. Use ``max_batches`` to fit a run into an off-peak window."""
        history = self._source.filter(self._is_history)
        completed_months = {
            step["batch_month"] for step in self._finished("history batch")
        }
        pending_months = [
            month
            for month in periods(history, "batch_month")
            if month not in completed_months
        ]
        for month in pending_months[:max_batches]:
            # The partition overwrite is idempotent, so stopping between the write and its journal entry is safe.
            version = self.target.replace_partitions(
                filter_by_month(history, "booked_at", month)
            )
            self._record(
                "history batch", batch_month=month, rows_copied=version.rows_written
            )
        if pending_months[:max_batches] == pending_months and not self._finished(
            "history"
        ):
            self.target.create(self._source.schema)
            self._record("history")

    def sync(self) -> None:
        """Append rows recorded since the backfill cutoff or the last sync."""
        if not self._finished("history"):
            raise RuntimeError(
                "The history must be copied completely before later rows are synced"
            )
        new_rows = changed_since(
            self._source.filter(~self._is_history),
            "recorded_at",
            appended_until(self.target),
        )
        if watermark := latest_time(new_rows, "recorded_at"):
            self._record(
                "sync",
                rows_copied=append_until(
                    self.target, new_rows, "recorded_at", watermark
                ).rows_written,
            )

    def validate(self) -> DataFrame:
        """Compare source and target row counts, amounts and checksums by month, flagging whether all three match."""
        phase_counts = F.count_if(self._is_history).alias("history_rows"), F.count_if(
            ~self._is_history
        ).alias("synced_rows")
        source = self._source.groupBy("batch_month").agg(
            *phase_counts, *self._figures("source")
        )
        target = self.target.read().groupBy("batch_month").agg(*self._figures("target"))
        totals = [
            "history_rows",
            "synced_rows",
            "source_rows",
            "target_rows",
            "source_amount",
            "target_amount",
        ]
        comparison = source.join(target, "batch_month", "full").select(
            "batch_month",
            *(zero_if_null(name).alias(name) for name in totals),
            "source_checksum",
            "target_checksum",
        )
        match_expr = " AND ".join(
            f"source_{metric} <=> target_{metric}"
            for metric in ("rows", "amount", "checksum")
        )
        return comparison.withColumn("is_match", F.expr(match_expr))

    def cut_over(self) -> DataFrame:
        """Write and return the validation report. The cutover is recorded only if every month matches."""
        report = self.warehouse.table("checks/ledger_migration")
        version = report.replace(
            self.validate(), measures={"mismatches": F.count_if(~F.col("is_match"))}
        )
        if not version.measures["mismatches"]:
            self._record("cutover")
        return report.read(version)

    def is_cut_over(self) -> bool:
        """Return whether the cutover has been recorded, so readers can switch to the target."""
        return bool(self._finished("cutover"))

    def _figures(self, prefix: str) -> list[Column]:
        metrics = {
            "rows": F.count("*"),
            "amount": total("amount"),
            "checksum": checksum(self._columns),
        }
        return [metric.alias(f"{prefix}_{name}") for name, metric in metrics.items()]

    def _finished(self, step: str) -> list[Record]:
        return [record for record in self.steps.records() if record["step"] == step]

    def _record(self, step: str, **details) -> None:
        self.steps.append({"step": step, "finished_at": datetime.now(UTC), **details})
