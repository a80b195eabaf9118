"""End-to-end call billing pipeline: validate new switch files, load deduplicated calls and update monthly usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.times import utc_date, utc_month
from lakewright.operators.layout import rebalance_for_write
from lakewright.operators.merge import filter_by_keys
from lakewright.operators.shaping import with_audit_columns
from lakewright.plans.calls.gate import (
    MAX_INVALID_PCT,
    validate_files,
    released_records,
)
from lakewright.plans.calls.normalise import (
    CALL_PRECEDENCE,
    deduplicate_calls,
    invalid_records,
)
from lakewright.plans.calls.records import (
    HOME_COUNTRY_CODE,
    parse_call_records,
    read_call_files,
)
from lakewright.session import cached, run_concurrently, staged
from lakewright.sources.landing import find_pending_files, select_files
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.batches import merge_totals, append_batch

_USAGE_KEY = ["caller", "billing_month"]
_USAGE_METRICS = (
    "calls",
    "total_seconds",
    "international_calls",
    "international_seconds",
)


class BillingFeed:
    """Incremental load that first records a batch's files in the manifest, then tags every write with the batch ID.

    If a run fails at any point, the next run completes it with the same files, without double counting.
    """

    def __init__(self, warehouse: Warehouse, max_invalid_pct: int = MAX_INVALID_PCT):
        self.warehouse = warehouse
        self.max_invalid_pct = max_invalid_pct
        self.manifest = warehouse.table("manifests/billed_call_files")
        self.alerts = warehouse.table("alerts/blocked_call_files")
        self.rejects = warehouse.table("rejects/billed_calls")
        self.calls = warehouse.table(
            "billing/rated_calls",
            keys=["call_id", "call_date"],
            partition_by="call_date",
        )
        self.usage = warehouse.table(
            "billing/monthly_usage", keys=_USAGE_KEY, partition_by="billing_month"
        )

    def run(self, landing: DataFrame) -> None:
        """Complete any interrupted batch, then load new call files. Already processed files are not opened."""
        batch_id = (self.calls.current().last_batch or 0) + 1
        with self.warehouse.working():
            if self.manifest.current().includes(batch_id):
                self._load(
                    select_files(landing, self.manifest.read_last_batch()), batch_id
                )
                batch_id += 1
            self._load(find_pending_files(landing, self.manifest), batch_id)

    def _load(self, landing: DataFrame, batch_id: int) -> None:
        files = read_call_files(landing)
        with cached(parse_call_records(files)) as records:
            file_checks = append_batch(
                validate_files(files, records, self.max_invalid_pct),
                self.manifest,
                batch_id,
            )
            blocked_files = file_checks.filter(F.isnotnull("block_reason"))
            *_, changes = run_concurrently(
                self.warehouse.spark,
                lambda: self.alerts.append(
                    with_audit_columns(blocked_files), batch=batch_id
                ),
                lambda: self.rejects.append(invalid_records(records), batch=batch_id),
                lambda: staged(
                    self._changes(
                        deduplicate_calls(released_records(records, blocked_files))
                    )
                ),
            )
            # Write the calls table last, because the changes are computed against it.
            self._update_usage(changes, batch_id)
            upserts = rebalance_for_write(
                changes.filter("sign > 0").drop("sign"), "call_date"
            )
            self.calls.upsert(
                upserts, delete=changes.filter("sign < 0"), batch=batch_id
            )

    def _changes(self, incoming: DataFrame) -> DataFrame:
        """Return the calls to add (``sign`` 1) and the existing records they supersede (``sign`` -1).

        A duplicate of a call can have any date, so its ID is looked up across all partitions.
        """
        incoming = incoming.withColumns(
            {"call_date": utc_date("started_at"), "sign": F.lit(1)}
        )
        if not self.calls.exists():
            return incoming
        existing = filter_by_keys(self.calls.read(), incoming, ["call_id"]).withColumn(
            "sign", F.lit(-1)
        )
        new = incoming.selectExpr("call_id", "struct(*) AS new")
        old = existing.selectExpr("call_id", "struct(*) AS old")
        new_rank, old_rank = (
            F.struct(*(f"{side}.{name}" for name in CALL_PRECEDENCE))
            for side in ("new", "old")
        )
        changed = new.join(old, "call_id", "left").filter(
            F.isnull("old") | (new_rank < old_rank)
        )
        return changed.select(F.inline(F.array_compact(F.array("new", "old"))))

    def _update_usage(self, changes: DataFrame, batch_id: int) -> None:
        """Apply ``changes`` to monthly usage, reading only the affected months' totals rather than their calls."""
        call_delta = F.col("sign")
        seconds_delta = F.col("sign") * F.col("duration_seconds")
        is_international = (~F.col("callee").startswith(f"+{HOME_COUNTRY_CODE}")).cast(
            "int"
        )
        deltas = zip(
            _USAGE_METRICS,
            (
                call_delta,
                seconds_delta,
                is_international * call_delta,
                is_international * seconds_delta,
            ),
        )
        per_month = changes.groupBy(
            "caller", utc_month("started_at").alias("billing_month")
        )
        totals = per_month.agg(*(F.sum(delta).alias(name) for name, delta in deltas))
        if self.usage.exists():
            existing = self.usage.read_near(totals)
            totals = merge_totals(
                existing, totals, _USAGE_KEY, dict.fromkeys(_USAGE_METRICS, F.sum)
            )
        with cached(totals):
            self.usage.upsert(
                totals.filter("calls > 0"),
                delete=totals.filter("calls = 0"),
                batch=batch_id,
            )
