"""Recovery drill: inject failures at two critical points in the nightly load, then retry it."""

from contextlib import suppress

from pyspark.sql import DataFrame

from lakewright.operators.slicing import periods
from lakewright.plans.shipments.nightly import NightlyLoad
from lakewright.sources.warehouse import Warehouse


class InjectedFailure(RuntimeError):
    """Raised by the recovery drill to simulate a crash."""


class LoadFailingBeforeWatermark(NightlyLoad):
    """A load that fails after the upsert commits but before the watermark advances."""

    def _advance(self, new_watermark):
        raise InjectedFailure("Stopped between the upsert and the watermark update")


class LoadFailingDuringWrite(NightlyLoad):
    """A load that fails after writing its data files but before committing the new table version."""

    def _upsert(self, df, extract_date):
        def inject_failure(_written_df: DataFrame) -> None:
            raise InjectedFailure("Stopped while writing the shipment table")

        return self.shipments.upsert(
            df, business_date=extract_date, check=inject_failure
        )


# Failing load classes, keyed by 1-based run number.
FAILING_LOADS = {2: LoadFailingBeforeWatermark, 3: LoadFailingDuringWrite}


def run_recovery_drill(source: DataFrame, warehouse: Warehouse) -> NightlyLoad:
    """Load every extract, failing and retrying the runs in ``FAILING_LOADS``, and return the load for validation.

    Each attempt uses a new ``NightlyLoad``, so recovery relies only on persisted state. After a failure, the drill
    records the row count that a concurrent reader of the table would see.
    """
    for run_no, extract_date in enumerate(periods(source, "extract_date"), start=1):
        if run_no in FAILING_LOADS:
            failing_load = FAILING_LOADS[run_no](warehouse)
            with suppress(InjectedFailure):
                failing_load.run(source, extract_date)
                continue
            if failing_load.shipments.exists():
                warehouse.report(
                    failing_load.shipments,
                    rows_readable_after_stop=failing_load.shipments.read().count(),
                )
        NightlyLoad(warehouse).run(source, extract_date)
    load = NightlyLoad(warehouse)
    load.create_table(source)
    return load
