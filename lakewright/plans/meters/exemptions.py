"""Spike exemptions for meters with genuinely high consumption, and release of their readings for billing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import sum_or_zero
from lakewright.operators.joins import lookup_join
from lakewright.operators.merge import filter_by_keys
from lakewright.operators.shaping import union_by_name
from lakewright.plans.meters.spikes import (
    CLEAN_TABLE,
    SPIKES_TABLE,
    SUSPECT_METERS_TABLE,
    get_exemptions_table,
    summarise_suspect_meters,
)
from lakewright.sources.warehouse import Warehouse


class SpikeExemptions:
    """Manages the table of exempt meters. A ``spike`` verdict in the clean table indicates an exempted reading."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.meters = get_exemptions_table(warehouse)
        self.clean = warehouse.table(CLEAN_TABLE)
        self.held = warehouse.table(SPIKES_TABLE)

    def add(self, meters: DataFrame) -> None:
        """Exempt every ``meter_id`` in ``meters``, so later detection runs do not quarantine their readings."""
        self.meters.upsert(
            meters.select(F.col("meter_id").cast("bigint")).dropna().distinct()
        )

    def release(self) -> int:
        """Move the quarantined readings of exempt meters to the clean table, and return the number of rows added.

        Readings already in the clean table are skipped, so a failure between the two writes causes no duplicates.
        """
        quarantined = self.held.read()
        exempt_meters = self.meters.read()
        to_release = lookup_join(quarantined, exempt_meters, ["meter_id"], "left_semi")
        already_released = self.clean.read().filter("verdict = 'spike'")
        write_result = self.clean.append(
            filter_by_keys(
                to_release, already_released, ["meter_id", "read_at"], "left_anti"
            )
        )
        self.held.replace(
            lookup_join(quarantined, exempt_meters, ["meter_id"], "left_anti")
        )
        self.warehouse.store(
            SUSPECT_METERS_TABLE, summarise_suspect_meters(self.held.read())
        )
        return write_result.rows_written

    def summary(self) -> DataFrame:
        """Return the exemption status and clean, released and quarantined totals for each meter with readings."""
        is_quarantined = F.isnotnull("is_held")
        metric_conditions = {
            ("clean_readings", "billable_kwh"): ~is_quarantined,
            ("released_readings", "released_kwh"): ~is_quarantined
            & (F.col("verdict") == "spike"),
            ("quarantined_readings", "quarantined_kwh"): is_quarantined,
        }
        aggregates = {}
        for (count_name, kwh_name), condition in metric_conditions.items():
            aggregates |= {
                count_name: F.count_if(condition),
                kwh_name: sum_or_zero(F.when(condition, F.col("kwh")), scale=3),
            }
        readings = union_by_name(
            [self.clean.read(), self.held.read().withColumn("is_held", F.lit(True))]
        )
        per_meter = readings.groupBy("meter_id").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        with_exemptions = per_meter.join(
            self.meters.read().withColumn("is_exempt", F.lit(True)), "meter_id", "left"
        )
        needs_investigation = (F.col("quarantined_readings") > 0).alias("investigate")
        return with_exemptions.fillna({"is_exempt": False}).select(
            "meter_id", "is_exempt", *aggregates, needs_investigation
        )
