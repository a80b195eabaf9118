"""Metadata-driven quality checks: each meter is validated against its own limits, configured in a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakewright.functions.numbers import percentage
from lakewright.operators import rules
from lakewright.operators.joins import lookup_join
from lakewright.operators.layout import rebalance_for_write
from lakewright.session import cached, run_concurrently
from lakewright.sources.warehouse import Warehouse

LIMIT_COLUMNS = (
    "meter_id",
    "min_kwh",
    "max_kwh",
    "null_tolerance_pct",
    "freshness_minutes",
)

CHECKS = rules.RuleSet(
    rules.required("null_readings", "kwh"),
    rules.in_range("out_of_range", "kwh", "min_kwh", "max_kwh", allow_null=True),
    rules.Rule(
        "stale_readings",
        "unix_micros(received_at) - unix_micros(read_at) <= freshness_minutes * 60000000L",
    ),
)


class MeterQualityChecker:
    """Stores per-meter limits and validates readings against them. A meter without limits fails the checks."""

    def __init__(self, warehouse: Warehouse):
        self.limits = warehouse.table("governance/meter_limits", keys=["meter_id"])
        self.failures = warehouse.table("checks/meter_reading_failures")
        self.scores = warehouse.table("checks/meter_scores")

    def set_limits(self, limits: DataFrame) -> None:
        """Upsert the limits for the given meters."""
        self.limits.upsert(limits.select(*LIMIT_COLUMNS))

    def score(self, raw_readings: DataFrame) -> DataFrame:
        """Write the invalid readings with all their failed rules, and write and return each meter's quality score."""
        with_limits = lookup_join(
            raw_readings.distinct(),
            self.limits.read(),
            ["meter_id"],
            key_source=raw_readings,
        )
        check_results = with_limits.select(
            *raw_readings.columns,
            "null_tolerance_pct",
            CHECKS.failures().alias("broken_rules"),
        )
        with cached(check_results) as checked:
            run_concurrently(
                raw_readings.sparkSession,
                lambda: self.failures.replace(
                    rebalance_for_write(
                        checked.filter(_has_failed_rules()).drop("null_tolerance_pct")
                    )
                ),
                lambda: self.scores.replace(_compute_quality_scores(checked)),
            )
        return self.scores.read()


def _has_failed_rules() -> Column:
    return F.size("broken_rules") > 0


def _compute_quality_scores(check_results: DataFrame) -> DataFrame:
    counts = check_results.groupBy("meter_id", "null_tolerance_pct").agg(
        F.count("*").alias("readings"),
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(name)
            for name in CHECKS.names
        ),
        F.count_if(_has_failed_rules()).alias("failed_readings"),
    )
    return counts.withColumns(
        {
            "quality_score": percentage(
                F.col("readings") - F.col("failed_readings"), "readings"
            ),
            "null_tolerance_met": F.col("null_readings") * 100
            <= F.col("readings") * F.col("null_tolerance_pct"),
        }
    ).drop("null_tolerance_pct")
