"""The meter jobs, run from scratch over the ``meter_readings`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.meters.readings import METER_READINGS
from lakewright.plans.meters.spikes import (
    compute_billable_usage,
    classify_readings,
    quarantine_spikes,
)
from lakewright.sources.warehouse import Warehouse


def meter_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its rolling z-score and classification: normal, high or spike."""
    return quarantine_spikes(
        METER_READINGS.read(spark, data_dir), Warehouse.scratch(spark, "meters")
    )


def meter_billable_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily consumption per meter, excluding false spikes but keeping genuine peaks."""
    return compute_billable_usage(
        classify_readings(METER_READINGS.read(spark, data_dir))
    )
