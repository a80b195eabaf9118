"""Entry points that run the carrier jobs from scratch on the ``carrier_responses`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators.slicing import split_by_time
from lakewright.plans.carriers.delays import publish_delay_alerts
from lakewright.plans.carriers.load import CarrierLoader
from lakewright.plans.carriers.snapshots import (
    CARRIER_RESPONSES,
    explode_legs,
    get_latest_snapshots,
    parse_responses,
)
from lakewright.sources.warehouse import Warehouse


def carrier_json_flatten(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Load responses in batches, then return each shipment's latest snapshot flattened to one row per event."""
    loader = CarrierLoader(Warehouse.scratch(spark, "carriers"))
    for responses in split_by_time(
        CARRIER_RESPONSES.read(spark, data_dir), "fetched_at", num_runs
    ):
        loader.run(responses)
    return loader.flattened()


def carrier_delay_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of delayed legs per carrier and day, flagging rates above 20%."""
    snapshots = get_latest_snapshots(
        parse_responses(CARRIER_RESPONSES.read(spark, data_dir))
    )
    return publish_delay_alerts(
        explode_legs(snapshots, "carrier_name", "updated_at"),
        Warehouse.scratch(spark, "carriers"),
    )
