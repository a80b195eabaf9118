"""Entry points that run each tracker job from scratch on the ``tracker_messages`` table in a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.operators.slicing import split_by_time
from lakewright.plans.trackers import athletes
from lakewright.plans.trackers.ingest import TrackerIngest
from lakewright.plans.trackers.live_feed import LiveFatigue, LiveFeed
from lakewright.plans.trackers.readings import (
    TRACKER_MESSAGES,
    select_valid_readings,
    parse_known_fields,
)
from lakewright.plans.trackers.schema_history import (
    SchemaHistory,
    build_firmware_versions,
)
from lakewright.plans.trackers.workflow import run_match_workflow
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.replay import replay


def tracker_drift_ingest(
    spark: SparkSession, data_dir: str, num_loads: int = 3
) -> DataFrame:
    """Return the readings table after time-sliced loads with schema drift (added, renamed and dropped fields)."""
    ingest = TrackerIngest(Warehouse.scratch(spark, "trackers"))
    for messages in split_by_time(
        TRACKER_MESSAGES.read(spark, data_dir), "sent_at", num_loads
    ):
        ingest.load(messages)
    return ingest.read_known()


def tracker_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracker's schema versions, with every change classified."""
    return SchemaHistory(Warehouse.scratch(spark, "trackers")).rebuild(
        TRACKER_MESSAGES.read(spark, data_dir)
    )


def tracker_firmware_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracker's firmware history, with rollbacks flagged."""
    return build_firmware_versions(TRACKER_MESSAGES.read(spark, data_dir))


def athlete_rolling_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling load metrics and a fatigue score for each reading."""
    return athletes.rolling_fatigue(_load_readings(spark, data_dir))


def athlete_position_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a position heatmap per athlete and match on a five-metre grid."""
    return athletes.position_heatmap(_load_readings(spark, data_dir))


def athlete_live_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sliding-window coaching feed by replaying messages as a stream that is stopped and resumed."""
    job = LiveFeed(Warehouse.scratch(spark, "trackers"))
    replay(TRACKER_MESSAGES.read(spark, data_dir), "sent_at", job.start, job.warehouse)
    return job.feed.read()


def athlete_live_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each reading's fatigue score by replaying messages as a stream that is stopped and resumed."""
    job = LiveFatigue(Warehouse.scratch(spark, "trackers"))
    replay(TRACKER_MESSAGES.read(spark, data_dir), "sent_at", job.start, job.warehouse)
    return job.read()


def match_report_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end athlete workflow and return the post-match report."""
    return run_match_workflow(
        TRACKER_MESSAGES.read(spark, data_dir), Warehouse.scratch(spark, "trackers")
    )


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_known_fields(
        select_valid_readings(TRACKER_MESSAGES.read(spark, data_dir))
    )
