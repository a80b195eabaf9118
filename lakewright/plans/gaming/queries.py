"""Entry points that run the gaming jobs from scratch on ``events`` and ``match_results`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lakewright.plans.gaming.cohorts import compute_cohort_retention
from lakewright.plans.gaming.events import EVENTS
from lakewright.plans.gaming.results import (
    MATCH_RESULTS,
    get_latest_match_results,
    compute_standings,
)
from lakewright.plans.gaming.stream import PlayerSessions, PlayerStats
from lakewright.plans.gaming.tournaments import compute_final_standings
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.replay import replay


def player_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player statistics by replaying events through a stream that is stopped and resumed."""
    job = PlayerStats(Warehouse.scratch(spark, "gaming"))
    replay(EVENTS.read(spark, data_dir), "ts", job.start, job.warehouse)
    return job.stats.read()


def player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize player events with a 30-minute inactivity gap, using a stream that is stopped and resumed."""
    job = PlayerSessions(Warehouse.scratch(spark, "gaming"))
    replay(EVENTS.read(spark, data_dir), "ts", job.start, job.warehouse)
    return job.sessions.read()


def player_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for player cohorts defined by first active date."""
    return compute_cohort_retention(EVENTS.read(spark, data_dir))


def tournament_brackets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the final standings of each week's knockout brackets."""
    return compute_final_standings(EVENTS.read(spark, data_dir))


def tournament_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player standings in each knockout tournament from the latest result of each match."""
    return compute_standings(
        get_latest_match_results(MATCH_RESULTS.read(spark, data_dir))
    )
