"""Streaming player statistics and sessions. Events are deduplicated, and late events are never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.numbers import finite_or_null
from lakewright.operators.joins import prefilter_by_keys
from lakewright.operators.sessions import merge_sessions, build_partial_sessions
from lakewright.operators.shaping import create_literal_df
from lakewright.plans.gaming.events import clean_player_events
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.batches import merge_totals, append_deduplicated, start_job

SESSION_GAP = timedelta(minutes=30)

_STAT_MERGE_FUNCTIONS = {
    "event_count": F.sum,
    "purchases": F.sum,
    "errors": F.sum,
    "total_value": F.sum,
    "best_value": F.max,
    "first_seen": F.min,
    "last_seen": F.max,
}
_SESSION_SUM_COLUMNS = ("event_count", "total_value")


def aggregate_player_stats(events: DataFrame) -> DataFrame:
    """Aggregate event counts, the sum and maximum of finite values, and first and last event times per player."""
    return events.groupBy("user_id").agg(
        F.count("*").alias("event_count"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
        F.count_if(F.col("event_type") == "error").alias("errors"),
        F.sum(finite_or_null("value")).alias("total_value"),
        F.max(finite_or_null("value")).alias("best_value"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )


class PlayerStats:
    """Maintain one row per player, bucketed and sorted by player. Each batch reads and writes only affected buckets."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.counted = warehouse.table(
            "silver/player_stats_events", partition_by="event_date"
        )
        self.stats = warehouse.table(
            "gold/player_stats", keys=["user_id"], cluster_by=["user_id"]
        )

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Events may arrive out of order."""
        return start_job(
            events, self.apply_batch, self.warehouse, "player_stats", trigger_interval
        )

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch and merge its new events into the stored player totals."""
        new_events = append_deduplicated(
            clean_player_events(events), self.counted, "ts", batch_id
        )
        totals = aggregate_player_stats(new_events)
        if self.stats.exists():
            existing_totals = prefilter_by_keys(
                self.stats.read_near(new_events), new_events, ["user_id"]
            )
            totals = merge_totals(
                existing_totals, totals, ["user_id"], _STAT_MERGE_FUNCTIONS
            )
        self.stats.upsert(totals, batch=batch_id)

    def of_player(self, user_id: int) -> DataFrame:
        """Look up one player's statistics, reading only their bucket. The result is empty for an unknown player."""
        lookup_key = create_literal_df(
            self.warehouse.spark, [(user_id,)], {"user_id": "bigint"}
        )
        return self.stats.read_near(lookup_key).filter(F.col("user_id") == user_id)


class PlayerSessions:
    """Maintain one row per session, including open sessions. A late event may extend a session or merge two."""

    def __init__(self, warehouse: Warehouse, gap: timedelta = SESSION_GAP):
        self.warehouse, self.gap = warehouse, gap
        self.counted = warehouse.table(
            "silver/player_session_events", partition_by="event_date"
        )
        self.sessions = warehouse.table(
            "gold/player_sessions",
            keys=["user_id", "session_start"],
            cluster_by=["session_end"],
        )

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Events may arrive out of order."""
        return start_job(
            events,
            self.apply_batch,
            self.warehouse,
            "player_sessions",
            trigger_interval,
        )

    def apply_batch(self, events: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch with the stored sessions it could affect, and replace them with the result."""
        new_events = append_deduplicated(
            clean_player_events(events), self.counted, "ts", batch_id
        )
        with_metrics = new_events.withColumns(
            {"event_count": F.lit(1), "total_value": finite_or_null("value")}
        )
        partial_sessions = build_partial_sessions(
            with_metrics, "user_id", "ts", self.gap, _SESSION_SUM_COLUMNS
        )
        candidates = None
        if self.sessions.exists():
            min_session_end = new_events.agg(F.min("ts") - F.lit(self.gap)).scalar()
            recent_sessions = self.sessions.read_near(new_events).filter(
                F.col("session_end") >= min_session_end
            )
            candidates = recent_sessions.join(
                new_events.select("user_id").distinct(), "user_id", "left_semi"
            )
            partial_sessions = partial_sessions.unionByName(candidates)
        self.sessions.upsert(
            merge_sessions(partial_sessions, "user_id", self.gap, _SESSION_SUM_COLUMNS),
            delete=candidates,
            batch=batch_id,
        )
