"""Streaming jobs that incrementally update the coaching feed and fatigue scores from tracker messages.

Running aggregates are insufficient: a late message can replace an already aggregated reading, and a maximum cannot
be retracted. Instead, readings are partitioned by day and each micro-batch recomputes the windows it affects.
Late data is never dropped, and the streaming queries are stateless.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakewright.functions.times import bucket_start, duration_to_micros, utc_date
from lakewright.operators.dedup import get_latest_per_key
from lakewright.operators.joins import lookup_join
from lakewright.operators.merge import filter_by_keys
from lakewright.operators.shaping import union_by_name
from lakewright.operators.slicing import get_time_range
from lakewright.plans.trackers.athletes import (
    FEED_STEP,
    LOAD_WINDOW,
    coaching_feed,
    rolling_fatigue,
)
from lakewright.plans.trackers.readings import (
    READING_KEY,
    select_valid_readings,
    parse_known_fields,
    deduplicate_readings,
)
from lakewright.session import cached
from lakewright.sources.table import Table
from lakewright.sources.warehouse import Warehouse
from lakewright.streaming.batches import append_batch, start_job

# Output tables are partitioned by this period, so a batch rewrites only the affected partitions.
PARTITION_PERIOD = timedelta(hours=1)

# Number of slide intervals that a feed window spans beyond its first.
_WINDOW_OVERLAP_STEPS = LOAD_WINDOW // FEED_STEP - 1
_ATHLETE_KEY = ["tracker_id", "match_id"]


class LiveFeed:
    """Maintains sliding-window load metrics for each athlete."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.messages = warehouse.table(
            "bronze/live_tracker_readings", partition_by="sent_date"
        )
        self.feed = warehouse.table(
            "gold/live_coaching_feed",
            keys=["window_start", *_ATHLETE_KEY],
            period=PARTITION_PERIOD,
        )

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Messages may arrive out of order."""
        return start_job(
            messages,
            self.apply_batch,
            self.warehouse,
            "live_coaching_feed",
            trigger_interval,
        )

    def apply_batch(self, messages: DataFrame, batch: int) -> None:
        """Append the batch's readings and recompute the windows that contain them."""
        with _open_batch_scope(messages, self.messages, batch, FEED_STEP) as scope:
            affected_df = scope.steps_around(
                -_WINDOW_OVERLAP_STEPS, 0
            ).withColumnRenamed("step", "window_start")
            windows_df = coaching_feed(scope.readings_around(_WINDOW_OVERLAP_STEPS))
            self.feed.upsert(
                filter_by_keys(windows_df, affected_df, self.feed.keys),
                delete=affected_df,
                batch=batch,
            )


class LiveFatigue:
    """Maintains a fatigue score per reading and a ``board`` table with the latest score per athlete and match."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.messages = warehouse.table(
            "bronze/live_fatigue_readings", partition_by="sent_date"
        )
        self.scores = warehouse.table(
            "gold/live_fatigue", keys=["sent_at", "tracker_id"], period=PARTITION_PERIOD
        )
        self.board = warehouse.table(
            "gold/fatigue_board", keys=["match_id", "tracker_id"]
        )

    def start(
        self, messages: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the streaming query. Messages may arrive out of order."""
        return start_job(
            messages, self.apply_batch, self.warehouse, "live_fatigue", trigger_interval
        )

    def read(self) -> DataFrame:
        """Return all scores, with ``is_current`` flagging those in the board table."""
        current_df = self.board.read().select(
            *READING_KEY, F.lit(True).alias("is_current")
        )
        return (
            self.scores.read()
            .join(current_df, list(READING_KEY), "left")
            .fillna({"is_current": False})
        )

    def apply_batch(self, messages: DataFrame, batch: int) -> None:
        """Append and score the batch's readings, rescore those whose windows include them, and update the board."""
        with _open_batch_scope(messages, self.messages, batch, LOAD_WINDOW) as scope:
            scores_df = rolling_fatigue(scope.readings_around(1))
            bucketed_df = scores_df.withColumn(
                "step", bucket_start("sent_at", LOAD_WINDOW)
            )
            with cached(
                filter_by_keys(
                    bucketed_df, scope.steps_around(0, 1), ["tracker_id", "step"]
                ).drop("step")
            ) as rescored_df:
                self.scores.upsert(rescored_df, batch=batch)
                self._update_board(rescored_df, batch)

    def _update_board(self, rescored_df: DataFrame, batch: int) -> None:
        candidate_dfs, reassigned_df = [rescored_df], None
        if self.board.exists():
            current_df = self.board.read()
            candidate_dfs.append(
                filter_by_keys(
                    filter_by_keys(current_df, rescored_df, _ATHLETE_KEY),
                    rescored_df,
                    READING_KEY,
                    "left_anti",
                )
            )
            # A board reading may be replaced by one from another match; the original match's previous score can be arbitrarily old.
            reassigned_df = filter_by_keys(
                filter_by_keys(current_df, rescored_df, READING_KEY),
                rescored_df,
                [*READING_KEY, "match_id"],
                "left_anti",
            )
            if not reassigned_df.isEmpty():
                candidate_dfs.append(
                    lookup_join(
                        self.scores.read(),
                        reassigned_df.select(*_ATHLETE_KEY),
                        _ATHLETE_KEY,
                        "left_semi",
                    )
                )
        self.board.upsert(
            get_latest_per_key(union_by_name(candidate_dfs), _ATHLETE_KEY, ["sent_at"]),
            delete=reassigned_df,
            batch=batch,
        )


class _BatchScope(NamedTuple):
    """The per-tracker time buckets (``steps``, each of size ``width``) that a batch affects in ``readings``."""

    readings: Table
    steps: DataFrame
    width: timedelta

    def steps_around(self, start_offset: int, end_offset: int) -> DataFrame:
        """Shift each tracker's batch buckets by every offset in the inclusive range. May return duplicates."""
        offsets_df = self.steps.withColumn(
            "offset", F.explode(F.sequence(F.lit(start_offset), F.lit(end_offset)))
        )
        shifted_step = F.timestamp_micros(
            F.unix_micros("step")
            + F.col("offset").cast("bigint") * duration_to_micros(self.width)
        )
        return offsets_df.select("tracker_id", shifted_step.alias("step"))

    def readings_around(self, max_offset: int) -> DataFrame:
        """Return deduplicated readings within ``max_offset`` buckets of the batch, pruning other date partitions."""
        steps_df = self.steps_around(-max_offset, max_offset)
        time_range = get_time_range(steps_df, "step", day=utc_date("step"))
        in_range_df = self.readings.read(partitions=time_range.days).filter(
            time_range.holds("step")
        )
        return parse_known_fields(
            deduplicate_readings(
                in_range_df.join(steps_df, ["tracker_id", "step"], "left_semi")
            )
        )


@contextmanager
def _open_batch_scope(
    messages: DataFrame, readings: Table, batch: int, width: timedelta
) -> Iterator[_BatchScope]:
    time_cols = {
        "step": bucket_start("sent_at", width),
        "sent_date": utc_date("sent_at"),
    }
    appended_df = append_batch(
        select_valid_readings(messages).withColumns(time_cols), readings, batch
    )
    with cached(appended_df.select("tracker_id", "step").distinct()) as steps_df:
        yield _BatchScope(readings, steps_df, width)
