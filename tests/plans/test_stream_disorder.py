"""Tests that streaming results match their reference SQL regardless of input order, batching and redelivery."""

from functools import partial

from pyspark.sql import functions as F

from lakewright import Warehouse
from lakewright.plans.gaming import sql as gaming_sql
from lakewright.plans.gaming.events import EVENTS
from lakewright.plans.gaming.stream import PlayerSessions, PlayerStats
from lakewright.plans.market import sql as market_sql
from lakewright.plans.market.stream import PriceAlerts
from lakewright.plans.market.ticks import MARKET_TICKS
from lakewright.plans.shipments import sql as shipments_sql
from lakewright.plans.shipments.records import SHIPMENT_LOGS
from lakewright.plans.shipments.stream import LiveShipments
from lakewright.plans.trackers import sql as trackers_sql
from lakewright.plans.trackers.live_feed import LiveFeed
from lakewright.plans.trackers.readings import TRACKER_MESSAGES
from lakewright.session import run_concurrently
from lakewright.streaming.replay import replay_deliveries
from tests.support.frames import assert_matches_sql

# Each entry is (job class, input dataset, result table attribute, reference SQL).
STREAMS = [
    (LiveShipments, SHIPMENT_LOGS, "shipments", shipments_sql.SHIPMENTS_STREAM_UPSERT),
    (PriceAlerts, MARKET_TICKS, "alerts", market_sql.PRICE_DEVIATION_ALERTS),
    (PlayerStats, EVENTS, "stats", gaming_sql.PLAYER_STATS_STREAM),
    (PlayerSessions, EVENTS, "sessions", gaming_sql.PLAYER_SESSIONS),
    (LiveFeed, TRACKER_MESSAGES, "feed", trackers_sql.ATHLETE_LIVE_FEED),
]

# Rows are hashed into ten buckets, ignoring event-time order. One delivery is empty, and bucket 0 is delivered twice.
DELIVERIES = [(0, 1, 2, 3, 4), (5,), (), (6, 0), (7, 8), (9,)]


def test_out_of_order_deliveries_match_reference_sql(spark, rough_dir):
    def check_stream(job_class, dataset, result_attr, reference_sql):
        job = job_class(Warehouse.scratch(spark, "disorder"))
        source_df = dataset.read(spark, rough_dir)
        bucket = F.pmod(F.hash(*source_df.columns), F.lit(10))
        replay_deliveries(
            [source_df.filter(bucket.isin(*bucket_ids)) for bucket_ids in DELIVERIES],
            job.start,
            job.warehouse,
        )
        assert_matches_sql(getattr(job, result_attr).read(), reference_sql, rough_dir)

    run_concurrently(spark, *(partial(check_stream, *stream) for stream in STREAMS))
