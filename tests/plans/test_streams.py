"""Tests for market and gaming streams (late data, redelivery, mid-batch crashes) and for tournament brackets."""

import shutil
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.errors import StreamingQueryException

from lakewright.plans.gaming.events import EVENTS
from lakewright.plans.gaming.queries import tournament_brackets
from lakewright.plans.gaming.stream import PlayerSessions, PlayerStats
from lakewright.plans.market.closed_windows import ClosedWindowStream
from lakewright.plans.market.stream import LivePrices, PriceAlerts
from lakewright.plans.market.ticks import MARKET_TICKS
from lakewright.streaming.replay import replay_deliveries
from tests.support.frames import (
    assert_same_rows,
    create_df,
    run_duckdb_sql,
    create_input_df,
    to_sorted_tuples,
    parse_utc,
    values,
)

OPENING = parse_utc("2025-03-12 09:00")
MIDNIGHT = datetime(2024, 3, 10)


def ticks(spark, *rows):
    """Build ticks for one symbol from (id, trade minute, receipt minute, price) tuples."""
    tick_rows = [
        (
            tick_id,
            "ABC",
            OPENING + timedelta(minutes=trade_minute),
            OPENING + timedelta(minutes=receipt_minute),
            Decimal(price),
            1,
        )
        for tick_id, trade_minute, receipt_minute, price in rows
    ]
    return create_df(spark, MARKET_TICKS.schema, tick_rows)


def events(spark, *minutes):
    rows = [{"ts": MIDNIGHT + timedelta(minutes=minute)} for minute in minutes]
    return create_input_df(spark, EVENTS, rows, event_id=1, user_id=1, value=1.0)


def crash(*_arguments, **_options):
    raise OSError("the machine went down")


def test_live_prices_recover_from_crash_between_table_writes(spark, warehouse):
    first_df = ticks(spark, (1, 0, 0, "10"), (2, 0, 10, "20"), (3, 0, 10.01, "999"))
    failing_job = LivePrices(warehouse)
    failing_job.windows.upsert = crash
    with pytest.raises(StreamingQueryException):
        replay_deliveries([first_df], failing_job.start, warehouse)
    job = LivePrices(warehouse)
    replay_deliveries(
        [first_df.union(ticks(spark, (4, 2, 11, "60")))], job.start, warehouse
    )
    assert to_sorted_tuples(job.read(), "window_minutes", "ticks", "vwap") == [
        (1, 1, 60),
        (1, 2, 15),
        (5, 3, 30),
        (15, 3, 30),
    ]
    assert values(job.late_ticks.read(), "tick_id") == [3]


def test_ticks_far_out_of_order_are_counted_once(spark, warehouse):
    job = LivePrices(warehouse, widths=[15])
    early_df = ticks(spark, (1, 0, 0, "10"))
    days_later_df = ticks(spark, (2, 5000, 5000, "10"))
    replay_deliveries(
        [early_df, days_later_df, early_df.union(ticks(spark, (3, 1, 1, "30")))],
        job.start,
        warehouse,
    )
    assert to_sorted_tuples(job.read(), "ticks", "vwap") == [(1, 10), (2, 20)]


def test_window_is_archived_once_after_allowed_lateness(spark, warehouse):
    job = ClosedWindowStream(warehouse)
    future_tick = (9, 500, 1, "1")
    replay_deliveries(
        [ticks(spark, (1, 0, 0, "10"), future_tick, (2, 10.5, 10.5, "50"))],
        job.start,
        warehouse,
    )
    assert job.read().isEmpty()
    replay_deliveries(
        [ticks(spark, (1, 0, 0, "10"), (3, 0.75, 10.75, "20"), (4, 11, 11, "50"))],
        job.start,
        warehouse,
    )
    assert to_sorted_tuples(job.read(), "window_start", "ticks", "vwap") == [
        (OPENING, 2, 15)
    ]


def test_clock_skew_drops_no_ticks_and_excluded_ticks_are_recorded(spark, warehouse):
    job = ClosedWindowStream(warehouse)
    millisecond = 1 / 60_000
    first_df = ticks(
        spark, (1, millisecond, 0, "10"), (2, 0, 10.5, "99"), (3, 11, 11, "50")
    )
    for batch_id, batch_df in [
        (0, first_df),
        (0, first_df),
        (1, ticks(spark, (4, 0.5, 0.5, "99"))),
    ]:
        job.apply_batch(batch_df, batch_id)
    assert to_sorted_tuples(job.read(), "window_start", "ticks", "vwap") == [
        (OPENING, 1, 10)
    ]
    assert to_sorted_tuples(job.excluded.read(), "tick_id", "reason") == [
        (2, "too late"),
        (4, "window closed"),
    ]


def test_alerts_do_not_read_ticks_or_windows_from_earlier_days(spark, warehouse):
    job = PriceAlerts(warehouse)
    job.apply_batch(ticks(spark, (1, 0, 0, "100"), (2, 5, 5, "110")), 0)
    for table in (job.references.ticks, job.references.windows, job.alerts):
        for folder in table.current().folders:
            shutil.rmtree(f"{table.path}/data/{folder}")
    job.apply_batch(ticks(spark, (3, 5000, 5000, "100"), (4, 5005, 5005, "110")), 1)
    assert values(job.alerts.read(since=OPENING + timedelta(days=1)), "tick_id") == [4]


def test_single_player_lookup_and_batch_read_only_one_bucket(spark, warehouse):
    job = PlayerStats(warehouse)
    job.apply_batch(
        create_input_df(
            spark, EVENTS, [{"user_id": player} for player in range(100)], ts=MIDNIGHT
        ),
        0,
    )
    (player_file,) = job.of_player(1).inputFiles()
    other_files = set(job.stats.read().inputFiles()) - {player_file}
    for file in other_files:
        Path(unquote(urlparse(file).path)).write_bytes(b"unreadable")
    job.apply_batch(events(spark, 5), 1)
    assert len(other_files) == 7 and values(job.of_player(1), "event_count") == [2]


def test_backlog_is_processed_in_size_limited_batches(spark, warehouse):
    job = PlayerStats(warehouse)
    replay_deliveries(
        [events(spark, *range(30)).repartition(2)], job.start, warehouse, batch_bytes=1
    )
    assert job.stats.current().last_batch == 1 and values(
        job.of_player(1), "event_count"
    ) == [30]


def test_alerts_are_emitted_immediately_and_updated_when_reference_price_changes(
    spark, warehouse
):
    job = PriceAlerts(warehouse)
    replay_deliveries(
        [ticks(spark, (1, 0, 0, "100"), (2, 5, 5, "102"), (3, 6, 6, "105"))],
        job.start,
        warehouse,
    )
    assert values(job.alerts.read(), "tick_id") == [3]
    replay_deliveries([ticks(spark, (4, 4, 7, "110"))], job.start, warehouse)
    assert to_sorted_tuples(job.alerts.read(), "tick_id", "reference_vwap") == [
        (2, 105)
    ]


def test_player_stats_recover_from_crash_and_deduplicate_late_events(spark, warehouse):
    failing_job = PlayerStats(warehouse)
    failing_job.stats.upsert = crash
    with pytest.raises(StreamingQueryException):
        replay_deliveries([events(spark, 0, 0, 100_000)], failing_job.start, warehouse)
    job = PlayerStats(warehouse)
    replay_deliveries([events(spark, 0, -5)], job.start, warehouse)
    assert to_sorted_tuples(job.of_player(1), "event_count", "first_seen") == [
        (3, MIDNIGHT - timedelta(minutes=5))
    ]


def test_late_event_merges_two_sessions(spark, warehouse):
    job = PlayerSessions(warehouse)
    replay_deliveries([events(spark, 100, 160, 191)], job.start, warehouse)
    assert values(job.sessions.read(), "event_count") == [1, 1, 1]
    replay_deliveries([events(spark, 130, 160)], job.start, warehouse)
    starts = [MIDNIGHT + timedelta(minutes=minute) for minute in (100, 191)]
    assert to_sorted_tuples(
        job.sessions.read(), "session_start", "event_count"
    ) == list(zip(starts, [3, 1]))


def test_standings_match_simulated_knockout(spark, rough_dir):
    daily_scores_sql = """
        SELECT date_trunc('week', ts)::DATE, user_id, isodow(ts) - 1, coalesce(sum(try_cast(value AS DECIMAL(18,2))), 0)
        FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL) GROUP BY ALL
    """
    scores_by_week = defaultdict(lambda: defaultdict(lambda: [0] * 7))
    for row in run_duckdb_sql(daily_scores_sql, rough_dir).to_pylist():
        week, player, day, score = row.values()
        scores_by_week[week][player][day] = score
    expected = []
    for week, scores in scores_by_week.items():
        ranked = sorted(scores, key=lambda player: (-scores[player][0], player))
        for offset in range(0, len(ranked), 64):
            expected += [
                (week, offset // 64 + 1, *result)
                for result in simulate_knockout(ranked[offset : offset + 64], scores)
            ]
    assert_same_rows(to_sorted_tuples(tournament_brackets(spark, rough_dir)), expected)


def simulate_knockout(seeded_players, scores):
    """Yield each player's result. Each round pairs bracket slots first to last, and winners take the higher slot."""
    slots = seeded_players + [None] * (64 - len(seeded_players))
    wins = dict.fromkeys(seeded_players, 0)
    for round_no in range(1, 7):
        half, winners = len(slots) // 2, []
        for pair in zip(slots[:half], reversed(slots[half:])):
            players = sorted(
                set(pair) - {None},
                key=lambda player: (
                    -scores[player][round_no],
                    seeded_players.index(player),
                ),
            )
            winners.append(players[0] if players else None)
            for loser in players[1:]:
                wins[players[0]] += 1
                yield loser, seeded_players.index(loser) + 1, wins[
                    loser
                ], round_no, players[0], half + 1
        slots = winners
    yield slots[0], seeded_players.index(slots[0]) + 1, wins[slots[0]], None, None, 1
