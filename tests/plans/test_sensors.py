"""Edge case tests for the meter and tracker pipelines. The truncated payloads are synthetic."""

from datetime import timedelta
from decimal import Decimal
from itertools import product

from lakewright import Warehouse
from lakewright.plans.meters.exemptions import SpikeExemptions
from lakewright.plans.meters.quality import MeterQualityChecker
from lakewright.plans.meters.readings import METER_READINGS
from lakewright.plans.meters.spikes import quarantine_spikes
from lakewright.plans.trackers.athletes import rolling_fatigue
from lakewright.plans.trackers.ingest import TrackerIngest
from lakewright.plans.trackers.live_feed import LiveFatigue, LiveFeed
from lakewright.plans.trackers.readings import TRACKER_MESSAGES
from lakewright.plans.trackers.schema_history import (
    SchemaHistory,
    build_firmware_versions,
)
from lakewright.plans.trackers.workflow import run_match_workflow
from lakewright.streaming.replay import replay_deliveries
from tests.support.frames import (
    create_df,
    records,
    create_input_df,
    to_sorted_tuples,
    parse_utc,
    values,
)

START = parse_utc("2025-02-03")


def second(offset):
    return START + timedelta(seconds=offset)


def messages(spark, *rows):
    """Create messages for tracker 1 from (offset in seconds, payload, match ID) tuples. A null payload ends the match."""
    message_rows = [
        {
            "sent_at": second(offset),
            "payload": payload,
            "match_id": match_id,
            "message_kind": "reading" if payload else "match_end",
        }
        for offset, payload, match_id in rows
    ]
    return create_input_df(
        spark, TRACKER_MESSAGES, message_rows, tracker_id=1, firmware="1.0"
    )


def test_spike_classification_at_threshold_boundaries(spark, warehouse):
    baseline = ["0.1", "0.3"] * 4 + ["0.2"]  # Standard deviation of 0.1
    cases = [
        (baseline + ["0.5"], "normal"),
        (baseline + ["0.501"], "high"),
        (baseline + ["2"], "spike"),
        (["0.1"] * 8 + ["0.1"], "normal"),
        (["0.1"] * 8 + ["0.999"], "high"),
        (["0.1"] * 7 + ["50"], "normal"),
        (["999999999.999"] + ["0"] * 96 + ["0.001"], "spike"),
        (["999999999.999"] * 97, "normal"),
    ]
    rows = [
        {
            "meter_id": meter,
            "read_at": second(position - len(series) + 1),
            "kwh": Decimal(kwh),
        }
        for meter, (series, _) in enumerate(cases)
        for position, kwh in enumerate(series)
    ]
    classified = quarantine_spikes(
        create_input_df(spark, METER_READINGS, rows, received_at=START), warehouse
    )
    latest_verdicts = {
        row["meter_id"]: row["verdict"]
        for row in records(classified)
        if row["read_at"] == START
    }
    assert latest_verdicts == {
        meter: verdict for meter, (_, verdict) in enumerate(cases)
    }
    assert values(
        warehouse.table("alerts/meters_to_investigate").read(), "meter_id"
    ) == [2, 6]


def test_exempt_meter_spikes_are_released_once_and_not_requarantined(spark, warehouse):
    series = [
        (meter, offset, kwh)
        for meter in (1, 2)
        for offset, kwh in enumerate([1] * 8 + [50])
    ]
    rows = [
        {"meter_id": meter, "read_at": second(offset), "kwh": Decimal(kwh)}
        for meter, offset, kwh in series
    ]
    readings = create_input_df(spark, METER_READINGS, rows, received_at=START)
    exemptions = SpikeExemptions(warehouse)
    quarantine_spikes(readings, warehouse)
    expected = [
        (1, True, 9, 58, 1, 50, 0, 0, False),
        (2, False, 8, 8, 0, 0, 1, 50, True),
    ]
    for released_count in (1, 0):
        exemptions.add(create_df(spark, "meter_id int", [(1,), (1,), (7,), (None,)]))
        assert (
            exemptions.release() == released_count
            and to_sorted_tuples(exemptions.summary()) == expected
        )
    quarantine_spikes(readings, warehouse)
    assert to_sorted_tuples(exemptions.summary()) == expected
    assert values(
        warehouse.table("alerts/meters_to_investigate").read(), "meter_id"
    ) == [2]


def test_quality_score_uses_updated_limits(spark, warehouse):
    def make_limits(max_kwh):
        schema = "meter_id bigint, min_kwh int, max_kwh int, null_tolerance_pct int, freshness_minutes int"
        return create_df(spark, schema, [(1, 0, max_kwh, 25, 15)])

    rows = [
        {"kwh": Decimal(5)},
        {"kwh": Decimal(5)},
        {"kwh": Decimal(6)},
        {"kwh": Decimal(0)},
    ]
    rows.append({"received_at": second(901)})
    readings = create_input_df(
        spark, METER_READINGS, rows, meter_id=1, read_at=START, received_at=second(900)
    )
    checker = MeterQualityChecker(warehouse)
    checker.set_limits(make_limits(5))
    assert to_sorted_tuples(checker.score(readings)) == [(1, 4, 1, 1, 1, 2, 50, True)]
    assert values(checker.failures.read(), "broken_rules") == [
        ["null_readings", "stale_readings"],
        ["out_of_range"],
    ]
    checker.set_limits(make_limits(6))
    assert values(checker.score(readings), "quality_score") == [75]


def test_schema_evolution_adds_new_columns_and_keeps_existing_ones(spark, warehouse):
    ingest = TrackerIngest(warehouse)
    ingest.load(messages(spark, (0, '{"spd":1,"batt":90}', 1), (1, '{"spd":', 1)))
    ingest.load(messages(spark, (2, '{"speed":2,"lactate":4.5}', 1)))
    assert to_sorted_tuples(ingest.readings.read(), "speed", "batt", "lactate") == [
        (1, 90, None),
        (2, None, 4.5),
    ]
    assert values(ingest.unusable.read(), "payload") == ['{"spd":']


def test_reloading_time_range_creates_no_duplicates(spark, warehouse):
    ingest = TrackerIngest(warehouse)
    initial_rows = [(0, '{"spd":1}', 1), (1, '{"spd":', 1)]
    ingest.load(messages(spark, *initial_rows))
    ingest.load(messages(spark, *initial_rows, (0, '{"spd":2}', 1), (2, "[]", 1)))
    assert values(ingest.readings.read(), "speed") == [2]
    assert values(ingest.unusable.read(), "payload") == ["[]", '{"spd":']


def test_overlapping_loads_are_order_independent(spark, tmp_path):
    batches = [
        messages(spark, (0, '{"x":9}', 1), (1, '{"x":1},"y":2', 1)),
        messages(spark, (0, '{"x":1}', 1)),
    ]
    batches[1] = batches[1].union(messages(spark, (2, '{"x":3,"x":4}', 1)))
    for name, ordered_batches in (("forwards", batches), ("backwards", batches[::-1])):
        ingest = TrackerIngest(Warehouse(spark, str(tmp_path / name)))
        for batch in ordered_batches:
            ingest.load(batch)
        assert to_sorted_tuples(ingest.read_known(), "sent_at", "x") == [
            (second(0), 9),
            (second(2), 4),
        ]


def test_schema_evolution_ignores_non_reading_messages(spark, warehouse):
    status = messages(spark, (1, '{"uptime":5}', 1)).replace(
        "reading", "status", "message_kind"
    )
    ingest = TrackerIngest(warehouse)
    ingest.load(messages(spark, (0, "{}", 1)).union(status))
    assert "uptime" not in ingest.readings.columns() and ingest.readings.count() == 1


def test_live_fatigue_updates_scores_and_board_for_late_data(spark, warehouse):
    job = LiveFatigue(warehouse)
    columns = ("sent_at", "match_id", "window_readings", "avg_speed", "is_current")
    job.apply_batch(
        messages(
            spark, (-9000, '{"spd":7}', 1), (-10, '{"spd":1}', 2), (20, '{"spd":2}', 2)
        ),
        0,
    )
    job.apply_batch(messages(spark, (100, '{"spd":3}', 1)), 1)
    assert to_sorted_tuples(job.board.read(), "match_id", "sent_at") == [
        (1, second(100)),
        (2, second(20)),
    ]
    late_and_updated_messages = messages(
        spark, (-5, '{"spd":6}', 2), (100, '{"spd":4}', 3)
    )
    for _ in range(2):
        job.apply_batch(late_and_updated_messages, 2)
    assert to_sorted_tuples(job.read(), *columns) == [
        (second(-9000), 1, 1, 7, True),
        (second(-10), 2, 1, 1, False),
        (second(-5), 2, 2, 3.5, False),
        (second(20), 2, 3, 3, True),
        (second(100), 3, 1, 4, True),
    ]


def test_firmware_versions_are_compared_numerically(spark):
    rows = [
        {"sent_at": second(offset), "firmware": version}
        for offset, version in enumerate(["1.9", "1.10", "1.9", "beta"])
    ]
    readings = create_input_df(
        spark,
        TRACKER_MESSAGES,
        rows,
        tracker_id=1,
        message_kind="reading",
        payload="{}",
    )
    assert values(
        build_firmware_versions(readings).filter("is_rollback"), "version_no"
    ) == [3]


def test_point_in_time_schema_lookup(spark, warehouse):
    history = SchemaHistory(warehouse)
    history.rebuild(messages(spark, (0, '{"hr":1}', 1), (90, '{"heart_rate":null}', 1)))
    assert [history.fields_at(1, second(offset)) for offset in (-1, 89, 90)] == [
        None,
        ["hr"],
        ["heart_rate"],
    ]


def test_fatigue_score_is_monotonic_and_bounded(spark):
    metric_combinations = list(
        product(
            [None, -1.0, 3.0, 1e300], [None, 1.0, 150.0, 999.0], [None, 0.0, 1.0, 50.0]
        )
    )
    schema = "tracker_id int, match_id int, sent_at timestamp, speed double, heart_rate double, accel double"
    readings = create_df(
        spark,
        schema,
        [
            (tracker_id, 1, START, *metrics)
            for tracker_id, metrics in enumerate(metric_combinations)
        ],
    )
    scores = {
        metric_combinations[row["tracker_id"]]: row["fatigue_score"]
        for row in records(rolling_fatigue(readings))
    }
    assert scores.pop((None, None, None)) is None
    assert (min(scores.values()), max(scores.values())) == (0, 100)
    for lower, higher in product(scores, repeat=2):
        if all(
            low == high or (None not in (low, high) and low < high)
            for low, high in zip(lower, higher)
        ):
            assert scores[lower] <= scores[higher]


def test_late_message_replaces_aggregated_reading_across_midnight(spark, warehouse):
    feed = LiveFeed(warehouse)
    first_batch = messages(spark, (-5, '{"spd":1}', 1), (5, '{"spd":10}', 1))
    replay_deliveries(
        [first_batch, messages(spark, (5, '{"spd":3}', 2)), first_batch],
        feed.start,
        warehouse,
    )
    expected = [(1, second(offset), 1, 1.0) for offset in (-30, -20, -10)] + [
        (2, second(offset), 1, 3.0) for offset in (-20, -10, 0)
    ]
    assert (
        to_sorted_tuples(
            feed.feed.read(), "match_id", "window_start", "readings", "max_speed"
        )
        == expected
    )


def test_report_includes_only_ended_matches_and_feed_includes_all(spark, warehouse):
    in_match_rows = [
        (0, '{"x":0,"y":0}', 1),
        (0.5, '{"x":400,"y":0}', 1),
        (1, '{"x":3,"y":4}', 1),
        (3, '{"x":50,"y":4}', 1),
    ]
    post_match_rows = [
        (3, None, 1),
        (9, None, 1),
        (4, '{"x":51,"y":4}', 1),
        (100, '{"x":1,"y":1}', 2),
    ]
    report = run_match_workflow(
        messages(spark, *in_match_rows, *post_match_rows), warehouse
    )
    assert to_sorted_tuples(
        report, "match_id", "ended_at", "readings", "distance_m"
    ) == [(1, second(3), 4, 5.0)]
    assert set(values(warehouse.table("gold/coaching_feed").read(), "match_id")) == {
        1,
        2,
    }
