"""Tests for shipment and carrier jobs across reruns, failures and replays. Malformed responses are synthetic."""

import json
import re
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakewright.operators import skew
from lakewright.plans.carriers.delays import publish_delay_alerts
from lakewright.plans.carriers.load import CarrierLoader
from lakewright.plans.carriers.snapshots import CARRIER_RESPONSES, parse_responses
from lakewright.plans.shipments.compaction import compact_shipments
from lakewright.plans.shipments.nightly import NightlyLoad
from lakewright.plans.shipments.records import FILTER_COLUMNS, SHIPMENT_LOGS
from lakewright.plans.shipments.recovery import run_recovery_drill
from lakewright.plans.shipments.status_history import (
    StatusHistory,
    build_status_versions,
)
from lakewright.plans.shipments.stream import LiveShipments
from lakewright.streaming.replay import replay_deliveries
from tests.support.frames import (
    create_df,
    get_physical_plan,
    records,
    create_input_df,
    to_sorted_tuples,
    parse_utc,
    values,
)


def nth_extract_date(day):
    return date(2025, 3, day)


def noon_on_day(day):
    return parse_utc("2025-02-28 12:00") + timedelta(days=day)


def record(shipment_number, day, status="booked", modified=None):
    return {
        "shipment_id": f"S{shipment_number}",
        "extract_date": nth_extract_date(day),
        "last_modified_date": noon_on_day(modified or day),
        "status": status,
    }


@pytest.fixture
def logs(spark):
    defaults = {
        "weight_kg": Decimal(1),
        "departure_date": noon_on_day(0),
        "estimated_arrival": noon_on_day(30),
    }
    return lambda *rows: create_input_df(spark, SHIPMENT_LOGS, rows, **defaults)


def test_nightly_load_is_incremental_and_idempotent(warehouse, logs):
    initial_rows = [record(i, 1) for i in range(500)]
    source_df = logs(
        *initial_rows, *(record(i, 2, " in TRANSIT ") for i in range(465, 580))
    )
    NightlyLoad(warehouse).run(source_df, nth_extract_date(1))
    job = NightlyLoad(warehouse)
    run = job.run(source_df, nth_extract_date(2))
    assert [
        run[name]
        for name in ("rows_staged", "rows_inserted", "rows_updated", "table_rows")
    ] == [115, 80, 35, 580]
    assert to_sorted_tuples(
        job.validations.read_last_batch(), "status", "shipments"
    ) == [("Booked", 465), ("In Transit", 115)]

    rows_before = to_sorted_tuples(job.shipments.read())
    job.validations.compact()
    rerun = job.run(source_df, nth_extract_date(2))
    assert (rerun["run_status"], rerun["table_rows"]) == ("No new records", 580)
    assert to_sorted_tuples(
        job.shipments.read()
    ) == rows_before and job.watermark == noon_on_day(2)


def test_recovery_drill_logs_both_failures_and_readers_see_consistent_snapshots(
    warehouse, logs
):
    job = run_recovery_drill(logs(*(record(day, day) for day in (1, 2, 3))), warehouse)
    failed_df = job.log.read().filter("run_status = 'Failed'")
    assert to_sorted_tuples(failed_df, "extract_date", "watermark_after") == [
        (nth_extract_date(2), noon_on_day(1)),
        (nth_extract_date(3), noon_on_day(2)),
    ]
    assert values(warehouse.measurements(), "value") == ["2", "2"]
    assert values(job.shipments.read(), "shipment_id") == [
        "S1",
        "S2",
        "S3",
    ] and job.watermark == noon_on_day(3)


def test_later_extracts_reload_after_restore(warehouse, logs):
    source_df = logs(record(1, 1), record(1, 2, "delivered"))
    job = NightlyLoad(warehouse)
    job.run_all(source_df)
    job.restore(job.shipments.version_as_of(nth_extract_date(1)))
    assert values(job.shipments.read(), "status") == ["Booked"]
    job.run(source_df, nth_extract_date(2))
    assert values(job.shipments.read(), "status") == ["Delivered"]


def test_stale_stream_record_does_not_overwrite_newer_record(warehouse, logs):
    newer_df = logs(record(1, 2, "delivered"))
    older_df = logs(record(1, 1), record(2, 1))
    job = LiveShipments(warehouse)
    replay_deliveries([newer_df, newer_df, older_df], job.start, warehouse)
    assert to_sorted_tuples(job.shipments.read(), "shipment_id", "status") == [
        ("S1", "Delivered"),
        ("S2", "Booked"),
    ]


def test_late_arriving_changes_split_and_merge_versions(warehouse, logs):
    history = StatusHistory(warehouse)

    def merge_and_read(*rows):
        history.merge(logs(*rows))
        return to_sorted_tuples(
            history.versions.read(), "version_no", "status", "valid_to"
        )

    assert merge_and_read(record(1, 1, "held"), record(1, 3, "held")) == [
        (1, "Held", None)
    ]
    split_versions = [
        (1, "Held", noon_on_day(2)),
        (2, "Delayed", noon_on_day(3)),
        (3, "Held", None),
    ]
    assert merge_and_read(record(1, 4, "delayed", modified=2)) == split_versions
    assert merge_and_read(record(1, 4, "delayed", modified=2)) == split_versions
    assert merge_and_read(record(1, 5, "held", modified=2)) == [(1, "Held", None)]


def test_failed_merge_has_no_effect_and_replay_adds_no_duplicate_reports(
    warehouse, logs, monkeypatch
):
    history = StatusHistory(warehouse)
    failing_history = StatusHistory(warehouse)
    history.merge(logs(record(1, 1), record(2, 1)))
    monkeypatch.setattr(failing_history.versions, "upsert", None)
    with pytest.raises(TypeError):
        failing_history.merge(logs(record(1, 2, "lost"), record(2, 2, "lost")))
    for _ in range(2):
        history.merge(logs(record(1, 3)))
    assert to_sorted_tuples(history.versions.read(), "shipment_id", "status") == [
        ("S1", "Booked"),
        ("S2", "Booked"),
    ]
    assert history.reports.count() == 3


def test_only_hot_key_is_split_into_intraday_time_ranges(spark, monkeypatch):
    monkeypatch.setattr(skew, "TRIVIAL_BYTES", 0)
    reports_df = spark.range(30_002).selectExpr(
        "IF(id < 30000, 'hot', 'calm') AS shipment_id",
        "timestamp_millis(id) AS last_modified_date",
        "string(id DIV 12000) AS status",
    )
    versions_df = build_status_versions(reports_df)
    assert re.search(
        r"hashpartitioning\(shipment_id#\d+, _stretch", get_physical_plan(versions_df)
    )
    starts = to_sorted_tuples(
        versions_df, "shipment_id", "version_no", F.unix_millis("valid_from")
    )
    assert starts == [
        ("calm", 1, 30_000),
        ("hot", 1, 0),
        ("hot", 2, 12_000),
        ("hot", 3, 24_000),
    ]


def test_parse_responses_allows_duplicate_keys_but_rejects_trailing_content(spark):
    body = '{"shipment":{"id":"old","id":"S1","updated_at":"2025-03-01T00:00:00Z","legs":[{"to":"A","to":"B"}]}}'
    responses_df = create_input_df(
        spark,
        CARRIER_RESPONSES,
        [{"body": body}, {"body": body + "}]garbage"}],
        response_id=1,
    )
    assert to_sorted_tuples(
        parse_responses(responses_df), "shipment_id", "legs.to"
    ) == [(None, None), ("S1", ["B"])]


@pytest.mark.parametrize("interleave", [False, True])
def test_compaction_preserves_rows_and_reduces_file_count(
    spark, warehouse, data_dir, interleave
):
    source_df = SHIPMENT_LOGS.read(spark, data_dir)
    table = warehouse.table("records", cluster_by=FILTER_COLUMNS)
    table.append(source_df.repartition(12))
    pair_stats = records(
        compact_shipments(table, warehouse, table.stats().bytes // 3 + 1, interleave)
    )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(source_df)
    assert sum(row["row_count"] for row in pair_stats) == source_df.count()
    assert all(
        1 <= row["files_after"] <= min(row["files_before"], 2) for row in pair_stats
    )
    metrics = dict(to_sorted_tuples(warehouse.measurements(), "measure", "value"))
    assert (metrics["files_before"], metrics["files_after"]) == ("12", "3")


def test_newer_snapshot_replaces_all_legs_and_stale_snapshot_is_ignored(
    spark, warehouse
):
    def make_response(response_id, updated_day, legs):
        shipment = {
            "id": "S1",
            "updated_at": f"2025-03-0{updated_day}T00:00:00Z",
            "legs": legs,
        }
        return {
            "response_id": response_id,
            "fetched_at": noon_on_day(response_id),
            "body": json.dumps({"shipment": shipment}),
        }

    two_legs = [{"events": [{"code": "IN"}, {"code": "IN"}]}, {}]
    malformed = {"response_id": 4, "fetched_at": noon_on_day(3), "body": '{"shipment":'}
    responses = [
        make_response(1, 2, two_legs),
        make_response(2, 3, [{"to": "Port"}]),
        make_response(3, 1, two_legs),
        malformed,
    ]
    loader = CarrierLoader(warehouse)
    for count, expected in [
        (1, [(1, 1), (1, 2), (2, None)]),
        (2, [(1, None)]),
        (4, [(1, None)]),
    ]:
        loader.run(create_input_df(spark, CARRIER_RESPONSES, responses[:count]))
        assert to_sorted_tuples(loader.flattened(), "leg_no", "event_no") == expected
    assert values(loader.bronze.read(), "response_id") == [1, 2, 3, 4]
    assert to_sorted_tuples(loader.unusable.read(), "response_id", "reason") == [
        (4, "no_shipment_id")
    ]


@pytest.mark.parametrize(("threshold", "alerts"), [("20", 0), ("19.9", 1)])
def test_alerts_only_when_delay_rate_exceeds_threshold(
    spark, warehouse, threshold, alerts
):
    schema = "carrier_name string, updated_at timestamp, planned_arrival timestamp, actual_arrival timestamp"
    legs_df = create_df(
        spark,
        schema,
        [
            ("c", noon_on_day(2), noon_on_day(1), arrival)
            for arrival in [None] + [noon_on_day(1)] * 4
        ],
    )
    assert values(
        publish_delay_alerts(legs_df, warehouse, Decimal(threshold)), "delay_rate_pct"
    ) == [20]
    assert warehouse.table("alerts/carrier_delays").count() == alerts
