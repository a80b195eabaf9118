"""Tests for watermarks, run logs and the session's shared folder."""

from functools import partial
from types import SimpleNamespace

import pytest

from lakewright import Warehouse
from lakewright.session import run_concurrently, get_shared_folder
from lakewright.sources.control import INITIAL_WATERMARK
from tests.support.frames import records, to_sorted_tuples, parse_utc, values


def test_watermark_is_monotonic_and_seeded_once(warehouse):
    watermarks = warehouse.watermarks()
    latest_ts = parse_utc("2025-01-02 03:04:05.000006")
    watermarks.seed({"a": "Incremental", "b": "Full overwrite"})
    assert watermarks.advance("a", latest_ts) == latest_ts
    assert (
        watermarks.advance("a", parse_utc("2025-01-01"))
        == watermarks.advance("a", None)
        == latest_ts
    )
    warehouse.watermarks().seed({"a": "Incremental"})
    assert (watermarks.get("a"), watermarks.get("b")) == (latest_ts, INITIAL_WATERMARK)


def test_concurrent_jobs_do_not_lose_watermark_updates(spark, warehouse):
    def advance_watermark(name):
        watermarks = warehouse.watermarks()
        watermarks.seed({name: "Incremental"})
        watermarks.advance(name, parse_utc("2025-01-01"))

    run_concurrently(spark, *(partial(advance_watermark, name) for name in "abcdefgh"))
    assert {warehouse.watermarks().get(name) for name in "abcdefgh"} == {
        parse_utc("2025-01-01")
    }


def test_failed_run_is_logged_with_truncated_error_message(warehouse):
    log = warehouse.run_log("job", {"rows": "bigint"})
    assert log.read().isEmpty()
    with pytest.raises(ValueError), log.run(rows=3):
        raise ValueError("x" * 1000)
    (row,) = records(log.read())
    assert (row["run_status"], row["rows"], len(row["error_message"])) == (
        "Failed",
        3,
        500,
    )


def test_journal_enforces_schema_and_preserves_concurrent_appends(spark, warehouse):
    def make_append_task(number):
        return lambda: warehouse.journal("j", {"n": "int"}).append({"n": number})

    run_concurrently(spark, *map(make_append_task, range(20)))
    journal = warehouse.journal("j", {"n": "int"})
    assert values(journal.read(), "n") == list(range(20))
    with pytest.raises(ValueError):
        journal.append({"misspelt": 1})


def test_journal_recomputes_entry_on_write_conflict(warehouse):
    journal, concurrent_writer = (
        warehouse.journal("j", {"n": "int"}) for _ in range(2)
    )

    def increment(latest_records):
        if not latest_records:
            concurrent_writer.write_entry(1, {"n": 10})
        return [{"n": sum(record["n"] for record in latest_records) + 1}]

    journal.revise(increment)
    assert journal.records() == [{"n": 10}, {"n": 11}]


def test_reported_metrics_are_persisted(warehouse):
    warehouse.report(warehouse.table("silver/t"), rows=3, latest=None)
    assert to_sorted_tuples(warehouse.measurements().drop("measured_at")) == [
        ("t", "latest", None),
        ("t", "rows", "3"),
    ]


def test_scratch_warehouses_are_created_in_shared_folder(spark):
    roots = {Warehouse.scratch(spark, "job").root for _ in range(2)}
    assert len(roots) == 2 and all(
        root.startswith(spark.conf.get("spark.checkpoint.dir")) for root in roots
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize("column", ["run_id", "run_timestamp", "run_status"])
def test_run_log_rejects_null_id_timestamp_or_status(warehouse, column):
    log = warehouse.run_log("job", {})
    with pytest.raises(ValueError, match=column), log.run(**{column: None}):
        pass
    assert log.last_run() is None
