"""Tests for the output of the listing, call and routing jobs. All files are synthetic, some deliberately corrupted."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakewright.plans.calls.billing import BillingFeed
from lakewright.plans.calls.gate import gate_call_files, validate_files
from lakewright.plans.calls.normalise import normalise_calls
from lakewright.plans.calls.records import parse_call_records, read_call_files
from lakewright.plans.landing.router import QualityRouter
from lakewright.plans.listings import folder_load
from lakewright.plans.listings.bronze import get_bronze_table, overwrite_regions
from lakewright.plans.listings.layouts import APAC, EUROPE, USA
from lakewright.plans.listings.mappings import ListingMappings
from lakewright.plans.listings.quarantine import Quarantine
from lakewright.plans.listings.reading import (
    parse_listing_records,
    read_listing_files,
    check_schema_conformity,
    aggregate_file_parts,
)
from lakewright.plans.listings.silver import audit_rejected_listings, get_silver_table
from lakewright.plans.listings.stream import ListingStream
from lakewright.sources.landing import LANDING_FILES, PART_BYTES, read_landing_area
from tests.support.files import make_apac_file, make_europe_file, make_usa_file
from tests.support.frames import create_df, to_sorted_tuples, parse_utc, values


@pytest.fixture
def landing(spark):
    def make_landing_df(files):
        return create_df(
            spark,
            LANDING_FILES.schema,
            [(path, parse_utc("2025-01-01"), data) for path, data in files.items()],
        )

    return make_landing_df


def ids(prefix, count):
    return [f"{prefix}{i}" for i in range(count)]


def make_call_file(prefix, num_valid, num_invalid):
    lines = [
        f"{call_id},999555000001,999555000002,2025-01-01 23:59:59,5"
        for call_id in ids(prefix, num_valid)
    ]
    return "\n".join(
        ["call_id,caller,callee,started,seconds", *lines, *["x,112"] * num_invalid]
    ).encode()


def test_folder_load_from_disk_is_idempotent(spark, warehouse, tmp_path):
    folder = tmp_path / "landing" / "listings"
    folder.mkdir(parents=True)
    (folder / "usa.csv").write_bytes(make_usa_file(*ids("u", 800)))
    (folder / "europe.json").write_bytes(make_europe_file(*ids("e", 600)))
    (folder / "apac.xlsx").write_bytes(make_apac_file(*ids("a", 400)))
    (folder / "notes.txt").write_bytes(b"not a listing")
    for _ in range(2):
        folder_load.load_folder(read_landing_area(spark, str(folder.parent)), warehouse)
        assert (
            get_bronze_table(warehouse).read().count()
            == get_silver_table(warehouse).read().count()
            == 1800
        )
    log_df = warehouse.run_log("listings", folder_load.RUN_LOG_SCHEMA).read()
    expected_first_run = ("Success", 4, 3, 1, 1800)
    assert to_sorted_tuples(log_df, "run_status", *folder_load.RUN_LOG_SCHEMA) == [
        ("No new records", 0, 0, 0, 0),
        expected_first_run,
    ]
    assert [path.read_bytes() for path in Path(warehouse.root).rglob("notes.txt")] == [
        b"not a listing"
    ]


def test_incremental_load_reads_only_new_and_resolved_files(spark, warehouse, tmp_path):
    folder = tmp_path / "landing" / "listings"
    quarantine = Quarantine(warehouse)
    folder.mkdir(parents=True)

    def run_load(processed_file=None):
        """Run a load, deleting ``processed_file`` after it is listed so that any attempt to read it fails."""
        landing_df = read_landing_area(spark, str(folder.parent))
        if processed_file:
            (folder / processed_file).unlink()
        outcomes = to_sorted_tuples(
            folder_load.load_folder(landing_df, warehouse), "source_file", "outcome"
        )
        return outcomes, values(get_silver_table(warehouse).read(), "listing_id")

    (folder / "jan.csv").write_bytes(make_usa_file("withdrawn"))
    (folder / "misnamed.txt").write_bytes(make_usa_file("rescued"))
    assert run_load() == (
        [("jan.csv", "processed"), ("misnamed.txt", "quarantined")],
        ["withdrawn"],
    )
    (folder / "feb.csv").write_bytes(make_usa_file("current"))
    assert run_load(processed_file="jan.csv") == (
        [("feb.csv", "processed")],
        ["current"],
    )
    assert to_sorted_tuples(quarantine.log.read(), "file_path", "resolved") == [
        ("listings/misnamed.txt", False)
    ]

    assert quarantine.resolve(quarantine.log.read(), "ann", read_as="csv") == 1
    assert run_load(processed_file="feb.csv") == (
        [("misnamed.txt", "resolved")],
        ["current", "rescued"],
    )
    assert run_load(processed_file="misnamed.txt") == ([], ["current", "rescued"])
    columns = (
        "source_file",
        "quarantine_entries",
        "rows_loaded",
        "bronze_rows",
        "resolved_by",
    )
    expected_history = [
        ("feb.csv", 0, 1, 1, None),
        ("jan.csv", 0, 1, 0, None),
        ("misnamed.txt", 1, 1, 1, "ann"),
    ]
    assert (
        to_sorted_tuples(folder_load.get_file_history(warehouse), *columns)
        == expected_history
    )
    with pytest.raises(ValueError, match="file_path"):
        quarantine.log.upsert(
            quarantine.log.read().withColumn("file_path", F.lit(None).cast("string"))
        )


def test_new_mappings_apply_to_next_load(warehouse, landing):
    record = {
        "listing_id": "e",
        "city": "x",
        "asking_price": 1,
        "listed_on": "01-01-2025",
        "country_code": "ZZ",
    }
    files_df = landing(
        {
            "listings/a.json": json.dumps(
                [record | {"property_type": "BARGE", "berth": "7"}]
            ).encode()
        }
    )
    mappings = ListingMappings(warehouse)
    mappings.add_country("json", "ZZ", "Zedland")
    mappings.add_property_type("Barge", "Ship")
    mappings.add_property_type("barge", "Houseboat")
    mappings.add_column("json", "berth", "mooring")
    with pytest.raises(ValueError):
        mappings.add_column("json", "berth", "source_file")
    folder_load.load_folder(files_df, warehouse)
    silver_df = get_silver_table(warehouse).read()
    assert to_sorted_tuples(silver_df, "country", "property_type", "mooring") == [
        ("Zedland", "Houseboat", "7")
    ]


def test_stream_alerts_once_for_empty_file(warehouse, tmp_path):
    folder = tmp_path / "landing" / "listings"
    job = ListingStream(warehouse)
    folder.mkdir(parents=True)
    for name, content in [("empty.json", b""), ("a.csv", make_usa_file("1"))]:
        (folder / name).write_bytes(content)
        job.watch(str(folder.parent)).awaitTermination()
        assert values(job.alerts.read(), "file_path") == ["listings/empty.json"]
    assert values(job.manifest.read(), "outcome") == ["processed", "quarantined"]


def test_reads_140_mb_json_file(spark):
    record_json = json.dumps({"listing_id": "1", "description": "x" * 70_000})
    content = F.concat(
        F.lit("["),
        F.repeat(F.lit(f"{record_json},"), F.col("id").cast("int")),
        F.lit("{}]"),
    ).cast("binary")
    files_df = (
        spark.range(2000, 2001)
        .select(F.lit("listings/a.json"), F.now(), content)
        .toDF(*LANDING_FILES.columns)
    )
    assert to_sorted_tuples(
        read_listing_files(files_df, layouts=[EUROPE]),
        "quarantine_reason",
        "record_count",
    ) == [(None, 2001)]


def test_chunked_listing_read_matches_whole_file_read(spark, landing, tmp_path):
    files = {
        "listings/plain.csv": make_usa_file(*ids("é", 20)),
        "listings/damaged_at_the_end.csv": make_usa_file(*ids("d", 20)) + b"\xff",
        "listings/late_key.json": make_europe_file(*ids('e"},{', 20))[:-1]
        + b', {"berth": 7}]',
        "listings/cut_off.json": make_europe_file(*ids("c", 20))[:-1],
        "listings/number_at_the_end.json": make_europe_file(*ids("n", 20))[:-1]
        + b", 7]",
        "listings/empty.json": b"",
        "listings/book.xlsx": make_apac_file(*ids("a", 20)),
        "listings/notes.txt": b"not a listing " * 50,
    }
    (tmp_path / "listings").mkdir()
    for path, content in files.items():
        (tmp_path / path).write_bytes(content)

    def collect_results(files_df):
        records_df = parse_listing_records(files_df, located=True)
        ordered_rows = [
            (path, listing_id)
            for path, _, listing_id in to_sorted_tuples(
                records_df, "file_path", "record_no", "listing_id"
            )
        ]
        summary = to_sorted_tuples(
            aggregate_file_parts(files_df),
            "file_path",
            "file_size_bytes",
            "record_count",
            "quarantine_reason",
        )
        return (
            ordered_rows,
            summary,
            to_sorted_tuples(check_schema_conformity(files_df)),
        )

    parts_df = read_listing_files(
        read_landing_area(spark, str(tmp_path)), part_bytes=200
    )
    assert parts_df.count() > 3 * len(files) and collect_results(
        parts_df
    ) == collect_results(read_listing_files(landing(files)))


def test_multipart_file_is_logged_once_and_quarantined_in_full(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "landing" / "listings"
    padding = b" " * PART_BYTES
    folder.mkdir(parents=True)
    valid_json = make_europe_file("a", "b", "c").replace(b"},", b"}," + padding)
    (folder / "sound.json").write_bytes(valid_json)
    (folder / "cut_off.json").write_bytes(valid_json[:-1])
    outcomes_df = folder_load.load_folder(
        read_landing_area(spark, str(folder.parent)), warehouse
    )
    assert to_sorted_tuples(outcomes_df, "outcome", "bronze_rows", "silver_rows") == [
        ("processed", 3, 3),
        ("quarantined", 0, 0),
    ]
    log_df = warehouse.run_log("listings", folder_load.RUN_LOG_SCHEMA).read()
    assert to_sorted_tuples(log_df, *folder_load.RUN_LOG_SCHEMA) == [(2, 1, 1, 3)]
    assert [
        path.read_bytes() == valid_json[:-1]
        for path in Path(warehouse.root).rglob("cut_off.json")
    ] == [True]


def test_unsupported_file_is_rejected_without_being_read(spark, tmp_path):
    (tmp_path / "listings").mkdir()
    with (tmp_path / "listings" / "tour.mp4").open("wb") as sparse_file:
        sparse_file.truncate(3 * 2**30)
    files_df = read_listing_files(read_landing_area(spark, str(tmp_path)))
    assert to_sorted_tuples(
        files_df, "quarantine_reason", "file_size_bytes", "file_bytes"
    ) == [("Unsupported file format: .mp4", 3 * 2**30, None)]


def test_failed_folder_load_is_logged(warehouse, landing, monkeypatch):
    def raise_storage_error(_warehouse):
        raise OSError("storage is gone")

    monkeypatch.setattr(folder_load, "rebuild_silver", raise_storage_error)
    with pytest.raises(OSError):
        folder_load.load_folder(
            landing({"listings/a.csv": make_usa_file("1")}), warehouse
        )
    run = warehouse.run_log("listings", folder_load.RUN_LOG_SCHEMA).last_run()
    assert (run["run_status"], run["error_message"]) == (
        "Failed",
        "OSError: storage is gone",
    )


def test_region_overwrite_evolves_bronze_schema_and_preserves_other_regions(
    warehouse, landing
):
    for layout, content in [
        (USA, make_usa_file("old")),
        (APAC, make_apac_file("a")),
        (USA, make_usa_file("new")),
    ]:
        files_df = read_listing_files(
            landing({f"listings/file.{layout.extension}": content}), layouts=[layout]
        )
        overwrite_regions(parse_listing_records(files_df, [layout]), warehouse)
    assert to_sorted_tuples(
        get_bronze_table(warehouse).read(), "listing_id", "view_type"
    ) == [("a", "Sea"), ("new", None)]


def test_rejected_listings_are_stored_with_outcome(warehouse, landing):
    files_df = landing(
        {
            "listings/a.csv": make_usa_file("1", "1"),
            "listings/b.csv": make_usa_file("2", price=0),
        }
    )
    audit_rejected_listings(
        parse_listing_records(read_listing_files(files_df)), warehouse
    )
    rejects_df = warehouse.table("rejects/listings").read()
    assert to_sorted_tuples(rejects_df, "listing_id", "outcome") == [
        ("1", "duplicate"),
        ("2", "invalid_price"),
    ]


def test_replayed_batch_loads_and_alerts_exactly_once(warehouse, landing):
    files_df = landing(
        {"listings/a.csv": make_usa_file("1"), "listings/b.xlsx": b"cut off"}
    )
    for _ in range(2):
        job = ListingStream(warehouse)
        job.apply_batch(files_df, 0)
    assert values(job.bronze.read(), "listing_id") == ["1"]
    assert to_sorted_tuples(job.alerts.read(), "file_path", "quarantine_reason") == [
        ("listings/b.xlsx", "Unreadable file")
    ]
    assert values(job.manifest.read(), "outcome") == ["processed", "quarantined"]


def test_calls_are_partitioned_by_utc_date_and_rejects_include_reason(
    warehouse, landing
):
    normalise_calls(landing({"calls/sw01_a.csv": make_call_file("a", 2, 1)}), warehouse)
    assert [path.name for path in Path(warehouse.root).rglob("call_date=*")] == [
        "call_date=2025-01-01"
    ]
    assert to_sorted_tuples(warehouse.table("rejects/calls").read()) == [
        ("calls/sw01_a.csv", "x,112", "invalid_caller")
    ]


def test_large_file_records_are_spread_across_partitions(spark, landing):
    files_df = landing(
        {
            "calls/s_a": make_call_file("a", 20_000, 0),
            "listings/a.csv": make_usa_file(*ids("u", 20_000)),
        }
    )
    for records_df in (
        parse_call_records(read_call_files(files_df)),
        parse_listing_records(read_listing_files(files_df)),
    ):
        partition_sizes = values(
            records_df.groupBy(F.spark_partition_id()).count(), "count"
        )
        assert sum(partition_sizes) == 20_000 and max(
            partition_sizes
        ) <= 3 * 20_000 / min(spark.sparkContext.defaultParallelism, 8)


def test_only_valid_files_are_loaded_into_billing(warehouse, landing):
    files = {
        "calls/s_a": make_call_file("a", 9, 1),
        "calls/s_b": make_call_file("b", 8, 1),
        "calls/s_c": b"call_id;caller",
    }
    gate_call_files(landing(files), warehouse)
    assert values(warehouse.table("billing/calls").read(), "call_id") == ids("a", 9)
    alerts = to_sorted_tuples(
        warehouse.table("alerts/call_files").read(), "file_path", "block_reason"
    )
    assert alerts == [
        ("calls/s_b", "too_many_invalid_records"),
        ("calls/s_c", "missing_columns"),
    ]


@pytest.mark.parametrize("part_bytes", [1, 38, 200])
def test_chunked_call_read_matches_whole_file_read(
    spark, landing, tmp_path, part_bytes
):
    files = {
        "calls/s_plain": make_call_file("é", 20, 1),
        "calls/s_windows": b"\xef\xbb\xbf"
        + make_call_file("w", 9, 3).replace(b"\n", b"\r\n\r\n")
        + b"\r\n",
        "calls/s_long_line": make_call_file("l" * 500, 2, 0),
        "calls/s_damaged_at_the_end": make_call_file("d", 20, 0) + b"\xff",
        "calls/s_header": make_call_file("h", 0, 0),
        "calls/s_empty": b"",
    }
    (tmp_path / "calls").mkdir()
    for path, content in files.items():
        (tmp_path / path).write_bytes(content)

    def collect_results(files_df):
        records_df = parse_call_records(files_df)
        ordered_rows = [
            (path, *rest) for path, _, *rest in to_sorted_tuples(records_df)
        ]
        return ordered_rows, to_sorted_tuples(
            validate_files(files_df, records_df).drop("arrived_at", "arrival_date")
        )

    parts_df = read_call_files(read_landing_area(spark, str(tmp_path)), part_bytes)
    assert parts_df.count() > 2 * len(files) and collect_results(
        parts_df
    ) == collect_results(read_call_files(landing(files)))


def test_billing_reads_only_new_files(spark, warehouse, tmp_path):
    folder = tmp_path / "landing" / "calls"
    feed = BillingFeed(warehouse)
    folder.mkdir(parents=True)
    for prefix in "ab":
        (folder / f"s_{prefix}").write_bytes(make_call_file(prefix, 3, 0))
        feed.run(read_landing_area(spark, str(folder.parent)))
    assert values(feed.manifest.read(), "file_path") == ["calls/s_a", "calls/s_b"]
    assert values(feed.usage.read(), "calls") == [6] and not warehouse.abandoned_work()


def test_usage_reflects_earliest_call_record_after_failed_run(
    warehouse, landing, monkeypatch
):
    header = "call_id,caller,callee,started,seconds\n"
    feed = BillingFeed(warehouse)
    files = {
        "calls/s_a": make_call_file("a", 1, 0),
        "calls/s_blocked": make_call_file("b", 1, 1),
    }
    feed.run(landing(files))
    assert to_sorted_tuples(feed.usage.read()) == [
        ("+999555000001", date(2025, 1, 1), 1, 5, 0, 0)
    ]

    files["calls/s_earlier"] = (
        f"{header}a0,999555000007,+4455500000,2024-12-31 10:00:00,60".encode()
    )
    monkeypatch.setattr(feed.calls, "upsert", None)
    with pytest.raises(TypeError):
        feed.run(landing(files))
    files["calls/s_later"] = (
        f"{header}a0,999555000009,999555000002,2025-02-01 10:00:00,1".encode()
    )
    BillingFeed(warehouse).run(landing(files))
    assert to_sorted_tuples(feed.usage.read()) == [
        ("+999555000007", date(2024, 12, 1), 1, 60, 1, 60)
    ]
    assert to_sorted_tuples(feed.calls.read(), "call_id", "call_date") == [
        ("a0", date(2024, 12, 31))
    ]
    assert (
        values(feed.alerts.read(), "file_path")
        == values(feed.rejects.read(), "file_path")
        == ["calls/s_blocked"]
    )


def test_repaired_file_is_reprocessed_when_marked_resolved(spark, warehouse, landing):
    router = QualityRouter(warehouse)
    files = {
        "calls/s_a": make_call_file("a", 4, 1),
        "calls/s_b": make_call_file("b", 1, 1),
        "listings/c.csv": make_usa_file("c", price=0),
    }
    assert values(router.route(landing(files)), "quality_tier") == [
        "low",
        "low",
        "medium",
    ]
    assert values(router.tables["calls"].read(), "call_id") == ids("a", 4)

    repaired_df = landing({**files, "calls/s_b": make_call_file("b", 2, 0)})
    router.mark_resolved(
        create_df(spark, "file_path string", [("calls/s_b",), ("listings/c.csv",)])
    )
    assert values(router.reprocess_resolved(repaired_df), "destination") == [
        "calls",
        "quarantine",
    ]
    assert router.reprocess_resolved(repaired_df).isEmpty()
    assert values(router.tables["calls"].read(), "call_id") == ids("a", 4) + ids("b", 2)
    assert to_sorted_tuples(router.quarantine.read(), "file_path", "resolved") == [
        ("calls/s_b", True),
        ("listings/c.csv", False),
    ]
