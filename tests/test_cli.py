"""CLI tests on the smallest sample tables, invoking each step separately as a scheduler would."""

import json
import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakewright.catalog import get_all_queries
from lakewright.cli import main
from lakewright.plans.healthcare.patients import PATIENTS, get_promotable_rows
from tests.support.frames import assert_same_rows, create_df, to_sorted_tuples, values


@pytest.fixture(scope="module")
def data():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="module")
def landing(data, tmp_path_factory):
    """Extract the sample landing files into a temporary directory tree."""
    root = tmp_path_factory.mktemp("landing")
    for file in pq.read_table(f"{data}/landing_files.parquet").to_pylist():
        (root / file["file_path"]).parent.mkdir(exist_ok=True)
        (root / file["file_path"]).write_bytes(file["file_bytes"])
        os.utime(root / file["file_path"], (file["arrived_at"].timestamp(),) * 2)
    return root


@pytest.fixture
def run(spark, warehouse, tmp_path_factory):
    """Provide a function that runs a CLI command against the test warehouse and returns its output, if any."""

    def run_command(command, *flags, **options):
        output = tmp_path_factory.mktemp("result") / "rows"
        cli_options = {"warehouse": warehouse.root, "output": output, **options}
        main(
            [
                command,
                *flags,
                *(
                    f"--{name.replace('_', '-')}={value}"
                    for name, value in cli_options.items()
                ),
            ]
        )
        return spark.read.parquet(str(output)) if output.exists() else None

    return run_command


@pytest.fixture
def assert_equals_query(spark, data):
    return lambda df, name: assert_same_rows(
        to_sorted_tuples(df), to_sorted_tuples(get_all_queries()[name](spark, data))
    )


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    entries = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith(" ")
    ]
    assert [name for name, _description in entries] == list(get_all_queries())


def test_query_prints_result(spark, data, capsys):
    main(["query", "patients_staging_profile", "--data", data])
    assert "unique_patients" in capsys.readouterr().out


@pytest.mark.parametrize(
    "arguments", [["load-shipments"], ["medallion", "--layer=platinum"]]
)
def test_rejects_missing_and_invalid_options(arguments, tmp_path):
    with pytest.raises(SystemExit):
        main([*arguments, f"--warehouse={tmp_path}"])


def test_shipments_are_loaded_compacted_queried_and_restored(run, data):
    first, second = (
        run("load-shipments", data=data, extract_date=day).first()
        for day in ("2025-03-26", "2025-03-27")
    )
    run("compact", "--z-order", table="silver/shipments")
    row_counts = [first["table_rows"], second["table_rows"], second["table_rows"]]
    assert to_sorted_tuples(
        run("history", table="silver/shipments"), "version_no", "table_rows"
    ) == list(enumerate(row_counts, 1))
    assert (
        values(
            run(
                "sql",
                statement="SELECT count(*) AS n FROM {silver/shipments@2025-03-26}",
            ),
            "n",
        )
        == row_counts[:1]
    )
    assert (
        sum(values(run("restore-shipments", extract_date="2025-03-26"), "shipments"))
        == row_counts[0]
    )
    assert (
        to_sorted_tuples(run("runs"), "job", "run_status")
        == [("shipments", "Success")] * 2
    )
    assert run("runs", "--failed").isEmpty() and run("watermarks").count() == 4
    assert "files_after" in values(run("measurements"), "measure")
    run("merge-status-history", data=data, extract_date="2025-03-26")
    assert "silver/shipment_status_history" in values(run("tables"), "table_name")


@pytest.mark.parametrize(
    ("command", "query"),
    [
        ("load-listings", "listings_folder_load"),
        ("load-calls", "call_records_normalise"),
        ("gate-calls", "call_format_gate"),
        ("bill-calls", "call_billing_feed"),
        ("route-files", "landing_quality_router"),
    ],
)
def test_landing_directory_and_landing_table_produce_same_rows(
    run, landing, assert_equals_query, command, query
):
    assert_equals_query(run(command, landing=landing), query)


def test_watch_listings_is_idempotent(run, landing, warehouse, spark, data):
    for _ in range(2):
        run("watch-listings", landing=landing)
    profile_df = get_all_queries()["listings_bronze_profile"](spark, data)
    assert warehouse.table("bronze/listing_arrivals").count() == sum(
        values(profile_df, "records")
    )


@pytest.mark.parametrize(
    ("command", "query"),
    [
        ("reconcile-ledger", "ledger_reconciliation"),
        ("value-ledger", "ledger_usd_valuation"),
        ("gate-payments", "payments_quality_gates"),
        ("report-matches", "match_report_workflow"),
    ],
)
def test_command_output_matches_catalog_query(
    run, data, assert_equals_query, command, query
):
    assert_equals_query(run(command, data=data), query)


def test_second_payment_retry_releases_no_rows(run, data):
    run("retry-payments", data=data)
    run("retry-payments")
    second_count, first_count = map(int, values(run("measurements"), "value"))
    assert first_count > second_count == 0


def test_meter_commands_report_spikes_and_score_with_custom_limits(run, data):
    assert min(values(run("filter-spikes", data=data), "spikes")) > 0
    lenient_limits = "-9 AS min_kwh, 9999 AS max_kwh, 100 AS null_tolerance_pct, 99999 AS freshness_minutes"
    limits_df = run(
        "sql",
        statement=f"SELECT DISTINCT meter_id, {lenient_limits} FROM {{silver/meter_readings}}",
    )
    scores_df = run("score-meters", data=data, limits=limits_df.inputFiles()[0])
    assert values(scores_df, "failed_readings") == values(scores_df, "null_readings")


def test_fact_sales_has_one_row_per_order_line(run, spark, data, warehouse):
    run("build-retail-star", data=data)
    assert (
        warehouse.table("gold/fact_sales").count()
        == spark.read.parquet(f"{data}/lineitem.parquet").count()
    )


def test_jdbc_patient_load_is_idempotent(run, spark, data, tmp_path, database_url):
    patients_df = get_promotable_rows(PATIENTS.read(spark, data))
    patients_df.write.jdbc(database_url, "register")
    config_path = tmp_path / "database.json"
    config_path.write_text(json.dumps({"url": database_url, "table": "register"}))
    run("load-patients", database=config_path)
    patient_count = patients_df.select("patient_id").distinct().count()
    assert to_sorted_tuples(
        run("load-patients", database=config_path), "load_run", "rows_loaded"
    ) == [(1, patient_count), (2, 0)]


def test_ledger_migration_resumes_on_next_run(run, data):
    assert (
        run("migrate-ledger", data=data, history_until="2025-03-01", max_batches=1)
        is None
    )
    assert all(
        values(run("migrate-ledger", data=data, history_until="2025-03-01"), "is_match")
    )


def test_load_carriers_returns_delay_alerts_from_stored_legs(run, spark, data):
    expected_df = get_all_queries()["carrier_delay_alerts"](spark, data).filter(
        "breached"
    )
    assert to_sorted_tuples(run("load-carriers", data=data)) == to_sorted_tuples(
        expected_df
    )


def test_pii_scan_covers_all_warehouse_tables(run, spark, warehouse):
    # The email address is synthetic test data.
    warehouse.store(
        "silver/notes",
        create_df(spark, "id string, note string", [("1", "write to a@mail.example")]),
    )
    assert to_sorted_tuples(
        run("scan-for-personal-data"), "table_name", "column_name"
    ) == [("silver/notes", "note")]


def test_stream_processes_all_available_input(run, spark, data, tmp_path, warehouse):
    events_df = spark.read.parquet(f"{data}/events.parquet")
    events_df.write.parquet(str(tmp_path / "inbox"))
    run("stream", job="player-stats", inbox=tmp_path / "inbox")
    assert (
        sum(values(warehouse.table("gold/player_stats").read(), "event_count"))
        == events_df.distinct().count()
    )
