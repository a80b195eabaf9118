"""Compare the listing queries with a plain Python reference implementation, including on irregular and corrupt files."""

from collections import Counter, defaultdict

import pytest

from lakewright.plans.calls.sql import CALL_FORMAT_GATE
from lakewright.plans.landing.queries import landing_quality_router
from lakewright.plans.listings import queries
from lakewright.plans.listings.layouts import COMMON_SCHEMA, UNIFIED_SCHEMA
from lakewright.plans.listings.reports import REGIONAL_COLUMNS
from tests.support import plain_listings as plain
from tests.support.frames import (
    assert_same_rows,
    records,
    run_duckdb_sql,
    to_sorted_tuples,
)


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups.items()


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


@pytest.mark.parametrize(
    ("query", "region", "columns"),
    [
        (queries.listings_ingest_csv, "USA", COMMON_SCHEMA),
        (queries.listings_ingest_json, "Europe", COMMON_SCHEMA),
        (queries.listings_ingest_excel, "APAC", UNIFIED_SCHEMA),
    ],
)
def test_each_format_loads_into_unified_schema(
    spark, rough_dir, query, region, columns
):
    loaded = query(spark, rough_dir)
    expected = [
        row for row in plain.bronze(rough_dir) if row["source_region"] == region
    ]
    assert loaded.dtypes == list(columns.items())
    assert_same_rows(
        to_sorted_tuples(loaded),
        [tuple(row[name] for name in columns) for row in expected],
    )


def test_silver_keeps_latest_valid_record(spark, rough_dir):
    expected = [tuple(row.values()) for row in plain.silver(rough_dir)]
    assert_same_rows(
        to_sorted_tuples(queries.silver_listings(spark, rough_dir)), expected
    )


def test_folder_load_accounts_for_every_file(spark, rough_dir):
    silver_counts = Counter(row["source_file"] for row in plain.silver(rough_dir))
    expected = [
        (
            file.name,
            (
                file.extension
                if file.extension in plain.LAYOUTS_BY_EXTENSION
                else "unsupported"
            ),
            "quarantined" if file.problem else "processed",
            len(file.records),
            silver_counts[file.name],
        )
        for file in plain.listing_files(rough_dir)
    ]
    assert_same_rows(
        to_sorted_tuples(queries.listings_folder_load(spark, rough_dir)), expected
    )


def test_quarantine_log_records_reason_for_each_invalid_file(spark, rough_dir):
    log = records(queries.listings_quarantine_log(spark, rough_dir))
    invalid_files = [file for file in plain.listing_files(rough_dir) if file.problem]
    expected = [
        (file.name, file.extension, file.problem, len(file.content), False)
        for file in invalid_files
    ]
    assert_same_rows([tuple(entry.values())[:5] for entry in log], expected)
    assert (
        len(set(get_non_null_values(log, "quarantine_id")))
        == len(get_non_null_values(log, "quarantine_ts"))
        == len(invalid_files)
    )
    assert len(set(get_non_null_values(log, "run_id"))) == 1


def test_replace_by_region_keeps_latest_batch(spark, rough_dir):
    expected = []
    for _, rows in group_rows(plain.bronze(rough_dir), "source_region"):
        latest_month = f"{max(get_non_null_values(rows, 'ingested_at')):%Y-%m}"
        expected += [
            tuple(row.values())
            for row in rows
            if f"{row['ingested_at']:%Y-%m}" == latest_month
        ]
    assert_same_rows(
        to_sorted_tuples(queries.listings_replace_by_region(spark, rough_dir)), expected
    )


def test_stream_loads_each_file_once(spark, rough_dir):
    expected = [
        (
            name,
            rows[0]["source_region"],
            len(rows),
            len(set(get_non_null_values(rows, "listing_id"))),
            len(rows) - len(get_non_null_values(rows, "list_date")),
            (
                sum(prices)
                if (prices := get_non_null_values(rows, "listing_price"))
                else None
            ),
        )
        for name, rows in group_rows(plain.bronze(rough_dir), "source_file")
    ]
    assert_same_rows(
        to_sorted_tuples(queries.listings_stream_ingest(spark, rough_dir)), expected
    )


def test_rule_report_accounts_for_every_record(spark, rough_dir):
    outcomes = Counter(
        (row["source_region"], plain.get_first_failed_rule(row) or "duplicate")
        for row in plain.bronze(rough_dir)
    )
    for row in plain.silver(rough_dir):
        outcomes.update(
            {(row["source_region"], "kept"): 1, (row["source_region"], "duplicate"): -1}
        )
    expected = [(*key, count) for key, count in outcomes.items() if count]
    assert_same_rows(
        to_sorted_tuples(queries.listings_rule_report(spark, rough_dir)), expected
    )


def test_bronze_profile(spark, rough_dir):
    expected = []
    for region, rows in group_rows(plain.bronze(rough_dir), "source_region"):
        prices, areas, dates = (
            get_non_null_values(rows, column)
            for column in ("listing_price", "area_sqft", "list_date")
        )
        price_stats = (
            min(prices),
            max(prices),
            plain.round_half_up(sum(prices) / len(prices), "0.01"),
        )
        area_stats = min(areas), max(areas), sum(areas) / len(areas)
        expected.append(
            (
                region,
                len(rows),
                *price_stats,
                *area_stats,
                min(dates),
                max(dates),
                len(rows) - len(dates),
            )
        )
    assert_same_rows(
        to_sorted_tuples(queries.listings_bronze_profile(spark, rough_dir)), expected
    )


def test_bronze_splits(spark, rough_dir):
    columns = ("status", "property_type", "country")
    counts = Counter(
        (row["source_region"], name, row[name])
        for row in plain.bronze(rough_dir)
        for name in columns
    )
    assert_same_rows(
        to_sorted_tuples(queries.listings_bronze_splits(spark, rough_dir)),
        [(*key, counts[key]) for key in counts],
    )


def test_price_stats(spark, rough_dir):
    expected = []
    for column in ("source_region", "property_type", "status"):
        for value, rows in group_rows(plain.silver(rough_dir), column):
            prices = get_non_null_values(rows, "listing_price")
            stats = (min(prices), max(prices), sum(prices) / len(prices))
            expected.append(
                (
                    column,
                    value,
                    len(rows),
                    *(int(plain.round_half_up(stat, "1")) for stat in stats),
                )
            )
    assert_same_rows(
        to_sorted_tuples(queries.listings_price_stats(spark, rough_dir)), expected
    )


def test_top_cities(spark, rough_dir):
    counts = Counter((row["city"], row["country"]) for row in plain.silver(rough_dir))
    ranked = sorted(
        counts,
        key=lambda location: (
            -counts[location],
            location[0],
            location[1] is None,
            location[1],
        ),
    )
    expected = [
        (rank, *location, counts[location])
        for rank, location in enumerate(ranked[:10], start=1)
    ]
    assert to_sorted_tuples(queries.listings_top_cities(spark, rough_dir)) == expected


def test_column_coverage(spark, rough_dir):
    expected = []
    for region, rows in group_rows(plain.silver(rough_dir), "source_region"):
        dates = get_non_null_values(rows, "list_date")
        coverage = (
            len(get_non_null_values(rows, column)) for column in REGIONAL_COLUMNS
        )
        expected.append((region, len(rows), *coverage, min(dates), max(dates)))
    assert_same_rows(
        to_sorted_tuples(queries.listings_column_coverage(spark, rough_dir)), expected
    )


def test_schema_conformity(spark, rough_dir):
    expected = []
    for file in plain.listing_files(rough_dir):
        if file.records:
            expected_columns = set(plain.LAYOUTS_BY_EXTENSION[file.extension].fields)
            differences = sorted(expected_columns - file.columns), sorted(
                file.columns - expected_columns
            )
            expected.append(
                (
                    file.name,
                    file.extension,
                    *differences,
                    expected_columns == file.columns,
                )
            )
    assert_same_rows(
        to_sorted_tuples(queries.landing_schema_conformity(spark, rough_dir)), expected
    )


def test_router_assigns_quality_tiers_across_departments(spark, rough_dir):
    routes = {
        route.pop("file_path"): route
        for route in records(landing_quality_router(spark, rough_dir))
    }
    for file in plain.listing_files(rough_dir):
        route = routes[f"listings/{file.name}"]
        assert route["record_count"] == len(file.records)
        assert route["valid_records"] == sum(
            not plain.get_first_failed_rule(record) for record in file.records
        )
    for path, route in routes.items():
        valid_ratio = (
            route["valid_records"] / route["record_count"]
            if route["record_count"]
            else None
        )
        tier = (
            "empty"
            if valid_ratio is None
            else (
                "high"
                if valid_ratio >= 0.95
                else "medium" if valid_ratio >= 0.8 else "low"
            )
        )
        assert route["quality_tier"] == tier
        assert route["destination"] == (
            path.split("/")[0] if tier in ("high", "medium") else "quarantine"
        )
    assert tuple(routes["calls/sw01_odd.csv"].values()) == (
        "calls",
        7,
        2,
        "low",
        "quarantine",
    )
    assert tuple(routes["elsewhere/file.csv"].values()) == (
        "elsewhere",
        0,
        0,
        "empty",
        "quarantine",
    )

    call_routes = [route for route in routes.values() if route["department"] == "calls"]
    gate_results = run_duckdb_sql(CALL_FORMAT_GATE, rough_dir).to_pydict()
    assert sum(get_non_null_values(call_routes, "record_count")) == sum(
        gate_results["record_count"]
    )
    assert sum(get_non_null_values(call_routes, "valid_records")) == sum(
        gate_results["record_count"]
    ) - sum(gate_results["invalid_records"])
