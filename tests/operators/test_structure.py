"""Tests for hierarchies, row numbering, dimensions, the calendar, file layout, schema drift and checksums."""

import json
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from lakewright.loads.dimensions import Dimension, IntegrityError
from lakewright.operators import drift
from lakewright.operators.calendar import build_calendar
from lakewright.operators.hierarchy import flatten_hierarchy, roll_up
from lakewright.operators.layout import cluster, z_order
from lakewright.operators.numbering import add_row_numbers
from lakewright.operators.profiling import checksum
from tests.support.frames import (
    create_df,
    get_physical_plan,
    records,
    to_sorted_tuples,
    values,
)


def test_hierarchy_handles_deep_chains_cycles_and_unknown_parents(spark):
    chain = [(node, node - 1 if node else None) for node in range(70)]
    edge_cases = [
        (100, 999),
        (101, 101),
        (102, 103),
        (103, 104),
        (104, 102),
        (105, 104),
    ]
    flattened_df = flatten_hierarchy(
        create_df(spark, "id bigint, parent bigint", chain + edge_cases), "id", "parent"
    )
    expected = [
        (node, 0, node, list(range(node + 1)), False, node == 69) for node in range(70)
    ]
    expected += [(100, 100, 0, [100], False, True)]
    expected += [
        (node, None, None, None, True, node == 105) for node in range(101, 106)
    ]
    assert to_sorted_tuples(flattened_df) == expected
    rollup_df = roll_up(flattened_df.withColumn("n", F.lit(1)), "id", ["n"])
    assert to_sorted_tuples(rollup_df, "id", "group_n") == [
        (node, 70 - node) for node in range(70)
    ] + [(100, 1)]


def test_row_numbers_are_consecutive_across_partitions(spark, as_if_large):
    numbered_df = add_row_numbers(
        spark.range(5000).repartition(7), "number", F.desc("id"), start=10
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert to_sorted_tuples(numbered_df) == [
        (10 + position, 4999 - position) for position in range(5000)
    ]


def test_rebuild_never_reassigns_surrogate_keys(spark, warehouse):
    def rebuild_and_read(ids):
        dimension = Dimension.at(warehouse, "dimension", "id", "key")
        dimension.rebuild(create_df(spark, "id string", zip(ids)))
        return to_sorted_tuples(dimension.read())

    assert rebuild_and_read("zm") == [(1, "m"), (2, "z")]
    assert rebuild_and_read("m") == [(1, "m")]
    assert rebuild_and_read("bma") == [(1, "m"), (3, "a"), (4, "b")]


def test_refresh_preserves_surrogate_keys_and_is_idempotent(spark, warehouse):
    dimension = Dimension.at(warehouse, "dimension", "id", "key")
    dimension.rebuild(
        create_df(
            spark, "id string, city string", [("m", "old"), ("k", None), ("z", "gone")]
        )
    )
    members_df = create_df(
        spark,
        "id string, city string",
        [("m", None), ("k", None), ("b", "x"), ("a", None)],
    )
    expected = [
        (1, "k", None),
        (2, "m", None),
        (3, "z", "gone"),
        (4, "a", None),
        (5, "b", "x"),
    ]
    change_types = ["unchanged", "updated", "retained", "inserted", "inserted"]
    assert to_sorted_tuples(dimension.refresh(members_df)) == [
        (*row, change) for row, change in zip(expected, change_types)
    ]
    dimension.refresh(members_df)
    assert (
        to_sorted_tuples(dimension.read()) == expected
        and dimension.table.current().rows_written == 0
    )


@pytest.mark.parametrize("ids", [["a", "a"], ["a", None]])
def test_dimension_with_duplicate_or_null_natural_key_is_not_published(
    spark, warehouse, ids
):
    dimension = Dimension.at(warehouse, "dimension", "id", "key")
    with pytest.raises(IntegrityError):
        dimension.rebuild(create_df(spark, "id string", zip(ids)))
    assert not dimension.table.exists()


@pytest.mark.parametrize(
    ("start_month", "periods"),
    [(10, [(2024, 4), (2025, 1)]), (1, [(2024, 3), (2024, 4)])],
)
def test_fiscal_periods(spark, start_month, periods):
    dates_df = create_df(
        spark, "day date", [(date(2024, 10, 1),), (None,), (date(2024, 9, 30),)]
    )
    assert (
        to_sorted_tuples(
            build_calendar(dates_df, "day", start_month),
            "fiscal_year",
            "fiscal_quarter",
        )
        == periods
    )


def test_clustering_splits_hot_key_across_partitions(spark):
    df = spark.range(8000, numPartitions=16).selectExpr(
        "IF(id % 2 = 0, 0, id) AS value"
    )
    partition_sizes = values(
        cluster(df, ["value"], files=8).groupBy(F.spark_partition_id()).count(), "count"
    )
    assert sum(partition_sizes) == 8000 and max(partition_sizes) < 2000


def count_range_partitions(df):
    return int(
        re.search(
            r"rangepartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", get_physical_plan(df)
        )[1]
    )


def test_large_file_is_sorted_in_parallel(spark, small_sorts):
    df = spark.range(8000, numPartitions=1).selectExpr(
        "id", "IF(id % 4 = 0, -id, 0) AS value", "space(100) AS pad"
    )
    clustered_df = cluster(df, ["value"], files=2)
    assert count_range_partitions(clustered_df) == 10 and to_sorted_tuples(
        clustered_df
    ) == to_sorted_tuples(df)
    output_rows = records(clustered_df.withColumn("file", F.spark_partition_id()))
    assert [row["value"] for row in output_rows] == values(df, "value")
    assert {row["file"] for row in output_rows} == {0, 1} and 3000 < sum(
        row["file"] for row in output_rows
    ) < 5000


@pytest.mark.parametrize(
    "others",
    [
        [
            "nullif(id, 7) AS `a.b`",
            "double('NaN')",
            "CAST(id / 7 AS decimal(38, 18))",
            "string(X'FF00')",
            "X'80'",
        ],
        [
            "timestamp'0001-01-01 00:00:00.000001'",
            "timestamp_ntz'2025-03-09 02:30'",
            "date'1582-10-10'",
        ],
        [
            "map(id, array(id, NULL))",
            "IF(id = 3, NULL, struct(id, '' AS b))",
            "parse_json(nullif(string(id), '5'))",
        ],
        ["make_dt_interval(id)"],
        ["make_ym_interval(id)"],
        ["collate(string(id), 'UTF8_LCASE')"],
    ],
)
def test_parallel_sort_preserves_values_and_types(spark, small_sorts, others):
    def serialize_rows(df):
        return values(df.selectExpr("hex(string(struct(*))) AS row"), "row")

    df = spark.range(3000).selectExpr(
        "nullif(id % 9, 0) AS value", "space(100) AS pad", *others
    )
    clustered_df = cluster(df, ["value"], files=1)
    assert clustered_df.dtypes == df.dtypes and serialize_rows(
        clustered_df
    ) == serialize_rows(df)


def test_z_order_colocates_values_of_both_columns(spark):
    grid_df = spark.range(64 * 64).selectExpr(
        "string(id % 64) AS a", "nullif(id div 64, 63) AS b"
    )

    def avg_files_per_value(df, column):
        value_files_df = df.select(
            column, F.spark_partition_id().alias("file")
        ).distinct()
        return value_files_df.groupBy(column).count().agg(F.avg("count")).first()[0]

    z_ordered_df = z_order(grid_df, ["a", "b"], files=16)
    assert to_sorted_tuples(z_ordered_df) == to_sorted_tuples(grid_df)
    assert avg_files_per_value(cluster(grid_df, ["a", "b"], files=16), "b") == 16
    assert max(avg_files_per_value(z_ordered_df, column) for column in "ab") < 8


def test_parallel_z_order_matches_single_task_order(spark, request):
    grid_df = spark.range(64 * 64).selectExpr(
        "string(id % 64) AS a", "nullif(id div 64, 63) AS b", "space(100) AS pad"
    )
    expected = records(z_order(grid_df, ["a", "b"], files=1))
    request.getfixturevalue("small_sorts")
    parallel_df = z_order(grid_df, ["a", "b"], files=1)
    assert count_range_partitions(parallel_df) == 6 and records(parallel_df) == expected


def test_schema_drift_maps_each_field_to_unique_column(spark):
    fields = {"spd": 1, "x": 2, "X": 3, "id": 4}
    rare_fields = {f"rare{i}": i for i in range(600)}
    df = create_df(
        spark,
        "id int, fields string",
        [(1, json.dumps(fields)), (2, json.dumps(fields | rare_fields))],
    )
    expanded_df = drift.fields_to_columns(
        df, "fields", drift.field_names(df, "fields"), {"spd": "speed"}
    )
    expected = {
        "id": 2,
        "speed": 1,
        "x": 2,
        "field_x__58": 3,
        "field_id__6964": 4,
        **rare_fields,
    }
    assert records(expanded_df.filter("id = 2")) == [expected]


def test_too_many_payload_fields_raises_error(spark):
    df = spark.range(drift.MAX_PAYLOAD_FIELDS).selectExpr(
        "to_json(map(id, 1)) AS fields"
    )
    with pytest.raises(ValueError):
        drift.field_names(df, "fields")


def test_checksum_ignores_row_order_and_detects_data_changes(spark):
    def hash_rows(*rows):
        return (
            create_df(spark, "a string, b string", rows)
            .agg(checksum(["a", "b"]))
            .first()[0]
        )

    row1, row2 = ("x", None), ("y", "z")
    assert hash_rows(row1, row2) == hash_rows(row2, row1)
    assert hash_rows(row1, row2) not in (
        hash_rows(row1),
        hash_rows(row1, row1, row1, row2),
        hash_rows((None, "x"), row2),
        hash_rows(row1, ("yz", "")),
    )
