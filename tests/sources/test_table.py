"""Tests for table storage: atomic writes, upserts, versioning and maintenance."""

import random
import re
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lakewright.operators.layout import cluster, z_order
from lakewright.sources.table import FILE_COLUMN
from tests.support.frames import (
    create_df,
    get_physical_plan,
    to_sorted_tuples,
    parse_utc,
    values,
)


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, "id int, value string", pairs).coalesce(1)


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.table("absent").read()


def test_replace_overwrites_rows_and_schema_with_snapshot_isolation(
    spark, warehouse, rows
):
    table = warehouse.table("t")
    table.replace(rows((1, "a")))
    snapshot_df = table.read()
    table.replace(snapshot_df.select((F.col("id") + 1).alias("next_id")))
    assert to_sorted_tuples(snapshot_df) == [(1, "a")]
    assert table.read().columns == ["next_id"] and to_sorted_tuples(table.read()) == [
        (2,)
    ]


def test_failed_write_leaves_table_unchanged(spark, warehouse, rows):
    table = warehouse.table("t", keys=["id"])
    table.upsert(rows((1, "a")))
    failing_df = spark.range(100).selectExpr(
        "int(id) AS id", "IF(id = 99, raise_error('disk full'), 'b') AS value"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_df)
    assert to_sorted_tuples(warehouse.table("t", keys=["id"]).read()) == [(1, "a")]


def test_append_allows_new_columns_but_rejects_type_changes(spark, warehouse, rows):
    table = warehouse.table("t")
    table.append(rows((1, "a")))
    table.append(create_df(spark, "extra double, id int", [(0.5, 2)]))
    assert to_sorted_tuples(table.read()) == [(1, "a", None), (2, None, 0.5)]
    with pytest.raises(TypeError):
        table.append(create_df(spark, "id string", [("3",)]))


def test_append_is_idempotent_per_batch_id(warehouse, rows):
    for batch_id, value in [(0, "a"), (0, "again"), (1, "b"), (0, "much later")]:
        warehouse.table("t").append(rows((batch_id, value)), batch=batch_id)
    assert values(warehouse.table("t").read(), "value") == ["a", "b"]
    assert values(warehouse.table("t").read_last_batch(), "value") == ["b"]


def test_compaction_merges_small_files(warehouse, rows):
    table = warehouse.table("t", partition_by="value")
    for batch_id in range(5):
        table.append(rows((batch_id, "ab"[batch_id % 2])), batch=batch_id)
        assert values(table.read_last_batch(), "id") == [batch_id]
    table.compact()
    assert values(table.read(), "id") == list(range(5)) and table.count() == 5
    assert table.stats().files == 2


@pytest.mark.parametrize("arrange", [cluster, z_order])
def test_compacted_partitions_are_written_without_a_second_sort(
    spark, warehouse, small_sorts, arrange
):
    """A second sort on only the partition column would lose the row order once it spills to disk."""
    table = warehouse.table("t", partition_by="part", cluster_by=["id"])
    table.append(
        spark.range(6000).selectExpr("id", "id % 3 AS part", "space(100) AS pad")
    )
    spark_conf = spark._jvm.org.apache.spark.SparkEnv.get().conf()
    spill_threshold_key = "spark.shuffle.spill.numElementsForceSpillThreshold"
    spark_conf.set(spill_threshold_key, "500")
    try:
        table.compact(arrange=arrange)
    finally:
        spark_conf.remove(spill_threshold_key)
    files = [
        pq.ParquetFile(file.removeprefix("file://")).read()
        for file in table.read().inputFiles()
    ]
    assert sorted(file["id"].to_pylist() for file in files) == [
        list(range(part, 6000, 3)) for part in range(3)
    ]


def test_read_prunes_unselected_partitions(warehouse, rows):
    table = warehouse.table("t", partition_by="value")
    table.append(rows((1, "a"), (2, "a b/c"), (3, None)))
    pruned_df = table.read(partitions=["a b/c", "absent"])
    assert (
        to_sorted_tuples(pruned_df) == [(2, "a b/c")]
        and len(pruned_df.inputFiles()) == 1
    )
    assert table.read(partitions=[]).isEmpty()


def test_replace_partitions_does_not_rewrite_other_partitions(warehouse, rows):
    table = warehouse.table("t", partition_by="value")
    table.replace_partitions(rows((1, "a"), (2, "a b/c[1]"), (3, None)))
    untouched_files = values(table.read(with_file=True).filter("id > 1"), FILE_COLUMN)
    table.replace_partitions(rows((4, "a"), (5, "a")))
    table.replace_partitions(rows())
    assert to_sorted_tuples(table.read()) == [
        (2, "a b/c[1]"),
        (3, None),
        (4, "a"),
        (5, "a"),
    ]
    assert (
        values(table.read(with_file=True).filter("id < 4"), FILE_COLUMN)
        == untouched_files
    )


def test_upsert_rewrites_only_affected_buckets(spark, warehouse, rows):
    table = warehouse.table("t", keys=["id"], buckets=6)
    table.upsert(spark.range(1000).selectExpr("int(id) AS id", "'old' AS value"))
    files = set(table.read().inputFiles())
    assert table.upsert(rows((5, "new"), (1000, "new"))).rows_written == 2
    assert (
        table.count() == 1001
        and len(files) == 6
        and len(files - set(table.read().inputFiles())) <= 2
    )
    assert values(table.read().filter("value = 'new'"), "id") == [5, 1000]
    assert "EqualTo(id,5)" in get_physical_plan(table.read().filter("id = 5"))


def test_compaction_increases_bucket_count_and_restore_reverts_it(
    spark, warehouse, rows
):
    table = warehouse.table("t", keys=["id"], buckets=2)
    first_version = table.upsert(
        spark.range(100).selectExpr("int(id) AS id", "'old' AS value")
    )
    assert table.compact(table.stats().bytes // 5 + 1).buckets == 5
    for _ in range(2):
        warehouse.table("t").upsert(rows((3, "new"), (4, "new")))
        assert table.count() == 100 and values(
            table.read().filter("value = 'new'"), "id"
        ) == [3, 4]
        table.restore(first_version)


def test_time_partitioned_table_reads_and_rewrites_only_recent_periods(
    spark, warehouse
):
    times = [
        parse_utc("1969-12-31 23:59"),
        parse_utc("2025-01-01 09:59"),
        parse_utc("2025-01-01 10:00"),
    ]
    schema = "at timestamp, n int"
    table = warehouse.table("t", keys=["at"], period=timedelta(hours=1))
    older_folders = table.upsert(
        create_df(spark, schema, [(time, 1) for time in times])
    ).folders[:2]
    assert (
        table.upsert(create_df(spark, schema, [(times[2], 2)])).folders[:2]
        == older_folders
    )
    assert to_sorted_tuples(
        warehouse.table("t").read(since=parse_utc("2025-01-01 09:59:30"))
    ) == [(times[1], 1), (times[2], 2)]


def test_required_columns_and_defaults_are_stored_with_the_table(warehouse, rows):
    warehouse.table(
        "t", required=["id"], defaults={"value": "'none'", "done": "false"}
    ).append(rows((1, None)))
    with pytest.raises(ValueError, match="no null"):
        warehouse.table("t").append(rows((None, "a")))
    assert to_sorted_tuples(warehouse.table("t").read()) == [(1, "none", False)]


def test_table_is_readable_without_specifying_layout(warehouse, rows):
    table = warehouse.table("t", keys=["id"], partition_by="value")
    table.upsert(rows((1, "a"), (2, "a")))
    table.upsert(rows((1, "b")))
    assert to_sorted_tuples(warehouse.table("t").read()) == [(1, "b"), (2, "a")]


def test_upserts_and_deletes_match_dict_model_without_merge_on_read(
    spark, warehouse, rows, as_if_large
):
    rng, keys = random.Random(0), [None, *range(9)]
    table, expected = warehouse.table("t", keys=["id"]), {}
    for step in range(20):
        updates, deleted_keys = {
            key: f"v{step}" for key in rng.sample(keys, 3)
        }, rng.sample(keys, 3)
        table.upsert(
            rows(*updates.items()), delete=rows(*((key, None) for key in deleted_keys))
        )
        expected = {
            key: value for key, value in expected.items() if key not in deleted_keys
        } | updates
        assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
            expected.items(), key=str
        )
    assert not re.search("Join|Exchange", get_physical_plan(table.read()))
    assert to_sorted_tuples(
        spark.read.parquet(*table.read().inputFiles())
    ) == to_sorted_tuples(table.read())


def test_vacuum_deletes_superseded_buckets_of_partially_referenced_write(
    warehouse, rows
):
    table = warehouse.table("t", keys=["id"], retained_versions=1)
    table.upsert(rows(*((key, "old") for key in range(20))))
    table.upsert(rows((1, "new")))
    assert table.vacuum() == []
    assert (
        len(list(Path(table.path).rglob("*.parquet"))) == len(table.read().inputFiles())
        and table.count() == 20
    )


def test_time_travel_restore_and_retention(warehouse, rows):
    table = warehouse.table("t", keys=["id"], retained_versions=3)
    for day in (1, 2, 3):
        table.upsert(
            rows((0, f"day {day}"), (day, "x")), business_date=date(2025, 1, day)
        )
    second_version = table.version_as_of(date(2025, 1, 2))
    assert table.version_as_of(date(2024, 12, 31)) is None
    assert table.version_as_of(datetime.now(UTC)).number == 3
    table.restore(second_version)
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(table.read(second_version))
        == [(0, "day 2"), (1, "x"), (2, "x")]
    )
    assert [version.number for version in table.versions()] == [2, 3, 4]
    assert table.version_as_of(date(2025, 1, 1)) is None
    assert warehouse.table("t").retained_versions == 3


def test_vacuum_deletes_only_its_own_unreferenced_folders(warehouse, rows):
    warehouse.table("t").replace(rows((1, "of an earlier run")))
    table = warehouse.table("t", retained_versions=1)
    table.replace(rows((2, "superseded")))
    table.replace(rows((3, "current")))
    (skipped_folder,) = table.vacuum()
    assert (
        len(list(Path(skipped_folder).parent.iterdir())) == 2
        and Path(skipped_folder).exists()
    )
    assert values(table.read(), "id") == [3]


def test_concurrent_writer_cannot_overwrite_committed_version(warehouse, rows):
    def commit_conflicting_write(_written):
        warehouse.table("t").replace(rows((1, "first")))

    with pytest.raises(FileExistsError):
        warehouse.table("t").replace(
            rows((2, "second")), check=commit_conflicting_write
        )
    assert values(warehouse.table("t").read(), "value") == ["first"]
