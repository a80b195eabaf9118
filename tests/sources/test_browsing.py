"""Tests for listing warehouse tables and querying them with SQL."""

from datetime import date

import pytest

from lakewright.sources.browsing import list_tables, list_versions, run_sql
from tests.support.frames import create_df, to_sorted_tuples


@pytest.fixture
def prices(spark, warehouse):
    table = warehouse.table("silver/prices", keys=["id"], buckets=1)
    for day, rows in [(1, [(1, 10)]), (3, [(1, 11), (2, 20)])]:
        table.upsert(
            create_df(spark, "id int, price int", rows).coalesce(1),
            business_date=date(2025, 1, day),
        )
    warehouse.store(
        "names", create_df(spark, "id int, name string", [(1, "one")]).coalesce(1)
    )
    return table


def test_new_warehouse_has_no_tables_or_runs(warehouse):
    assert list_tables(warehouse).isEmpty() and warehouse.runs().isEmpty()


def test_tables_and_versions_are_listed_with_their_sizes(warehouse, prices):
    tables = to_sorted_tuples(
        list_tables(warehouse).filter("size_bytes > 0").drop("size_bytes")
    )
    assert tables == [
        ("names", 1, 1, 1, ["id:int", "name:string"]),
        ("silver/prices", 2, 1, 2, ["id:int", "price:int"]),
    ]
    versions = to_sorted_tuples(list_versions(prices), "business_date", "table_rows")
    assert versions == [(date(2025, 1, 1), 1), (date(2025, 1, 3), 2)]


def test_sql_supports_joins_with_time_travel(spark, warehouse, prices):
    query = """
        SELECT name, now.price - earlier.price AS rise
        FROM {silver/prices@9999-01-01T00:00} now JOIN {silver/prices@2025-01-02} earlier USING (id)
             JOIN {names} USING (id)
    """
    assert to_sorted_tuples(run_sql(warehouse, query)) == [("one", 1)]
    with pytest.raises(LookupError):
        run_sql(warehouse, "SELECT * FROM {silver/prices@2024-12-31}")


@pytest.mark.parametrize("source", ["{names}", "VALUES ('one') AS names(name)"])
def test_braces_in_string_literals_are_not_table_references(warehouse, prices, source):
    columns = r"""name RLIKE '^[a-z]{3}$' AS short, get_json_object('{"a": "it\'s"}', "$.a") AS text"""
    assert to_sorted_tuples(run_sql(warehouse, f"SELECT {columns} FROM {source}")) == [
        (True, "it's")
    ]


def test_unknown_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        run_sql(warehouse, "SELECT * FROM {silver/absent}")
    with pytest.raises(FileNotFoundError):
        list_versions(warehouse.table("silver/absent"))
