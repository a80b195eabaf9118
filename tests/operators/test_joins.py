"""Tests that skew-aware joins match standard joins and produce balanced partitions."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from lakewright.operators.as_of import as_of_join
from lakewright.operators.joins import lookup_join, salted_join
from lakewright.operators.skew import find_hot_keys
from tests.support.frames import (
    assert_same_rows,
    create_df,
    get_physical_plan,
    to_sorted_tuples,
    parse_utc,
    values,
)

FACT_ROWS = 6000


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the rows have key 0 and another third have a null key."""
    return spark.range(FACT_ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )


@pytest.fixture
def members(spark):
    return spark.range(3000).selectExpr("id AS key", "-id AS attribute")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, members, how, as_if_large):
    assert to_sorted_tuples(
        salted_join(facts, members, ["key"], how)
    ) == to_sorted_tuples(facts.join(members, "key", how))


def test_detects_hot_keys(facts):
    assert values(find_hot_keys(facts, ["key"]), "key") == [None, 0]


def test_hot_keys_are_spread_across_partitions(facts, members, as_if_large):
    joined_df = lookup_join(facts, members, ["key"]).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = values(
        joined_df.groupBy("task").agg(F.count("*").alias("rows"), F.max("attribute")),
        "rows",
    )
    assert len(partition_sizes) == 8 and max(partition_sizes) < FACT_ROWS / 4


def test_salting_reduces_max_partition_size(facts, members, as_if_large):
    max_partition_rows = {}
    joins = {
        "plain": facts.join(members, "key", "left"),
        "salted": lookup_join(facts, members, ["key"]),
    }
    for strategy, joined_df in joins.items():
        sizes_df = (
            joined_df.withColumn("task", F.spark_partition_id())
            .groupBy("task")
            .agg(F.count("*").alias("rows"))
        )
        max_partition_rows[strategy] = max(values(sizes_df, "rows"))
    assert max_partition_rows["salted"] < FACT_ROWS / 3 <= max_partition_rows["plain"]


def test_small_table_is_broadcast_without_salting(facts, members):
    plan = get_physical_plan(lookup_join(facts, members, ["key"]))
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_salted_join_rejects_full_outer_join(facts, members):
    with pytest.raises(ValueError):
        salted_join(facts, members, ["key"], "full")


@pytest.mark.parametrize(
    ("span_hours", "broadcast"), [(1, False), (1000, False), (24, True)]
)
def test_as_of_join_finds_latest_quote(request, spark, span_hours, broadcast):
    if not broadcast:
        request.getfixturevalue("as_if_large")
    rng = random.Random(span_hours)
    start = parse_utc("1969-12-30")

    def sample_timestamp():
        return start + timedelta(minutes=30 * rng.randrange(200))

    quotes = [(rng.choice(["a", "b", None]), sample_timestamp(), i) for i in range(40)]
    trades = [
        (rng.choice(["a", "b", "unquoted", None]), sample_timestamp())
        for _ in range(200)
    ]
    trades += [("a", start + timedelta(days=3))] * 100 + [
        ("b", parse_utc("9999-01-01"))
    ]
    joined_df = as_of_join(
        create_df(spark, "key string, at timestamp", trades),
        create_df(spark, "key string, since timestamp, price int", quotes).withColumn(
            "quote", F.struct("since", "price")
        ),
        ["key"],
        "at",
        "since",
        ["quote"],
        timedelta(hours=span_hours),
    )

    def get_latest_price(key, trade_ts):
        prior_quotes = [
            (ts, price)
            for quote_key, ts, price in quotes
            if key and quote_key == key and ts <= trade_ts
        ]
        return max(prior_quotes)[1] if prior_quotes else None

    assert_same_rows(
        to_sorted_tuples(joined_df, "key", "at", "quote.price"),
        [(*trade, get_latest_price(*trade)) for trade in trades],
    )
    assert ("width_bucket" in get_physical_plan(joined_df)) == broadcast
