"""Tests for source mixing, using sort-based sampling and sequential budget allocation as references."""

import random
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from lakewright.llm import queries, sql
from lakewright.llm.mixing import (
    apply_mix,
    count_copies,
    assign_cyclic_weights,
    measure,
    plan_mix,
)
from lakewright.llm.sampling import draw
from tests.llm.corpus import DOCUMENTS_SCHEMA, with_clashing_columns
from tests.support.frames import (
    assert_matches_sql,
    create_df,
    get_physical_plan,
    records,
    to_sorted_tuples,
    values,
)

WEIGHTS_SCHEMA = "source string, weight double"


def test_thresholds_match_sorted_cutoffs_and_give_nested_samples(spark, as_if_large):
    rng, budgets = random.Random(0), (0.1, 0.35, 1.2)
    rows = [
        (i, rng.choice(["hot", "hot", "b", None]), rng.randrange(50))
        for i in range(20_000)
    ]
    sizes = create_df(spark, "doc_id bigint, source string, size bigint", rows)
    plan = plan_mix(
        sizes,
        create_df(spark, WEIGHTS_SCHEMA, [("hot", 1.0), ("b", 1.0), (None, 2.0)]),
        budgets,
    )
    prev_budget_copies = Counter()
    for budget in budgets:
        copies_df = count_copies(sizes, plan, budget).select(
            "row.*", "target", "copies"
        )
        sampled_sizes, targets, prev_row_copies = Counter(), {}, {}
        for _, doc_id, source, size, target, copies in to_sorted_tuples(
            copies_df, draw("doc_id", 0), "*"
        ):
            assert (
                prev_budget_copies[doc_id]
                <= copies
                <= prev_row_copies.get(source, copies)
            )
            prev_budget_copies[doc_id], prev_row_copies[source], targets[source] = (
                copies,
                copies,
                target,
            )
            sampled_sizes[source] += copies * size
        assert all(
            abs(sampled_sizes[source] - target) <= 25
            for source, target in targets.items()
        )
        assert (
            abs(sum(targets.values()) - budget * sum(size for _, _, size in rows))
            < 1e-6
        )


def test_mix_caps_upsampling_drops_unweighted_sources_and_preserves_schema(spark):
    sizes = {"small": [1], "large": [4] * 5, "unweighted": [2], "wordless": [0]}
    source_size_pairs = (
        (source, size) for source, doc_sizes in sizes.items() for size in doc_sizes
    )
    rows = [
        (i, "w " * size, None, source, None)
        for i, (source, size) in enumerate(source_size_pairs)
    ]
    docs = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    plan = plan_mix(
        measure(docs),
        create_df(
            spark, WEIGHTS_SCHEMA, [("small", 9.0), ("large", 1.0), ("wordless", 9.0)]
        ),
    )
    assert to_sorted_tuples(plan, "source", "target") == [
        ("large", 20),
        ("small", 3),
        ("unweighted", 0),
        ("wordless", 0),
    ]
    mixed_df = apply_mix(docs, plan)
    assert mixed_df.dtypes == docs.dtypes and values(mixed_df, "doc_id") == [
        0,
        0,
        0,
        1,
        2,
        3,
        4,
        5,
    ]
    assert "Exchange hash" not in get_physical_plan(mixed_df)


@pytest.mark.parametrize("budget", [1.0, 2.9, 4.0])
def test_targets_match_sequential_allocation_for_many_skewed_sources(
    spark, as_if_large, budget
):
    rng = random.Random(1)
    sizes = {
        source: int(10 * rng.paretovariate(1))
        for source in [*(f"host{i:04}" for i in range(5000)), None]
    }
    weights = dict(zip(sizes, cycle((5, 2, 1))))
    expected = {}
    remaining_budget = budget * sum(sizes.values())
    remaining_weight = sum(weights.values())
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        expected[source] = min(
            3 * sizes[source], remaining_budget * weights[source] / remaining_weight
        )
        remaining_budget = remaining_budget - expected[source]
        remaining_weight = remaining_weight - weights[source]

    rows = [(i, source, size) for i, (source, size) in enumerate(sizes.items())]
    docs = create_df(spark, "doc_id bigint, source string, size bigint", rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), [budget])
    assert dict(to_sorted_tuples(plan, "source", "target")) == pytest.approx(expected)


def test_edge_case_mix_meets_reference_sql_targets(spark, odd_corpus):
    mixed_df = queries.source_mix(spark, odd_corpus)
    assert_matches_sql(
        mixed_df, sql.SOURCE_TARGETS, odd_corpus, ["taken", "source", "copies"]
    )
    agg_exprs = (
        "abs(sum(taken) - max(target)) AS miss",
        "max(size) AS longest",
        "max(copies) AS copies",
    )
    for source_stats in records(
        mixed_df.groupBy("source").agg(*map(F.expr, agg_exprs))
    ):
        assert (
            source_stats["miss"] <= source_stats["longest"] / 2 + 1
            and source_stats["copies"] <= 3
        )
