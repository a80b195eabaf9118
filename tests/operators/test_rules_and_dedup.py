"""Tests for validation rules, deduplication and the cleansing pipeline that combines them."""

import pytest

from lakewright.loads.refinement import CleansingPipeline
from lakewright.operators import rules
from lakewright.operators.dedup import flag_latest, get_latest_per_key, get_mode_per_key
from tests.support.frames import create_df, get_physical_plan, to_sorted_tuples, values

RULES = rules.RuleSet(rules.required("no_id", "id"), rules.positive("bad_size", "size"))
ROWS = [
    ("a", 1, None),
    ("a", 1, "x"),
    ("a", 1, "x"),
    ("a", -9, "z"),
    ("b", None, "y"),
    (None, 0, "y"),
    ("c", 2, None),
]


@pytest.fixture
def rows(spark):
    return create_df(spark, "id string, size int, note string", ROWS)


def test_rule_set_reports_first_failure_and_all_failures(rows):
    failures_df = rows.select(
        RULES.first_failure().alias("first"), RULES.failures().alias("all")
    ).dropna()
    assert to_sorted_tuples(failures_df) == [
        ("bad_size", ["bad_size"]),
        ("bad_size", ["bad_size"]),
        ("no_id", ["no_id", "bad_size"]),
    ]


def test_rule_set_rejects_duplicate_names():
    with pytest.raises(ValueError):
        rules.RuleSet(rules.required("same", "a"), rules.required("same", "b"))


def test_pattern_rule_requires_full_match(spark):
    codes_df = create_df(spark, "code string", [("AB",), ("AB\n",), ("ABC",), (None,)])
    assert values(
        rules.RuleSet(rules.matches_pattern("bad", "code", "[A-Z]{2}")).keep(codes_df),
        "code",
    ) == ["AB"]


def test_latest_per_key_partially_deduplicates_before_shuffle(rows):
    latest_df = get_latest_per_key(rows, ["id"], ["size", "note"])
    assert to_sorted_tuples(latest_df) == [
        (None, 0, "y"),
        ("a", 1, "x"),
        ("b", None, "y"),
        ("c", 2, None),
    ]
    plan = get_physical_plan(latest_df)
    assert plan.index("Exchange") < plan.index("Partial")


@pytest.mark.parametrize("may_be_hot", [False, True])
def test_flag_latest_keeps_all_rows_and_flags_one_row_on_ties(rows, may_be_hot):
    flagged_df = flag_latest(rows, ["id"], ["size", "note"], "chosen", may_be_hot)
    assert flagged_df.count() == len(ROWS)
    assert to_sorted_tuples(
        flagged_df.filter("chosen").drop("chosen")
    ) == to_sorted_tuples(get_latest_per_key(rows, ["id"], ["size", "note"]))


def test_mode_ignores_nulls_and_breaks_ties_by_smallest_value(spark):
    states_df = create_df(
        spark,
        "id int, state string",
        [(1, None), (1, None), (1, "b"), (1, "a"), (2, None)],
    )
    assert to_sorted_tuples(get_mode_per_key(states_df, ["id"], "state")) == [(1, "a")]


def test_cleansing_pipeline_reconciles_row_counts(rows, warehouse):
    pipeline = CleansingPipeline("id", RULES, precedence=["size", "note"])
    table = warehouse.table("silver")
    counts = pipeline.rebuild(rows, table)
    assert counts == {
        "rows_in": 7,
        "dropped_no_id": 1,
        "dropped_bad_size": 2,
        "dropped_duplicate": 2,
        "rows_out": 2,
    }
    assert to_sorted_tuples(table.read(), "id", "note", "_quality_flag") == [
        ("a", "x", "passed"),
        ("c", None, "passed"),
    ]
    reasons = values(pipeline.explain(rows), "dropped_by")
    assert reasons == [
        None,
        None,
        "bad_size",
        "bad_size",
        "duplicate",
        "duplicate",
        "no_id",
    ]


def test_pick_prunes_lower_precedence_columns_before_shuffle(rows):
    pipeline = CleansingPipeline("id", RULES, precedence=["id", "size", "note"])
    projected_df = pipeline.pick(rows, ["size"])
    assert to_sorted_tuples(projected_df) == to_sorted_tuples(
        pipeline.refine(rows), "size"
    )
    assert "note" not in get_physical_plan(projected_df).partition("Exchange")[0]
