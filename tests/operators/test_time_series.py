"""Tests that time-bucketed operators match a single pass over each key's full time series."""

import random
from datetime import date, timedelta
from itertools import groupby, zip_longest

import pytest
from pyspark.sql import functions as F

from lakewright.operators.history import (
    build_versions,
    count_daily_states,
    get_versions_as_of,
)
from lakewright.operators.rolling import (
    with_preceding_sums,
    with_trailing_sums,
    with_previous_row,
)
from lakewright.operators.sessions import merge_sessions, build_partial_sessions
from lakewright.operators.slicing import split_by_time
from tests.support.frames import (
    assert_same_rows,
    create_df,
    to_sorted_tuples,
    parse_utc,
    values,
)

START = parse_utc("1969-12-31 22:00")


def minute(offset):
    return START + timedelta(minutes=offset)


def make_random_series(choices):
    """Return ordered rows for two keys, each sampled at 120 of 400 minutes, plus a key with a single null value."""
    rng = random.Random(0)
    series = [
        (key, offset, rng.choice(choices))
        for key in "ab"
        for offset in sorted(rng.sample(range(400), 120))
    ]
    return [*series, ("c", 0, None)]


@pytest.mark.parametrize("span_minutes", [None, 1, 10, 10_000])
def test_versions_are_independent_of_bucket_size(spark, span_minutes):
    series = [
        (key, minute(offset), state)
        for key, offset, state in make_random_series(["x"] * 12 + ["y", None])
    ]
    expected = []
    for key, rows in groupby(series, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        for i, (run, next_run) in enumerate(zip_longest(runs, runs[1:])):
            prev_state = runs[i - 1][0][2] if i else None
            expected.append(
                (*run[0], i + 1, next_run and next_run[0][1], len(run), prev_state)
            )
    observations_df = create_df(spark, "key string, at timestamp, state string", series)
    versions_df = build_versions(
        observations_df,
        ["key"],
        "at",
        "state",
        span_minutes and timedelta(minutes=span_minutes),
    )
    assert_same_rows(to_sorted_tuples(versions_df), expected)
    if span_minutes:
        assert_same_rows(
            to_sorted_tuples(
                build_versions(
                    observations_df, ["key"], "at", "state", span=span_minutes
                )
            ),
            expected,
        )


def test_midnight_boundary_belongs_to_newer_version_and_next_day(spark):
    midnight = parse_utc("2025-01-03")
    history = [
        ("old", parse_utc("2025-01-01 12:00"), midnight),
        ("new", midnight, None),
    ]
    versions_df = create_df(
        spark, "state string, valid_from timestamp, valid_to timestamp", history
    )
    assert values(get_versions_as_of(versions_df, midnight), "state") == ["new"]
    days = [date(2025, 1, day) for day in (1, 2, 3)]
    expected = [(days[0], "old", 1, 1), (days[1], "old", 1, 0), (days[2], "new", 1, 1)]
    assert to_sorted_tuples(count_daily_states(versions_df, "state")) == expected


@pytest.mark.parametrize("reach", [1, 7, 1000])
def test_trailing_sums(spark, reach):
    series = [
        (key, offset - 200, value)
        for key, offset, value in make_random_series([0.1, 2.5, None] * 20 + [1e300])
    ]

    def window_sum(key, end):
        window_values = [
            value
            for row_key, ts, value in series
            if row_key == key and end - reach <= ts <= end and value
        ]
        return sum(window_values) if window_values else None

    df = create_df(spark, "key string, at bigint, value double", series)
    sums_df = with_trailing_sums(
        df, ["key"], F.col("at"), reach, {"total": F.col("value")}
    )
    assert_same_rows(
        to_sorted_tuples(sums_df),
        [(key, ts, value, window_sum(key, ts)) for key, ts, value in series],
    )


@pytest.mark.parametrize("block_rows", [None, 5, 12])
def test_preceding_sums_are_independent_of_block_size(spark, block_rows, as_if_large):
    series = make_random_series([1, 20, 300, None])

    def window_sum(key, end):
        return sum(
            [
                value or 0
                for row_key, ts, value in series
                if row_key == key and ts < end
            ][-5:]
        )

    df = create_df(spark, "key string, at bigint, value bigint", series)
    sums_df = with_preceding_sums(
        df, ["key"], "at", 5, {"total": F.col("value")}, block_rows
    )
    assert_same_rows(
        to_sorted_tuples(sums_df),
        [(key, ts, value, window_sum(key, ts)) for key, ts, value in series],
    )


def test_previous_row_is_limited_to_lookback_window(spark):
    series = [
        (key, minute(offset), offset) for key, offset, _ in make_random_series([0])
    ]
    expected = [
        (
            key,
            offset,
            prev_offset if key == prev_key and offset - prev_offset <= 3 else None,
        )
        for (prev_key, _, prev_offset), (key, _, offset) in zip(
            [(None, None, None), *series], series
        )
    ]
    df = create_df(spark, "key string, time timestamp, at int", series)
    lagged_df = with_previous_row(
        df,
        ["key"],
        "time",
        ["at"],
        reach=timedelta(minutes=3),
        span=timedelta(minutes=10),
    )
    assert_same_rows(
        to_sorted_tuples(lagged_df.selectExpr("key", "at", "previous.at AS earlier")),
        expected,
    )


def test_session_gap_threshold_is_inclusive(spark):
    gap, expected = timedelta(minutes=5), []
    events = [
        (key, minute(offset), 1)
        for key, offset, _ in make_random_series([0])
        for _copy in range(2)
    ]
    for key, ts, _ in events:
        if expected and expected[-1][0] == key and ts - expected[-1][2] <= gap:
            expected[-1] = (key, expected[-1][1], ts, expected[-1][3] + 1)
        else:
            expected.append((key, ts, ts, 1))
    partial_sessions_df = build_partial_sessions(
        create_df(spark, "key string, time timestamp, n int", events),
        "key",
        "time",
        gap,
        ["n"],
    )
    assert_same_rows(
        to_sorted_tuples(merge_sessions(partial_sessions_df, "key", gap, ["n"])),
        expected,
    )


def test_time_slices_contain_each_row_once_across_dst_fall_back(spark):
    timestamps = [
        None,
        *(
            parse_utc("2025-11-02 03:00") + timedelta(minutes=5 * step)
            for step in range(30)
        ),
    ]
    slices = [
        values(df, "at")
        for df in split_by_time(
            create_df(spark, "at timestamp", zip(timestamps)), "at", 6
        )
    ]
    assert (
        len(slices) == 6
        and [ts for time_slice in slices for ts in time_slice] == timestamps
    )
