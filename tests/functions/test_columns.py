"""Tests for column functions on casting and formatting edge cases."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from functools import partial

import pytest
from pyspark.sql import functions as F

from lakewright.functions import masking, parsing, text, times
from lakewright.functions.documents import (
    JSON_OBJECT,
    has_key,
    is_json_object,
    extract_json_numbers,
    json_text,
    parse_json_document,
)
from lakewright.functions.numbers import finite_or_null, mean, ratio
from tests.support.frames import create_df, records, parse_utc, values

NOON = parse_utc("2024-02-29 12:00:00")


def member(extract):
    return lambda document: extract(parse_json_document(document, JSON_OBJECT)["a"])


# The phone numbers, addresses and social security numbers are synthetic test data.
TEXT_CASES = {
    "whole number": (
        parsing.to_whole_number,
        {
            " +007 ": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "1.0": None,
            "1\n": None,
            "\t1": None,
            "١": None,
        },
    ),
    "money": (
        parsing.to_money,
        {
            "1.005": Decimal("1.01"),
            "-1.005": Decimal("-1.01"),
            "1e3": None,
            ".5": None,
            "1,250": None,
            "9" * 17: None,
        },
    ),
    "date": (
        parsing.to_date,
        {
            "2024-02-29": NOON.date(),
            "2023-02-29": None,
            "2024-2-9": None,
            "0000-01-01": None,
        },
    ),
    "date in a pattern": (
        partial(parsing.to_date, pattern="MM/dd/yyyy"),
        {
            "02/29/2024": NOON.date(),
            "2/29/2024": None,
            "29/02/2024": None,
            "02/29/2024 ": None,
        },
    ),
    "timestamp": (
        parsing.to_timestamp,
        {
            "2024-02-29T12:00:00Z;\r": NOON,
            "2024-02-29 12:00:00.25": NOON + timedelta(seconds=0.25),
            "2024-02-29 12:00:00.1234567": None,
            "2024-02-29 12:00:00+01:00": None,
            "2024-02-29 24:00:00": None,
            "2024-02-29": None,
        },
    ),
    "timestamp with an offset": (
        partial(parsing.to_timestamp_in, pattern="yyyy-MM-dd'T'HH:mm:ssXXX"),
        {
            "2024-02-29T14:30:00+02:30": NOON,
            "2024-02-29T12:00:00Z": None,
            "2024-02-29T12:00:00+25:00": None,
        },
    ),
    "flag": (parsing.to_flag, {" y ": True, "Yes": False, "N": False, None: False}),
    "title": (
        text.title,
        {
            " IN  transit ": "In  Transit",
            "no-SHOW": "No-show",
            "éCOLE": "École",
            None: None,
        },
    ),
    "compact code": (text.compact_code, {"zz 12 ab": "ZZ12AB", "ß é": "ßé"}),
    "category": (
        partial(
            text.standardise,
            spellings={"Flat": "Apartment"},
            default="Other",
            ignore_case=True,
        ),
        {"FLAT": "Apartment", "flat ": "Other", None: "Other"},
    ),
    "code with a name": (
        partial(text.decode, names={"DE": "Germany"}),
        {"DE": "Germany", "de": "de", None: None},
    ),
    "phone": (
        partial(text.international_phone, home_country_code="999"),
        {
            "(055) 500-0001": "+999555000001",
            "00998 555 000001": "+998555000001",
            "998555000001": "+998555000001",
            "+0555000001": None,
            "000555000001": None,
            "112": None,
            "+" + "9" * 16: None,
        },
    ),
    "last four": (
        masking.last_four,
        {
            "000-12-3456": "*******3456",
            "1234": "****",
            "😀名前ab": "*名前ab",
            None: None,
        },
    ),
    "domain only": (
        masking.domain_only,
        {"a@b@mail.example": "***@mail.example", "nobody": "***", None: None},
    ),
    "json number": (
        lambda document: F.when(
            is_json_object(document), extract_json_numbers(document, ["a"])["n0"]
        ),
        {
            '{"a":1.5e1}': 15.0,
            '{"a":"1"}': None,
            '{"a":true}': None,
            '{"a":1} 2': None,
            '{"a":1': None,
            "[1]": None,
        },
    ),
    "json object": (
        is_json_object,
        {
            **dict.fromkeys(['\n {"a":1,"a":2} ', "{}"], True),
            **dict.fromkeys(
                [
                    '{"x":1},"y":2',
                    '{"x":1}]',
                    '{"x":1},"y"]',
                    '{"x":1},{}',
                    '{"x":"1',
                    "{'x':1}",
                ],
                False,
            ),
            **dict.fromkeys(['{"x":NaN}', '{"x":[1,]}', '"{}"', "", None], False),
        },
    ),
    "repeated json key": (
        member(json_text),
        {
            '{"a":1,"b":2,"a":"x"}': "x",
            '{"a":1,"a":null}': None,
            '{"a":1,"a":2}}]garbage': None,
        },
    ),
    "json key": (
        partial(has_key, key="a"),
        {
            '{"a":null}': True,
            r'{"\u0061":1}': True,
            '{"b":"a"}': False,
            '{"b":{"a":1}}': False,
            "{}": False,
        },
    ),
    "json text": (
        member(json_text),
        {
            '{"a":1.2e7}': "12000000",
            '{"a":3.0}': "3",
            '{"a":"1E3"}': "1E3",
            '{"a":5e-7}': "0.0000005",
            "{}": None,
        },
    ),
}


def apply(spark, column_func, data_type, inputs):
    df = create_df(spark, f"input {data_type}", [(value,) for value in inputs])
    return {
        row["input"]: row["output"]
        for row in records(df.withColumn("output", column_func(df["input"])))
    }


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("case", TEXT_CASES)
def test_text_functions(spark, case, ansi):
    column_func, expected = TEXT_CASES[case]
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        assert apply(spark, column_func, "string", expected) == expected
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_dates_and_time_buckets_use_utc_including_pre_epoch(spark):
    timestamps = [
        parse_utc("2025-03-01 00:30:00"),
        parse_utc("2025-03-09 05:45:00"),
        parse_utc("1969-12-31 23:59:59.5"),
    ]
    assert apply(spark, times.utc_date, "timestamp", timestamps) == {
        ts: ts.date() for ts in timestamps
    }
    assert apply(spark, times.utc_clock, "timestamp", timestamps) == {
        ts: ts.replace(tzinfo=None) for ts in timestamps
    }
    assert apply(spark, times.utc_month, "timestamp", timestamps[:1]) == {
        timestamps[0]: date(2025, 3, 1)
    }
    hourly_buckets = apply(
        spark,
        partial(times.bucket_start, width=timedelta(hours=1)),
        "timestamp",
        timestamps,
    )
    assert hourly_buckets == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }


def test_epoch_micros_round_trip():
    timestamp = datetime.fromisoformat("1900-01-01 03:00:00.000001+03:00")
    assert times.from_epoch_micros(times.to_epoch_micros(timestamp)) == timestamp


def test_ratio_rounds_exact_quotient_half_up(spark):
    rng = random.Random(1)
    just_below_midpoint = (10**17 // 200 - 1, 10**17)
    pairs = [(1, 200), (-1, 200), just_below_midpoint, (10**17, 1)]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(1, 4000)) for _ in range(300)]
    df = create_df(
        spark,
        "a decimal(38,2), b decimal(38,2)",
        [map(Decimal, pair) for pair in pairs],
    )
    for row in records(df.withColumn("ratio", ratio("a", "b", 2, precision=38))):
        exact = Fraction(row["a"]) / Fraction(row["b"]) * 100
        assert row["ratio"] * 100 == int(abs(exact) + Fraction(1, 2)) * (
            1 if exact > 0 else -1
        )


def test_mean_of_all_nulls_is_null(spark):
    assert values(
        create_df(spark, "a int", [(None,)]).agg(mean("a", 1).alias("mean")), "mean"
    ) == [None]


def test_non_finite_values_become_null(spark):
    df = create_df(
        spark, "a double", [(float("nan"),), (float("-inf"),), (1.5,), (None,)]
    )
    assert values(df.select(finite_or_null("a").alias("a")), "a") == [
        None,
        None,
        None,
        1.5,
    ]
