"""Tests for pseudonym validity and exact round trips. All personal data and secrets are synthetic."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lakewright.llm import queries
from lakewright.llm.feistel import digit, permute
from lakewright.llm.pseudonyms import PII_FORMATS, dates, pseudonymise
from tests.llm.corpus import documents
from tests.support.frames import get_physical_plan, records, to_sorted_tuples

SECRET = b"a secret made up for the tests"

# Each entry pairs a PII type with equivalent representations of one value.
VALID_IDENTIFIERS = [
    ("card", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]),
    ("card", ["378282246310005", "3782 822463 10005"]),
    ("card", ["9792000000000003", "9792 0000 0000 0003"]),
    ("iban", ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"]),
    ("ssn", ["078-05-1120"]),
    ("ssn", ["667-01-0001"]),
    ("ipv4", ["192.0.20.255"]),
    ("phone", ["+1 (202) 555-0143", "1-202-555-0143", "+12025550143"]),
    ("phone", ["(202) 555-0143", "202.555.0143"]),
    ("phone", ["+44 20 7946 0958", "+442079460958"]),
    ("email", ["Ann.Lee7@mail.example", "ann.lee7@mail.example"]),
    ("date", ["2000-02-29", "2000/02/29"]),
    ("date", ["1900-01-01"]),
    ("date", ["31.12.2100"]),
]
INVALID_IDENTIFIERS = """4111111111111112 GB83WEST12345698765432 666-05-1120 078-00-1120 192.0.2.256 1.2.3.4.5 2001-02-29 1899-12-31
13/13/2020 x4111111111111111 41111111111111111111111 version 2.0 a@b +12 1234"""


def pseudonymise_texts(spark, texts, secret=SECRET, **options):
    return [
        row[1:]
        for row in to_sorted_tuples(
            pseudonymise(documents(spark, texts), secret, **options)
        )
    ]


def to_format_pattern(text):
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "0", text)))


def test_feistel_network_permutes_entire_domain(spark):
    id_col = F.col("id")
    digits = F.array(
        digit(id_col % 7, 7),
        digit(F.floor(id_col / 7) % 10, 10),
        digit(F.floor(id_col / 70), 3),
    )
    rows = to_sorted_tuples(
        spark.range(210).select(
            digits["value"], permute(digits, SECRET, F.lit("tweak")).alias("after")
        )
    )
    assert sorted(after for _, after in rows) == [before for before, _ in rows]
    assert sum(before == after for before, after in rows) < 10


def test_pseudonyms_are_valid_consistent_and_reversible(spark):
    texts = [
        f"😀 {value}, and ({value})."
        for _, variants in VALID_IDENTIFIERS
        for value in variants
    ]
    results = pseudonymise_texts(spark, texts)
    assert [
        text
        for text, _ in pseudonymise_texts(
            spark, [text for text, _ in results], restore=True
        )
    ] == texts
    assert not {text for text, _ in results} & {
        *texts,
        *(text for text, _ in pseudonymise_texts(spark, texts, SECRET + b"!")),
    }

    results_iter = iter(results)
    for kind, variants in VALID_IDENTIFIERS:
        normalised_pseudonyms = set()
        for value, (text, kinds) in zip(variants, results_iter):
            pseudonym = text[2 : 2 + len(value)]
            assert (text, kinds, to_format_pattern(pseudonym)) == (
                f"😀 {pseudonym}, and ({pseudonym}).",
                [kind] * 2,
                to_format_pattern(value),
            )
            normalised_pseudonyms.add(re.sub(r"\W", "", pseudonym).upper())
        (normalised,) = normalised_pseudonyms
        if kind == "card":
            assert (
                sum(
                    sum(divmod(int(char) << i % 2, 10))
                    for i, char in enumerate(reversed(normalised))
                )
                % 10
                == 0
            )
        if kind == "iban":
            assert (
                int(
                    "".join(
                        str(int(char, 36)) for char in normalised[4:] + normalised[:4]
                    )
                )
                % 97
                == 1
            )


def test_date_pseudonym_is_consistent_across_formats(spark):
    def get_pseudonymised_dates(original_date, patterns, **options):
        results = pseudonymise_texts(
            spark, [original_date.strftime(pattern) for pattern in patterns], **options
        )
        return {
            datetime.strptime(text, pattern)
            for (text, _), pattern in zip(results, patterns)
        }

    assert (
        len(
            get_pseudonymised_dates(
                date(1987, 3, 25),
                ["%Y-%m-%d", "%Y-%m-%dT00:00", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y"],
            )
        )
        == 1
    )
    assert (
        len(
            get_pseudonymised_dates(
                date(1987, 3, 4),
                ["%Y-%m-%d", "%d/%m/%Y"],
                formats={"date": dates(day_first=True)},
            )
        )
        == 1
    )


def test_detects_adjacent_identifiers_and_leaves_invalid_ones_unchanged(spark):
    adjacent_identifiers = "+1 (202) 555-0143 192.0.2.1 4111111111111111 a@mail.example 078-05-1120 2020-01-02"
    (_, kinds), *unchanged = pseudonymise_texts(
        spark, [adjacent_identifiers, INVALID_IDENTIFIERS, "", None]
    )
    assert kinds == ["phone", "ipv4", "card", "email", "ssn", "date"] and set(
        kinds
    ) < set(PII_FORMATS)
    assert unchanged == [(INVALID_IDENTIFIERS, []), ("", []), (None, [])]


def test_long_text_is_pseudonymised_without_truncation(spark):
    text = "1" * 200_000 + " 1.2" * 50_000 + " a." * 50_000 + " 078-05-1120" * 500
    ((result, kinds),) = pseudonymise_texts(spark, [text])
    assert (
        len(result) == len(text) and len(kinds) == 500 and "078-05-1120" not in result
    )


def test_rejects_short_secret(spark):
    with pytest.raises(ValueError):
        pseudonymise(documents(spark, []), b"short")


def test_edge_case_texts_change_only_when_pii_is_detected(spark, odd_corpus, odd_texts):
    result = queries.pseudonymised_documents(spark, odd_corpus)
    rows = records(result)
    assert len(rows) == len(odd_texts) and any(row["n_replaced"] for row in rows)
    for row in rows:
        original = odd_texts[row["doc_id"]]
        assert (row["text"] != original) == bool(row["kinds"]) and to_format_pattern(
            row["text"] or ""
        ) == to_format_pattern(original or "")
    assert not re.search("Python|Arrow", get_physical_plan(result))
