"""Tests for the text quality rules. The spam and noise samples are synthetic."""

import base64
import inspect
import random
import textwrap

from lakewright.llm import queries, sql
from lakewright.llm.compression_bands import QualityRules, evaluate_quality_rules
from tests.llm.corpus import documents, make_prose
from tests.support.frames import assert_matches_sql, records, to_sorted_tuples, values


def make_random_noise(rng, num_bytes):
    return " ".join(
        textwrap.wrap(base64.b64encode(rng.randbytes(num_bytes)).decode(), 30)
    )


def make_template_spam(num_urls):
    return " ".join(
        f"https://shop.example/very/cheap/offers/of/the/day?page={page}"
        for page in range(num_urls)
    )


def test_reports_rejection_reason_for_each_kind_of_low_quality_text(spark):
    rng = random.Random(0)
    expected_reasons = {
        make_prose(rng, 50): None,
        make_prose(rng, 50_000): None,
        inspect.getdoc(textwrap.TextWrapper): None,
        make_prose(rng, 49): "too short",
        None: "too short",
        "buy it now " * 30: "repeated words",
        make_template_spam(80): "repetitive",
        make_random_noise(rng, 3000): "incompressible",
        f"{make_template_spam(150)} {make_random_noise(rng, 6000)}": "chunks out of band",
        f"{make_prose(rng, 5000)} {make_random_noise(rng, 1500)}": None,
    }
    results = to_sorted_tuples(
        evaluate_quality_rules(documents(spark, expected_reasons)),
        "doc_id",
        "reason",
        "kept",
    )
    assert results == [
        (i, reason, reason is None)
        for i, reason in enumerate(expected_reasons.values())
    ]


def get_rejected_ids(spark, texts, **rules):
    return values(
        evaluate_quality_rules(documents(spark, texts), QualityRules(**rules)).filter(
            "NOT kept"
        ),
        "doc_id",
    )


def make_padded_text(rng, num_chars):
    return " ".join(f"{word}$$$$$$$$" for word in make_prose(rng, num_chars).split())[
        :num_chars
    ]


def test_adaptive_lower_bound_rejects_padded_text(spark):
    rng = random.Random(1)
    texts = [
        make_padded_text(rng, 1500),
        *(make_prose(rng, 300)[:1500] for _ in range(100)),
    ]
    assert (
        get_rejected_ids(spark, texts) == [0]
        and get_rejected_ids(spark, texts, max_deviations=None) == []
    )


def test_majority_of_exact_and_near_duplicates_does_not_shift_lower_bound(spark):
    rng = random.Random(2)
    spam = make_padded_text(rng, 1500)
    duplicates = [*[spam] * 150, *(f"{spam} {i}" for i in range(150))]
    assert get_rejected_ids(
        spark, [*duplicates, *(make_prose(rng, 300)[:1500] for _ in range(100))]
    ) == list(range(300))


def test_rare_script_is_not_rejected_by_dominant_script_bound(spark):
    rng = random.Random(3)
    cyrillic = make_prose(rng, 300)[:800].translate(
        str.maketrans("aeiouklmnprst", "аеиоуклмнпрст")
    )
    assert (
        get_rejected_ids(
            spark, [cyrillic, *(make_prose(rng, 300)[:1500] for _ in range(100))]
        )
        == []
    )


def test_compression_ratio_upper_bound_is_stricter_for_long_texts():
    (_, short_limit), (_, long_limit) = QualityRules().band(300), QualityRules().band(
        30_000
    )
    assert long_limit < 0.72 < short_limit


def test_counts_match_hand_computed_values(spark):
    (row,) = records(
        evaluate_quality_rules(
            documents(spark, ["a b é#\n \na b é#\n \na b é#\r\n<😀 x> a b"])
        )
    )
    counts = [
        row[name]
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ]
    assert counts == [12, 19, 5, 1, 9]


def test_counts_match_reference_sql(spark, odd_corpus):
    result = queries.compression_verdicts(spark, odd_corpus)
    assert_matches_sql(result, sql.WORD_AND_LINE_COUNTS, odd_corpus, result.columns[7:])
    assert result.filter("base_failed AND kept OR kept IS NULL").isEmpty()
