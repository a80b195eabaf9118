"""Tests for passage deduplication, using brute-force n-gram counts as the reference."""

import random
from collections import Counter

import pytest

from lakewright.llm import queries, sql
from lakewright.llm.passages import remove_repeated_passages
from tests.llm.corpus import documents, make_prose
from tests.support.frames import (
    assert_matches_sql,
    create_df,
    records,
    to_sorted_tuples,
)


def brute_force_repeated_passages(texts, ngram_size):
    words_by_doc = [text.split() for text in texts]
    ngrams_by_doc = [
        [tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    seen = set()
    for doc_id, (words, ngrams) in enumerate(zip(words_by_doc, ngrams_by_doc)):
        repeated, removed = set(), set()
        for i, ngram in enumerate(ngrams):
            repeated.update(range(i, i + ngram_size) if counts[ngram] > 1 else ())
            removed.update(range(i, i + ngram_size) if ngram in seen else ())
            seen.add(ngram)
        yield doc_id, len(repeated), len(removed), [
            word for i, word in enumerate(words) if i not in removed
        ]


@pytest.mark.parametrize(
    ("anchor_words", "max_anchor_contexts"), [(3, 10_000), (4, 12)]
)
def test_passage_deduplication_matches_brute_force(
    spark, as_if_large, anchor_words, max_anchor_contexts
):
    rng = random.Random(0)
    base_words = make_prose(rng, 60).split()
    overlapping_texts = [
        " ".join(
            word
            for start in rng.choices(range(60), k=4)
            for word in base_words[start:][: rng.randint(6, 16)]
        )
        for _ in range(60)
    ]
    small_vocab_texts = [
        " ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(60)
    ]
    texts = [
        *overlapping_texts,
        *small_vocab_texts,
        "la " * 500,
        "la di " * 200,
        *overlapping_texts[:5] * 10,
    ]
    result = remove_repeated_passages(
        documents(spark, texts), 12, anchor_words, max_anchor_contexts
    )
    rows = to_sorted_tuples(result, "doc_id", "repeated_words", "removed_words", "text")
    assert [(*row[:3], row[3].split()) for row in rows] == list(
        brute_force_repeated_passages(texts, 12)
    )


def test_spans_with_mixed_whitespace_and_duplicate_ids(spark):
    first_text = "é a b c d e"
    later_text = "😀 x\ta  b\nc d \n y a b"
    rows = [
        (2, later_text),
        (1, first_text),
        (1, first_text),
        (1, "p q r"),
        (None, first_text),
        (3, None),
    ]
    result = records(
        remove_repeated_passages(
            create_df(spark, "doc_id bigint, text string", rows), 3, 2
        ).orderBy("doc_id")
    )
    assert Counter(row["text"] for row in result) == {
        first_text: 3,
        "p q r": 1,
        "😀 x\ty a b": 1,
        None: 1,
    }
    assert result[4]["removed"] == result[4]["repeated"] == [{"start": 4, "end": 12}]
    assert [row["repeated"] for row in result[:4]].count([{"start": 2, "end": 9}]) == 2


def test_edge_case_word_counts_match_reference_sql(spark, odd_corpus):
    result = queries.deduplicated_passages(spark, odd_corpus)
    assert_matches_sql(
        result, sql.REPEATED_PASSAGE_WORDS, odd_corpus, ["repeated", "removed", "text"]
    )
