"""Tests for text batching and tokenization."""

import random

import numpy as np

from lakewright.llm.sampling import sample_by_hash
from lakewright.llm.texts import WordBatch, map_texts_to_struct
from tests.llm.corpus import documents
from tests.support.frames import to_sorted_tuples, values


def test_tokenization_matches_bytes_split():
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("aé😀 \n\t\x0b\x00 ", k=rng.randrange(9)))
        for _ in range(300)
    ]
    words = WordBatch([text.encode() for text in texts])
    vocabulary, token_ids = words.vocabulary()
    expected = [
        (i, word) for i, text in enumerate(texts) for word in text.encode().split()
    ]
    assert list(zip(words.text_index, vocabulary[token_ids])) == expected
    starts, ends = (
        words.code_points(offsets, words.text_index)
        for offsets in (words.starts, words.ends)
    )
    assert [
        (i, texts[i][start:end].encode())
        for i, start, end in zip(words.text_index, starts, ends)
    ] == expected


def test_repeated_trigrams_are_exact_when_packed_token_ids_would_overflow():
    words = WordBatch([b"a b c x a b c y b c"])
    vocab_size = 2**30
    repeated_mask = words.in_repeated_triple(
        np.array([1, 2, 3, 4, 1, 2, 3, 1 + 16, 2, 3]) + vocab_size - 18
    )
    assert repeated_mask.tolist() == [True] * 3 + [False] + [True] * 3 + [False] * 3


def test_batch_size_is_bounded_and_long_text_is_not_split(spark):
    def compute_sizes(texts):
        return {
            "size": list(map(len, texts)),
            "slice_size": [sum(map(len, texts))] * len(texts),
        }

    docs_df = documents(spark, ["abc", None, "defg", "x" * 50, "hi", "jk"]).coalesce(1)
    sizes_df = docs_df.select(
        "doc_id",
        map_texts_to_struct(compute_sizes, "size int, slice_size int", "text", 8).alias(
            "of"
        ),
    )
    assert to_sorted_tuples(sizes_df, "doc_id", "of.*") == [
        (0, 3, 7),
        (1, 0, 7),
        (2, 4, 7),
        (3, 50, 50),
        (4, 2, 4),
        (5, 2, 4),
    ]


def test_hash_sample_is_bounded_and_ignores_partitioning_and_duplicates(spark):
    df = spark.range(5000)
    sample = values(sample_by_hash(df, "id", 400), "id")
    assert (
        len(sample) == 400
        and values(sample_by_hash(df.repartition(3), "id", 400), "id") == sample
    )
    assert values(
        sample_by_hash(spark.range(5).union(spark.range(5)), "id", 10), "id"
    ) == list(range(5))
