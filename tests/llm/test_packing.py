"""Tests for sequence packing, using the reference tokenizer, exhaustive search and round-trip checks."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from tokenizers import Tokenizer

from lakewright.llm import queries
from lakewright.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    solve_subset_sum,
    pack_chunks,
    plan_patterns,
)
from lakewright.llm.tokens import Encoder
from tests.llm.corpus import documents, make_prose
from tests.support.frames import create_df, records, to_sorted_tuples


def get_tokenizer_path(filename=queries.TOKENIZER_FILE):
    return f"{os.environ['TOKENIZER_DIR']}/{filename}"


def reference_token_ids(texts, filename=queries.TOKENIZER_FILE):
    encodings = Tokenizer.from_file(get_tokenizer_path(filename)).encode_batch(
        list(texts), add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *"ab1 .'\n\t\ré名😀\u0085  　\x1c\x00",
        "  ",
        " the",
        "'s",
        "'ll",
        "\n\n",
        "<|endoftext|>",
    ]
    encoder = Encoder(
        SimpleNamespace(value=Path(get_tokenizer_path(name)).read_text("utf-8"))
    )
    for texts in (
        [""],
        *(
            ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(2000)]
            for _ in "ab"
        ),
    ):
        ids, sizes = encoder.encode([text.encode() for text in texts])
        assert [
            token_ids.tolist() for token_ids in np.split(ids, np.cumsum(sizes)[:-1])
        ] == reference_token_ids(texts, name)


def test_subset_sum_matches_exhaustive_search():
    rng = random.Random(1)
    for _ in range(300):
        histogram = {
            length: rng.randrange(7)
            for length in sorted(rng.sample(range(1, 40), 4), reverse=True)
        }
        capacity, counts = rng.randrange(90), product(
            *(range(count + 1) for count in histogram.values())
        )
        subset = solve_subset_sum(histogram, capacity)
        assert subset <= Counter(histogram)
        assert sum(subset.elements()) == max(
            total
            for total in np.dot(list(counts), list(histogram))
            if total <= capacity
        )


def test_patterns_use_each_chunk_exactly_once_at_scale():
    rng = random.Random(2)
    histogram = {length: rng.randrange(1, 10**9) for length in range(1, 513)}
    used_counts = Counter()
    patterns = plan_patterns(histogram, 512)
    for chunk_counts, num_sequences in patterns:
        assert sum(length * count for length, count in chunk_counts.items()) <= 512
        used_counts.update(
            {length: count * num_sequences for length, count in chunk_counts.items()}
        )
    assert used_counts == histogram and len(patterns) < 4 * 512


def test_packing_round_trips_documents_regardless_of_partitioning(spark):
    rng = random.Random(3)
    texts = [
        None,
        "",
        *(make_prose(rng, rng.randrange(30)) for _ in range(60)),
        *["one length"] * 200,
    ]
    docs = documents(spark, texts)
    chunks = tokenize_and_chunk(
        docs.union(docs.filter("doc_id = 5")),
        get_tokenizer_path(),
        end_id=1,
        capacity=32,
    )
    packed_df = pack_chunks(chunks, capacity=32)
    assert to_sorted_tuples(
        pack_chunks(chunks.repartition(3), capacity=32)
    ) == to_sorted_tuples(packed_df)

    sequences = {
        row["sequence_id"]: row
        for row in records(assemble_sequences(packed_df, pad_id=7, capacity=32))
    }
    chunks_by_doc = defaultdict(list)
    for doc_id, _, length, seq_id, offset in to_sorted_tuples(
        packed_df, "doc_id", "start", "length", "sequence_id", "offset"
    ):
        ids, num_tokens = (
            np.frombuffer(sequences[seq_id]["ids"], "<u4").tolist(),
            sequences[seq_id]["tokens"],
        )
        assert (
            ids[num_tokens:] == [7] * (32 - num_tokens)
            and offset in sequences[seq_id]["offsets"]
        )
        chunks_by_doc[doc_id].append(ids[offset : offset + length])
    assert chunks_by_doc[5][::2] == chunks_by_doc[5][1::2]
    chunks_by_doc[5] = chunks_by_doc[5][::2]
    assert [sum(parts, []) for parts in chunks_by_doc.values()] == [
        [*ids, 1] for ids in reference_token_ids(t or "" for t in texts)
    ]


def test_rejects_chunk_larger_than_capacity(spark):
    with pytest.raises(ValueError):
        pack_chunks(
            create_df(spark, "doc_id bigint, start bigint, length bigint", [(1, 0, 9)]),
            capacity=8,
        )


def validate_and_count_sequence_tokens(chunks, texts):
    """Check that each token is in exactly one chunk and sequences have no gaps, then return token counts per sequence."""
    expected = {
        doc_id: [*ids, 1]
        for doc_id, ids in zip(
            texts, reference_token_ids(text or "" for text in texts.values())
        )
    }
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk["start"]):
        ids, start = expected[chunk["doc_id"]], chunk["start"]
        assert (start, chunk["doc_tokens"]) == (doc_offsets[chunk["doc_id"]], len(ids))
        assert chunk["ids_crc32"] == zlib.crc32(
            np.array(ids[start : start + chunk["length"]], "<u4")
        )
        doc_offsets[chunk["doc_id"]] += chunk["length"]
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == sequence_lengths[chunk["sequence_id"]]
        sequence_lengths[chunk["sequence_id"]] += chunk["length"]
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in expected.items()}
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= 2048
    )
    return sequence_lengths


def test_edge_case_packing_is_contiguous_and_near_optimal(spark, odd_corpus, odd_texts):
    chunks = records(queries.packed_pieces(spark, odd_corpus))
    sequence_lengths = validate_and_count_sequence_tokens(chunks, odd_texts)
    assert (
        len(sequence_lengths)
        <= bin_packing_lower_bound(
            np.array([chunk["length"] for chunk in chunks]), 2048
        )
        + 1
    )


def test_texts_over_half_capacity_are_split_to_reduce_padding(spark):
    rng = random.Random(4)
    words = "the of and to in is that it was for".split()
    duplicate_text, *other_texts = (
        " ".join(rng.choices(words, k=size))
        for size in (1100, 1500, 2047, 5300, *range(0, 400, 9))
    )
    texts = [*[duplicate_text] * 90, *other_texts, None]
    chunks = records(queries.build_packing_layout(documents(spark, texts)))
    sequence_lengths = validate_and_count_sequence_tokens(
        chunks, dict(enumerate(texts))
    )
    assert all(
        sequence_lengths[seq_id] >= 0.99 * 2048
        for seq_id in range(len(sequence_lengths) - 1)
    )
    assert all(
        chunk["length"] == chunk["doc_tokens"]
        for chunk in chunks
        if chunk["doc_tokens"] < 100
    )


def test_splitting_chunks_of_duplicate_rows_preserves_token_ids(spark):
    text = "the of and to in is that it was"
    chunks = tokenize_and_chunk(
        create_df(spark, "doc_id bigint, text string", [(None, text)] * 8),
        get_tokenizer_path(),
        1,
        16,
    )
    assert (
        assemble_sequences(pack_chunks(chunks, 16), pad_id=7, capacity=16).count() == 8
    )
    sequences = to_sorted_tuples(
        assemble_sequences(pack_chunks(chunks, 16, max_padding=0), 7, 16),
        "sequence_id",
        "ids",
    )
    assert (
        np.frombuffer(b"".join(ids for _, ids in sequences), "<u4").tolist()
        == [*reference_token_ids([text])[0], 1] * 8
    )


def test_padding_is_under_one_percent_on_sample_data(spark, data_dir):
    chunks = to_sorted_tuples(
        queries.packed_pieces(spark, data_dir), "sequence_id", "length"
    )
    assert sum(length for _, length in chunks) > 0.99 * 2048 * len(dict(chunks))


def bin_packing_lower_bound(lengths, capacity):
    """Return the Martello-Toth lower bound: without the chunks below a given length, gaps below that length stay empty."""
    adjusted_lengths = (
        np.where(lengths > capacity - gap, capacity, lengths)[lengths >= gap]
        for gap in range(capacity // 2)
    )
    return max(-(-sizes.sum() // capacity) for sizes in adjusted_lengths)
