"""Tests for SimHash clustering against a brute-force pairwise comparison."""

import random
import re

import pytest
import xxhash

from lakewright.llm import queries
from lakewright.llm.components import connected_components
from lakewright.llm.simhash import drop_near_duplicates, find_near_duplicate_edges
from tests.llm.corpus import documents, make_prose, with_clashing_columns
from tests.support.frames import create_df, get_physical_plan, to_sorted_tuples, values


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, 1) if words else 0)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_pairs(hashes, max_distance):
    return [
        (a, b)
        for a in hashes
        for b in hashes
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    ]


@pytest.mark.parametrize(
    ("distance", "max_cell_rows"),
    [(3, 100_000), (3, 60), (0, 100), (1, 100), (4, 100_000)],
)
def test_edges_yield_same_components_as_brute_force(spark, distance, max_cell_rows):
    rng = random.Random(distance)
    hashes = {0, -1, -(2**63)}
    for walk_index in range(12):
        fingerprint = rng.getrandbits(64)
        for _ in range(40 if walk_index else 150):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64 if walk_index else 44), rng.randint(1, 5)
                )
            )
            hashes.add(fingerprint - 2**63)
    edges_df = find_near_duplicate_edges(
        create_df(spark, "fingerprint bigint", zip(hashes)), distance, max_cell_rows
    )
    expected = reference_connected_components(
        hashes, find_near_duplicate_pairs(dict(zip(hashes, hashes)), distance)
    )
    assert (
        reference_connected_components(hashes, to_sorted_tuples(edges_df)) == expected
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(0)
    chain = rng.sample(range(-200, 0), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 3000)),
        (7, 7),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    roots_df = connected_components(
        create_df(spark, "low bigint, high bigint", map(sorted, edges * 2))
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert to_sorted_tuples(roots_df) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_components_match_brute_force_on_edge_case_texts(
    spark, odd_corpus, odd_texts, as_if_large
):
    hash_by_text = {text: reference_simhash(text) for text in set(odd_texts.values())}
    hashes = {doc_id: hash_by_text[text] for doc_id, text in odd_texts.items()}
    components = reference_connected_components(
        hashes, find_near_duplicate_pairs(hashes, 3)
    )
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in hashes.items()
    )
    assert (
        to_sorted_tuples(queries.near_duplicate_components(spark, odd_corpus))
        == expected
    )


def test_dedup_keeps_one_full_row_per_component(spark):
    rng = random.Random(1)
    base_text = make_prose(rng, 3000)
    other_text = make_prose(rng, 3000)
    docs_df = with_clashing_columns(
        documents(
            spark,
            [base_text + " end", other_text, base_text.upper(), None, " ", base_text],
        )
    )
    deduped_df = drop_near_duplicates(docs_df.union(docs_df))
    assert deduped_df.dtypes == docs_df.dtypes and values(deduped_df, "doc_id") == [
        0,
        1,
        3,
    ]


def test_dedup_handles_unique_duplicate_and_null_ids_without_broadcast(
    spark, as_if_large
):
    text_a, text_b, text_c = (make_prose(random.Random(seed), 200) for seed in range(3))
    rows = [
        (1, text_a),
        (2, text_a),
        *[(3, text_b)] * 40,
        (4, text_b),
        (4, text_b),
        (None, text_c),
        (None, text_c),
        (5, text_c),
    ]
    deduped_df = drop_near_duplicates(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    assert to_sorted_tuples(deduped_df) == [(1, text_a), (3, text_b), (5, text_c)]


def test_texts_are_not_shuffled_when_dropped_ids_can_be_broadcast(spark):
    deduped_df = drop_near_duplicates(
        documents(spark, ["one text", "another text", "One text"])
    )
    assert "hashpartitioning" not in get_physical_plan(deduped_df) and values(
        deduped_df, "doc_id"
    ) == [0, 1]
