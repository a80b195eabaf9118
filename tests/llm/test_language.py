"""Tests for language identification, using brute-force enumeration and held-out accuracy."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakewright.llm import queries
from lakewright.llm.chains import forward_backward
from lakewright.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    documents,
    make_prose,
    with_clashing_columns,
)
from tests.support.frames import create_df, records, to_sorted_tuples, values


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        (i, make_prose(rng, 60, lang), lang, None, None)
        for i, lang in enumerate(["aa"] * 40 + ["bb"] * 4)
    ]
    invalid_rows = [
        (100, None, "cc", None, None),
        (101, "123", "dd", None, None),
        (102, "word", None, None, None),
    ]
    return fit_language_model(
        with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows + invalid_rows))
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    potentials = rng.random((8, 3))
    transitions = rng.random((3, 3))
    chains = [range(0, 3), range(3, 4), range(4, 8)]
    marginals = np.zeros((8, 3))
    transition_counts = np.zeros((3, 3))
    for chain in chains:
        paths = np.array(list(product(range(3), repeat=len(chain))))
        weights = potentials[chain, paths].prod(axis=1) * transitions[
            paths[:, :-1], paths[:, 1:]
        ].prod(axis=1)
        for path, weight in zip(paths, weights / weights.sum()):
            marginals[chain, path] += weight
            np.add.at(transition_counts, (path[:-1], path[1:]), weight)
    posterior = forward_backward(
        potentials, transitions, np.isin(np.arange(8), [0, 3, 4])
    )
    assert np.allclose(posterior.labels, marginals) and np.allclose(
        posterior.moves, transition_counts
    )


def test_forward_backward_propagates_evidence_along_long_chain():
    potentials, stay_prob = np.ones((1000, 2)), 0.9995
    potentials[0] = [1, 0]
    posterior = forward_backward(
        potentials,
        np.array([[stay_prob, 1 - stay_prob], [1 - stay_prob, stay_prob]]),
        np.arange(1000) == 0,
    )
    assert np.allclose(
        posterior.labels[:, 0], (1 + (2 * stay_prob - 1) ** np.arange(1000)) / 2
    )


def test_detects_language_switch_at_exact_word_boundary(spark, model):
    rng = random.Random(1)
    first = "😀 " + make_prose(rng, 10, "bb")
    second = make_prose(rng, 30, "aa").upper()
    (prediction,) = records(
        identify_languages(documents(spark, [f"{first}, {second}!"]), model)
    )
    assert model.languages == ["aa", "bb"] and (np.diag(model.transitions) > 0).all()
    assert (prediction["lang_pred"], round(prediction["score"], 2)) == ("aa", 0.75)
    expected = [
        ("bb", 2, len(first)),
        ("aa", len(first) + 2, len(first) + 2 + len(second)),
    ]
    assert [tuple(span.values()) for span in prediction["spans"]] == expected


def test_long_text_is_scored_without_truncation(spark, model):
    rng = random.Random(2)
    text = (
        f"{make_prose(rng, 1000, 'aa')} " * 200
        + f"{make_prose(rng, 1000, 'bb')} " * 300
    )
    predictions = identify_languages(documents(spark, [text]), model)
    assert to_sorted_tuples(predictions, "lang_pred", F.round("score", 2)) == [
        ("bb", 0.6)
    ]


def test_filter_preserves_columns_and_duplicate_rows(spark, model):
    rng = random.Random(3)
    docs = with_clashing_columns(
        documents(
            spark, [make_prose(rng, 9, "aa"), make_prose(rng, 9, "bb"), None, "42"]
        )
    )
    filtered_df = filter_by_language(docs.union(docs), model)
    assert filtered_df.columns == docs.columns and values(filtered_df, "doc_id") == [
        0,
        0,
        1,
        1,
    ]
    assert values(filter_by_language(docs, model, wanted=["bb"]), "doc_id") == [1]


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, ["some words"], lang=None)
    assert to_sorted_tuples(identify_languages(docs, fit_language_model(docs))) == [
        (0, "und", 0.0, [])
    ]


def test_only_texts_without_letters_are_undetermined(spark, odd_corpus, odd_texts):
    predictions = records(queries.document_languages(spark, odd_corpus))
    assert sorted(row["doc_id"] for row in predictions) == sorted(odd_texts)
    for row in predictions:
        assert (row["lang_pred"] != "und") == any(
            map(str.isalpha, odd_texts[row["doc_id"]] or "")
        )
        assert 0 <= row["score"] <= 1


def test_identifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs = queries.read_table(spark, data_dir)
    masked_lang = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 'hidden', lang)")
    docs.withColumn("lang", masked_lang).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    held_out_df = (
        queries.document_languages(spark, str(tmp_path))
        .filter("held_out")
        .join(docs, "doc_id")
    )
    pairs = to_sorted_tuples(held_out_df, "lang_pred", "lang")
    assert (
        len(pairs) > 200
        and np.mean([predicted == expected for predicted, expected in pairs]) > 0.98
    )
