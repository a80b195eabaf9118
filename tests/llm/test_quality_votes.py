"""Tests for kNN quality scoring, using brute-force neighbour search and held-out accuracy."""

import random

import numpy as np
from pyspark.sql import functions as F

from lakewright.llm import queries
from lakewright.llm.quality_votes import fit_quality_model, score_quality, count_terms
from tests.llm.corpus import documents, make_prose, with_clashing_columns
from tests.support.frames import create_df, records, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, label int"


def test_scores_match_brute_force_weighted_knn(spark):
    rng = random.Random(0)
    texts = [
        make_prose(rng, rng.randint(5, 80), rng.choice(["aa", "bb"]))
        for _ in range(200)
    ]
    docs = documents(spark, texts)
    labels = create_df(
        spark, LABELS_SCHEMA, [(i, rng.randint(0, 1)) for i in range(150)]
    )
    model = fit_quality_model(
        with_clashing_columns(docs), labels, max_voters=100, dimensions=8
    )
    assert model.vectors.shape == (100, 8)
    for doc_id, score in to_sorted_tuples(score_quality(docs, model, neighbours=5)):
        vector = np.sqrt(count_terms([texts[doc_id].encode()])[0]) @ model.projection
        nearest = sorted(
            zip(model.vectors @ vector / np.linalg.norm(vector), model.labels)
        )[-5:]
        assert (
            abs(
                score
                - sum(cosine * label for cosine, label in nearest) / sum(dict(nearest))
            )
            < 1e-8
        )


def test_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    docs = documents(spark, ["the same words"] * 6 + [None, " "])
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(0, 1), (0, 1), (1, 1), (2, 1), (3, 0), (4, None), (5, 7), (6, 1), (99, 0)],
    )
    scores = to_sorted_tuples(
        score_quality(docs, fit_quality_model(docs.union(docs), labels), neighbours=1)
    )
    assert scores == [*((i, 0.75) for i in range(6)), (6, 0), (7, 0)]


def test_non_empty_text_gets_neutral_score_without_training_labels(spark):
    docs = documents(spark, ["some words", ""])
    assert to_sorted_tuples(
        score_quality(
            docs, fit_quality_model(docs, create_df(spark, LABELS_SCHEMA, []))
        )
    ) == [(0, 0.5), (1, 0)]


def test_scores_every_edge_case_text(spark, odd_corpus, odd_texts):
    rows = records(queries.document_quality(spark, odd_corpus))
    assert sorted(row["doc_id"] for row in rows) == sorted(odd_texts)
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    assert len({(odd_texts[row["doc_id"]], row["score"]) for row in rows}) == len(
        set(odd_texts.values())
    )


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    labels = queries.read_table(spark, data_dir, "labels")
    flipped_quality = F.expr("IF(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality)")
    labels.withColumn("quality", flipped_quality).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    held_out_df = (
        queries.document_quality(spark, str(tmp_path))
        .filter("held_out")
        .join(labels, "doc_id")
    )
    low_quality, high_quality = to_sorted_tuples(
        held_out_df.groupBy("quality").agg(F.avg("predicted"))
    )
    assert low_quality[1] < 0.15 and high_quality[1] > 0.95
