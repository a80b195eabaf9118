"""Document quality scoring by k-nearest-neighbour (kNN) voting in a latent semantic space.

Each text is represented as a bag of hashed terms: words, word shapes (case, digits and punctuation), repetitions and
length. Terms are TF-IDF weighted and projected onto the top singular vectors of the labelled texts. The labelled
vectors are broadcast and each task compares its documents against them in blocks, which avoids shuffling the text.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.arrays import sizes_to_offsets, sizes_to_group_ids
from lakewright.llm.sampling import sample_by_hash
from lakewright.llm.texts import (
    WordBatch,
    hash_values,
    flat_map_texts,
    map_texts_to_struct,
    select_texts,
)

# Column offset of each feature group in the term matrix, followed by the total column count.
_WORDS = 0
_SHAPES = 3584
_LENGTHS = 4062
_STUTTERS = 4094
_REPEATS = 4095
_TERMS = 4096

_CHAR_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
)
_BLOCK_ROWS = 128
_POWER_ITERATIONS = 3
_TIE_TOLERANCE = 1e-9


class KnnQualityModel(NamedTuple):
    """A projection matrix from terms to the latent space, with the unit vector and label of each training example."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_voters: int = 4096,
    dimensions: int = 64,
    seed: int = 0,
) -> KnnQualityModel:
    """Sample up to ``max_voters`` documents with a ``label`` of 0 or 1 and fit the latent space on them.

    Document frequencies are computed over all of ``docs``. Other label values, labels with no matching document and
    texts with no words are excluded. A document with both labels contributes one training example per label.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).filter(
        F.col("label").isin(0, 1)
    )
    sampled_labels = sample_by_hash(
        valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi"),
        "doc_id",
        max_voters,
        seed,
    )
    training_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    term_counts = map_texts_to_struct(
        _count_terms_sparse, "terms array<smallint>, counts array<int>", "text"
    )
    sample = training_docs.select("doc_id", "label", term_counts.alias("bag")).filter(
        "size(bag.terms) > 0"
    )
    deduplicated = (
        sample.groupBy("doc_id", "label")
        .agg(F.min("bag").alias("bag"))
        .select("doc_id", "label", "bag.*")
    )
    table = deduplicated.toArrow().sort_by(
        [("doc_id", "ascending"), ("label", "ascending")]
    )

    idf = _compute_idf(docs)
    projection = idf[:, None] * _compute_svd_basis(
        table, idf, min(dimensions, table.num_rows), seed
    )
    vectors = [_l2_normalize(block @ projection) for block in _iter_dense_blocks(table)]
    return KnnQualityModel(
        projection,
        np.concatenate(vectors or [np.empty((0, 0))]),
        table["label"].to_numpy(),
    )


def score_quality(
    docs: DataFrame, model: KnnQualityModel, neighbours: int = 9
) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the cosine-weighted mean label of its nearest training examples.

    Examples tied with the last of the ``neighbours`` are included. Null texts and texts with no words score 0. A text
    with no positive similarity to any example gets the mean of all labels, or 0.5 if the model has no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    prediction = map_texts_to_struct(
        lambda texts: _predict_scores(
            texts, KnnQualityModel(*broadcast_model.value), neighbours
        ),
        "score double",
        "text",
    )
    return select_texts(docs).select("doc_id", prediction["score"].alias("score"))


def count_terms(texts: Sequence[bytes]) -> np.ndarray:
    """Return the document-term count matrix for ``texts``."""
    words = WordBatch(texts)
    vocab, word_ids = words.vocabulary()
    joined_vocab = b" ".join(vocab)
    row_offsets = words.text_index * _TERMS
    normalized = joined_vocab.lower().translate(None, string.punctuation.encode())
    char_classes = np.frombuffer(joined_vocab.translate(_CHAR_SHAPE_TABLE), np.uint8)
    shapes = char_classes[np.diff(char_classes, prepend=-1) != 0].tobytes()

    flat_indices = []
    for forms, start, end in (
        (normalized, _WORDS, _SHAPES),
        (shapes, _SHAPES, _LENGTHS),
    ):
        term_ids = start + (hash_values(forms.split(b" ")) % (end - start)).astype(
            np.int64
        )
        flat_indices.append(row_offsets + term_ids[word_ids])
    flat_indices.append(
        row_offsets[1:][
            (word_ids[1:] == word_ids[:-1]) & (row_offsets[1:] == row_offsets[:-1])
        ]
        + _STUTTERS
    )
    flat_indices.append(row_offsets[words.in_repeated_triple(word_ids)] + _REPEATS)
    nonempty_rows = np.flatnonzero(words.counts)
    flat_indices.append(
        nonempty_rows * _TERMS
        + _LENGTHS
        + np.log2(words.counts[nonempty_rows]).astype(np.int64)
    )
    return np.bincount(
        np.concatenate(flat_indices), minlength=len(texts) * _TERMS
    ).reshape(-1, _TERMS)


def _count_terms_sparse(texts: Sequence[bytes]) -> dict[str, pa.Array]:
    counts = count_terms(texts)
    text_index, terms = np.nonzero(counts)
    offsets = sizes_to_offsets(np.bincount(text_index, minlength=len(texts))).astype(
        np.int32
    )
    columns = {"terms": terms, "counts": counts[text_index, terms]}
    return {
        name: pa.ListArray.from_arrays(offsets, values)
        for name, values in columns.items()
    }


def _compute_idf(docs: DataFrame) -> np.ndarray:
    def count_documents(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
        return {
            "term": np.arange(_TERMS),
            "documents": np.count_nonzero(count_terms(texts), axis=0),
        }

    partial_counts = flat_map_texts(
        select_texts(docs), count_documents, "term int, documents bigint"
    )
    doc_frequencies = np.zeros(_TERMS)
    for term, doc_count in partial_counts.groupBy("term").sum("documents").collect():
        doc_frequencies[term] = doc_count
    # Every text with at least one word has exactly one length term, so their sum is the number of such texts.
    return 1 + np.log(
        (1 + doc_frequencies[_LENGTHS:_STUTTERS].sum()) / (1 + doc_frequencies)
    )


def _iter_dense_blocks(term_counts: pa.Table) -> Iterator[np.ndarray]:
    """Yield the square-root-scaled term frequencies of the training examples in dense blocks of rows."""
    for batch in term_counts.to_batches(_BLOCK_ROWS):
        block = np.zeros((batch.num_rows, _TERMS), np.float32)
        rows = sizes_to_group_ids(batch["terms"].value_lengths().to_numpy())
        block[rows, batch["terms"].flatten().to_numpy()] = np.sqrt(
            batch["counts"].flatten().to_numpy()
        )
        yield block


def _compute_svd_basis(
    term_counts: pa.Table, idf: np.ndarray, dimensions: int, seed: int
) -> np.ndarray:
    """Compute an orthonormal basis for the top right singular vectors of the TF-IDF matrix by subspace iteration."""
    basis = np.random.default_rng(seed).standard_normal(
        (_TERMS, dimensions), np.float32
    )
    for _ in range(_POWER_ITERATIONS if dimensions else 0):
        tfidf_blocks = (
            _l2_normalize(block * idf.astype(np.float32))
            for block in _iter_dense_blocks(term_counts)
        )
        basis = np.linalg.qr(sum(block.T @ (block @ basis) for block in tfidf_blocks)).Q
    return basis


def _predict_scores(
    texts: Sequence[bytes], model: KnnQualityModel, neighbours: int
) -> dict[str, np.ndarray]:
    counts, labels = count_terms(texts), model.labels
    scores = np.full(len(texts), labels.mean() if len(labels) else 0.5)
    for start in range(0, len(texts) if len(labels) else 0, _BLOCK_ROWS):
        block = slice(start, start + _BLOCK_ROWS)
        kth_index = -min(neighbours, len(labels))
        similarities = (
            _l2_normalize(np.sqrt(counts[block]) @ model.projection) @ model.vectors.T
        )
        kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
        weights = np.where(
            similarities > np.maximum(kth_similarity - _TIE_TOLERANCE, 0),
            similarities,
            0,
        )
        totals = weights.sum(axis=1)
        np.divide(weights @ labels, totals, out=scores[block], where=totals > 0)
    return {"score": np.where(counts.any(axis=1), scores.round(9), 0)}


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
