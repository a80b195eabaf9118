"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its character n-grams, prefixes, suffixes and lexicon membership. Learned transition weights
propagate context between neighbouring words, so a word shared by several languages is assigned the surrounding
language, while mid-sentence code-switching can still be detected.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.llm.arrays import sizes_to_offsets, find
from lakewright.llm.chains import Posterior, forward_backward
from lakewright.llm.sampling import balanced_sample
from lakewright.llm.texts import (
    SLICE_BYTES,
    WordBatch,
    hash_values,
    build_struct_lists,
    map_texts_to_struct,
    select_texts,
)
from lakewright.operators.layout import repartition_small_input

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>"
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_FEATURE_BITS = 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LONGEST_NGRAM, _LONGEST_AFFIX = 3, 4
_LEXICON_MIN_EXCERPTS = 3

# A training batch consists of synthetic code-switched chains, built from excerpt fragments in random languages.
_CHAINS_PER_BATCH = 48
_FRAGMENTS_PER_CHAIN = 4
_FRAGMENT_WORDS = (3, 48)
_LEARNING_RATE, _TRANSITION_RATE = 0.1, 0.5


class LanguageModel(NamedTuple):
    """CRF parameters. Model size depends on the number of languages and the training sample, not on corpus size."""

    languages: list[str]
    lexicon: np.ndarray
    listed_in: np.ndarray
    spelling_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray


def fit_language_model(
    docs: DataFrame,
    sample_size: int = 4000,
    excerpt_chars: int = 1000,
    steps_per_language: int = 12,
    seed: int = 0,
) -> LanguageModel:
    """Train a language identification model on the ``text`` and ``lang`` columns of ``docs``.

    Samples up to ``sample_size`` documents and takes one excerpt of ``excerpt_chars`` from each at a pseudo-random
    offset. Documents with no language label or no letters are ignored; if none remain, the model has no languages.
    """
    max_offset = F.greatest(F.length("text") - excerpt_chars, F.lit(0))
    excerpt = F.substring(
        "text",
        (F.pmod(F.xxhash64("text"), max_offset + 1) + 1).cast("int"),
        F.lit(excerpt_chars),
    )
    labelled = docs.select("doc_id", "lang", "text")
    sample = balanced_sample(
        labelled,
        "doc_id",
        "lang",
        excerpt.alias("excerpt"),
        sample_size,
        MAX_LANGUAGES,
        seed,
    )
    excerpts = defaultdict(list)
    for language, text in sample.collect():
        if text and any(map(str.isalpha, text)):
            excerpts[language].append(text.encode())
    return _train(
        excerpts, steps_per_language * len(excerpts), np.random.default_rng(seed)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row of ``docs`` from its full text.

    ``lang_pred`` is the language with the largest expected fraction of words, with ties broken by name, and
    ``score`` is that fraction. ``spans`` lists single-language spans as half-open code point ranges. If the text is
    null or has no letters, or the model has no languages, the result is ``und`` with score 0 and no spans.
    """
    predictions = select_texts(docs).select(
        "doc_id", _build_prediction_column(docs.sparkSession, model).alias("verdict")
    )
    return predictions.select("doc_id", "verdict.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Sequence[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` (default: all known) and scores at least ``min_score``."""
    languages = list(model.languages if wanted is None else wanted)
    predictions = repartition_small_input(docs).select(
        F.struct("*").alias("row"),
        _build_prediction_column(docs.sparkSession, model).alias("verdict"),
    )
    is_accepted = F.col("verdict.lang_pred").isin(languages) & (
        F.col("verdict.score") >= min_score
    )
    return predictions.filter(is_accepted).select("row.*")


class _WordFeatures:
    """Word features for a batch of texts, computed once per vocabulary entry."""

    def __init__(self, texts: Sequence[bytes], model: LanguageModel):
        self.words = WordBatch([text.lower() for text in texts], _SEPARATORS)
        vocab, token_ids = self.words.vocabulary()
        vocab_text = b" ".join([b"", *vocab, b""]).decode().lower()
        code_points = np.frombuffer(vocab_text.encode("utf-32-le"), np.uint32)
        space_indices = np.flatnonzero(code_points == ord(" "))
        has_letter = (
            np.diff(
                sizes_to_offsets(np.strings.isalpha(code_points.view("U1")))[
                    space_indices
                ]
            )
            > 0
        )

        self.word = np.flatnonzero(has_letter[token_ids])
        self.spelling, self.text_index = (
            token_ids[self.word],
            self.words.text_index[self.word],
        )
        self.features, feature_offsets = _hash_ngrams_and_affixes(code_points)
        self.feature_bounds = feature_offsets[space_indices]
        self.spelling_hashes = hash_values(vocab_text.encode().split())
        self.listed_in = np.zeros((len(vocab), len(model.languages)), np.float32)
        vocab_indices, lexicon_indices = find(model.lexicon, self.spelling_hashes)
        self.listed_in[vocab_indices] = model.listed_in[lexicon_indices]

    def posterior(self, model: LanguageModel, is_chain_start: np.ndarray) -> Posterior:
        scores = np.add.reduceat(
            model.spelling_weights.take(self.features, axis=0), self.feature_bounds[:-1]
        )
        scores = (scores + self.listed_in @ model.lexicon_weights).astype(np.float64)
        potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
        return forward_backward(
            potentials.take(self.spelling, axis=0),
            np.exp(model.transitions),
            is_chain_start,
        )


def _hash_ngrams_and_affixes(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed features of space-delimited words and each character's offset into the feature array.

    An affix is an n-gram that includes the space before or after its word.
    """
    size = len(code_points)
    max_length = _LONGEST_AFFIX + 1
    padded = np.pad(code_points, (0, max_length), constant_values=ord(" "))
    is_space = padded == ord(" ")
    features = np.empty((size, max_length), np.uint32)
    feature_mask = np.empty((size, max_length), bool)
    hashes = np.ones(size, np.uint32)
    within_word = np.arange(size) < size - 1
    counts = np.zeros(size, np.uint8)
    for offset in range(max_length):
        hashes = (hashes + padded[offset : offset + size]) * _HASH_MULTIPLIER
        is_affix = is_space[:size] | is_space[offset : offset + size]
        is_feature = within_word & (
            ~is_affix if offset == 0 else is_affix | (offset < _LONGEST_NGRAM)
        )
        features[:, offset], feature_mask[:, offset] = (
            hashes >> (32 - _FEATURE_BITS),
            is_feature,
        )
        counts += is_feature
        if offset:
            within_word &= ~is_space[offset : offset + size]
    return features[feature_mask], sizes_to_offsets(counts)


def _build_prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(tuple(model))
    # Memory per slice scales with the number of words times the number of languages.
    slice_bytes = 2 * SLICE_BYTES // max(len(model.languages), 4)
    return map_texts_to_struct(
        lambda texts: _predict_languages(texts, LanguageModel(*broadcast_model.value)),
        _RESULT_SCHEMA,
        "text",
        slice_bytes,
    )


def _predict_languages(
    texts: Sequence[bytes], model: LanguageModel
) -> dict[str, Sequence]:
    word_features = _WordFeatures(texts, model)
    num_texts = len(texts)
    if not model.languages or not len(word_features.word):
        return {
            "lang_pred": [UNDETERMINED] * num_texts,
            "score": np.zeros(num_texts),
            "spans": [[]] * num_texts,
        }
    words = word_features.words
    text_index = word_features.text_index
    languages = np.array(model.languages)
    is_text_start = np.diff(text_index, prepend=-1) != 0
    marginals = word_features.posterior(model, is_text_start).labels

    scores = np.zeros((num_texts, len(languages)))
    totals = np.add.reduceat(marginals, np.flatnonzero(is_text_start))
    scores[text_index[is_text_start]] = totals / totals.sum(axis=1, keepdims=True)
    labels = marginals.argmax(axis=1)
    span_starts = np.flatnonzero(is_text_start | (np.diff(labels, prepend=-1) != 0))
    span_ends = np.append(span_starts[1:], len(labels)) - 1
    span_text_index = text_index[span_starts]
    return {
        "lang_pred": np.where(
            scores.any(axis=1), languages[scores.argmax(axis=1)], UNDETERMINED
        ),
        "score": scores.max(axis=1).round(6),
        "spans": build_struct_lists(
            np.bincount(span_text_index, minlength=num_texts),
            lang=languages[labels[span_starts]],
            start=words.code_points(
                words.starts[word_features.word[span_starts]], span_text_index
            ),
            end=words.code_points(
                words.ends[word_features.word[span_ends]], span_text_index
            ),
        ),
    }


def _train(
    excerpts: Mapping[str, list[bytes]], num_steps: int, rng: np.random.Generator
) -> LanguageModel:
    """Maximise the conditional likelihood of synthetic code-switched chains with AdaGrad."""
    languages = sorted(excerpts)
    size = len(languages)
    pools = [excerpts[language] for language in languages]
    weights = [
        np.zeros((1 << _FEATURE_BITS, size), np.float32),
        np.zeros((size, size)),
        np.zeros((size, size)),
    ]
    model = _with_lexicon(
        LanguageModel(
            languages, np.empty(0, np.uint64), np.empty((0, size), bool), *weights
        ),
        pools,
    )
    accumulators = [np.ones_like(w) for w in weights]
    rates = (_LEARNING_RATE, _LEARNING_RATE, _TRANSITION_RATE)
    for _ in range(num_steps):
        labels = rng.integers(size, size=_CHAINS_PER_BATCH * _FRAGMENTS_PER_CHAIN)
        gradients = _compute_gradients(
            model, [_sample_fragment(pools[label], rng) for label in labels], labels
        )
        for weight, accumulator, gradient, rate in zip(
            weights, accumulators, gradients, rates
        ):
            accumulator += gradient**2
            weight += rate * gradient / np.sqrt(accumulator)
    return model


def _with_lexicon(
    model: LanguageModel, excerpts_by_language: Sequence[list[bytes]]
) -> LanguageModel:
    """Add a lexicon for each language, containing the words found in at least ``_LEXICON_MIN_EXCERPTS`` excerpts."""
    lexicons = []
    for excerpts in excerpts_by_language:
        word_features = _WordFeatures(excerpts, model)
        token_ids = np.unique(
            word_features.spelling * len(excerpts) + word_features.text_index
        ) // len(excerpts)
        hashes, doc_freqs = np.unique(
            word_features.spelling_hashes[token_ids], return_counts=True
        )
        lexicons.append(hashes[doc_freqs >= _LEXICON_MIN_EXCERPTS])
    if not lexicons:
        return model
    lexicon = np.unique(np.concatenate(lexicons))
    return model._replace(
        lexicon=lexicon,
        listed_in=np.column_stack([np.isin(lexicon, terms) for terms in lexicons]),
    )


def _sample_fragment(excerpts: Sequence[bytes], rng: np.random.Generator) -> bytes:
    words = excerpts[rng.integers(len(excerpts))].split()
    length = rng.integers(*_FRAGMENT_WORDS)
    start = rng.integers(max(len(words) - length, 0) + 1)
    return b" ".join(words[start : start + length])


def _compute_gradients(
    model: LanguageModel, fragments: Sequence[bytes], fragment_labels: np.ndarray
) -> list[np.ndarray]:
    """Compute the spelling, lexicon and transition weight gradients as observed minus expected feature counts."""
    word_features = _WordFeatures(fragments, model)
    if not len(word_features.word):
        return []
    is_chain_start = (
        np.diff(word_features.text_index // _FRAGMENTS_PER_CHAIN, prepend=-1) != 0
    )
    expected = word_features.posterior(model, is_chain_start)
    observed = np.eye(len(model.languages))[fragment_labels[word_features.text_index]]

    errors = np.zeros(word_features.listed_in.shape)
    np.add.at(errors, word_features.spelling, observed - expected.labels)
    feature_errors = np.repeat(errors.T, np.diff(word_features.feature_bounds), axis=1)
    spelling_grad = np.column_stack(
        [
            np.bincount(word_features.features, row, 1 << _FEATURE_BITS)
            for row in feature_errors
        ]
    )
    transition_counts = observed[:-1].T @ (observed[1:] * ~is_chain_start[1:, None])
    return [
        spelling_grad.astype(np.float32),
        word_features.listed_in.T @ errors,
        transition_counts - expected.moves,
    ]
