"""Text quality rules based on compression ratio.

Repeated lines and spam compress much better than prose, and encoded or random data much worse. Short texts compress
worse than long ones of the same kind, so the band of acceptable ratios depends on length. Fixed-size chunks are also
checked, since a text that is half spam and half noise can have the same overall ratio as prose.

Bands that cover all prose are too wide to catch menus and symbol padding, so the lower bound for each length is
raised to an outlier threshold fitted on the corpus texts of that length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewright.llm.arrays import sizes_to_group_ids
from lakewright.llm.texts import (
    WHITESPACE_BYTES,
    WordBatch,
    hash_values,
    map_texts_to_struct,
    select_texts,
)
from lakewright.session import staged

# (length in bytes, min ratio, max ratio), where ratio is compressed size / uncompressed size. The bands cover prose
# and source code at zstandard level 3, with a margin. The upper bounds are below the ratios of random Base64.
PROSE_BANDS = (
    (1, 0.45, 11.0),
    (64, 0.45, 1.30),
    (256, 0.33, 0.92),
    (512, 0.29, 0.81),
    (1024, 0.25, 0.75),
    (4096, 0.20, 0.68),
    (16384, 0.17, 0.64),
    (65536, 0.14, 0.62),
)
SYMBOLS = b"#*$%&|<>"

_COMPRESSION_LEVEL = 3
_UTF8_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, ratio double, "
    "lowest_ratio double, highest_ratio double, n_chunks bigint, repetitive_chunks bigint, "
    "incompressible_chunks bigint, length_class int, char_bytes int, family bigint"
)

# Texts are compared within these classes, since scripts with more bytes per character compress differently.
_CLASS_COLUMNS = ["length_class", "char_bytes"]
_CLASSES_PER_DOUBLING = 4
_STDDEVS_PER_IQR = 1.349
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting low-quality texts.

    Attributes:
        max_repeat_percent: maximum percentage of words in trigrams that occur more than once in the text.
        bands: (length, min ratio, max ratio) tuples; intermediate lengths are interpolated on a log scale.
        max_chunk_share: maximum fraction of chunks outside the band for ``chunk_bytes``. The last chunk is aligned
            to the end of the text and may overlap the previous one. Texts shorter than one chunk have no chunks.
        max_deviations: how far a ratio may fall below its class median, in standard deviations estimated from the
            interquartile range. If None, the bands are used as given and each row is evaluated independently.
        min_margin: minimum tolerance below the median, as a fraction of it, regardless of corpus variance.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[tuple[int, float, float]] = PROSE_BANDS
    chunk_bytes: int = 1024
    max_chunk_share: float = 0.3
    max_deviations: float | None = 3.0
    min_margin: float = 0.06

    def band(self, sizes: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum acceptable ratios for the given text sizes in bytes."""
        lengths, min_ratios, max_ratios = np.array(self.bands).T
        log_sizes = np.log(np.maximum(sizes, 1))
        return np.interp(log_sizes, np.log(lengths), min_ratios), np.interp(
            log_sizes, np.log(lengths), max_ratios
        )


def evaluate_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, full-text metrics, first rejection ``reason`` and ``kept`` flag.

    ``base_failed`` marks rows rejected by the word count rules alone. Values equal to a threshold pass. Null text is
    treated as empty, with zero counts and a null ratio. Duplicate rows are all evaluated but count once when fitting
    the bounds.
    """
    metrics = map_texts_to_struct(
        lambda texts: _compute_text_counts(texts)
        | _compute_compression_ratios(texts, rules),
        _METRICS_SCHEMA,
        "text",
    )
    too_short = F.col("n_words") < rules.min_words
    too_many_repeats = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    outlier_chunks = F.col("repetitive_chunks") + F.col("incompressible_chunks")
    reason = (
        F.when(too_short, "too short")
        .when(too_many_repeats, "repeated words")
        .when(F.col("ratio") < F.col("lowest_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("highest_ratio"), "incompressible")
        .when(
            outlier_chunks > rules.max_chunk_share * F.col("n_chunks"),
            "chunks out of band",
        )
    )
    doc_metrics = (
        select_texts(docs)
        .select("doc_id", metrics.alias("measures"))
        .select("doc_id", "measures.*")
    )
    doc_metrics = doc_metrics.withColumn("base_failed", too_short | too_many_repeats)
    if rules.max_deviations is not None:
        doc_metrics = _with_fitted_lower_bounds(staged(doc_metrics), rules)
    return doc_metrics.drop(*_CLASS_COLUMNS, "family").withColumns(
        {"reason": reason, "kept": reason.isNull()}
    )


def _with_fitted_lower_bounds(doc_metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Raise ``lowest_ratio`` using per-class quartiles of the texts that pass the word count rules.

    Each duplicate cluster (``family``) counts once so it cannot skew the bound. The margin is wider for classes with
    few clusters, whose quartiles are unreliable.
    """
    clusters = (
        doc_metrics.filter("NOT base_failed")
        .groupBy(*_CLASS_COLUMNS, "family")
        .agg(F.max("ratio").alias("ratio"))
    )
    histogram = clusters.groupBy(
        *_CLASS_COLUMNS, F.round("ratio", 3).alias("ratio")
    ).count()
    q1, median, q3 = (
        F.percentile("ratio", quantile, F.col("count"))
        for quantile in (0.25, 0.5, 0.75)
    )
    stddev = (q3 - q1) / _STDDEVS_PER_IQR
    margin = F.greatest(rules.max_deviations * stddev, rules.min_margin * median) * (
        1 + 2 / F.sqrt(F.sum("count"))
    )
    lower_bounds = histogram.groupBy(*_CLASS_COLUMNS).agg(
        (median - margin).alias("floor")
    )
    # Safe to broadcast: texts are under 2 ** 31 bytes and characters at most 4, giving at most about 500 classes.
    joined = doc_metrics.join(F.broadcast(lower_bounds), _CLASS_COLUMNS, "left")
    return joined.withColumn("lowest_ratio", F.greatest("lowest_ratio", "floor")).drop(
        "floor"
    )


def _compute_text_counts(texts: Sequence[bytes]) -> dict[str, Sequence]:
    words = WordBatch(texts)
    vocab, token_ids = words.vocabulary()
    is_repeated = words.in_repeated_triple(token_ids)
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip(WHITESPACE_BYTES)]
        for text in texts
    )
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITESPACE_BYTES + _UTF8_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": np.bincount(
            words.text_index[is_repeated], minlength=len(texts)
        ),
        "family": _compute_min_hashes(words, hash_values(vocab)[token_ids]),
    }


def _compute_min_hashes(words: WordBatch, hashes: np.ndarray) -> np.ndarray:
    """Compute each text's MinHash over word trigrams. Exact duplicates and most near-duplicates share the value."""
    starts = np.flatnonzero(words.text_index[:-2] == words.text_index[2:])
    trigram_hashes = (
        hashes[starts] * _HASH_MULTIPLIER + hashes[starts + 1]
    ) * _HASH_MULTIPLIER + hashes[starts + 2]
    min_hashes = np.full(len(words.counts), np.iinfo(np.int64).max)
    np.minimum.at(min_hashes, words.text_index[starts], trigram_hashes.view(np.int64))
    return min_hashes


def _compute_compression_ratios(
    texts: Sequence[bytes], rules: QualityRules
) -> dict[str, Sequence]:
    compress = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, write_content_size=False
    ).compress
    width = rules.chunk_bytes
    sizes = np.array([len(text) for text in texts])
    char_counts = np.array(
        [len(text.translate(None, _UTF8_CONTINUATION_BYTES)) for text in texts]
    )
    chunk_counts = np.where(sizes >= width, -(-sizes // width), 0)
    starts = (
        (text, min(i * width, len(text) - width))
        for text, n in zip(texts, chunk_counts)
        for i in range(n)
    )
    chunk_ratios = np.fromiter(
        (len(compress(text[start : start + width])) / width for text, start in starts),
        float,
    )
    (min_ratios, max_ratios), (min_chunk_ratio, max_chunk_ratio) = rules.band(
        sizes
    ), rules.band(width)
    return {
        "ratio": [len(compress(text)) / len(text) if text else None for text in texts],
        "lowest_ratio": min_ratios,
        "highest_ratio": max_ratios,
        "n_chunks": chunk_counts,
        "repetitive_chunks": np.bincount(
            sizes_to_group_ids(chunk_counts)[chunk_ratios < min_chunk_ratio],
            minlength=len(texts),
        ),
        "incompressible_chunks": np.bincount(
            sizes_to_group_ids(chunk_counts)[chunk_ratios > max_chunk_ratio],
            minlength=len(texts),
        ),
        "length_class": (_CLASSES_PER_DOUBLING * np.log2(np.maximum(sizes, 1))).astype(
            np.int32
        ),
        "char_bytes": np.rint(sizes / np.maximum(char_counts, 1)).astype(np.int32),
    }
