"""Remove repeated passages using a sparse suffix array.

Only about one suffix in twenty is kept: those at minimisers, which are the same for identical passages at any position.
Suffixes are first shuffled as hashes. Most have a unique anchor, and most of the rest have an exact duplicate context,
which hashes alone can detect. Words are fetched only for the distinct contexts around a shared anchor; these are
sorted, compared with their neighbours and extended in both directions. See ``suffixes`` for the terminology.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakewright.functions.times import floor_to_multiple
from lakewright.llm.arrays import (
    sizes_to_offsets,
    merge_spans,
    sizes_to_group_ids,
    places,
)
from lakewright.llm.suffixes import choose_suffixes, find_shared_windows
from lakewright.llm.texts import (
    WordBatch,
    build_binary_array,
    hash_values,
    build_struct_lists,
    flat_map_texts,
    map_texts_to_struct,
    select_texts,
)
from lakewright.operators.joins import lookup_join
from lakewright.operators.skew import get_shuffle_partitions
from lakewright.session import staged

# The text hash distinguishes rows that share an id.
_DOCUMENT_KEYS = ["doc_id", "text_hash"]
_CONTEXT_COLUMNS = [*_DOCUMENT_KEYS, "start", "lead", "length"]
_SPAN_COLUMNS = [*_DOCUMENT_KEYS, "start", "length", "removed"]
_RESULT_SCHEMA = (
    "repeated_words bigint, removed_words bigint, repeated array<struct<start: bigint, end: bigint>>, "
    "removed array<struct<start: bigint, end: bigint>>, text string"
)
_WORD_HASH_BYTES = 4
_CONTEXTS_PER_SORT = 20_000
# Hot keys affect only the join strategy, so a sample of the suffixes is enough to detect them.
_HOT_KEY_SAMPLE_FRACTION = 0.02
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 10,
    max_anchor_contexts: int = 256,
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that has an earlier occurrence.

    An occurrence is earlier if it is in a document with a smaller id, or at a lower offset in the same text. Words must
    match exactly, but whitespace may differ. ``anchor_words`` and ``max_anchor_contexts`` do not affect the result; an
    anchor with more distinct contexts than that limit is lengthened, up to a full window, to avoid task skew.

    Returns one row per row of ``docs``: ``doc_id``; ``repeated_words`` and the ``repeated`` spans, which include first
    occurrences; ``removed_words`` and the ``removed`` spans; and the remaining ``text``. Spans are end-exclusive code
    point offsets into the original text. Null texts, short texts and rows with a null id are left unchanged. Rows with
    the same id and text count as one document.
    """
    if not 0 < anchor_words <= min_words:
        raise ValueError("An anchor needs from 1 to min_words words")
    texts = select_texts(docs).withColumn("text_hash", F.hash("text"))
    with _enable_shuffle_cleanup(docs.sparkSession):
        spans = _find_repeated_spans(
            texts.filter("doc_id IS NOT NULL"),
            min_words,
            anchor_words,
            max_anchor_contexts,
        )
    doc_spans_df = spans.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(F.struct("start", "length", "removed")).alias("spans")
    )
    result_struct = map_texts_to_struct(
        _remove_spans,
        _RESULT_SCHEMA,
        F.when(F.isnotnull("spans"), F.col("text")),
        spans=F.col("spans"),
    )
    result_df = texts.join(doc_spans_df, _DOCUMENT_KEYS, "left").select(
        "doc_id", "text", result_struct.alias("cut")
    )
    metric_columns = (
        f"cut.{name}"
        for name in ("repeated_words", "removed_words", "repeated", "removed")
    )
    return result_df.select(
        "doc_id", *metric_columns, F.coalesce("cut.text", "text").alias("text")
    )


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each step. This is safe because each result is materialized."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _find_repeated_spans(
    texts: DataFrame, min_words: int, anchor_words: int, max_anchor_contexts: int
) -> DataFrame:
    """Return possibly overlapping word spans that together cover every repeated window."""
    extracted_df = staged(_extract_suffixes(texts, min_words, anchor_words))
    suffixes = extracted_df.filter("removed IS NULL").drop("removed")
    intra_doc_spans = extracted_df.filter("removed IS NOT NULL")
    candidate_suffixes = staged(_filter_shared_anchors(suffixes).drop("sharing"))
    distinct_contexts, duplicate_spans = _deduplicate_contexts(candidate_suffixes)

    contexts = staged(
        _with_word_hashes(texts, _filter_shared_anchors(distinct_contexts))
    )
    span_dfs = [intra_doc_spans, duplicate_spans]
    is_hot_anchor = F.col("sharing") > max_anchor_contexts
    for windows_per_split in (math.isqrt(min_words), 1):
        span_dfs.append(_extend_matches(contexts.filter(~is_hot_anchor), min_words))
        if contexts.filter(is_hot_anchor).isEmpty():
            break
        distinct_contexts, duplicate_spans = _deduplicate_contexts(
            _split_contexts(
                contexts.filter(is_hot_anchor), min_words, windows_per_split
            )
        )
        span_dfs.append(duplicate_spans)
        if windows_per_split == 1:
            break
        contexts = staged(_filter_shared_anchors(distinct_contexts))
    return reduce(DataFrame.union, (spans.select(*_SPAN_COLUMNS) for spans in span_dfs))


def _hash_words(words: WordBatch) -> np.ndarray:
    vocabulary, word_ids = words.vocabulary()
    return hash_values(vocabulary)[word_ids]


def _extract_suffixes(texts: DataFrame, min_words: int, anchor_words: int) -> DataFrame:
    """Return each text's suffixes (``removed`` is null) and resolved spans for contexts repeated within that text.

    Deduplicating locally prevents a text that repeats one word a million times from shuffling a million suffixes.
    """

    def extract_batch(batch_texts: Sequence[bytes]) -> dict[str, Sequence]:
        words = WordBatch(batch_texts)
        suffixes = choose_suffixes(
            _hash_words(words), words.text_index, min_words, anchor_words
        )
        dedup_keys = suffixes.context + words.text_index[suffixes.start]
        _, first_indices, group_ids, counts = np.unique(
            dedup_keys, return_index=True, return_inverse=True, return_counts=True
        )
        is_duplicate = first_indices[group_ids] != np.arange(len(group_ids))
        tables = [
            pa.table(
                {
                    name: values[~is_duplicate]
                    for name, values in suffixes._asdict().items()
                }
            )
        ]
        for is_removed, mask in ((False, counts[group_ids] > 1), (True, is_duplicate)):
            start, end = merge_spans(
                suffixes.start[mask], (suffixes.start + suffixes.length)[mask]
            )
            tables.append(
                pa.table(
                    {
                        "start": start,
                        "length": end - start,
                        "removed": np.full(len(start), is_removed),
                    }
                )
            )
        rows = pa.concat_tables(tables, promote_options="default")
        start = rows["start"].to_numpy()
        text_positions = {
            "text_index": words.text_index[start],
            "start": start - words.bounds[words.text_index[start]],
        }
        return {
            name: rows[name].combine_chunks() for name in rows.column_names
        } | text_positions

    output_schema = "start int, lead int, length int, anchor bigint, context bigint, removed boolean"
    return flat_map_texts(texts, extract_batch, output_schema, keep=_DOCUMENT_KEYS)


def _filter_shared_anchors(suffixes: DataFrame) -> DataFrame:
    """Keep suffixes whose anchor occurs more than once, adding the occurrence count as ``sharing``."""
    anchor_counts_df = staged(
        suffixes.groupBy("anchor")
        .agg(F.count("*").alias("sharing"))
        .filter("sharing > 1")
    )
    return lookup_join(
        suffixes,
        anchor_counts_df,
        ["anchor"],
        "inner",
        suffixes.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0),
    )


def _deduplicate_contexts(suffixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the first suffix per distinct context, and a span for every suffix whose context occurs elsewhere."""
    keys = ["anchor", "context"]
    position = F.struct(*_CONTEXT_COLUMNS)
    has_duplicates = (F.min(position) != F.max(position)).alias("copied")
    word_aggs = (
        [F.any_value("words").alias("words")] if "words" in suffixes.columns else []
    )
    contexts = staged(
        suffixes.groupBy(*keys).agg(
            F.min(position).alias("first"), has_duplicates, *word_aggs
        )
    )
    occurrences_df = suffixes.select(*keys, *_CONTEXT_COLUMNS)
    repeated_df = contexts.filter("copied").select(*keys, "first")
    duplicates_df = lookup_join(
        occurrences_df,
        repeated_df,
        keys,
        "inner",
        occurrences_df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0),
    )
    return contexts.select("first.*", "*").drop("first"), duplicates_df.withColumn(
        "removed", position != F.col("first")
    )


def _with_word_hashes(texts: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add a ``words`` column holding a four-byte hash for each word of the context."""
    fields = ("start", "lead", "length", "anchor", "sharing")

    def hash_context_words(
        batch_texts: Sequence[bytes], wanted: pa.ListArray
    ) -> dict[str, Sequence]:
        words = WordBatch(batch_texts)
        text_index = sizes_to_group_ids(wanted.value_lengths().to_numpy())
        columns = {name: wanted.flatten().field(name).to_numpy() for name in fields}
        starts = words.bounds[text_index] + columns["start"]
        length = columns["length"]
        hashes = _hash_words(words).astype(np.uint32)[
            np.repeat(starts, length) + places(length)
        ]
        return {
            "text_index": text_index,
            **columns,
            "words": build_binary_array(
                hashes, sizes_to_offsets(length) * _WORD_HASH_BYTES
            ),
        }

    doc_contexts_df = suffixes.groupBy(*_DOCUMENT_KEYS).agg(
        F.collect_list(F.struct(*fields)).alias("wanted")
    )
    output_schema = (
        "start int, lead int, length int, anchor bigint, sharing bigint, words binary"
    )
    return flat_map_texts(
        texts.join(doc_contexts_df, _DOCUMENT_KEYS),
        hash_context_words,
        output_schema,
        keep=_DOCUMENT_KEYS,
        further=["wanted"],
    )


def _extend_matches(contexts: DataFrame, min_words: int) -> DataFrame:
    """Return the span each context shares with others that have its anchor, and the span shared with earlier ones."""

    def extend_bucket(group: pa.Table) -> pa.Table:
        rows = group.sort_by([(name, "ascending") for name in _CONTEXT_COLUMNS])
        start, lead, length = (
            rows[name].to_numpy() for name in ("start", "lead", "length")
        )
        word_hashes = np.frombuffer(b"".join(rows["words"].to_numpy()), np.uint32)
        spans = []
        for is_removed, window_mask in zip(
            (False, True), find_shared_windows(word_hashes, lead, length, min_words)
        ):
            max_lead = window_mask.shape[1] - 1 - window_mask[:, ::-1].argmax(axis=1)
            min_lead = window_mask.argmax(axis=1)
            columns = {
                "start": (start + lead - max_lead).astype(np.int32),
                "length": (max_lead - min_lead + min_words).astype(np.int32),
                "removed": np.full(len(start), is_removed),
            }
            spans.append(
                pa.table(
                    {name: rows[name] for name in _DOCUMENT_KEYS} | columns
                ).filter(window_mask.any(axis=1))
            )
        return pa.concat_tables(spans)

    num_buckets = max(
        contexts.count() // _CONTEXTS_PER_SORT, 4 * get_shuffle_partitions(contexts)
    )
    output_schema = (
        contexts.withColumn("removed", F.lit(None).cast("boolean"))
        .select(*_SPAN_COLUMNS)
        .schema
    )
    bucketed_df = contexts.select(
        F.pmod("anchor", F.lit(num_buckets)).alias("sort"), *_CONTEXT_COLUMNS, "words"
    )
    return (
        bucketed_df.distinct()
        .groupBy("sort")
        .applyInArrow(extend_bucket, output_schema)
    )


def _split_contexts(
    contexts: DataFrame, min_words: int, windows_per_split: int
) -> DataFrame:
    """Split contexts into groups of ``windows_per_split`` windows, each anchored on the longer run its windows share.

    Split points are at fixed offsets from the old anchor, so identical windows still get the same anchor. Around a
    frequent line the new anchors differ, and within a frequent passage the splits are exact duplicates.
    """

    def slice_words(words_before_anchor: Column, count: Column) -> Column:
        return F.substring(
            "words",
            (F.col("lead") - words_before_anchor) * _WORD_HASH_BYTES + 1,
            count * _WORD_HASH_BYTES,
        )

    min_lead = F.col("lead") + min_words - F.col("length")
    split_offset = F.col("cut")
    split_df = contexts.withColumn(
        "cut",
        F.explode(
            F.sequence(
                floor_to_multiple(min_lead, windows_per_split),
                "lead",
                F.lit(windows_per_split),
            )
        ),
    )
    lead = F.least("lead", split_offset + windows_per_split - 1)
    length = lead - F.greatest(min_lead, split_offset) + min_words
    return split_df.select(
        *_DOCUMENT_KEYS,
        (F.col("start") + F.col("lead") - lead).alias("start"),
        lead.alias("lead"),
        length.alias("length"),
        F.xxhash64(
            split_offset,
            slice_words(split_offset, F.lit(min_words - windows_per_split + 1)),
        ).alias("anchor"),
        slice_words(lead, length).alias("words"),
    ).withColumn("context", F.xxhash64("words"))


def _remove_spans(texts: Sequence[bytes], spans: pa.ListArray) -> dict[str, Sequence]:
    """Merge each text's spans and delete those flagged ``removed``, along with their trailing whitespace."""
    words = WordBatch(texts)
    flat_spans = spans.flatten()
    starts = (
        words.bounds[sizes_to_group_ids(spans.value_lengths().fill_null(0).to_numpy())]
        + flat_spans.field("start").to_numpy()
    )
    ends = starts + flat_spans.field("length").to_numpy()
    is_removed = flat_spans.field("removed").to_numpy(zero_copy_only=False)
    merged_spans = {
        "repeated": merge_spans(starts, ends),
        "removed": merge_spans(starts[is_removed], ends[is_removed]),
    }

    result = {}
    for name, (start, end) in merged_spans.items():
        text_index = words.text_index[start]
        result[f"{name}_words"] = np.bincount(
            text_index, end - start, len(texts)
        ).astype(np.int64)
        result[name] = build_struct_lists(
            np.bincount(text_index, minlength=len(texts)),
            start=words.code_points(words.starts[start], text_index),
            end=words.code_points(words.ends[end - 1], text_index),
        )
    removal_offsets_by_text: dict[int, list[int]] = {}
    for start, end in zip(*merged_spans["removed"]):
        removal_offsets_by_text.setdefault(words.text_index[start], []).extend(
            [words.starts[start], words.ends[end - 1]]
        )
    result["text"] = [None] * len(texts)
    for index, removal_offsets in removal_offsets_by_text.items():
        boundaries = [
            words.text_starts[index],
            *removal_offsets,
            words.text_starts[index + 1] - 1,
        ]
        first_segment, *other_segments = (
            words.joined[byte_start:byte_end]
            for byte_start, byte_end in zip(boundaries[0::2], boundaries[1::2])
        )
        result["text"][index] = b"".join(
            [first_segment, *(segment.lstrip() for segment in other_segments)]
        )
    return result
