"""Pack documents into training sequences using the minimum bin slack heuristic.

Documents longer than a sequence are split into chunks. Packing is planned on the histogram of chunk lengths, which
has at most ``capacity`` entries regardless of corpus size. Spark then assigns the chunks of each length to the
planned slots. If long chunks outnumber the short ones that could be packed with them, every plan needs padding;
the chunks of underfilled sequences can be concatenated instead, at the cost of splitting some of them once more.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm.arrays import sizes_to_offsets, sizes_to_group_ids, places
from lakewright.llm.texts import build_binary_array, flat_map_texts, select_texts
from lakewright.llm.tokens import Encoder
from lakewright.session import staged

# Chunks of the same length are ranked in hash buckets (the ``lane`` column) to spread a frequent length across many
# tasks. The total bucket count is at most this value plus one per length.
_RANK_BUCKETS = 65_536
_MIN_BUCKET_ROWS = 64

_ID_BYTES = 4
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


class PackingPattern(NamedTuple):
    """A sequence layout: the chunk count per length (``pieces``) and the number of ``sequences`` that use it."""

    pieces: Mapping[int, int]
    sequences: int


def tokenize_and_chunk(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into chunks of ``capacity`` plus a remainder.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (encoded as little-endian uint32). Null text
    is treated as empty and yields only ``end_id``. Rows are not deduplicated.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    # Each worker reuses its copy of a broadcast variable across tasks, which preserves the encoder's word cache.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def chunk_texts(texts: Sequence[bytes]) -> dict[str, Sequence]:
        ids, token_counts = worker_cache.value.setdefault(
            "encoder", Encoder(broadcast_tokenizer)
        ).encode(texts)
        ids = np.insert(ids, np.cumsum(token_counts), end_id).astype("<u4", copy=False)
        token_counts = token_counts + 1
        chunk_counts = -(-token_counts // capacity)
        text_index = sizes_to_group_ids(chunk_counts)
        starts = places(chunk_counts) * capacity
        lengths = np.minimum(token_counts[text_index] - starts, capacity)
        return {
            "text_index": text_index,
            "start": starts,
            "length": lengths,
            "doc_tokens": token_counts[text_index],
            "ids": build_binary_array(ids, sizes_to_offsets(lengths) * ids.itemsize),
        }

    output_schema = "start bigint, length bigint, doc_tokens bigint, ids binary"
    return flat_map_texts(
        select_texts(docs), chunk_texts, output_schema, keep=["doc_id"]
    )


def pack_chunks(
    chunks: DataFrame,
    capacity: int = 2048,
    max_padding: float | None = None,
    digest: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have a ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. The result does not depend on the input partitioning.

    Args:
        max_padding: Maximum fraction of total sequence capacity spent on padding, excluding the last sequence's tail.
            If whole chunks would exceed it, some are split in two along with their ``ids``. None disables splitting.
        digest: Function whose result replaces ``ids``, so the raw ids are neither materialized nor shuffled. If
            chunks must be split, those of the affected lengths are recomputed.
    """

    def apply_digest(df: DataFrame) -> DataFrame:
        return df.withColumn("ids", digest(F.col("ids"))) if digest else df

    chunks = chunks.drop("sequence_id", "offset")
    staged_df = staged(apply_digest(chunks))
    histogram = dict(staged_df.groupBy("length").count().limit(capacity + 1).collect())
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")
    patterns, leftover_counts = drop_underfilled_patterns(
        plan_patterns(histogram, capacity), capacity, max_padding
    )
    if not leftover_counts:
        return _assign_slots(staged_df, histogram, patterns)

    patterns = [*patterns, PackingPattern(leftover_counts, 1)]
    is_splittable = F.col("length").isin(list(leftover_counts))
    splittable_df = (
        staged(chunks.filter(is_splittable))
        if digest
        else staged_df.filter(is_splittable)
    )
    wrapped_df = apply_digest(
        _wrap_overflow(_assign_slots(splittable_df, histogram, patterns), capacity)
    )
    return _assign_slots(staged_df.filter(~is_splittable), histogram, patterns).union(
        wrapped_df
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per sequence with its ``tokens`` count, chunk ``offsets`` and ``ids`` padded to ``capacity``."""
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, chunk_ids: F.concat(acc, chunk_ids)
    )
    padded_ids = F.rpad(
        ids, _ID_BYTES * capacity, F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    )
    return grouped_df.select(
        "sequence_id",
        "tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def plan_patterns(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Plan packing patterns that cover every chunk in a histogram of chunk lengths.

    Each pattern starts with the longest remaining chunk, fills as much of the sequence as the other chunks allow, and
    is repeated while enough chunks remain.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    patterns = []
    while remaining:
        max_length = next(iter(remaining))
        chunk_counts = Counter([max_length]) + solve_subset_sum(
            {**remaining, max_length: remaining[max_length] - 1}, capacity - max_length
        )
        num_sequences = min(
            remaining[length] // count for length, count in chunk_counts.items()
        )
        patterns.append(PackingPattern(chunk_counts, num_sequences))
        for length, count in chunk_counts.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                del remaining[length]
    return patterns


def drop_underfilled_patterns(
    patterns: Sequence[PackingPattern], capacity: int, max_padding: float | None
) -> tuple[Sequence[PackingPattern], Counter]:
    """Return the retained patterns and the chunk count per length from the dropped ones.

    All patterns are retained if the overall plan meets ``max_padding``; otherwise only those that meet it individually.
    """
    token_counts = [
        sum(length * count for length, count in pattern.pieces.items())
        for pattern in patterns
    ]
    min_sequences = -(
        -sum(
            token_count * pattern.sequences
            for token_count, pattern in zip(token_counts, patterns)
        )
        // capacity
    )
    if max_padding is None or min_sequences >= (1 - max_padding) * sum(
        pattern.sequences for pattern in patterns
    ):
        return patterns, Counter()
    retained_patterns, leftover_counts = [], Counter()
    for token_count, pattern in zip(token_counts, patterns):
        if token_count >= (1 - max_padding) * capacity:
            retained_patterns.append(pattern)
        else:
            leftover_counts.update(
                {
                    length: count * pattern.sequences
                    for length, count in pattern.pieces.items()
                }
            )
    return retained_patterns, leftover_counts


def solve_subset_sum(histogram: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of lengths with the largest sum up to ``max_sum``, preferring earlier ``histogram`` entries.

    Bit n of ``reachable`` is set if the sum n is reachable. Binary splitting adds the chunks of each length in groups
    of 1, 2, 4 and so on, which can form any count. Short chunks come last to reserve them for gaps only they can fill.
    """
    reachable = 1
    capacity_mask = (2 << max_sum) - 1
    steps = []
    for length, available in histogram.items():
        if length > max_sum:
            continue
        remaining_count = min(available, max_sum // length)
        group_size = 1
        while remaining_count:
            steps.append((reachable, length, group_size))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining_count -= group_size
            group_size = min(2 * group_size, remaining_count)
        if reachable >> max_sum:
            break
    selected_counts = Counter()
    remaining_sum = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(steps):
        if not prev_reachable >> remaining_sum & 1:
            selected_counts[length] += group_size
            remaining_sum -= length * group_size
    return selected_counts


def _assign_slots(
    chunks: DataFrame, histogram: Mapping[int, int], patterns: Sequence[PackingPattern]
) -> DataFrame:
    """Assign each chunk to a slot of its length. For each length, the input must contain all chunks or none."""
    columns = (
        np.array(list(_slots(patterns)), np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    )
    slots_df = chunks.sparkSession.createDataFrame(
        pa.table(dict(zip(_SLOT_COLUMNS, columns)))
    )
    joined_df = _rank_within_length(chunks, histogram).join(
        F.broadcast(slots_df), "length"
    )
    return joined_df.filter("rank >= first_rank AND rank < end_rank").select(
        "piece.*",
        F.expr("first_sequence + (rank - first_rank) DIV per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def _wrap_overflow(packed_df: DataFrame, capacity: int) -> DataFrame:
    """Wrap the last sequence's overflow into new sequences, splitting chunks that cross a sequence boundary."""
    head_length = F.least("length", capacity - F.col("offset") % capacity)
    split_offset = F.col("_skipped")
    split_df = packed_df.withColumn(
        "_skipped",
        F.explode(F.array_remove(F.array(F.lit(0), head_length), F.col("length"))),
    )
    length = F.when(split_offset == 0, head_length).otherwise(
        F.col("length") - split_offset
    )
    position = F.col("offset") + split_offset
    return split_df.withColumns(
        {
            "start": F.col("start") + split_offset,
            "length": length,
            "ids": F.substring(
                "ids",
                (split_offset * _ID_BYTES + 1).cast("int"),
                (length * _ID_BYTES).cast("int"),
            ),
            "sequence_id": F.col("sequence_id")
            + F.call_function("div", position, F.lit(capacity)),
            "offset": position % capacity,
        }
    ).drop("_skipped")


def _slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and first slot position for each length in each pattern, as ``_SLOT_COLUMNS``."""
    next_rank, first_sequence = Counter(), 0
    for chunk_counts, num_sequences in patterns:
        offset = 0
        for length, count in chunk_counts.items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, first_sequence, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        first_sequence += num_sequences


def _rank_within_length(chunks: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Return each chunk as a ``piece`` struct with its ``length`` and zero-based ``rank`` within that length."""
    counts = np.array(list(histogram.values()), np.int64)
    rows_per_bucket = max(-(-counts.sum() // _RANK_BUCKETS), _MIN_BUCKET_ROWS)
    bucket_counts = pa.table(
        {
            "length": np.array(list(histogram), np.int64),
            "lanes": -(-counts // rows_per_bucket),
        }
    )
    bucketed_df = (
        chunks.select(
            "length",
            F.struct("*").alias("piece"),
            F.xxhash64("doc_id", "start").alias("hash"),
        )
        .join(F.broadcast(chunks.sparkSession.createDataFrame(bucket_counts)), "length")
        .select("length", F.pmod("hash", "lanes").alias("lane"), "piece")
    )
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("length", "lane")
        .count()
        .select("length", "lane", bucket_offset.alias("earlier"))
    )
    numbered_df = bucketed_df.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("length", "lane").orderBy("piece")),
    )
    rank = (F.col("earlier") + F.col("number") - 1).alias("rank")
    return numbered_df.join(F.broadcast(offsets_df), ["length", "lane"]).select(
        "length", "piece", rank
    )
