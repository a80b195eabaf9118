"""Near-duplicate detection using SimHash fingerprints and a meet-in-the-middle search.

Two fingerprints are within Hamming distance r if and only if some variant is within ceil(r / 2) bits of one and
floor(r / 2) bits of the other. Each distinct fingerprint generates all such variants, and collisions become edges.

Variants are generated in two stages. Spark flips the prefix bits and shuffles by prefix, so all variants of a
fingerprint that share a prefix are shuffled as a single row. The receiving task flips the remaining bits. A skewed
prefix with too many rows for one task is extended, up to the full variant, which only a bounded number of
fingerprints can generate.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakewright.llm.arrays import find
from lakewright.llm.components import connected_components, contract_to_stars
from lakewright.llm.texts import map_texts_to_struct, select_texts
from lakewright.operators.joins import lookup_join
from lakewright.operators.skew import get_shuffle_partitions
from lakewright.session import staged

FINGERPRINT_BITS = 64
HASH_SEED = 42

_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_LEAST_CELL_BITS, _FINER_BITS = 8, 6
_VARIANTS_PER_BATCH = 1 << 16
_PREFILTER_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each document.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased, and every
    occurrence of a shingle counts. A text shorter than ``shingle_words`` forms a single shingle. A text that is null
    or has no words gets fingerprint 0.
    """

    def fingerprint_batch(texts: Sequence[bytes]) -> dict[str, np.ndarray]:
        return {
            "fingerprint": np.concatenate(
                [_compute_simhash(text, shingle_words) for text in texts]
            )
        }

    result = map_texts_to_struct(fingerprint_batch, "fingerprint bigint", "text")
    return select_texts(docs).select(
        "doc_id", result["fingerprint"].alias("fingerprint")
    )


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    ``component_id`` is the smallest id in the row's connected component, where edges connect fingerprints at most
    ``max_distance`` bits apart. Texts without words are clustered like any others. Null ids are ignored when taking
    the minimum.
    """
    fingerprints = staged(compute_fingerprints(docs, shingle_words))
    min_id = F.min("doc_id").alias("first_id")
    doc_count = F.count("*").alias("members")
    vertices = staged(fingerprints.groupBy("fingerprint").agg(min_id, doc_count))
    roots = connected_components(
        find_near_duplicate_edges(vertices, max_distance)
    ).toDF("fingerprint", "root")

    with_roots = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), F.sum("members").alias("size")
    )
    clusters = staged(components.filter("size > 1").drop("size"))
    labels = staged(
        lookup_join(with_roots, clusters, ["root"], "inner", roots).select(
            "fingerprint", "component_id"
        )
    )
    component_id = F.coalesce("component_id", "doc_id").alias("component_id")
    return lookup_join(fingerprints, labels, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, unchanged. Rows with a null id are dropped.

    Rows that share an id are deduplicated using the text hash as a tiebreaker. Texts are joined only against the ids
    that have rows to drop, so they are not shuffled as long as those ids can be broadcast.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    is_first = F.max(F.col("doc_id") == F.col("component_id")).alias("is_first")
    copies = F.count("*").alias("copies")
    dup_ids = staged(
        groups.groupBy("doc_id")
        .agg(is_first, copies)
        .filter("NOT is_first OR copies > 1")
        .drop("copies")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).filter(
        "doc_id IS NOT NULL"
    )
    deduped = lookup_join(rows, dup_ids, ["doc_id"], "left_anti").select("row")
    tied_ids = dup_ids.filter("is_first")
    if not tied_ids.isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy(F.xxhash64("row.text"))
        )
        ranked = lookup_join(rows, tied_ids, ["doc_id"], "left_semi").withColumn(
            "number", row_number
        )
        deduped = deduped.union(ranked.filter("number = 1").select("row"))
    return deduped.select("row.*")


def find_near_duplicate_edges(
    vertices: DataFrame, max_distance: int, max_cell_rows: int = 100_000
) -> DataFrame:
    """Return (``high``, ``low``) edges between the distinct fingerprints in ``vertices``.

    The edges yield the same connected components as the full set of pairs within ``max_distance``. A cell holds the
    variants that share a bit prefix. No task receives a cell with more than ``max_cell_rows`` rows, unless the cell
    is a single variant.
    """
    radius = (max_distance + 1) // 2
    count = vertices.count()
    prev_bits, bits, edges = 0, _LEAST_CELL_BITS, []
    while (
        bits < FINGERPRINT_BITS
        and 2 * count * len(_generate_flip_masks(0, bits, radius))
        > max_cell_rows << bits
    ):
        bits += 1
    pending = vertices.select("fingerprint", F.col("fingerprint").alias("variant"))
    while True:
        masks_sql = ", ".join(
            f"{mask}L"
            for mask in _generate_flip_masks(prev_bits, bits, radius).view(np.int64)
        )
        variants = (
            pending.withColumn("flip", F.expr(f"explode(array({masks_sql}))"))
            .select("fingerprint", F.expr("variant ^ flip").alias("variant"))
            .filter(F.expr("bit_count(variant ^ fingerprint)") <= radius)
            .withColumn(
                "cell", F.shiftrightunsigned("variant", FINGERPRINT_BITS - bits)
            )
        )
        hot_cells = staged(
            variants.groupBy("cell")
            .count()
            .filter(F.col("count") > max_cell_rows)
            .select("cell")
        )
        if bits == FINGERPRINT_BITS or hot_cells.isEmpty():
            return reduce(
                DataFrame.union,
                edges,
                _find_edges_in_cells(variants, bits, max_distance),
            )
        edges.append(
            _find_edges_in_cells(
                lookup_join(variants, hot_cells, ["cell"], "left_anti"),
                bits,
                max_distance,
            )
        )
        pending = staged(lookup_join(variants, hot_cells, ["cell"], "left_semi"))
        prev_bits, bits = bits, min(bits + _FINER_BITS, FINGERPRINT_BITS)


def _compute_simhash(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    byte_values = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    bit_counts = (
        np.bincount(byte_values.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").view("<i8")


def _generate_flip_masks(start: int, end: int, max_flips: int) -> np.ndarray:
    """Return all masks with at most ``max_flips`` bits set in ``[start, end)``; bit 0 is the most significant."""
    bit_masks = [
        1 << (FINGERPRINT_BITS - 1 - position) for position in range(start, end)
    ]
    return np.array(
        [
            sum(subset)
            for n in range(max_flips + 1)
            for subset in combinations(bit_masks, n)
        ],
        np.uint64,
    )


def _find_edges_in_cells(
    variants: DataFrame, cell_bits: int, max_distance: int
) -> DataFrame:
    build_radius = max_distance // 2
    probe_radius = (max_distance + 1) // 2
    masks = [
        _generate_flip_masks(cell_bits, FINGERPRINT_BITS, max_flips)
        for max_flips in range(probe_radius + 1)
    ]

    def find_cell_edges(cell: pa.Table) -> pa.Table:
        fingerprints, partial_variants = (
            cell[name].to_numpy().view(np.uint64) for name in ("fingerprint", "variant")
        )
        high, low = _find_collision_edges(
            fingerprints,
            partial_variants,
            masks[: build_radius + 1],
            masks,
            max_distance,
        )
        return pa.table({"high": high, "low": low})

    # Each row expands into many variants inside the task, so Spark must not coalesce these small partitions.
    cells = variants.repartition(get_shuffle_partitions(variants), "cell").groupBy(
        "cell"
    )
    return cells.applyInArrow(find_cell_edges, "high bigint, low bigint")


def _iter_hamming_balls(
    fingerprints: np.ndarray,
    partial_variants: np.ndarray,
    flip_masks: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of fingerprints with one row of fully expanded variants per fingerprint.

    ``flip_masks`` is indexed by the number of bit flips remaining.
    """
    remaining_flips = (
        len(flip_masks)
        - 1
        - np.bitwise_count(fingerprints ^ partial_variants).astype(int)
    )
    for num_flips, masks in enumerate(flip_masks):
        rows = np.flatnonzero(remaining_flips == num_flips)
        batch_size = max(_VARIANTS_PER_BATCH // len(masks), 1)
        for start in range(0, len(rows), batch_size):
            batch_rows = rows[start : start + batch_size]
            yield fingerprints[batch_rows], partial_variants[batch_rows, None] ^ masks


def _find_collision_edges(
    fingerprints: np.ndarray,
    partial_variants: np.ndarray,
    build_masks: Sequence[np.ndarray],
    probe_masks: Sequence[np.ndarray],
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Connect all fingerprints that collide on a variant to one representative from the build side.

    The build side uses the smaller radius. Every colliding fingerprint is within ``max_distance`` of the
    representative, so there is no need to enumerate all pairs.
    """
    highs = lows = np.empty(0, np.int64)
    batches = [
        (np.repeat(centers, ball.shape[1]), ball.ravel())
        for centers, ball in _iter_hamming_balls(
            fingerprints, partial_variants, build_masks
        )
    ]
    if not batches:
        return highs, lows
    build_fingerprints, build_variants = map(np.concatenate, zip(*batches))
    order = np.argsort(build_variants)
    build_fingerprints = build_fingerprints[order]
    build_variants = build_variants[order]
    # Nearly all variants have no match, and a bitmap prefilter rejects them faster than a binary search.
    hash_bits = max(_PREFILTER_BITS, len(build_variants).bit_length() + 4)
    prefilter = np.zeros(1 << hash_bits, bool)
    prefilter[
        (build_variants * _HASH_MULTIPLIER >> (FINGERPRINT_BITS - hash_bits)).view(
            np.int64
        )
    ] = True

    for centers, ball in _iter_hamming_balls(
        fingerprints, partial_variants, probe_masks
    ):
        candidates = np.flatnonzero(
            prefilter.take(
                (ball * _HASH_MULTIPLIER >> (FINGERPRINT_BITS - hash_bits)).view(
                    np.int64
                )
            )
        )
        found, positions = find(build_variants, ball.ravel()[candidates])
        src = centers[candidates[found] // ball.shape[1]]
        dst = build_fingerprints[positions]
        verified = (src != dst) & (np.bitwise_count(src ^ dst) <= max_distance)
        if verified.any():
            src = src[verified].view(np.int64)
            dst = dst[verified].view(np.int64)
            highs, lows = contract_to_stars(
                np.concatenate([highs, src]), np.concatenate([lows, dst])
            )
    return highs, lows
