"""Approximate maximum inner product search over learned partitions.

Each vector is assigned to the partition that a small classifier scores highest. A query probes its top-scoring
partitions, whose vectors are ranked exactly. The number of probes is calibrated against a brute-force search. If one
sample is too small to train enough partitions, each is subdivided by a classifier that a task fits on a sample of it.

Vector and query DataFrames have the columns ``vec_id`` and ``embedding``. Rows with a null id are ignored, as are
vectors that are null, all zero, or contain a null or non-finite component. Rows are deduplicated by id, keeping the
lexicographically smallest vector. Short vectors are right-padded with zeros.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakewright.llm.arrays import (
    sizes_to_offsets,
    sizes_to_group_ids,
    places,
    rank_within_groups,
    to_row_keys,
)
from lakewright.llm.routing import (
    Classifier,
    Router,
    fit_classifier,
    build_single_class_classifier,
)
from lakewright.llm.sampling import DRAW_BITS, draw, sample_by_hash
from lakewright.operators.skew import get_shuffle_partitions
from lakewright.session import staged

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, partition int"
_CLASSIFIER_SCHEMA = "region bigint, weights array<double>, biases array<double>"
_SAMPLE_PER_PARTITION = 32
# The router is sent to every task, so cap its weight count. Beyond this, partitions grow in size, not in number.
_MAX_ROUTER_WEIGHTS = 1 << 23
_DOT_PRODUCTS_PER_BATCH = 1 << 20
_COMPONENTS_PER_TILE = 1 << 21


class ProbeConfig(NamedTuple):
    """The number of partitions to probe per query and the recall measured at that setting."""

    probes: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """An index holding the valid vectors with their ``partition``, the router, and the row count per partition."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        partitions: int | None = None,
        sample_size: int = 8192,
        seed: int = 0,
    ) -> "VectorIndex":
        """Train the router on at most ``sample_size`` vectors per classifier and assign each vector to a partition.

        The partition count defaults to about ``sqrt(row_count) / 4``. A classifier learns at most one class per 32
        sampled vectors, so the two levels support up to 65,536 partitions with the default sample size.
        """
        valid_df = staged(_get_valid_vectors(vectors))
        row_count, width = valid_df.agg(
            F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
        ).first()
        target_partitions = min(
            partitions or math.isqrt(row_count) // 4, _MAX_ROUTER_WEIGHTS // width
        )
        region_classifier = _fit(
            sample_by_hash(valid_df, "vec_id", sample_size, seed).toArrow(),
            width,
            target_partitions,
            seed,
        )
        index = cls._filled(
            valid_df,
            Router(
                region_classifier,
                [build_single_class_classifier(width)] * len(region_classifier.biases),
            ),
        )
        if target_partitions <= len(index.sizes):
            return index
        return cls._filled(
            valid_df,
            Router(
                region_classifier,
                index._divide(target_partitions, sample_size, seed + 1),
            ),
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "VectorIndex":
        """Load an index that ``save`` wrote to ``folder``."""
        region_classifier, *sub_classifiers = _deserialize_classifiers(
            spark.read.parquet(f"{folder}/router")
        ).values()
        rows = spark.read.parquet(f"{folder}/rows")
        router = Router(region_classifier, sub_classifiers)
        return cls(rows, router, _count_partition_rows(rows, router.bounds[-1]))

    def save(self, folder: str) -> None:
        """Write the index to a new folder. The router is written last, so a partial write cannot be loaded."""
        self.rows.write.parquet(f"{folder}/rows")
        classifiers = enumerate([self.router.regions, *self.router.within], start=-1)
        table = pa.concat_tables(
            _serialize_classifier(region, classifier)
            for region, classifier in classifiers
        )
        self.rows.sparkSession.createDataFrame(table).write.parquet(f"{folder}/router")

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.95, sample_size: int = 256
    ) -> ProbeConfig:
        """Find the minimum number of probes that reaches the target ``recall`` for the ``k`` nearest neighbours.

        The ground truth comes from a brute-force search of all rows for at most ``sample_size`` queries.
        """
        # Use a separate seed so the sampled queries are not simply the router's training vectors.
        sample = (
            sample_by_hash(_get_valid_vectors(queries), "vec_id", sample_size, seed=-1)
            .toArrow()
            .sort_by("vec_id")
        )
        broadcast_sample = queries.sparkSession.sparkContext.broadcast(sample)
        width = self.router.width

        def brute_force_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_exact_neighbours(
                    broadcast_sample.value, pa.table(batch), width, k
                ).to_batches()

        ground_truth = _select_top_k(
            self.rows.mapInArrow(brute_force_search, _MATCH_SCHEMA), k
        ).toArrow()
        if not ground_truth.num_rows:
            return ProbeConfig(1, 1.0)
        probe_ranks = (
            np.argsort(
                self.router.preferences(_to_matrix(sample["embedding"], width)), axis=1
            )
            + 1
        )
        required_probes = probe_ranks[
            np.searchsorted(sample["vec_id"], ground_truth["query_id"]),
            ground_truth["partition"].to_numpy(),
        ]
        probes = int(np.quantile(required_probes, recall, method="inverted_cdf"))
        return ProbeConfig(probes, float(np.mean(required_probes <= probes)))

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` neighbours.

        The score is the double-precision inner product, with ties broken by the smaller id. A query never matches its
        own id, and probes more than ``probes`` partitions if those hold too few rows. Each partition's rows and
        queries are split into tiles of bounded size, so a skewed partition is spread across many tasks.
        """
        width = self.router.width
        routed_df = staged(
            _get_valid_vectors(queries).withColumn("partitions", self._route(k, probes))
        )
        probes_df = routed_df.select(
            "vec_id", "embedding", F.explode("partitions").alias("partition")
        )
        max_tile_rows = max(_COMPONENTS_PER_TILE // width, 1)
        tile_counts = {
            "partition": np.arange(len(self.sizes), dtype=np.int32),
            "shards": _count_tiles(
                self.sizes, min(max_tile_rows, 2 * math.ceil(self.sizes.mean()) + k)
            ),
            "blocks": _count_tiles(
                _count_partition_rows(probes_df, len(self.sizes)), max_tile_rows
            ),
        }
        tile_counts_df = F.broadcast(
            queries.sparkSession.createDataFrame(pa.table(tile_counts))
        )

        def rerank(tile_queries: pa.Table, tile_rows: pa.Table) -> pa.Table:
            return _find_exact_neighbours(
                tile_queries, tile_rows, width, k
            ).drop_columns("partition")

        tile_keys = ["partition", "shard", "block"]
        num_tasks = get_shuffle_partitions(queries)
        query_side, index_side = (
            side.join(tile_counts_df, "partition") for side in (probes_df, self.rows)
        )
        query_side = query_side.withColumn("block", _assign_tile("blocks")).withColumn(
            "shard", _explode_tiles("shards")
        )
        index_side = index_side.withColumn("shard", _assign_tile("shards")).withColumn(
            "block", _explode_tiles("blocks")
        )
        sides = (
            side.select(*tile_keys, "vec_id", "embedding")
            for side in (query_side, index_side)
        )
        query_side, index_side = (
            side.repartition(num_tasks, *tile_keys).groupBy(*tile_keys)
            for side in sides
        )
        matches_df = query_side.cogroup(index_side).applyInArrow(
            rerank, "query_id bigint, vec_id bigint, score double"
        )
        return _select_top_k(matches_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    @classmethod
    def _filled(cls, valid_df: DataFrame, router: Router) -> "VectorIndex":
        def assign_partition(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                router.home(_to_matrix(embeddings, router.width)), pa.int32()
            )

        rows = staged(
            valid_df.withColumn(
                "partition", F.arrow_udf(assign_partition, "int")("embedding")
            )
        )
        return cls(rows, router, _count_partition_rows(rows, router.bounds[-1]))

    def _divide(self, wanted: int, sample_size: int, seed: int) -> list[Classifier]:
        """Fit one classifier per partition, allocating the ``wanted`` subpartitions in proportion to row count."""
        sizes, width = self.sizes, self.router.width

        def fit_region(group: pa.Table) -> pa.Table:
            region = group["partition"][0].as_py()
            sample = group.sort_by("draw").slice(0, sample_size)
            return _serialize_classifier(
                region,
                _fit(sample, width, round(wanted * sizes[region] / sizes.sum()), seed),
            )

        sample_fraction = F.get(
            F.lit((sample_size / np.maximum(sizes, 1)).tolist()), "partition"
        )
        sampled_df = self.rows.withColumn("draw", draw("vec_id", seed)).filter(
            F.col("draw") < sample_fraction * 2.0**DRAW_BITS
        )
        repartitioned_df = sampled_df.repartition(
            get_shuffle_partitions(sampled_df), "partition"
        )
        classifiers = _deserialize_classifiers(
            repartitioned_df.groupBy("partition").applyInArrow(
                fit_region, _CLASSIFIER_SCHEMA
            )
        )
        return [
            classifiers.get(region, build_single_class_classifier(width))
            for region in range(len(sizes))
        ]

    def _route(self, k: int, probes: int) -> Column:
        router = self.router
        sizes = self.sizes
        batch_size = max(_DOT_PRODUCTS_PER_BATCH // len(self.sizes), 1)

        def route_queries(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for embeddings in (
                batch.slice(start, batch_size)
                for batch in batches
                for start in range(0, len(batch), batch_size)
            ):
                probe_order = router.preferences(_to_matrix(embeddings, router.width))
                rows_before = np.cumsum(sizes[probe_order], axis=1) - sizes[probe_order]
                is_probed = ((np.arange(len(sizes)) < probes) | (rows_before <= k)) & (
                    sizes[probe_order] > 0
                )
                offsets = sizes_to_offsets(is_probed.sum(axis=1)).astype(np.int32)
                yield pa.ListArray.from_arrays(
                    offsets, probe_order[is_probed].astype(np.int32)
                )

        return F.arrow_udf(route_queries, "array<int>")("embedding")


def _fit(sample: pa.Table, width: int, wanted: int, seed: int) -> Classifier:
    num_classes = max(min(wanted, sample.num_rows // _SAMPLE_PER_PARTITION), 1)
    return fit_classifier(
        _to_matrix(sample.sort_by("vec_id")["embedding"], width), num_classes, seed
    )


def _serialize_classifier(region: int, classifier: Classifier) -> pa.Table:
    return pa.table(
        {
            "region": [region],
            "weights": [classifier.weights.ravel()],
            "biases": [classifier.biases],
        }
    )


def _deserialize_classifiers(rows: DataFrame) -> dict[int, Classifier]:
    """Rebuild classifiers from ``_serialize_classifier`` rows, keyed and ordered by region."""
    table = rows.toArrow().sort_by("region")
    records = zip(*(table[name].to_numpy() for name in ("region", "weights", "biases")))
    return {
        region: Classifier(weights.reshape(-1, len(biases)), biases)
        for region, weights, biases in records
    }


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_nonzero = F.exists("embedding", lambda component: component != 0)
    valid_df = vectors.select(F.col("vec_id").cast("bigint"), "embedding").filter(
        F.isnotnull("vec_id") & is_finite & is_nonzero
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _count_partition_rows(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(rows.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _count_tiles(sizes: np.ndarray, rows_per_tile: int) -> np.ndarray:
    """Return the number of tiles to split each partition's rows into."""
    return np.maximum(-(-sizes // rows_per_tile), 1).astype(np.int32)


def _assign_tile(count: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), count).cast("int")


def _explode_tiles(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count) - 1))


def _select_top_k(matches_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return matches_df.withColumn("rank", rank).filter(F.col("rank") <= k)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    list_array = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    sizes = list_array.value_lengths().to_numpy()
    components = list_array.flatten().to_numpy().astype(float)
    if (sizes == width).all():
        return components.reshape(-1, width)
    matrix = np.zeros((len(sizes), max(sizes.max(), width)))
    matrix[sizes_to_group_ids(sizes), places(sizes)] = components
    return matrix[:, :width]


def _find_exact_neighbours(
    queries: pa.Table, rows: pa.Table, width: int, k: int
) -> pa.Table:
    """Return the exact ``k`` nearest neighbours of each query as a table with ``_MATCH_SCHEMA``."""
    ids, vectors = rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"], width)
    # Among duplicate vectors only the smallest ids can reach the top k. Keep k + 1, as one may be the query's own id.
    candidate_indices = np.flatnonzero(
        rank_within_groups(np.unique(to_row_keys(vectors), return_inverse=True)[1], ids)
        <= k
    )
    ids, vectors = ids[candidate_indices], vectors[candidate_indices]
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"], width)

    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    batch_size = max(_DOT_PRODUCTS_PER_BATCH // max(len(ids), 1), 1)
    for start in range(0, len(query_vectors) if len(ids) else 0, batch_size):
        query_index, row_index = _find_candidate_pairs(
            query_vectors[start : start + batch_size], vectors, k + 1
        )
        is_not_self = query_ids[start + query_index] != ids[row_index]
        query_index, row_index = (
            start + query_index[is_not_self],
            row_index[is_not_self],
        )
        # Sum in a fixed order so a pair gets the same score in every tile; a matrix product does not guarantee this.
        score = sum(
            query_vectors[query_index, dim] * vectors[row_index, dim]
            for dim in range(width)
        )
        is_top_k = rank_within_groups(query_index, -score, ids[row_index]) < k
        matches.append((query_index[is_top_k], row_index[is_top_k], score[is_top_k]))
    query_index, row_index, score = map(np.concatenate, zip(*matches))
    partition = rows["partition"].to_numpy()[candidate_indices[row_index]]
    return pa.table(
        {
            "query_id": query_ids[query_index],
            "vec_id": ids[row_index],
            "score": score,
            "partition": partition,
        }
    )


def _find_candidate_pairs(
    query_vectors: np.ndarray, vectors: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, vector) indices that could be in each query's top ``count``, allowing for rounding error."""
    scores = query_vectors @ vectors.T
    cutoff_index = -min(count, len(vectors))
    tolerance = (
        4
        * query_vectors.shape[1]
        * np.finfo(float).eps
        * (np.abs(query_vectors) @ np.abs(vectors).max(axis=0))
    )
    threshold = np.partition(scores, cutoff_index, axis=1)[:, cutoff_index] - tolerance
    return np.nonzero(~(scores < threshold[:, None]))
