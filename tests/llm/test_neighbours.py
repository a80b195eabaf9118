"""Tests for approximate nearest neighbour search over learned partitions, using brute force as the reference."""

import numpy as np
import pytest

from lakewright.llm import neighbours, queries
from lakewright.llm.neighbours import VectorIndex
from lakewright.llm.routing import partition_graph, build_knn_graph
from tests.support.frames import assert_same_rows, create_df, to_sorted_tuples

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in query_ids:
        scores = (matrix * vectors[query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, start=1)
        ]
    return rows


def recall(results, ground_truth):
    return len(
        {(row[0], row[2]) for row in results}
        & {(row[0], row[2]) for row in ground_truth}
    ) / len(ground_truth)


def make_clustered_vectors(num_clusters, cluster_size, width=16):
    rng = np.random.default_rng(0)
    return np.repeat(
        rng.normal(size=(num_clusters, width)), cluster_size, axis=0
    ) + rng.normal(0, 0.2, (num_clusters * cluster_size, width))


def test_graph_partitions_are_balanced_and_colocate_neighbours():
    points = make_clustered_vectors(6, 100)
    graph = build_knn_graph(points / np.linalg.norm(points, axis=1, keepdims=True))
    partition_ids = partition_graph(graph, 6)
    assert (
        np.bincount(partition_ids).tolist() == [100] * 6
        and (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9
    )


def test_clustered_vectors_need_few_probes(spark):
    vectors = dict(enumerate(make_clustered_vectors(16, 125)))
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items())
    query_df = vectors_df.filter("vec_id % 10 = 0")
    index = VectorIndex.build(vectors_df, partitions=16, sample_size=1000)
    calibration = index.calibrate(query_df, k=10)
    actual_recall = recall(
        to_sorted_tuples(index.search(query_df, 10, calibration.probes)),
        brute_force_neighbours(vectors, range(0, 2000, 10), 10),
    )
    assert index.sizes.sum() == 2000 and calibration.probes <= 3
    assert actual_recall == pytest.approx(calibration.recall) and actual_recall >= 0.95


def test_two_level_index_supports_many_partitions_with_small_training_sample(
    spark, tmp_path
):
    vectors = dict(enumerate(make_clustered_vectors(64, 100)))
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items())
    query_df = vectors_df.filter("vec_id % 40 = 0")
    index = VectorIndex.build(vectors_df, partitions=64, sample_size=512)
    assert len(index.router.within) == 16 and len(index.sizes) >= 56
    assert index.sizes.sum() == 6400 and index.sizes.max() <= 300
    probes = index.calibrate(query_df, k=10).probes
    results = to_sorted_tuples(index.search(query_df, 10, probes))
    assert (
        probes <= 4
        and recall(results, brute_force_neighbours(vectors, range(0, 6400, 40), 10))
        >= 0.95
    )

    index.save(str(tmp_path / "index"))
    assert (
        to_sorted_tuples(
            VectorIndex.load(spark, str(tmp_path / "index")).search(
                query_df, 10, probes
            )
        )
        == results
    )


def test_empty_index_can_be_partitioned_saved_and_searched(spark, tmp_path):
    VectorIndex.build(create_df(spark, VECTORS_SCHEMA, []), partitions=4).save(
        str(tmp_path / "index")
    )
    index = VectorIndex.load(spark, str(tmp_path / "index"))
    assert index.search(
        create_df(spark, VECTORS_SCHEMA, [(1, [1.0])]), k=3, probes=1
    ).isEmpty()


def test_probing_all_partitions_matches_brute_force_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "_COMPONENTS_PER_TILE", 100)
    grid_points = np.random.default_rng(1).integers(-3, 4, (300, 4)).astype(float) + [
        0.5,
        0,
        0,
        0,
    ]
    grid_points[::3] = grid_points[0]
    vectors = dict(zip(range(150, -150, -1), grid_points))
    vectors_df = create_df(spark, VECTORS_SCHEMA, vectors.items())
    results = VectorIndex.build(vectors_df, partitions=4).search(
        vectors_df.filter("vec_id % 4 = 0"), k=5, probes=4
    )
    assert_same_rows(
        to_sorted_tuples(results),
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 4 == 0], 5
        ),
    )


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (3, [-1e200, 1.0]),
        (3, [5.0, 5.0]),
    ]
    invalid_rows = [
        (None, [1.0, 1.0]),
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
    ]
    vectors_df = create_df(
        spark,
        VECTORS_SCHEMA,
        [
            *valid_rows,
            *invalid_rows,
            (8, [1.0, float("nan")]),
            (9, [float("-inf"), 1.0]),
        ],
    )
    clashing_df = vectors_df.selectExpr(
        "*", "'extra' AS partition", "'extra' AS score", "'extra' AS rank"
    )
    results = VectorIndex.build(clashing_df).search(
        clashing_df.filter("vec_id != 3"), k=20, probes=1
    )
    assert to_sorted_tuples(results) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, -1e200),
        (2, 1, 1, 3.0),
        (2, 2, 3, -3e200),
    ]


def test_search_probes_extra_partitions_until_it_has_k_results(spark):
    vectors_df = create_df(
        spark, VECTORS_SCHEMA, enumerate(make_clustered_vectors(4, 40))
    )
    assert (
        VectorIndex.build(vectors_df, partitions=4)
        .search(vectors_df.filter("vec_id = 0"), k=100, probes=1)
        .count()
        == 100
    )


def test_recall_on_sample_data(spark, larger_dir):
    rows = to_sorted_tuples(
        queries.read_table(spark, larger_dir, "embeddings"), "vec_id", "embedding"
    )
    ground_truth = brute_force_neighbours(
        dict(rows), [vec_id for vec_id, _ in rows if vec_id % 20 == 0], 20
    )
    results = to_sorted_tuples(queries.nearest_embeddings(spark, larger_dir))
    assert len(results) == len(ground_truth) and recall(results, ground_truth) >= 0.9
