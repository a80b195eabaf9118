"""Learn a partitioning of a vector space from a sample.

The sample's kNN graph is split into balanced partitions with a small edge cut. A softmax classifier is then trained
to predict which partitions contain a vector's neighbours. Each partition can be subdivided in the same way.
This follows Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (2020).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from lakewright.llm.arrays import sizes_to_offsets, rank_within_groups

_GRAPH_NEIGHBOURS = 10
_BLOCK_ROWS = 256
_DIFFUSION_STEPS, _SWAP_PASSES = 40, 16
_TRAINING_STEPS = 60
_LEARNING_RATE = 0.3
_MOMENTUM = 0.8
_SQUARE_DECAY = 0.95


class Classifier(NamedTuple):
    """A linear softmax classifier that maps unit vectors to partitions."""

    weights: np.ndarray
    biases: np.ndarray

    def log_chances(self, points: np.ndarray) -> np.ndarray:
        logits = points @ self.weights + self.biases
        logits -= logits.max(axis=1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


class Router(NamedTuple):
    """A region classifier plus one partition classifier per region. Partition ids are consecutive across regions."""

    regions: Classifier
    within: Sequence[Classifier]

    @property
    def width(self) -> int:
        return len(self.regions.weights)

    @property
    def bounds(self) -> np.ndarray:
        """The first partition id of each region, followed by the total number of partitions."""
        return sizes_to_offsets([len(classifier.biases) for classifier in self.within])

    def preferences(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        points = l2_normalize(vectors)
        region_log_probs = self.regions.log_chances(points)
        log_probs = [
            region_log_probs[:, [region]] + classifier.log_chances(points)
            for region, classifier in enumerate(self.within)
        ]
        return np.argsort(-np.hstack(log_probs), axis=1, kind="stable")

    def home(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to the most probable partition in its most probable region."""
        points = l2_normalize(vectors)
        regions = self.regions.log_chances(points).argmax(axis=1)
        partition_ids = self.bounds[regions]
        for region in np.unique(regions):
            partition_ids[regions == region] += (
                self.within[region]
                .log_chances(points[regions == region])
                .argmax(axis=1)
            )
        return partition_ids


def build_single_class_classifier(width: int) -> Classifier:
    """Build a classifier that assigns every vector to a single partition."""
    return Classifier(np.zeros((width, 1)), np.zeros(1))


def fit_classifier(
    sample: np.ndarray, num_partitions: int, seed: int = 0
) -> Classifier:
    """Fit a classifier with ``num_partitions`` partitions on the rows of ``sample``."""
    if num_partitions == 1:
        return build_single_class_classifier(sample.shape[1])
    points = l2_normalize(sample).astype(np.float32)
    neighbours = build_knn_graph(points)
    membership = np.eye(num_partitions, dtype=np.float32)[
        partition_graph(neighbours, num_partitions, seed)
    ]
    neighbourhood_counts = membership + sum(
        membership[column] for column in neighbours.T
    )
    return _fit_softmax_regression(
        points, neighbourhood_counts / neighbourhood_counts.sum(axis=1, keepdims=True)
    )


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, dividing by the largest component first to avoid overflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, excluding the point itself."""
    k = min(_GRAPH_NEIGHBOURS, len(points) - 1)
    blocks = []
    for start in range(0, len(points), _BLOCK_ROWS):
        similarities = points[start : start + _BLOCK_ROWS] @ points.T
        np.fill_diagonal(similarities[:, start:], -np.inf)
        blocks.append(np.argpartition(similarities, -k, axis=1)[:, -k:].copy())
    return np.concatenate(blocks)


def partition_graph(
    neighbours: np.ndarray, num_partitions: int, seed: int = 0
) -> np.ndarray:
    """Assign nodes to equally sized partitions with a small edge cut.

    Recursive spectral bisection gives the initial assignment, which is refined by swapping nodes between partitions.
    """
    num_nodes = len(neighbours)
    rng = np.random.default_rng(seed)
    edges = np.stack(
        [np.repeat(np.arange(num_nodes), neighbours.shape[1]), neighbours.ravel()]
    )
    edges = np.concatenate([edges, edges[::-1]], axis=1)
    labels = _bisect(num_nodes, edges, num_partitions, rng)
    for _ in range(_SWAP_PASSES):
        edge_counts = np.bincount(
            edges[0] * num_partitions + labels[edges[1]],
            minlength=num_nodes * num_partitions,
        ).reshape(num_nodes, num_partitions)
        targets = (edge_counts + rng.random(edge_counts.shape)).argmax(axis=1)
        gain = edge_counts.max(axis=1) - edge_counts[np.arange(num_nodes), labels]
        # Only a random half of the nodes may move per pass, to stop neighbours oscillating between partitions.
        candidates = np.flatnonzero((targets != labels) & (rng.random(num_nodes) < 0.5))
        move_keys = labels[candidates] * num_partitions + targets[candidates]
        reverse_keys = targets[candidates] * num_partitions + labels[candidates]
        swapped = candidates[
            rank_within_groups(move_keys, -gain[candidates])
            < np.bincount(move_keys, minlength=num_partitions**2)[reverse_keys]
        ]
        labels[swapped] = targets[swapped]
    return labels


def _bisect(
    num_nodes: int, edges: np.ndarray, num_partitions: int, rng: np.random.Generator
) -> np.ndarray:
    """Recursively bisect the graph by ranking nodes on a random 1-D embedding diffused along the edges.

    Diffusion gives nodes in the same cluster similar values, so the split tends to keep clusters intact.
    """
    labels = np.zeros(num_nodes, np.int64)
    if num_partitions == 1:
        return labels
    embedding = rng.standard_normal(num_nodes)
    degree = np.bincount(edges[0], minlength=num_nodes) + 1
    for _ in range(_DIFFUSION_STEPS):
        embedding += np.bincount(edges[0], embedding[edges[1]], num_nodes) / degree
        embedding = (embedding - embedding.mean()) / (embedding.std() or 1)
    is_lower = (
        np.argsort(np.argsort(embedding))
        < num_nodes * (num_partitions // 2) // num_partitions
    )
    for mask, offset, count in (
        (is_lower, 0, num_partitions // 2),
        (~is_lower, num_partitions // 2, num_partitions - num_partitions // 2),
    ):
        subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
        labels[mask] = offset + _bisect(int(mask.sum()), subgraph_edges, count, rng)
    return labels


def _fit_softmax_regression(points: np.ndarray, targets: np.ndarray) -> Classifier:
    """Minimise the cross-entropy loss with full-batch Adam."""
    inputs = np.pad(points, ((0, 0), (0, 1)), constant_values=points.shape[1] ** -0.5)
    weights, first_moment, second_moment = np.zeros(
        (3, inputs.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs.T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        )
        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (1 - _MOMENTUM**step)
            / (np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-6)
        )
    return Classifier(
        weights[:-1].astype(float), weights[-1].astype(float) * inputs[0, -1]
    )
