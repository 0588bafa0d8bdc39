"""Learn a partitioning of a vector space from a sample.

The sample's k-NN graph is split into balanced partitions, and a small neural network is trained to
predict which partitions contain a vector's neighbours (Dong, Indyk, Razenshteyn and Wagner,
"Learning Space Partitions for Nearest Neighbor Search", 2020).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from feedlake.llm import arrays

GRAPH_DEGREE = 10
IMBALANCE = 0.1
SMOOTHING_STEPS, REFINING_STEPS = 30, 40
HIDDEN_UNITS = 128
TRAINING_STEPS = 800
BATCH_ROWS = 256
LEARNING_RATE = 0.005


@dataclass(frozen=True)
class Router:
    """A network with one hidden layer that maps a normalised vector to partition probabilities."""

    layers: list[np.ndarray]

    @classmethod
    def learn(cls, sample: np.ndarray, num_partitions: int, seed: int = 0) -> Router:
        """Partition the k-NN graph of ``sample`` and train the network on the result with Adam."""
        rng = np.random.default_rng(seed)
        shapes = [(sample.shape[1], HIDDEN_UNITS), (HIDDEN_UNITS, num_partitions)]
        weights = [
            rng.normal(0, fan_in**-0.5, (fan_in, fan_out)) for fan_in, fan_out in shapes
        ]
        router = cls(
            [weights[0], np.zeros(HIDDEN_UNITS), weights[1], np.zeros(num_partitions)]
        )
        if num_partitions == 1:
            return router

        neighbours = build_knn_graph(sample, min(GRAPH_DEGREE, len(sample) - 1))
        labels = balanced_partition(neighbours, num_partitions, rng)
        knn_labels = labels[np.column_stack([np.arange(len(sample)), neighbours])]
        inputs = _normalise_vectors(sample)
        moments = [np.zeros((2, *layer.shape)) for layer in router.layers]
        for step in range(1, TRAINING_STEPS + 1):
            batch = rng.integers(len(sample), size=BATCH_ROWS)
            row_idx = np.repeat(np.arange(BATCH_ROWS), knn_labels.shape[1])
            targets = (
                _count_votes(
                    row_idx, knn_labels[batch].ravel(), BATCH_ROWS, num_partitions
                )
                / knn_labels.shape[1]
            )
            gradients = router._gradients(inputs[batch], targets)
            step_size = LEARNING_RATE * (1 - step / TRAINING_STEPS) / (1 - 0.9**step)
            for layer, gradient, (first_moment, second_moment) in zip(
                router.layers, gradients, moments
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.001 * (gradient**2 - second_moment)
                layer -= (
                    step_size
                    * first_moment
                    / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
                )
        return router

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.layers[0])

    def ranked_parts(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        return np.argsort(
            -self._forward(_normalise_vectors(vectors))[1], axis=1, kind="stable"
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(inputs @ self.layers[0] + self.layers[1], 0)
        return hidden, hidden @ self.layers[2] + self.layers[3]

    def _gradients(self, inputs: np.ndarray, targets: np.ndarray) -> list[np.ndarray]:
        hidden, logits = self._forward(inputs)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        grad_logits = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets
        ) / len(inputs)
        grad_hidden = grad_logits @ self.layers[2].T * (hidden > 0)
        return [
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]


def build_knn_graph(vectors: np.ndarray, degree: int) -> np.ndarray:
    """Return each vector's ``degree`` nearest neighbours by cosine similarity, excluding itself."""
    normalised = _normalise_vectors(vectors).astype(np.float32)
    blocks = []
    for start in range(0, len(vectors), BATCH_ROWS):
        similarity = normalised[start : start + BATCH_ROWS] @ normalised.T
        np.fill_diagonal(similarity[:, start:], -np.inf)
        blocks.append(np.argpartition(similarity, -degree, axis=1)[:, -degree:].copy())
    return np.concatenate(blocks)


def balanced_partition(
    neighbours: np.ndarray, num_partitions: int, rng: np.random.Generator
):
    """Assign graph nodes to ``num_partitions`` partitions of similar size with a small edge cut.

    Recursive spectral bisection gives the initial assignment. Nodes then move to the partition
    most common among their neighbours, subject to the partition size limits.
    """
    num_nodes = len(neighbours)
    node_ids = np.repeat(np.arange(num_nodes), neighbours.shape[1])
    src = np.concatenate([node_ids, neighbours.ravel()])
    dst = np.concatenate([neighbours.ravel(), node_ids])
    labels = _bisect(src, dst, num_nodes, num_partitions, rng)
    min_size = (1 - IMBALANCE) * num_nodes // num_partitions
    max_size = math.ceil((1 + IMBALANCE) * num_nodes / num_partitions)
    for _ in range(REFINING_STEPS):
        votes = _count_votes(src, labels[dst], num_nodes, num_partitions)
        best_labels = votes.argmax(axis=1)
        gain = votes.max(axis=1) - votes[np.arange(num_nodes), labels]
        # Move only a random subset, as neighbours updated simultaneously would oscillate forever.
        candidates = np.flatnonzero((gain > 0) & (rng.random(num_nodes) < 0.5))
        sizes = np.bincount(labels, minlength=num_partitions)
        for node in candidates[np.argsort(-gain[candidates], kind="stable")].tolist():
            if sizes[labels[node]] > min_size and sizes[best_labels[node]] < max_size:
                sizes[labels[node]] -= 1
                sizes[best_labels[node]] += 1
                labels[node] = best_labels[node]
    return labels


def _bisect(
    src: np.ndarray,
    dst: np.ndarray,
    num_nodes: int,
    num_partitions: int,
    rng: np.random.Generator,
):
    """Repeatedly bisect the graph, ordering nodes by a random signal smoothed over the edges."""
    labels = np.zeros(num_nodes, np.int64)
    span = np.full(num_nodes, num_partitions)
    while span.max() > 1:
        src, dst = src[labels[src] == labels[dst]], dst[labels[src] == labels[dst]]
        degree = np.maximum(np.bincount(src, minlength=num_nodes), 1)
        sizes = np.bincount(labels)
        signal = rng.normal(size=num_nodes)
        for _ in range(SMOOTHING_STEPS):
            signal += np.bincount(src, signal[dst], num_nodes) / degree
            signal -= np.bincount(labels, signal)[labels] / sizes[labels]
        rank = np.empty(num_nodes, np.int64)
        rank[np.lexsort([signal, labels])] = arrays.concat_ranges(0, sizes)
        is_upper = rank * span >= sizes[labels] * (span // 2)
        labels = labels + is_upper * (span // 2)
        span = np.where(is_upper, span - span // 2, span // 2)
    return labels


def _count_votes(
    row_idx: np.ndarray, labels: np.ndarray, num_rows: int, num_partitions: int
) -> np.ndarray:
    return np.bincount(
        row_idx * num_partitions + labels, minlength=num_rows * num_partitions
    ).reshape(num_rows, num_partitions)


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector to a root mean square of 1. Vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled**2).mean(axis=1, keepdims=True))
