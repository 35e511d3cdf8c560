"""Learn balanced partitions of a vector space that keep nearest neighbours together.

This follows Dong, Indyk, Razenshteyn and Wagner, "Learning space partitions for nearest neighbor
search", 2020: split a sample's k-NN graph into balanced partitions, then train a classifier to
predict which partitions contain a vector's neighbours. All training runs on the bounded sample.
"""

from dataclasses import dataclass

import numpy as np

_GRAPH_DEGREE = 16
_SMOOTHING_STEPS = 40
_TRAINING_STEPS = 120
_HOLDOUT_FRACTION = 0.15
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class Router:
    """A softmax classifier over partitions, with the number of ``probes`` per query."""

    weights: np.ndarray
    bias: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, in descending order of probability."""
        return np.argsort(
            -(_normalise_vectors(vectors) @ self.weights + self.bias),
            axis=1,
            kind="stable",
        )


def fit_router(sample: np.ndarray, levels: int, k: int, recall: float) -> Router:
    """Fit a router with ``2 ** levels`` partitions on a shuffled sample of vectors.

    A holdout set of queries determines how many probes reach the target ``recall`` at ``k``.
    Neighbours are closer in the full table than in the sample, so the estimate is conservative.
    """
    if levels == 0:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1), 1)
    queries, train = np.split(sample, [int(_HOLDOUT_FRACTION * len(sample))])
    points = _normalise_vectors(train).astype(np.float32)
    graph = _nearest_indices(points, points, _GRAPH_DEGREE)
    labels = partition_graph(graph, levels)
    soft_labels = np.zeros((len(points), 2**levels), np.float32)
    np.add.at(
        soft_labels,
        (np.arange(len(points))[:, None], labels[graph]),
        1 / graph.shape[1],
    )
    router = Router(*_fit_softmax_regression(points, soft_labels), probes=2**levels)

    neighbour_partitions = router.ranked(train)[:, 0][
        _nearest_indices(queries, train, k)
    ]
    required_probes = (
        np.take_along_axis(
            router.ranked(queries).argsort(axis=1), neighbour_partitions, axis=1
        )
        + 1
    )
    return Router(
        router.weights,
        router.bias,
        int(np.quantile(required_probes, recall, method="higher")),
    )


def partition_graph(graph: np.ndarray, levels: int) -> np.ndarray:
    """Return each node's partition id after ``levels`` rounds of spectral bisection.

    Each row of ``graph`` lists a node's neighbours. Repeatedly averaging random values over
    neighbours leaves the component that varies least along the edges (an approximate Fiedler
    vector), and each partition is split at that component's median.
    """
    rng = np.random.RandomState(0)
    labels = np.zeros(len(graph), int)
    for _ in range(levels):
        sizes = np.bincount(labels)
        nodes, columns = np.nonzero(labels[graph] == labels[:, None])
        src = np.append(nodes, graph[nodes, columns])
        dst = np.append(graph[nodes, columns], nodes)
        degrees = np.bincount(src, minlength=len(graph))
        values = rng.randn(len(graph))
        for _ in range(_SMOOTHING_STEPS):
            values = (values + np.bincount(src, values[dst], len(graph))) / (
                1 + degrees
            )
            values -= (np.bincount(labels, values) / sizes)[labels]
        ranks = (
            np.lexsort((values, labels)).argsort() - (sizes.cumsum() - sizes)[labels]
        )
        labels = 2 * labels + (2 * ranks >= sizes[labels])
    return labels


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest_indices(queries: np.ndarray, points: np.ndarray, k: int) -> np.ndarray:
    k = min(k, len(points))
    batches = np.split(queries, range(_ROWS_PER_BATCH, len(queries), _ROWS_PER_BATCH))
    return np.vstack(
        [(batch @ points.T).argpartition(-k)[:, -k:].copy() for batch in batches]
    )


def _fit_softmax_regression(
    points: np.ndarray, soft_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and bias by minimising cross-entropy, using gradient descent with momentum.

    The inputs' second moments bound the curvature, so preconditioning with them lets a fixed step
    size work for any input.
    """
    inputs = np.hstack([points, np.ones_like(points[:, :1])])
    moments = inputs.T @ inputs + np.eye(inputs.shape[1], dtype=inputs.dtype)
    step = np.linalg.solve(moments, inputs.T) * 2
    weights = velocity = np.zeros((inputs.shape[1], soft_labels.shape[1]), inputs.dtype)
    for _ in range(_TRAINING_STEPS):
        logits = inputs @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        velocity = 0.9 * velocity + step @ (
            soft_labels - exp_logits / exp_logits.sum(axis=1, keepdims=True)
        )
        weights = weights + velocity
    return weights[:-1], weights[-1]
