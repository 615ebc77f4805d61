"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Nodes are tokens. Chain edges connect adjacent tokens, and skip edges connect similar tokens at any
distance. Edges of the same type share one potential table. The graph has cycles, so both training
and inference compute marginals with loopy belief propagation.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Fixed so that a document's labels do not depend on the other documents in its batch.
_INFERENCE_ITERATIONS = 8
_DAMPING = 0.3
# Mentions of the same token are not independent evidence. Cap the total weight of their messages
# to a node so that repetition alone cannot override a context cue or create a label.
_MAX_VOTES = 2
# Features seen in fewer batches are dropped to avoid overfitting.
_MIN_BATCHES = 3
_EPOCHS = 8
_LEARNING_RATE = 0.6


@dataclass(frozen=True)
class TokenGraph:
    """A graph with one feature hash per template and node, and two node arrays per edge type."""

    features: np.ndarray
    chain: tuple[np.ndarray, np.ndarray]
    skips: tuple[np.ndarray, np.ndarray]


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _scatter_add(values: np.ndarray, indices: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(indices, row, size) for row in values], np.float32)


@dataclass(frozen=True)
class SkipChainField:
    """A CRF with ``weights`` per feature and label and ``potentials`` per edge type and label pair.

    Weight rows follow the sorted ``vocabulary``, with a final row for out-of-vocabulary features.
    """

    vocabulary: np.ndarray
    weights: np.ndarray
    potentials: np.ndarray

    @classmethod
    def fit(cls, batches: Sequence[tuple[TokenGraph, np.ndarray]]) -> "SkipChainField":
        """Train with AdaGrad on graphs paired with a mask of each node's allowed labels.

        Unlabelled nodes allow every label. The gradient is the model's expectation under these
        constraints minus its unconstrained expectation.
        """
        label_count = len(batches[0][1])
        batch_features = np.concatenate(
            [np.unique(graph.features) for graph, _ in batches]
        )
        features, batch_counts = np.unique(batch_features, return_counts=True)
        vocabulary = features[batch_counts >= min(_MIN_BATCHES, len(batches))]
        weights = np.zeros((len(vocabulary) + 1, label_count), np.float32)
        model = cls(
            vocabulary, weights, np.zeros((2, label_count, label_count), np.float32)
        )
        weight_sq_grads, potential_sq_grads = map(
            np.ones_like, (model.weights, model.potentials)
        )
        for graph, allowed_labels in list(batches) * _EPOCHS:
            clamped_nodes, clamped_edges = model.marginals(graph, allowed_labels)
            free_nodes, free_edges = model.marginals(graph, True)

            active_rows, inverse_indices = np.unique(
                model._rows(graph), return_inverse=True
            )
            residuals = np.tile(clamped_nodes - free_nodes, len(graph.features))
            gradient = _scatter_add(
                residuals, inverse_indices.ravel(), len(active_rows)
            ).T
            weight_sq_grads[active_rows] += gradient**2
            model.weights[active_rows] += (
                _LEARNING_RATE * gradient / np.sqrt(weight_sq_grads[active_rows])
            )

            gradient = clamped_edges - free_edges
            potential_sq_grads += gradient**2
            model.potentials[:] += (
                _LEARNING_RATE * gradient / np.sqrt(potential_sq_grads)
            )
        return model

    def _rows(self, graph: TokenGraph) -> np.ndarray:
        rows = np.searchsorted(self.vocabulary, graph.features)
        return np.where(
            self.vocabulary.take(rows, mode="clip") == graph.features, rows, -1
        )

    def marginals(
        self, graph: TokenGraph, allowed_labels: np.ndarray | bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return label probabilities per node and expected label pair counts per edge type."""
        unary_scores = np.where(
            allowed_labels, self.weights[self._rows(graph)].sum(axis=0).T, -np.inf
        ).copy("C")
        tables = np.exp(self.potentials)
        # The two directions of an edge type are adjacent, so ``i ^ 1`` is the reverse direction.
        directed_edges = []
        for (sources, targets), table in zip((graph.chain, graph.skips), tables):
            directed_edges += [(sources, targets, table.T), (targets, sources, table)]

        in_degrees = [
            np.bincount(receivers)[receivers] for _, receivers, _ in directed_edges
        ]
        message_weights = [
            np.minimum(_MAX_VOTES / degree, 1, dtype=np.float32)
            for degree in in_degrees
        ]
        beliefs, messages = unary_scores, [0.0] * len(directed_edges)
        for _ in range(_INFERENCE_ITERATIONS):
            cavity_beliefs = [
                _softmax(beliefs.take(senders, axis=1) - messages[i ^ 1])
                for i, (senders, _, _) in enumerate(directed_edges)
            ]
            beliefs = unary_scores.copy()
            for i, (_, receivers, table) in enumerate(directed_edges):
                new_message = message_weights[i] * np.log(table @ cavity_beliefs[i])
                messages[i] = _DAMPING * messages[i] + (1 - _DAMPING) * new_message
                beliefs += _scatter_add(messages[i], receivers, unary_scores.shape[1])

        pair_counts = [
            table * (source / (source * (table @ target)).sum(axis=0) @ target.T)
            for table, source, target in zip(
                tables, cavity_beliefs[::2], cavity_beliefs[1::2]
            )
        ]
        return _softmax(beliefs), np.array(pair_counts)
