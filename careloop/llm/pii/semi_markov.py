"""A semi-Markov conditional random field over candidate segments (Sarawagi and Cohen, 2004).

Each line is a lattice whose nodes are the candidates' start and end offsets. A candidate is an edge
that may take any entity label, and adjacent nodes are joined by an edge with label 0, "outside".
A path is a segmentation, scored as the sum of its segments' feature weights under their labels and
its label transition weights. The dynamic programs are vectorized across all lines in a batch.
"""

from itertools import pairwise
from typing import NamedTuple

import numpy as np

from careloop.llm.arrays import run_offsets

_IMPOSSIBLE_SCORE = -1e9


class Weights(NamedTuple):
    """Feature weights indexed by (feature, entity label) and transition weights indexed by (label, next label)."""

    features: np.ndarray
    transitions: np.ndarray

    def can_win(self, feature_ids: np.ndarray) -> np.ndarray:
        """Return a mask of candidates that can match or outscore "outside" for some label and neighbouring labels."""
        max_incoming_gain = (self.transitions - self.transitions[:, :1]).max(axis=0)
        max_outgoing_gain = (self.transitions - self.transitions[:1]).max(
            axis=1, initial=0
        )
        return (
            self.features[feature_ids].sum(axis=1)
            + (max_incoming_gain + max_outgoing_gain)[1:]
            >= 0
        ).any(axis=1)


class Lattice:
    """Lattices for a batch of lines. ``spans`` holds each line's candidates; ``features`` has one row per candidate."""

    def __init__(self, spans: list[list[tuple[int, int]]], features: np.ndarray):
        entity_edges, outside_edges, depths, self._last_nodes = [], [], [], []
        for line in spans:
            offsets = sorted({offset for span in line for offset in span})
            node_by_offset = {
                offset: len(depths) + i for i, offset in enumerate(offsets)
            }
            entity_edges += [
                (node_by_offset[start], node_by_offset[end]) for start, end in line
            ]
            outside_edges += pairwise(node_by_offset.values())
            depths += range(len(offsets))
            self._last_nodes.append(len(depths) - 1)
        self._features = features
        self._depths = np.array(depths, int)
        self._sources, self._targets = (
            np.array(entity_edges + outside_edges, int).reshape(-1, 2).T
        )
        self._forward, self._backward = (
            self._steps(self._targets),
            self._steps(self._sources)[::-1],
        )

    def decode(self, weights: Weights) -> np.ndarray:
        """Run Viterbi decoding and return each candidate's label, or 0 if it is not on its line's best path."""
        scores = self._scores(weights)
        incoming_scores, outgoing_scores = self._sweep(
            np.maximum, scores, weights.transitions
        )
        edges_by_target = np.argsort(self._targets, kind="stable")
        edge_offsets = np.searchsorted(
            self._targets[edges_by_target], np.arange(len(self._depths) + 1)
        )
        labels = np.zeros(len(scores), int)
        for node in self._last_nodes:
            label = incoming_scores[node].argmax()
            while self._depths[node]:
                edges = edges_by_target[edge_offsets[node] : edge_offsets[node + 1]]
                edge = edges[
                    np.argmax(
                        outgoing_scores[self._sources[edges], label]
                        + scores[edges, label]
                    )
                ]
                labels[edge], node = label, self._sources[edge]
                label = np.argmax(incoming_scores[node] + weights.transitions[:, label])
        return labels[: len(self._features)]

    def fit(
        self,
        labels: np.ndarray,
        label_count: int,
        passes: int = 60,
        l2_penalty: float = 0.1,
    ) -> Weights:
        """Maximize the L2-regularized log-likelihood of the ground-truth labels with AdaGrad."""
        weights = Weights(
            np.zeros((self._features.max(initial=0) + 1, label_count)),
            np.zeros((label_count + 1,) * 2),
        )
        # These scores put all probability mass on the gold path, so the expected counts equal the observed counts.
        gold_scores = self._scores(weights)
        gold_scores[: len(labels), 1:] = np.where(
            labels[:, None] == np.arange(1, label_count + 1), 100, _IMPOSSIBLE_SCORE
        )
        observed = self._expected_counts(gold_scores, weights.transitions)
        accumulators = [np.ones_like(param) for param in weights]
        for _ in range(passes):
            expected = self._expected_counts(self._scores(weights), weights.transitions)
            for param, observed_counts, expected_counts, acc in zip(
                weights, observed, expected, accumulators, strict=True
            ):
                gradient = observed_counts - expected_counts - l2_penalty * param
                acc += gradient**2
                param += gradient / np.sqrt(acc)
            # Pin the outside-to-outside weight: the number of outside edges between entities is uninformative.
            weights.transitions[0, 0] = 0
        return weights

    def _steps(
        self, nodes: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Group edges by the depth of the given endpoint, returning (edges, per-node offsets, nodes) for each depth."""
        order = np.lexsort((nodes, self._depths[nodes]))
        edges_by_depth = (
            order[start:end]
            for start, end in pairwise(run_offsets(self._depths[nodes[order]]))
        )
        return [
            (edges, starts := run_offsets(nodes[edges])[:-1], nodes[edges[starts]])
            for edges in edges_by_depth
        ]

    def _scores(self, weights: Weights) -> np.ndarray:
        scores = np.full(
            (len(self._sources), len(weights.transitions)), _IMPOSSIBLE_SCORE
        )
        scores[: len(self._features), 1:] = sum(
            weights.features[column] for column in self._features.T
        )
        scores[len(self._features) :, 0] = 0
        return scores

    def _sweep(
        self, reduce_op: np.ufunc, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass, returning each node's max or log-sum-exp path score by last label and by next label."""
        incoming_scores = np.full(
            (len(self._depths), len(transitions)), _IMPOSSIBLE_SCORE
        )
        incoming_scores[:, 0] = 0
        outgoing_scores = np.tile(transitions[0], (len(incoming_scores), 1))
        for edges, starts, nodes in self._forward:
            incoming_scores[nodes] = reduce_op.reduceat(
                outgoing_scores[self._sources[edges]] + scores[edges], starts
            )
            outgoing_scores[nodes] = _apply_transitions(
                reduce_op, incoming_scores[nodes], transitions
            )
        return incoming_scores, outgoing_scores

    def _expected_counts(self, scores: np.ndarray, transitions: np.ndarray) -> Weights:
        """Compute expected feature and transition counts with the forward-backward algorithm."""
        alpha_in, alpha_out = self._sweep(np.logaddexp, scores, transitions)
        beta_in = np.zeros_like(alpha_in)
        beta_out = np.full_like(alpha_in, _IMPOSSIBLE_SCORE)
        for edges, starts, nodes in self._backward:
            beta_out[nodes] = np.logaddexp.reduceat(
                scores[edges] + beta_in[self._targets[edges]], starts
            )
            beta_in[nodes] = _apply_transitions(
                np.logaddexp, beta_out[nodes], transitions.T
            )
        log_z = beta_in[np.arange(len(beta_in)) - self._depths, :1]

        marginals = np.exp(
            (alpha_out - log_z)[self._sources] + scores + beta_in[self._targets]
        )[: len(self._features), 1:]
        n_features = self._features.max(initial=0) + 1
        n_templates = self._features.shape[1]
        feature_counts = [
            np.bincount(
                self._features.ravel(), np.repeat(probs, n_templates), n_features
            )
            for probs in marginals.T
        ]
        max_scores = alpha_in.max(axis=1, keepdims=True)
        transition_counts = (
            np.exp(alpha_in - max_scores).T
            @ np.exp(beta_out + max_scores - log_z)
            * np.exp(transitions)
        )
        return Weights(np.column_stack(feature_counts), transition_counts)


def _apply_transitions(
    reduce_op: np.ufunc, label_scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Propagate per-label scores through one transition, reducing with max or log-sum-exp."""
    if reduce_op is np.maximum:
        return (label_scores[:, :, None] + transitions).max(axis=1)
    max_scores = label_scores.max(axis=1, keepdims=True)
    return np.log(np.exp(label_scores - max_scores) @ np.exp(transitions)) + max_scores
