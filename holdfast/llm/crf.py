"""A linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from holdfast.llm.arrays import expand_group_indices, counts_to_offsets

_FORBIDDEN_SCORE = -100.0


class FeatureGroup(NamedTuple):
    """Dictionary-encoded features: token ``i`` has ``rows[row_of[i]]``. Most tokens share a row."""

    rows: np.ndarray
    row_of: np.ndarray


class PackedSequences:
    """Token sequences packed in time-major order, so each time step is a contiguous slice.

    Sequences are sorted by descending length, so those active at any step are a prefix of those
    active at the previous step. There is no padding, so a long sequence costs only its own length.
    """

    def __init__(self, lengths: np.ndarray):
        sorted_indices = np.argsort(-lengths, kind="stable")
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        time_steps, batch_indices = expand_group_indices(batch_sizes)
        self.tokens = (
            counts_to_offsets(lengths)[sorted_indices][batch_indices] + time_steps
        )
        offsets = counts_to_offsets(batch_sizes).tolist()
        self.steps = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]


@dataclass(frozen=True)
class ChainModel:
    """A CRF with log potentials ``weights[feature, state]`` and ``transitions[from, to]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: Sequence[FeatureGroup],
        states: np.ndarray,
        lengths: np.ndarray,
        shape: tuple[int, int],
        l2: float = 0.05,
        iterations: int = 60,
    ) -> "ChainModel":
        """Maximize the L2-regularized log-likelihood of ``states`` using full-batch Adam.

        ``shape`` is ``(n_features, n_states)``. Transitions to state 0 are always allowed. Any
        other transition is forbidden unless it occurs in the training data.
        """
        sequences = PackedSequences(lengths)
        features = [
            FeatureGroup(rows, indices[sequences.tokens]) for rows, indices in features
        ]
        targets = np.eye(shape[1])[states[sequences.tokens]]
        observed_counts = np.zeros((shape[1], shape[1]))
        for prev, curr in sequences.steps:
            observed_counts += targets[prev].T @ targets[curr]

        parameters = np.zeros((shape[0] + shape[1], shape[1]))
        model = cls(parameters[: shape[0]], parameters[shape[0] :])
        model.transitions[:, 1:][observed_counts[:, 1:] == 0] = _FORBIDDEN_SCORE
        trainable = parameters == 0
        moment1 = np.zeros_like(parameters)
        moment2 = np.zeros_like(parameters)
        for step in range(1, iterations + 1):
            marginals, expected_counts = model.expectations(
                model.scores(features).astype(float), sequences
            )
            errors = np.ascontiguousarray((marginals - targets).T)
            gradient = np.vstack([np.zeros(shape), expected_counts - observed_counts])
            for rows, indices in features:
                row_errors = np.column_stack(
                    [np.bincount(indices, e, len(rows)) for e in errors]
                )
                np.add.at(gradient, rows, row_errors[:, None])
            gradient = (gradient + l2 * parameters) * trainable
            moment1 += 0.2 * (gradient - moment1)
            moment2 += 0.2 * (gradient**2 - moment2)
            rms = np.sqrt(moment2 / (1 - 0.8**step)) + 1e-8
            parameters -= (
                0.7 * (1 - step / (iterations + 1)) * moment1 / (1 - 0.8**step) / rms
            )
        return model

    def scores(self, features: Sequence[FeatureGroup]) -> np.ndarray:
        """Compute emission scores per token and state by summing the token's feature weights."""
        weights = self.weights.astype(np.float32)
        return sum(
            weights[rows].sum(axis=1).take(indices, axis=0)
            for rows, indices in features
        )

    def expectations(
        self, scores: np.ndarray, sequences: PackedSequences
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token state marginals and expected transition counts with forward-backward.

        Both ``scores`` and the marginals have one row per entry of ``sequences.tokens``.
        """
        emissions = _normalize_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))
        transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        expected_counts = np.zeros_like(transitions)
        for prev, curr in sequences.steps:
            forward[curr] = _normalize_rows(
                forward[prev] @ transitions * emissions[curr]
            )
        for prev, curr in reversed(sequences.steps):
            weighted_backward = emissions[curr] * backward[curr]
            message = weighted_backward @ transitions.T
            normalizer = (forward[prev] * message).sum(axis=1, keepdims=True)
            expected_counts += (
                (forward[prev] / normalizer).T @ weighted_backward * transitions
            )
            backward[prev] = _normalize_rows(message)
        return _normalize_rows(forward * backward), expected_counts

    def viterbi(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Decode each sequence's most likely state path, given one row of ``scores`` per token."""
        sequences = PackedSequences(lengths)
        transitions = self.transitions.astype(scores.dtype)
        trellis = np.ascontiguousarray(scores.take(sequences.tokens, axis=0).T)
        for prev, curr in sequences.steps:
            trellis[:, curr] += (trellis[:, None, prev] + transitions[:, :, None]).max(
                axis=0
            )
        path = trellis.argmax(axis=0)
        for prev, curr in reversed(sequences.steps):
            path[prev] = (
                trellis[:, prev] + transitions.take(path[curr], axis=1)
            ).argmax(axis=0)
        states = np.empty_like(path)
        states[sequences.tokens] = path
        return states


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))
