"""A linear-chain conditional random field (CRF) with batched training and decoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from keelstar.llm.arrays import (
    hash_multipliers,
    lengths_to_offsets,
    lengths_to_parent_indices,
    lookup_indices,
    concat_ranges,
)
from keelstar.llm.optimize import minimize

# Context window: a token's label is scored from the features of the tokens at these offsets.
CONTEXT_OFFSETS = (-3, -2, -1, 0, 1, 2)


class PackedSequences:
    """Sequences packed in time-major order, longest first, so each time step is a contiguous slice of tokens."""

    def __init__(self, lengths: np.ndarray):
        starts = lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
        batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self.order = starts[concat_ranges(0, batch_sizes)] + lengths_to_parent_indices(
            batch_sizes
        )
        offsets = lengths_to_offsets(batch_sizes).tolist()
        # Aligned (previous, current) token slices for each time step after the first.
        self.moves = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for prev_start, start, end in zip(offsets, offsets[1:], offsets[2:])
        ]


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF parameters: known feature hashes, emission weights by context position and label, and transition weights.

    The last row of each ``emissions`` table is for unknown features, and the second-to-last row is for padding.
    """

    features: np.ndarray
    emissions: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        hashes: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        num_labels: int,
        l2_penalty: float = 0.1,
    ) -> LinearChainCrf:
        """Fit the model by maximising the conditional likelihood of the labels with L2 regularisation.

        Args:
            hashes: feature hashes, with one row per feature type and one column per token.
            lengths: number of tokens in each sequence.
        """
        unique_hashes, counts = np.unique(hashes, return_counts=True)
        # Drop features seen only once, which also provides training data for the unknown-feature weights.
        features = unique_hashes[counts > 1]
        packed = PackedSequences(lengths)
        profiles, context_ids = _build_emission_profiles(
            features, hashes, lengths, packed
        )
        targets = np.eye(num_labels)[labels[packed.order]]
        shape = len(CONTEXT_OFFSETS), len(features) + 2, num_labels
        observed_transitions = sum(
            (targets[prev].T @ targets[curr] for prev, curr in packed.moves),
            np.zeros(1),
        )

        def build_model(params: np.ndarray) -> LinearChainCrf:
            emissions, transitions = np.split(
                params.astype(np.float32), [np.prod(shape)]
            )
            return cls(
                features,
                emissions.reshape(shape),
                transitions.reshape(num_labels, num_labels),
            )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            crf = build_model(params)
            scores = crf._scores(profiles, context_ids)
            marginals, expected_transitions = forward_backward(
                scores.astype(float), crf.transitions.astype(float), packed
            )
            errors = np.ascontiguousarray((marginals - targets).T)
            emission_grad = np.zeros(shape)
            for table, profile_ids in zip(emission_grad, context_ids):
                profile_grad = np.transpose(
                    [np.bincount(profile_ids, error, len(profiles)) for error in errors]
                )
                np.add.at(table, profiles, profile_grad[:, None])
            return (
                np.concatenate(
                    [
                        emission_grad.ravel(),
                        (expected_transitions - observed_transitions).ravel(),
                    ]
                )
                + l2_penalty * params
            )

        return build_model(
            minimize(
                compute_gradient,
                np.zeros(np.prod(shape) + num_labels**2),
                steps=150,
                rate=0.1,
            )
        )

    def decode(self, hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict a label for each token using Viterbi decoding."""
        packed = PackedSequences(lengths)
        labels = np.empty(hashes.shape[1], np.int64)
        scores = self._scores(
            *_build_emission_profiles(self.features, hashes, lengths, packed)
        )
        labels[packed.order] = viterbi(scores, self.transitions, packed)
        return labels

    def _scores(
        self, profiles: np.ndarray, context_ids: list[np.ndarray]
    ) -> np.ndarray:
        scores = np.zeros((len(context_ids[0]), len(self.transitions)), np.float32)
        for table, profile_ids in zip(self.emissions, context_ids):
            scores += table[profiles].sum(axis=1).take(profile_ids, axis=0)
        return scores


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> np.ndarray:
    """Return the highest-scoring label paths, given emission scores in packed order. Ties go to the lower label."""
    path_scores = scores.T.copy()
    for prev, curr in packed.moves:
        path_scores[:, curr] += (
            path_scores[:, None, prev] + transitions[:, :, None]
        ).max(axis=0)
    path_scores = path_scores.T.copy()
    labels = path_scores.argmax(axis=1)
    for prev, curr in reversed(packed.moves):
        labels[prev] = (path_scores[prev] + transitions.T[labels[curr]]).argmax(axis=1)
    return labels


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, packed: PackedSequences
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts with the forward-backward algorithm."""
    emission_probs = _normalize_rows(np.exp(scores - scores.max(axis=1, keepdims=True)))
    exp_transitions = np.exp(transitions)
    forward = emission_probs.copy()
    backward = np.ones_like(emission_probs)
    transition_sums = np.zeros_like(exp_transitions)
    for prev, curr in packed.moves:
        forward[curr] = _normalize_rows(
            forward[prev] @ exp_transitions * emission_probs[curr]
        )
    for prev, curr in reversed(packed.moves):
        message = _normalize_rows(emission_probs[curr] * backward[curr])
        backward[prev] = message @ exp_transitions.T
        transition_sums += (
            forward[prev] / (forward[prev] * backward[prev]).sum(axis=1, keepdims=True)
        ).T @ message
    return _normalize_rows(forward * backward), transition_sums * exp_transitions


def _build_emission_profiles(
    features: np.ndarray,
    hashes: np.ndarray,
    lengths: np.ndarray,
    packed: PackedSequences,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct combinations of emission rows (profiles) and each token's profile id per context offset.

    There are typically few profiles. Profile 0 is padding, and tokens are in packed order.
    """
    feature_indices = lookup_indices(features, hashes.ravel()).reshape(hashes.shape)
    codes, profile_hashes = pd.factorize(
        (
            feature_indices.astype(np.uint64)
            * hash_multipliers(len(feature_indices))[:, None]
        ).sum(axis=0)
    )
    representatives = np.empty(len(profile_hashes), np.int64)
    representatives[codes] = np.arange(len(codes))
    profiles = np.vstack(
        [
            np.full(len(feature_indices), len(features)),
            feature_indices[:, representatives].T,
        ]
    )

    pad_width = max(map(abs, CONTEXT_OFFSETS))
    positions = np.arange(len(codes)) + pad_width * (
        lengths_to_parent_indices(lengths) + 1
    )
    padded = np.zeros(len(codes) + pad_width * (len(lengths) + 1), np.int64)
    padded[positions] = codes + 1
    packed_positions = positions[packed.order]
    return profiles, [padded[packed_positions + offset] for offset in CONTEXT_OFFSETS]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
