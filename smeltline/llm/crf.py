"""A linear-chain conditional random field (CRF), vectorised over batches of sequences.

Each token has a few 64-bit attributes. Its emission score for a label is the sum of the attribute
weights of all tokens within ``CONTEXT_RADIUS`` positions, and each pair of adjacent labels has a
transition weight. Training and decoding loop over positions while NumPy vectorises across
sequences. Decoding first splits the sequences at tokens that are certain to have label 0, so one
very long sequence does not dominate the iteration count.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from smeltline.llm.characters import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    flag_changes,
    members,
)
from smeltline.llm.optimise import dot, minimise

CONTEXT_RADIUS = 2

_OFFSETS = range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)


@dataclass(frozen=True)
class Tokens:
    """Concatenated token sequences, with one array per attribute. Lengths must be positive."""

    attributes: list[np.ndarray]
    lengths: np.ndarray


@dataclass(frozen=True)
class Crf:
    """A CRF's attribute vocabularies and weights. Most tokens are expected to have label 0."""

    vocabularies: list[pa.Array]
    # Indexed by (offset, attribute value, label).
    weights: np.ndarray
    # Indexed by (previous label, current label).
    transitions: np.ndarray

    @classmethod
    def train(
        cls,
        tokens: Tokens,
        labels: np.ndarray,
        label_count: int,
        *,
        min_count: int = 3,
        margin: float = 2.0,
        l2: float = 0.05,
        steps: int = 70,
    ) -> "Crf":
        """Fit by maximum likelihood, treating values seen under ``min_count`` times as unknown.

        ``margin`` is added to the score of each incorrect label, so longer incorrect spans need a
        larger score gap than short ones (Gimpel and Smith, "Softmax-Margin CRFs", 2010).
        """
        value_counts = (
            np.unique(values, return_counts=True) for values in tokens.attributes
        )
        vocabularies = [
            pa.array(values[counts >= min_count]) for values, counts in value_counts
        ]
        lattice = _Lattice(tokens.lengths)
        contexts = _ContextWindows(tokens, vocabularies, lattice.order)
        shape = len(_OFFSETS), contexts.value_count, label_count
        targets = np.eye(label_count)[labels[lattice.order]]
        margins, observed_counts = margin * (1 - targets), np.zeros(
            (label_count, label_count)
        )
        for prev, curr in lattice.moves:
            observed_counts += targets[prev].T @ targets[curr]

        def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            transitions, weights = np.split(parameters, [label_count**2])
            return weights.reshape(shape), transitions.reshape(label_count, label_count)

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack(parameters)
            scores = contexts.scores(weights) + margins
            log_z, marginals, expected_counts = lattice.forward_backward(
                scores, transitions
            )
            loss = log_z - dot(scores, targets) - dot(transitions, observed_counts)
            weight_grad = contexts.spread_over_weights(marginals - targets)
            grad = np.concatenate(
                [(expected_counts - observed_counts).ravel(), weight_grad.ravel()]
            )
            return loss + l2 * dot(parameters, parameters) / 2, grad + l2 * parameters

        fitted = minimise(objective, np.zeros(label_count**2 + np.prod(shape)), steps)
        return cls(vocabularies, *unpack(fitted.astype(np.float32)))

    def token_scores(self, tokens: Tokens) -> np.ndarray:
        """Return each token's emission score for each label, excluding transitions."""
        return _ContextWindows(tokens, self.vocabularies).scores(self.weights)

    def decode(self, tokens: Tokens) -> np.ndarray:
        """Return each token's label on its sequence's Viterbi path. Ties go to lower labels."""
        # Scoring relative to label 0 keeps the sums small enough for float32 at any length.
        scores = _ContextWindows(tokens, self.vocabularies).scores(
            self.weights - self.weights[..., :1]
        )
        transitions = self.transitions - self.transitions[0, 0]
        is_boundary = np.zeros(len(scores) + 1, bool)
        is_boundary[sizes_to_offsets(tokens.lengths)] = True
        candidates = _find_candidate_tokens(scores, transitions, is_boundary)
        is_run_start = (np.diff(candidates, prepend=-2) > 1) | is_boundary[candidates]

        # A run of candidate tokens has label 0 on either side, except at sequence boundaries.
        run_scores = scores[candidates]
        run_scores[is_run_start & ~is_boundary[candidates]] += transitions[0]
        run_scores[
            np.roll(is_run_start, -1) & ~is_boundary[candidates + 1]
        ] += transitions[:, 0]
        lattice = _Lattice(
            np.diff(np.flatnonzero(is_run_start), append=len(candidates))
        )
        labels = np.zeros(len(scores), np.intp)
        labels[candidates[lattice.order]] = lattice.viterbi(
            run_scores[lattice.order], transitions
        )
        return labels


def _find_candidate_tokens(
    scores: np.ndarray, transitions: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return the indices of tokens in any span that could score above 0, the label 0 baseline.

    Taking the best label and incoming transition for each token gives an upper bound on the score
    of any span as a difference of prefix sums.
    """
    if len(transitions) == 1:
        return np.empty(0, np.intp)
    label_scores = np.ascontiguousarray(scores[:, 1:].T)

    def get_max_scores(incoming: np.ndarray) -> np.ndarray:
        return (label_scores + incoming[:, None]).max(axis=0)

    entry_scores = np.where(
        is_boundary[:-1], label_scores.max(axis=0), get_max_scores(transitions[0, 1:])
    )
    prefix_sums = np.cumsum(
        get_max_scores(transitions[1:, 1:].max(axis=0)), dtype=np.float64
    )
    exit_scores = np.where(is_boundary[1:], 0, transitions[1:, 0].max())
    best_start = np.maximum.accumulate(entry_scores - prefix_sums)
    best_end = np.maximum.accumulate((prefix_sums + exit_scores)[::-1])[::-1]
    return np.flatnonzero(best_start + best_end > 0)


class _ContextWindows:
    """The attribute values in each token's context window, with tokens in the given ``order``."""

    def __init__(
        self,
        tokens: Tokens,
        vocabularies: list[pa.Array],
        order: np.ndarray | slice = slice(None),
    ):
        # Tokens with the same encoded attributes share a type, so their weights are summed once.
        type_ids, self._values, self.value_count = _encode_token_types(
            tokens.attributes, vocabularies
        )
        padded = np.full(
            len(type_ids) + CONTEXT_RADIUS * (len(tokens.lengths) + 1),
            len(self._values) - 1,
        )
        sequence_ids, _ = members(tokens.lengths)
        positions = np.arange(len(type_ids)) + CONTEXT_RADIUS * (sequence_ids + 1)
        padded[positions] = type_ids
        self._neighbours = [
            padded.take(positions[order] + offset) for offset in _OFFSETS
        ]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        scores = np.zeros((len(self._neighbours[0]), weights.shape[-1]), weights.dtype)
        for type_scores, neighbours in zip(
            weights[:, self._values].sum(axis=2), self._neighbours
        ):
            scores += type_scores.take(neighbours, axis=0)
        return scores

    def spread_over_weights(self, score_grad: np.ndarray) -> np.ndarray:
        """Backpropagate the gradient from the token scores to the weights."""
        weight_grad = np.empty((len(_OFFSETS), self.value_count, score_grad.shape[1]))
        value_ids, (type_count, attribute_count) = (
            self._values.ravel(),
            self._values.shape,
        )
        for label, label_grad in enumerate(np.ascontiguousarray(score_grad.T)):
            for offset, neighbours in enumerate(self._neighbours):
                type_grad = np.bincount(neighbours, label_grad, type_count).repeat(
                    attribute_count
                )
                weight_grad[offset, :, label] = np.bincount(
                    value_ids, type_grad, self.value_count
                )
        return weight_grad


class _Lattice:
    """Tokens in time-major order: sorted by position, then by descending sequence length."""

    def __init__(self, lengths: np.ndarray):
        batch_sizes = np.cumsum(np.bincount(lengths)[:0:-1])[::-1]
        positions, ranks = members(batch_sizes)
        sequence_ids = np.argsort(-lengths, kind="stable").take(ranks)
        self.order = sizes_to_offsets(lengths).take(sequence_ids) + positions
        # One pair of slices per step: the tokens that have a successor, and those successors.
        self.moves = [
            (slice(prev_start, prev_start + end - start), slice(start, end))
            for (prev_start, start), (_, end) in pairwise(
                pairwise(sizes_to_offsets(batch_sizes).tolist())
            )
        ]

    def forward_backward(
        self, scores: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, label marginals and expected transition counts."""
        max_scores = scores.max(axis=1, keepdims=True)
        exp_scores = np.exp(scores - max_scores)
        exp_transitions = np.exp(transitions)
        scales = exp_scores.sum(axis=1, keepdims=True)
        alpha = exp_scores / scales
        for prev, curr in self.moves:
            unscaled = alpha[prev] @ exp_transitions * exp_scores[curr]
            scales[curr] = unscaled.sum(axis=1, keepdims=True)
            alpha[curr] = unscaled / scales[curr]
        beta = np.ones_like(alpha)
        pair_sums = np.zeros_like(transitions)
        for prev, curr in reversed(self.moves):
            message = exp_scores[curr] * beta[curr] / scales[curr]
            beta[prev] = message @ exp_transitions.T
            pair_sums += alpha[prev].T @ message
        return (
            np.log(scales).sum() + max_scores.sum(),
            alpha * beta,
            pair_sums * exp_transitions,
        )

    def viterbi(self, scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        path_scores = np.ascontiguousarray(scores.T)
        for prev, curr in self.moves:
            path_scores[:, curr] += (
                path_scores[:, None, prev] + transitions[:, :, None]
            ).max(axis=0)
        labels = path_scores.argmax(axis=0)
        for prev, curr in reversed(self.moves):
            transition_scores = transitions.take(labels[curr], axis=1)
            labels[prev] = (path_scores[:, prev] + transition_scores).argmax(axis=0)
        return labels


def _encode_token_types(
    attributes: list[np.ndarray], vocabularies: list[pa.Array]
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each token's type id, each type's attribute value ids, and the number of value ids.

    Each attribute reserves one id for unknown values and one for padding beyond the sequence. The
    last type consists of the padding ids.
    """
    offsets = sizes_to_offsets([len(vocabulary) + 2 for vocabulary in vocabularies])
    value_ids = [
        pc.index_in(values, vocabulary).fill_null(len(vocabulary)).to_numpy() + offset
        for values, vocabulary, offset in zip(attributes, vocabularies, offsets)
    ]
    key = np.zeros(len(value_ids[0]), np.uint64)
    for column in value_ids:
        key = (key + column.view(np.uint64)) * GOLDEN_GAMMA
    encoded = pa.array(key).dictionary_encode()
    type_ids = encoded.indices.to_numpy().astype(np.intp)
    representatives = np.empty(len(encoded.dictionary), np.intp)
    representatives[type_ids] = np.arange(len(type_ids))
    values = np.column_stack([column[representatives] for column in value_ids])
    return type_ids, np.vstack([values, offsets[1:] - 1]), int(offsets[-1])
