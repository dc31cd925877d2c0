"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO span tagging.

Sequences are concatenated: ``features`` holds hashed feature indices, with one row per feature template and one
column per token, and ``lengths`` holds the token count of each sequence. Every sequence has an implicit ``OUTSIDE``
state before its first token and after its last.
"""

from dataclasses import dataclass

import numpy as np

from offblock.llm.fitting import minimize

OUTSIDE, BEGIN, INSIDE = range(3)
NUM_TAGS = 3
FEATURE_BITS = 17


@dataclass(frozen=True)
class Crf:
    """CRF parameters: emission ``weights[feature, tag]`` and transition scores ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission score of each tag for each token."""
        return sum(self.weights.take(feature_ids, axis=0) for feature_ids in features)

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most probable tags for all sequences, using Viterbi decoding."""
        emissions = np.ascontiguousarray(
            np.vstack([self.emissions(features), np.zeros(NUM_TAGS)]).T
        )
        step_scores = self.transitions[:, :, None] + emissions
        boundary_scores = self.transitions[:, OUTSIDE, None] + self.transitions[OUTSIDE]
        boundaries = np.cumsum(lengths)
        step_scores[:, :, boundaries] = (
            boundary_scores[:, :, None] + emissions[:, boundaries]
        )
        return _viterbi(step_scores)[:-1]


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    tags: np.ndarray,
    penalty: float,
    max_steps: int = 60,
) -> Crf:
    """Fit a CRF by maximizing the conditional log-likelihood of ``tags``, with L2 regularization strength ``penalty``."""
    active_ids, features = np.unique(features, return_inverse=True)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        matrix = params.reshape(-1, NUM_TAGS)
        loss, gradient = negative_log_likelihood(
            Crf(matrix[NUM_TAGS:], matrix[:NUM_TAGS]), features, lengths, tags
        )
        gradient = np.vstack([gradient.transitions, gradient.weights]).ravel()
        return loss + penalty * np.square(params).sum() / 2, gradient + penalty * params

    fitted = minimize(
        objective,
        np.zeros((len(active_ids) + NUM_TAGS) * NUM_TAGS),
        max_steps,
        tolerance=1e-4,
    ).reshape(-1, NUM_TAGS)
    weights = np.zeros((1 << FEATURE_BITS, NUM_TAGS), np.float32)
    weights[active_ids] = fitted[NUM_TAGS:]
    return Crf(weights, fitted[:NUM_TAGS])


def negative_log_likelihood(
    crf: Crf, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
) -> tuple[float, Crf]:
    """Return the loss and its gradient, using the forward-backward algorithm vectorized across sequences."""
    lengths = lengths[lengths > 0]
    last_tokens = np.cumsum(lengths) - 1
    first_tokens = last_tokens - lengths + 1
    later_tokens = [
        first_tokens[lengths > position] + position
        for position in range(1, lengths.max(initial=0))
    ]
    emissions = crf.emissions(features)
    emissions -= emissions.max(axis=1, keepdims=True)
    likelihoods = np.exp(emissions)
    exp_transitions = np.exp(crf.transitions)

    # ``prev_forward`` is the distribution of the previous tag given the tokens so far; ``scales`` holds the normalizers.
    prev_forward = np.zeros_like(emissions)
    forward = np.zeros_like(emissions)
    scales = np.zeros((len(tags), 1))
    for position, tokens in enumerate([first_tokens, *later_tokens]):
        prev_forward[tokens] = (
            forward[tokens - 1] if position else np.eye(NUM_TAGS)[OUTSIDE]
        )
        unnormalized = prev_forward[tokens] @ exp_transitions * likelihoods[tokens]
        scales[tokens] = unnormalized.sum(axis=1, keepdims=True)
        forward[tokens] = unnormalized / scales[tokens]
    end_scales = forward[last_tokens] @ exp_transitions[:, OUTSIDE]
    backward = np.zeros_like(emissions)
    backward[last_tokens] = exp_transitions[:, OUTSIDE] / end_scales[:, None]
    for tokens in reversed(later_tokens):
        backward[tokens - 1] = (
            backward[tokens] * likelihoods[tokens] / scales[tokens]
        ) @ exp_transitions.T

    marginals = forward * backward
    observed = np.eye(NUM_TAGS)[tags]
    expected_transitions = (
        prev_forward.T @ (backward * likelihoods / scales) * exp_transitions
    )
    expected_transitions[:, OUTSIDE] += marginals[last_tokens].sum(axis=0)
    prev_tags = np.roll(tags, 1)
    prev_tags[first_tokens] = OUTSIDE
    observed_transitions = np.eye(NUM_TAGS)[prev_tags].T @ observed
    observed_transitions[:, OUTSIDE] += observed[last_tokens].sum(axis=0)

    score = (emissions * observed).sum() + (
        crf.transitions * observed_transitions
    ).sum()
    errors = (np.tile(error, len(features)) for error in (marginals - observed).T)
    weight_grad = np.column_stack(
        [np.bincount(features.ravel(), error, len(crf.weights)) for error in errors]
    )
    return np.log(scales).sum() + np.log(end_scales).sum() - score, Crf(
        weight_grad, expected_transitions - observed_transitions
    )


def tags_to_spans(
    tags: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last token index of each span. An ``INSIDE`` tag with no open span starts a new one."""
    is_tagged = tags != OUTSIDE
    is_continuation = np.append((tags == INSIDE) & np.roll(is_tagged, 1), False)
    is_continuation[np.cumsum(lengths) - lengths] = False
    return np.flatnonzero(is_tagged & ~is_continuation[:-1]), np.flatnonzero(
        is_tagged & ~is_continuation[1:]
    )


def _viterbi(step_scores: np.ndarray) -> np.ndarray:
    """Return the tag after each step on the best path that starts and ends in ``OUTSIDE``.

    ``step_scores[a, b, t]`` scores the transition from tag a to tag b at step t. The Viterbi recurrence is
    associative, so adjacent steps can be merged pairwise. This finds the same path in O(log n) array operations,
    regardless of the length of any single sequence.
    """
    num_steps = step_scores.shape[2]
    if num_steps == 1:
        return np.array([OUTSIDE])
    num_pairs = num_steps // 2
    left = step_scores[:, :, : 2 * num_pairs : 2].copy()
    right = step_scores[:, :, 1::2].copy()
    merged = left[:, 0, None] + right[0]
    for middle_tag in range(1, NUM_TAGS):
        np.maximum(merged, left[:, middle_tag, None] + right[middle_tag], out=merged)

    merged_path = _viterbi(
        np.concatenate([merged, step_scores[:, :, 2 * num_pairs :]], axis=2)
    )
    start_tags = np.append(OUTSIDE, merged_path[: num_pairs - 1])
    end_tags = merged_path[:num_pairs]
    pair_idx = np.arange(num_pairs)
    path = np.full(num_steps, OUTSIDE)
    path[: 2 * num_pairs : 2] = (
        left[start_tags, :, pair_idx] + right[:, end_tags, pair_idx].T
    ).argmax(axis=1)
    path[1::2] = end_tags
    return path
