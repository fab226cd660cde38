"""A linear-chain conditional random field over hashed features (Lafferty, McCallum and Pereira, 2001)."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)
N_TAGS = len(TAGS)

# Tag for the padding positions of short training sequences.
PADDING = -1


@dataclass(frozen=True)
class Chain:
    """CRF parameters: ``weights[feature, tag]`` and ``transitions[previous tag, tag]``.

    The initial state before each sequence is ``OUTSIDE``.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def decode(
        self, features: Iterable[np.ndarray], is_first: np.ndarray
    ) -> np.ndarray:
        """Return the most likely tags for concatenated sequences, given one array per feature template."""
        emissions = np.zeros((len(is_first), N_TAGS), np.float32)
        for column in features:
            emissions += self.weights.take(column, axis=0)
        scores = self.transitions[:, :, None] + np.ascontiguousarray(emissions.T)
        scores[:, :, is_first] = scores[OUTSIDE][:, is_first]
        return viterbi(scores)

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        n_features: int,
        *,
        epochs: int = 60,
        penalty: float = 0.5
    ) -> "Chain":
        """Maximise the L2-regularised log-likelihood of the tags given the features.

        The arrays are indexed as ``tags[position, sequence]`` and ``features[template, position, sequence]``.
        """
        active_features, features = np.unique(features, return_inverse=True)
        parameters = np.zeros((len(active_features) + N_TAGS, N_TAGS))
        momentum = np.zeros_like(parameters)
        second_moment = np.zeros_like(parameters)
        for _ in range(epochs):
            likelihood_grad = likelihood_gradient(
                cls(parameters[N_TAGS:], parameters[:N_TAGS]), features, tags
            )
            gradient = (
                np.vstack([likelihood_grad.transitions, likelihood_grad.weights])
                - penalty * parameters
            )
            # RMSProp with momentum. The large epsilon keeps updates smaller for rare features than for frequent ones.
            second_moment = 0.8 * second_moment + gradient**2
            momentum = 0.85 * momentum + gradient / (np.sqrt(second_moment) + 10)
            parameters += 0.2 * momentum
        weights = np.zeros((n_features, N_TAGS), np.float32)
        weights[active_features] = parameters[N_TAGS:]
        return cls(weights, parameters[:N_TAGS].astype(np.float32))


def viterbi(scores: np.ndarray) -> np.ndarray:
    """Return the best tag path from the ``OUTSIDE`` state, given transition ``scores[previous tag, tag, position]``.

    Adjacent transitions are merged pairwise until one remains, then the path is recovered by backtracking.
    This reorders the Viterbi recursion as a tree reduction, which needs only O(log n) array operations.
    """
    n_positions, levels = scores.shape[2], []
    if not n_positions:
        return np.zeros(0, np.int64)
    identity = np.where(np.eye(N_TAGS, dtype=bool), 0, -np.inf).astype(scores.dtype)[
        :, :, None
    ]
    while scores.shape[2] > 1:
        scores = (
            np.concatenate([scores, identity], axis=2)
            if scores.shape[2] % 2
            else scores
        )
        left = np.ascontiguousarray(scores[:, :, 0::2])
        right = np.ascontiguousarray(scores[:, :, 1::2])
        levels.append((left, right))
        scores = left[:, OUTSIDE, None] + right[OUTSIDE]
        for middle_tag in (BEGIN, INSIDE):
            np.maximum(
                scores, left[:, middle_tag, None] + right[middle_tag], out=scores
            )
        # Only relative scores matter, so re-centre them to avoid losing precision as the sums grow.
        scores -= scores[OUTSIDE, OUTSIDE].copy()
    path = np.array([OUTSIDE, scores[OUTSIDE, :, 0].argmax()])
    for left, right in reversed(levels):
        pairs = np.arange(left.shape[2])
        prev_tags = path[pairs]
        next_tags = path[pairs + 1]
        path = np.full(2 * len(pairs) + 1, OUTSIDE)
        path[1::2], path[2::2] = (
            left[prev_tags, :, pairs] + right[:, next_tags, pairs].T
        ).argmax(axis=1), next_tags
    return path[1 : n_positions + 1]


def likelihood_gradient(chain: Chain, features: np.ndarray, tags: np.ndarray) -> Chain:
    """Compute the log-likelihood gradient (observed minus expected counts) with the forward-backward algorithm."""
    mask = (tags != PADDING)[:, :, None]
    scores = sum(chain.weights.take(column, axis=0) for column in features)
    emissions = np.exp(scores - scores.max(axis=2, keepdims=True))
    transitions = np.exp(chain.transitions)
    forward = np.zeros((len(tags) + 1, *emissions.shape[1:]))
    backward = np.ones_like(emissions)
    forward[0, :, OUTSIDE] = 1
    for pos in range(len(tags)):
        incoming = forward[pos] @ transitions
        emissions[pos] /= (incoming * emissions[pos]).sum(axis=1, keepdims=True)
        forward[pos + 1] = incoming * emissions[pos]
    for pos in range(len(tags) - 1, 0, -1):
        backward[pos - 1] = np.where(
            mask[pos], (emissions[pos] * backward[pos]) @ transitions.T, 1
        )
    observed = np.concatenate([forward[:1], tags[:, :, None] == np.array(TAGS)])
    residuals = (
        (observed[1:] - forward[1:] * backward * mask).reshape(-1, N_TAGS).T.copy()
    )
    weight_grads = [
        sum(
            np.bincount(column.ravel(), residual, len(chain.weights))
            for column in features
        )
        for residual in residuals
    ]
    sum_axes = ([0, 1], [0, 1])
    expected = (
        np.tensordot(forward[:-1], emissions * backward * mask, sum_axes) * transitions
    )
    return Chain(
        np.column_stack(weight_grads),
        np.tensordot(observed[:-1], observed[1:], sum_axes) - expected,
    )
