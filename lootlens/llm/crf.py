"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) that tags spans of tokens."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Weights are quantised to multiples of this unit, so a text's tags do not depend on the other texts in its batch.
_UNIT = 2.0**-12
_FORBIDDEN_SCORE = -(2**24)
_LANE_LENGTH = 64

_EPOCHS = 12
_BATCH_SIZE = 128
_LEARNING_RATE = 0.5
_L2_PENALTY = 0.1


class TokenSequences(NamedTuple):
    """The concatenated tokens of a batch of texts.

    ``features`` has one array of per-token feature ids for each template. ``joints`` holds the type of boundary between
    each token and the previous one. The ``padding`` tokens around each text are always ``OUTSIDE`` to separate texts.
    """

    features: Sequence[np.ndarray]
    joints: np.ndarray
    padding: np.ndarray


@dataclass(frozen=True)
class LinearChainCRF:
    """Scores a tag sequence by summing ``emissions[feature, tag]`` and ``transitions[previous tag, tag, boundary]``."""

    emissions: np.ndarray
    transitions: np.ndarray

    def scores(self, sequences: TokenSequences) -> np.ndarray:
        """Return each token's emission score for each tag."""
        scores = sum(
            self.emissions.take(feature_ids, axis=0)
            for feature_ids in sequences.features
        )
        scores[sequences.padding, BEGIN:] = _FORBIDDEN_SCORE
        return scores

    def best_tags(self, sequences: TokenSequences) -> np.ndarray:
        """Return the highest-scoring tags by Viterbi decoding. Ties go to the lower tag, working back from the end."""
        num_tokens = len(sequences.joints)
        initial_scores = np.array(
            [0, _FORBIDDEN_SCORE, _FORBIDDEN_SCORE], self.emissions.dtype
        )
        scores = _split_into_lanes(self.scores(sequences))
        boundary_types = _split_into_lanes(sequences.joints)
        trellis = np.empty_like(scores)
        backpointers = np.empty(scores.shape, np.int8)

        def forward(step: int, prev_scores: np.ndarray) -> np.ndarray:
            path_scores = prev_scores[:, None] + self.transitions.take(
                boundary_types[step], axis=2
            )
            best_scores = path_scores.max(axis=0)
            backpointers[step] = np.where(
                path_scores[OUTSIDE] == best_scores,
                OUTSIDE,
                INSIDE - (path_scores[BEGIN] == best_scores),
            )
            best_scores += scores[step]
            return best_scores - best_scores.max(axis=0)

        _run_recurrence(forward, initial_scores, trellis)
        last_lane, last_step = divmod(num_tokens - 1, _LANE_LENGTH)
        final_tag = trellis[last_step, :, last_lane].argmax()
        backpointers[last_step + 1 :, :, last_lane] = final_tag
        reversed_pointers = backpointers[::-1, :, ::-1]
        lanes = np.arange(last_lane + 1)
        prev_tags = np.empty(boundary_types.shape, np.int8)
        _run_recurrence(
            lambda step, tags: reversed_pointers[step, tags, lanes],
            final_tag,
            prev_tags,
        )
        return np.append(prev_tags.T.ravel()[::-1][1:num_tokens], final_tag)


def fit_crf(
    sequences: TokenSequences,
    tags: np.ndarray,
    num_features: int,
    num_boundary_types: int,
    seed: int,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised conditional likelihood of ``tags`` with AdaGrad.

    A span may only cross boundary types that occur inside a labelled span. Otherwise a small per-token gain, which
    goes unnoticed in short texts, would accumulate over a long run of one word until the whole run became a span.
    """
    starts, ends = np.flatnonzero(np.diff(sequences.padding)).reshape(-1, 2).T + 1
    by_length = np.argsort(ends - starts, kind="stable")
    batches = []
    feature_ids = np.array(sequences.features)
    for text_ids in np.array_split(by_length, -(-len(starts) // _BATCH_SIZE)):
        # Pad shorter texts by repeating the padding token that follows them.
        positions = np.minimum(
            starts[text_ids] + np.arange((ends - starts)[text_ids].max() + 1)[:, None],
            ends[text_ids],
        )
        batches.append(
            (
                TokenSequences(
                    feature_ids[:, positions],
                    sequences.joints[positions],
                    sequences.padding[positions],
                ),
                tags[positions],
            )
        )
    weights = np.zeros((num_features, len(TAGS))), np.zeros(
        (len(TAGS), len(TAGS), num_boundary_types)
    )
    accumulators = [np.ones_like(param) for param in weights]
    rng = np.random.default_rng(seed)
    for _ in range(_EPOCHS):
        for batch_index in rng.permutation(len(batches)):
            for param, accumulator, gradient in zip(
                weights,
                accumulators,
                likelihood_gradient(LinearChainCRF(*weights), *batches[batch_index]),
            ):
                gradient -= _L2_PENALTY / len(batches) * param
                accumulator += gradient**2
                param += _LEARNING_RATE * gradient / np.sqrt(accumulator)
    emissions, transitions = (
        np.rint(param / _UNIT).astype(np.int32) for param in weights
    )
    transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
    transitions[
        :,
        INSIDE,
        np.setdiff1d(np.arange(num_boundary_types), sequences.joints[tags == INSIDE]),
    ] = _FORBIDDEN_SCORE
    return LinearChainCRF(emissions, transitions)


def likelihood_gradient(
    model: LinearChainCRF, sequences: TokenSequences, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return observed minus expected feature counts using forward-backward. Input arrays have one column per text."""
    potentials = np.exp(
        np.moveaxis(model.transitions, 2, 0)[sequences.joints]
        + model.scores(sequences)[..., None, :]
    )
    one_hot = np.eye(len(TAGS))[np.vstack([np.full_like(tags[0], OUTSIDE), tags])]
    alpha = np.empty_like(one_hot)
    beta = np.ones_like(one_hot)
    alpha[0] = one_hot[0]
    for step in range(len(tags)):
        forward = np.einsum("ti,tij->tj", alpha[step], potentials[step])
        backward = np.einsum("tij,tj->ti", potentials[~step], beta[~step])
        alpha[step + 1], beta[~step - 1] = (
            message / message.sum(axis=1, keepdims=True)
            for message in (forward, backward)
        )
    expected = alpha[:-1, :, :, None] * potentials * beta[1:, :, None, :]
    residuals = one_hot[:-1, :, :, None] * one_hot[
        1:, :, None, :
    ] - expected / expected.sum(axis=(2, 3), keepdims=True)

    def sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        return np.array(
            [
                np.bincount(indices.ravel(), column, size)
                for column in values.reshape(tags.size, -1).T
            ]
        )

    tag_residuals = residuals.sum(axis=2)
    emission_gradient = sum(
        sum_by_index(feature_ids, tag_residuals, len(model.emissions))
        for feature_ids in sequences.features
    ).T
    return emission_gradient, sum_by_index(
        sequences.joints, residuals, model.transitions.shape[2]
    ).reshape(model.transitions.shape)


def tagged_spans(tags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the first and last token of each span."""
    return np.flatnonzero(tags == BEGIN), np.flatnonzero(
        (tags != OUTSIDE) & np.append(tags[1:] != INSIDE, True)
    )


def _split_into_lanes(values: np.ndarray) -> np.ndarray:
    """Split a sequence into zero-padded, fixed-length lanes, with the step as the first axis and the lane as the last."""
    padded = np.concatenate(
        [
            values,
            np.zeros((-len(values) % _LANE_LENGTH, *values.shape[1:]), values.dtype),
        ]
    )
    return np.ascontiguousarray(
        np.moveaxis(padded.reshape(-1, _LANE_LENGTH, *values.shape[1:]), 0, -1)
    )


def _run_recurrence(
    step_fn: Callable[[int, np.ndarray], np.ndarray],
    initial_state: np.ndarray,
    states: np.ndarray,
) -> None:
    """Fill ``states`` with the same result as a sequential scan, but vectorised across lanes.

    Each lane starts from a guess and is rerun from the previous lane's final state until nothing changes. The effect
    of the initial state decays quickly, so the second pass usually stops after a few steps.
    """
    start_states = np.repeat(
        np.asarray(initial_state)[..., None], states.shape[-1], axis=-1
    )
    is_rerun = False
    while True:
        state = start_states
        for step in range(len(states)):
            state = step_fn(step, state)
            if is_rerun and np.array_equal(state, states[step]):
                return
            states[step] = state
        start_states[..., 1:], is_rerun = state[..., :-1], True
