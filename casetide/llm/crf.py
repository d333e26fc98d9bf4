"""A linear-chain conditional random field with two labels (Lafferty, McCallum, Pereira, 2001)."""

from collections.abc import Sequence
from math import fsum
from typing import NamedTuple

import numpy as np

# Training sequences are split into chunks of this length and batched into one padded array.
CHUNK_LENGTH = 32


class FeatureSequence(NamedTuple):
    """The feature names of each item, and whether it is ``joined`` to the previous item."""

    features: Sequence[Sequence[str]]
    joined: Sequence[bool]


class Crf(NamedTuple):
    """Per-feature weights for label 1, and ``transitions[joined][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    def decode(self, sequence: FeatureSequence) -> list[int]:
        """Return the highest-scoring label sequence using the Viterbi algorithm."""
        scores, backpointers = None, []
        for names, joined in zip(*sequence):
            emission = fsum([self.weights.get(name, 0.0) for name in names])
            if scores is None:
                scores = 0.0, emission
                continue
            from_0, from_1 = self.transitions[joined]
            to_0 = scores[0] + from_0[0], scores[1] + from_1[0]
            to_1 = scores[0] + from_0[1], scores[1] + from_1[1]
            backpointers.append((int(to_0[1] > to_0[0]), int(to_1[1] > to_1[0])))
            scores = max(to_0), max(to_1) + emission
        labels = [] if scores is None else [int(scores[1] > scores[0])]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[FeatureSequence, Sequence[bool]]],
    steps: int = 120,
    learning_rate: float = 0.3,
    l2_penalty: float = 0.3,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood with Adam."""
    likelihood = CrfLogLikelihood(examples)
    parameters, first_moment, second_moment = np.zeros((3, len(likelihood.names) + 8))
    for step in range(1, steps + 1):
        gradient = likelihood.gradient(parameters) - l2_penalty * parameters
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        corrected_update = first_moment / np.sqrt(
            (second_moment + 1e-12) * (1 - 0.9**step)
        )
        parameters += learning_rate * (1 - (step - 1) / steps) * corrected_update
    weights = dict(zip(likelihood.names, parameters[:-8].tolist()))
    return Crf(weights, parameters[-8:].reshape(2, 2, 2).tolist())


class CrfLogLikelihood:
    """The log-likelihood of labelled sequences.

    The parameter vector holds one weight per feature, followed by eight transition weights.
    """

    def __init__(self, examples: Sequence[tuple[FeatureSequence, Sequence[bool]]]):
        chunks = [
            list(
                zip(
                    *[
                        column[start : start + CHUNK_LENGTH]
                        for column in (*sequence, labels)
                    ]
                )
            )
            for sequence, labels in examples
            for start in range(0, len(labels), CHUNK_LENGTH)
        ]
        self.names = sorted(
            {name for chunk in chunks for names, _, _ in chunk for name in names}
        )
        name_to_index = {name: index for index, name in enumerate(self.names)}
        shape = CHUNK_LENGTH, len(chunks)
        self._filled, self._joined, self._labels = np.zeros((3, *shape), int)
        cell_indices, feature_indices = [], []
        for column, chunk in enumerate(chunks):
            for row, (names, joined, label) in enumerate(chunk):
                self._filled[row, column] = 1
                self._joined[row, column], self._labels[row, column] = joined, label
                cell_indices += [row * len(chunks) + column] * len(names)
                feature_indices += sorted(map(name_to_index.get, names))
        self._cells = np.array(cell_indices, int)
        self._features = np.array(feature_indices, int)

    def gradient(self, parameters: np.ndarray) -> np.ndarray:
        """Return observed minus expected feature counts, using the forward-backward algorithm."""
        mask, labels = self._filled, self._labels
        emissions = np.bincount(self._cells, parameters[self._features], mask.size)
        unary_potentials = np.exp(emissions.reshape(*mask.shape, 1) * [0, 1])
        transitions = (
            parameters[-8:].reshape(2, 2, 2)[self._joined] * mask[..., None, None]
        )
        potentials = np.exp(transitions) * unary_potentials[:, :, None, :]

        forward = unary_potentials.copy()
        backward = np.ones_like(unary_potentials)
        for row in range(1, CHUNK_LENGTH):
            forward[row] = _normalize(
                np.einsum("pi,pij->pj", forward[row - 1], potentials[row])
            )
        for row in range(CHUNK_LENGTH - 1, 0, -1):
            backward[row - 1] = _normalize(
                np.einsum("pij,pj->pi", potentials[row], backward[row])
            )
        marginals = _normalize(forward * backward)[..., 1]
        pair_marginals = (
            forward[:-1, :, :, None] * potentials[1:] * backward[1:, :, None, :]
        )
        pair_marginals = _normalize(
            pair_marginals.reshape(*pair_marginals.shape[:2], 4)
        )

        errors = (labels - marginals).ravel()[self._cells]
        pair_errors = (np.eye(4)[2 * labels[:-1] + labels[1:]] - pair_marginals) * mask[
            1:, :, None
        ]
        transition_grads = [
            pair_errors[self._joined[1:] == joined].sum(axis=0) for joined in (0, 1)
        ]
        return np.concatenate(
            [np.bincount(self._features, errors, len(self.names)), *transition_grads]
        )


def _normalize(values: np.ndarray) -> np.ndarray:
    return values / np.einsum("...i->...", values)[..., None]
