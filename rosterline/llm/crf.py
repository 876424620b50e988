"""The forward-backward algorithm for a linear-chain conditional random field (CRF).

Computation is vectorized across sequences. They are sorted by descending length, so the sequences
active at each time step are a prefix of those at the previous step.
"""

import numpy as np

from rosterline.llm import arrays


class Posterior:
    """The posterior distribution over label sequences, given their log potentials.

    ``emissions`` has one row per item and one column per label, ``transitions[a, b]`` scores the
    transition from label ``a`` to label ``b``, and ``offsets`` delimits the sequences.
    """

    def __init__(
        self, emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
    ):
        self._offsets = offsets
        self._moves = np.exp(transitions - transitions.max())
        self._evidence = np.exp(emissions - emissions.max(axis=1, keepdims=True))
        positions, step_offsets = _time_major_layout(offsets)
        evidence = np.empty_like(self._evidence)
        evidence[positions] = self._evidence
        forward = evidence.copy()
        backward = np.ones_like(evidence)

        def get_step_slices(step: int) -> tuple[slice, slice]:
            prev_start, start, end = step_offsets[step - 1 : step + 2]
            return slice(prev_start, prev_start + end - start), slice(start, end)

        steps = range(1, len(step_offsets) - 1)
        for prev, curr in map(get_step_slices, steps):
            forward[curr] = _normalize_rows(
                (forward[prev] @ self._moves) * evidence[curr]
            )
        for prev, curr in map(get_step_slices, reversed(steps)):
            backward[prev] = _normalize_rows(
                (evidence[curr] * backward[curr]) @ self._moves.T
            )
        self._forward = forward[positions]
        self._backward = backward[positions]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label for each item."""
        return _normalize_rows(self._forward * self._backward)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected count of each label transition, summed over all sequences."""
        indices = non_initial_indices(self._offsets)
        prev = self._forward[indices - 1]
        curr = (self._evidence * self._backward)[indices]
        normalizers = ((prev @ self._moves) * curr).sum(axis=1, keepdims=True)
        return self._moves * ((prev / normalizers).T @ curr)


def non_initial_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the indices of all items except the first in each sequence."""
    return np.flatnonzero(~arrays.run_starts(arrays.parent_indices(offsets)))


def _time_major_layout(offsets: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return each item's position in time-major order and the offsets of the time steps."""
    sequence_ids = arrays.parent_indices(offsets)
    steps = np.arange(offsets[-1]) - offsets[sequence_ids]
    step_offsets = arrays.lengths_to_offsets(np.bincount(steps))
    rank_by_length = np.argsort(np.argsort(-np.diff(offsets)))
    return step_offsets[steps] + rank_by_length[sequence_ids], step_offsets.tolist()


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.einsum("ij->i", matrix)[:, None]
