"""Recompression of a token sequence, tracking the interior of each window.

A round (Jeż, "Recompression: a simple and powerful technique for word equations", 2016) replaces
each run of one symbol with a new symbol. It then splits the alphabet into left and right symbols
and replaces each left-right pair. Symbol ids and left/right assignments are content hashes, so they
are consistent across executors.

How the ends of a window are compressed depends on the surrounding tokens. The rest, its *interior*,
depends only on the window's own tokens: equal windows have equal interiors after every round.
"""

import numpy as np

from rosterline.llm import arrays


class Recompression:
    """The current symbols of a sequence and the windows that are still duplicate candidates."""

    def __init__(self, tokens: np.ndarray, starts: np.ndarray, width: int):
        self._symbols = tokens
        self._is_new = np.zeros(len(tokens), bool)
        self._round = 0
        # The window at token _starts[i] has the interior _symbols[_low[i]:_high[i]].
        self._starts = starts
        self._low = starts
        self._high = starts + width
        self._without_interior = []

    def candidates(self) -> np.ndarray:
        """Return the start positions of the remaining candidate windows, in ascending order."""
        return np.sort(np.concatenate([self._starts, *self._without_interior]))

    def next_round(self) -> np.ndarray:
        """Compress runs, then pairs, and return the new symbols within any window's interior."""
        self._round += 1
        self._is_new = np.zeros(len(self._symbols), bool)
        self._compress_runs()
        self._compress_pairs()
        self._keep_only_interiors()
        return self._symbols[self._is_new]

    def rule_out(self, is_unique: np.ndarray) -> None:
        """Drop the windows whose interior contains a unique symbol created in this round."""
        unique_mask = np.zeros(len(self._symbols), bool)
        unique_mask[self._is_new] = is_unique
        prefix_sums = arrays.lengths_to_offsets(unique_mask)
        self._keep_windows(prefix_sums[self._high] == prefix_sums[self._low])

    def _compress_runs(self) -> None:
        is_run_start = arrays.run_starts(self._symbols)
        run_starts = np.flatnonzero(is_run_start)
        lengths = np.diff(run_starts, append=len(is_run_start))
        self._symbols, self._is_new = self._symbols[run_starts], lengths > 1
        runs = np.flatnonzero(self._is_new)
        self._symbols[runs] = arrays.hash_combine(
            self._symbols[runs], lengths[runs].astype(np.uint64)
        )
        # The first and last runs may extend beyond the window.
        run_ids = np.cumsum(is_run_start) - 1
        self._set_interiors(run_ids[self._low] + 1, run_ids[self._high - 1])

    def _compress_pairs(self) -> None:
        is_left = arrays.hash_combine(self._symbols, self._round) >> 63 == 0
        pairs = np.flatnonzero(is_left[:-1] & ~is_left[1:])
        self._symbols[pairs] = arrays.hash_combine(
            self._symbols[pairs], self._symbols[pairs + 1]
        )
        self._is_new[pairs] = True
        # A right symbol at the start, or a left one at the end, may pair outside the window.
        self._set_interiors(
            self._low + ~is_left[self._low], self._high - is_left[self._high - 1]
        )
        keep_mask = np.ones(len(is_left), bool)
        keep_mask[pairs + 1] = False
        self._keep_symbols(keep_mask)

    def _keep_only_interiors(self) -> None:
        self._keep_symbols(
            arrays.coverage_mask(self._low, self._high, len(self._symbols))
        )

    def _set_interiors(self, low: np.ndarray, high: np.ndarray) -> None:
        self._low, self._high = low, high
        self._without_interior.append(self._starts[low >= high])
        self._keep_windows(low < high)

    def _keep_windows(self, keep_mask: np.ndarray) -> None:
        self._starts = self._starts[keep_mask]
        self._low, self._high = self._low[keep_mask], self._high[keep_mask]

    def _keep_symbols(self, keep_mask: np.ndarray) -> None:
        new_indices = arrays.lengths_to_offsets(keep_mask)
        self._symbols, self._is_new = self._symbols[keep_mask], self._is_new[keep_mask]
        self._low, self._high = new_indices[self._low], new_indices[self._high]
