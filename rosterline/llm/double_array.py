"""A double-array trie of byte strings (Aoe, 1989), with search vectorized over all start positions.

The child of ``node`` for ``byte`` is the slot ``base[node] + byte``, provided that ``check`` records
``node`` as that slot's parent. Each transition takes two array reads, regardless of fan-out.
"""

from collections import deque
from collections.abc import Mapping
from itertools import groupby

import numpy as np

_ROOT = 0
_ALPHABET_SIZE = 256


class DoubleArrayTrie:
    """Maps non-empty byte strings to non-negative integers."""

    def __init__(self, entries: Mapping[bytes, int]):
        occupied = bytearray([1]) + bytes(2 * _ALPHABET_SIZE)
        base, check, value = {}, {}, {}
        queue = deque([(_ROOT, 0, sorted(entries))])
        # Use separate cursors so that single-child nodes can fill slots skipped by branching nodes.
        search_from = {False: 1, True: 1}
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            labels = list(children)
            is_branching = len(children) > 1
            base[node] = _find_free_base(occupied, labels, search_from[is_branching])
            search_from[is_branching] = base[node] + labels[0]
            for byte, child_keys in children.items():
                occupied[base[node] + byte] = 1
                check[base[node] + byte] = node
                queue.append((base[node] + byte, depth + 1, child_keys))
        self._base = _to_dense(base, len(occupied), 0)
        self._check = _to_dense(check, len(occupied), -1)
        self._value = _to_dense(value, len(occupied), -1)

    def matches(self, data: np.ndarray, limits: np.ndarray) -> np.ndarray:
        """Find all matches in ``data`` and return an array with three rows: starts, ends and values.

        A match that starts at position ``i`` must end at or before ``limits[i]``.
        """
        results = [np.empty((3, 0), np.int32)]
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.full(len(data), _ROOT, np.int32)
        length = 0
        while len(starts):
            slots = self._base[nodes] + data[starts + length]
            has_child = self._check[slots] == nodes
            starts = starts[has_child]
            nodes = slots[has_child]
            length = length + 1
            values = self._value[nodes]
            match_starts = starts[values >= 0]
            results.append(
                np.stack([match_starts, match_starts + length, values[values >= 0]])
            )
            in_bounds = starts + length < limits[starts]
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return np.concatenate(results, axis=1)


def _find_free_base(occupied: bytearray, labels: list[int], start: int) -> int:
    """Return the first base that maps all labels to free slots at or after ``start``.

    Extends ``occupied`` in place as needed.
    """
    slot = max(start, labels[0])
    while True:
        slot = occupied.find(0, slot)
        occupied.extend(bytes(max(slot + 2 * _ALPHABET_SIZE - len(occupied), 0)))
        base = slot - labels[0]
        if not any(occupied[base + label] for label in labels):
            return base
        slot += 1


def _to_dense(sparse: dict[int, int], size: int, fill_value: int) -> np.ndarray:
    dense = np.full(size, fill_value, np.int32)
    dense[list(sparse)] = list(sparse.values())
    return dense
