"""A prefix tree (trie) of ordered sets for Jaccard similarity search.

Sets with a common prefix share a path, so a search computes its overlap with that prefix only
once. A subtree is pruned as soon as the upper bound on the overlap (the overlap so far plus the
tokens that could still match) is too low for even the smallest set in that subtree.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

from rosterline.llm import arrays

_SIGNATURE_BITS = 512


@dataclass
class OrderedSet:
    """A set of ``size`` elements. ``tokens`` holds those that may be in other sets, ascending."""

    row: int
    group: int
    size: int
    tokens: np.ndarray


def prefix_length(size, shared_count, percent: int):
    """Return the length of the shared-token prefix that any similar set must intersect.

    Elements unique to the set sort first, so they take up part of the full prefix.
    """
    min_overlap = -(-size * percent // 100)
    return shared_count - min_overlap + 1


def candidate_mask(
    offsets, tokens, sizes, groups, is_stored, is_probe, percent: int
) -> np.ndarray:
    """Flag the sets that may be in a similar (probe, stored) pair from different groups.

    Each token flips one bit of its set's signature, so the Hamming distance between signatures is
    a lower bound on the number of differing tokens (Sandes et al., "Bitmap Filter", 2017). This
    filters out near misses, which would otherwise traverse the whole tree without a match.
    """
    bit_indices = (
        arrays.parent_indices(offsets) * _SIGNATURE_BITS + tokens % _SIGNATURE_BITS
    )
    flip_counts = np.bincount(bit_indices, minlength=len(sizes) * _SIGNATURE_BITS)
    signatures = np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sizes), -1)
    unshared_counts = sizes - np.diff(offsets)
    is_candidate = np.zeros(len(sizes), bool)
    for probe in np.flatnonzero(is_probe):
        size = sizes[probe]
        is_size_match = 100 * np.minimum(sizes, size) >= percent * np.maximum(
            sizes, size
        )
        others = np.flatnonzero(is_size_match & is_stored & (groups != groups[probe]))
        hamming = np.bitwise_count(signatures[others] ^ signatures[probe]).sum(
            axis=1, dtype=np.int64
        )
        min_diff = hamming + unshared_counts[others] + unshared_counts[probe]
        candidates = others[
            (100 + percent) * min_diff <= (100 - percent) * (sizes[others] + size)
        ]
        is_candidate[candidates] = True
        is_candidate[probe] |= len(candidates) > 0
    return is_candidate


@dataclass(eq=False)
class _Node:
    edge: np.ndarray
    least_size: int
    most_tokens: int
    # The group shared by all sets in the subtree, if known.
    group: int | None
    children: dict = field(default_factory=dict)
    sets: list = field(default_factory=list)


class PrefixTree:
    """An index of sets of token ids below ``vocabulary``, with a Jaccard threshold of ``percent``.

    Sets in the same group are not compared. With ``merge_groups``, each match also merges the two
    groups, so a near-duplicate cluster costs about one comparison per member rather than per pair.
    """

    def __init__(self, vocabulary: int, percent: int, merge_groups: bool):
        self._percent = percent
        self._merge_groups = merge_groups
        self._branches: dict[int, _Node] = {}
        self._branches_by_prefix_token = defaultdict(set)
        self._is_in_probe = np.zeros(vocabulary, bool)
        self._merged_into: dict[int, int] = {}

    def add(self, item: OrderedSet) -> None:
        """Insert a set, which must have at least one token."""
        for token in self._prefix(item):
            self._branches_by_prefix_token[token].add(int(item.tokens[0]))
        children, suffix = self._branches, item.tokens
        while len(suffix):
            node = children.get(int(suffix[0]))
            if node is None:
                node = _Node(suffix, item.size, len(item.tokens), item.group)
            else:
                node = _split_edge_at_mismatch(node, suffix)
                node.least_size = min(node.least_size, item.size)
                node.most_tokens = max(node.most_tokens, len(item.tokens))
                if not self._same_group(node.group, item.group):
                    node.group = None
            children[int(suffix[0])] = node
            children = node.children
            suffix = suffix[len(node.edge) :]
        node.sets.append(item)

    def search(self, probe: OrderedSet) -> list[OrderedSet]:
        """Return the stored sets from other groups that are similar to the probe."""
        index = self._branches_by_prefix_token
        branch_keys = set().union(
            *(index.get(token, ()) for token in self._prefix(probe))
        )
        if not branch_keys:
            return []
        self._is_in_probe[probe.tokens] = True
        matches = list(
            self._descend(probe, [self._branches[key] for key in branch_keys])
        )
        self._is_in_probe[probe.tokens] = False
        return matches

    def merges(self) -> list[tuple[int, int]]:
        """Return ``(group, root)`` per non-root group, where root is its component's lowest id."""
        return [(group, self._leader(group)) for group in self._merged_into]

    def _descend(
        self, probe: OrderedSet, branches: list[_Node]
    ) -> Iterator[OrderedSet]:
        tokens = probe.tokens.tolist()
        stack = [(node, 0, 0) for node in branches]
        while stack:
            node, depth, overlap = stack.pop()
            if self._same_group(node.group, probe.group):
                continue
            depth += len(node.edge)
            overlap += int(np.count_nonzero(self._is_in_probe[node.edge]))
            probe_remaining = len(tokens) - bisect_right(tokens, int(node.edge[-1]))
            max_overlap = overlap + min(probe_remaining, node.most_tokens - depth)
            min_union = probe.size + max(node.least_size - max_overlap, depth - overlap)
            if 100 * max_overlap < self._percent * min_union:
                continue
            for item in node.sets:
                is_similar = 100 * overlap >= self._percent * (
                    probe.size + item.size - overlap
                )
                if is_similar and not self._same_group(item.group, probe.group):
                    if self._merge_groups:
                        min_root, max_root = sorted(
                            map(self._leader, (probe.group, item.group))
                        )
                        self._merged_into[max_root] = min_root
                    yield item
            stack += [(child, depth, overlap) for child in node.children.values()]

    def _prefix(self, item: OrderedSet) -> list[int]:
        length = prefix_length(item.size, len(item.tokens), self._percent)
        return item.tokens[: max(length, 0)].tolist()

    def _same_group(self, group_a: int | None, group_b: int) -> bool:
        return group_a is not None and self._leader(group_a) == self._leader(group_b)

    def _leader(self, group: int) -> int:
        parents = self._merged_into
        while group in parents:
            parent = parents[group]
            parents[group] = parents.get(parent, parent)
            group = parent
        return group


def _split_edge_at_mismatch(node: _Node, tokens: np.ndarray) -> _Node:
    """Return the node if the tokens match its whole edge, else split it and return the parent."""
    length = min(len(node.edge), len(tokens))
    mismatches = np.flatnonzero(node.edge[:length] != tokens[:length])
    common_length = int(mismatches[0]) if len(mismatches) else length
    if common_length == len(node.edge):
        return node
    parent = _Node(
        node.edge[:common_length], node.least_size, node.most_tokens, node.group
    )
    node.edge = node.edge[common_length:]
    parent.children[int(node.edge[0])] = node
    return parent
