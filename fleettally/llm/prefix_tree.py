"""Per-task prefix tree for Jaccard similarity search over a shard of ordered sets."""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from fleettally.llm.batches import sorted_distinct

_MAX_CELLS = 1 << 21


class OrderedSet(NamedTuple):
    """A set of ``size`` elements representing ``copies`` rows; ``tokens`` are its shared ones."""

    node: int
    size: int
    copies: int
    tokens: np.ndarray


class _TrieNode:
    """A compressed trie node with pruning bounds for the sets in its subtree."""

    def __init__(self, edge: np.ndarray, min_set_size: int, max_suffix_length: int):
        self.edge = edge
        self.smallest = min_set_size
        self.below = max_suffix_length
        self.children: dict[int, _TrieNode] = {}
        self.ending: list[int] = []

    def fork_after(self, length: int) -> None:
        """Split the edge after ``length`` tokens, moving the remainder into a child node."""
        child = _TrieNode(self.edge[length:], self.smallest, self.below)
        child.children, child.ending = self.children, self.ending
        self.edge, self.below = self.edge[:length], self.below + len(child.edge)
        self.children, self.ending = {child.edge[0]: child}, []


class PrefixTree:
    """A path-compressed trie that computes the overlap only once for each shared prefix."""

    def __init__(self, sets: Sequence[OrderedSet], threshold: Fraction):
        self.sets = sets
        self._threshold = threshold
        self._alphabet = sorted_distinct(
            np.concatenate([stored.tokens for stored in sets])
        )
        self._top: dict[int, _TrieNode] = {}
        for index, stored in enumerate(sets):
            self._insert(
                index, np.searchsorted(self._alphabet, stored.tokens), stored.size
            )

    def batches(self, probes: Iterator[OrderedSet]) -> Iterator[list[OrderedSet]]:
        """Split a stream of probes into batches that can be searched in bounded memory."""
        batch, cells = [], 0
        for probe in probes:
            batch.append(probe)
            cells += len(self._alphabet) + len(probe.tokens)
            if cells >= _MAX_CELLS:
                yield batch
                batch, cells = [], 0
        if batch:
            yield batch

    def search(
        self, probes: Sequence[OrderedSet]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(set index, probe indexes, overlaps)`` for each stored set with similar probes.

        All probes traverse the tree together. A probe is pruned from a subtree when its overlap
        upper bound is too low for the smallest set there. The bound is the current overlap plus the
        lesser of the probe's remaining token count and the subtree's longest suffix length.
        """
        membership = self._membership(probes)
        cum_counts = membership.cumsum(axis=0, dtype=np.int32)
        sizes = np.array([probe.size for probe in probes])
        probe_indexes = np.arange(len(probes))
        stack = [
            (node, probe_indexes, np.zeros_like(probe_indexes))
            for node in self._top.values()
        ]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + membership[node.edge[:, None], active].sum(axis=0)
            remaining = cum_counts[-1, active] - cum_counts[node.edge[-1], active]
            max_overlap = overlap + np.minimum(remaining, node.below)
            can_match = self._suffices(
                max_overlap, sizes[active] + np.maximum(max_overlap, node.smallest)
            )
            active, overlap = active[can_match], overlap[can_match]
            if not len(active):
                continue
            for index in node.ending:
                is_similar = self._suffices(
                    overlap, sizes[active] + self.sets[index].size
                )
                if is_similar.any():
                    yield index, active[is_similar], overlap[is_similar]
            stack.extend((child, active, overlap) for child in node.children.values())

    def _suffices(self, overlap: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        union = summed_sizes - overlap
        return (
            overlap * self._threshold.denominator >= union * self._threshold.numerator
        )

    def _membership(self, probes: Sequence[OrderedSet]) -> np.ndarray:
        """Build a boolean membership matrix with a row per tree token and a column per probe."""
        tokens = np.concatenate([probe.tokens for probe in probes])
        columns = np.repeat(
            np.arange(len(probes)), [len(probe.tokens) for probe in probes]
        )
        rows = np.minimum(
            np.searchsorted(self._alphabet, tokens), len(self._alphabet) - 1
        )
        in_alphabet = self._alphabet[rows] == tokens
        membership = np.zeros((len(self._alphabet), len(probes)), bool)
        membership[rows[in_alphabet], columns[in_alphabet]] = True
        return membership

    def _insert(self, index: int, path: np.ndarray, size: int) -> None:
        children = self._top
        while len(path):
            if path[0] not in children:
                children[path[0]] = _TrieNode(path, size, 0)
            node = children[path[0]]
            mismatches = node.edge[: len(path)] != path[: len(node.edge)]
            prefix_length = int(mismatches.argmax()) or len(mismatches)
            if prefix_length < len(node.edge):
                node.fork_after(prefix_length)
            path = path[prefix_length:]
            children = node.children
            node.smallest, node.below = min(node.smallest, size), max(
                node.below, len(path)
            )
        node.ending.append(index)
