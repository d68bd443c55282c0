"""Per-task n-gram counter, implemented as a HAT-trie over word ids (Askitis and Sinha, 2007).

N-grams are counted in small hash containers. Each trie node range-partitions them among its
children by the word id at its depth. A full container bursts: into two containers if its n-grams
differ in that word, and otherwise into a node one level deeper. The trie therefore stays shallow
and grows only under frequent prefixes. Because the ranges are ordered, a subtree can be converted
to a sorted run by sorting each container independently.

All operations are vectorized: `keys` has one column per n-gram and one row per word position.
"""

from bisect import bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from waitscope.llm.arrays import find_run_boundaries, hash_sequences
from waitscope.llm.batches import list_offsets

CONTAINER_SLOTS = 1 << 16


class Counts(NamedTuple):
    """N-grams of the same length and their occurrence counts."""

    keys: np.ndarray
    counts: np.ndarray

    def at(self, indices: np.ndarray | slice) -> "Counts":
        return Counts(
            np.stack([word_ids[indices] for word_ids in self.keys]),
            self.counts[indices],
        )


def concat_counts(parts: Sequence[Counts]) -> Counts:
    """Concatenate the keys and counts of all parts, in order."""
    return Counts(*(np.concatenate(arrays, axis=-1) for arrays in zip(*parts)))


def merge_runs(runs: Sequence[Counts]) -> Counts:
    """Merge sorted runs into one, summing the counts of identical n-grams."""
    entries = concat_counts(runs)
    packed = (
        np.ascontiguousarray(entries.keys.T, ">i8")
        .view(f"S{8 * len(entries.keys)}")
        .ravel()
    )
    # NumPy's stable sort of byte strings detects presorted runs and only has to merge them.
    order = np.argsort(packed, kind="stable")
    starts = find_run_boundaries(packed[order])[:-1]
    return Counts(
        entries.at(order[starts]).keys, np.add.reduceat(entries.counts[order], starts)
    )


class HatTrie:
    """Counts n-grams of `width` non-negative word ids using about `budget` bytes of memory."""

    def __init__(self, width: int, budget: int, slots: int = CONTAINER_SLOTS):
        self._root = _Node(0, slots)
        self._most_containers = budget // (8 * (width + 1) * slots)
        self._next_spilled = 0

    def add(self, keys: np.ndarray) -> Iterator[Counts]:
        """Count n-grams, spilling half of the trie as sorted runs if it exceeds the budget."""
        self._root.add(Counts(keys, np.ones(keys.shape[1], np.int64)))
        is_full = self._root.containers() > self._most_containers
        return self.spill(self._most_containers // 2) if is_full else iter(())

    def spill(self, max_containers: int = 0) -> Iterator[Counts]:
        """Evict whole subtrees of the root as sorted runs, resuming where the last spill ended."""
        lower_bounds = self._root.lows
        children = self._root.children
        while self._root.containers() > max_containers:
            index = bisect_right(lower_bounds, self._next_spilled) - 1
            self._next_spilled = lower_bounds[(index + 1) % len(lower_bounds)]
            subtree, children[index] = children[index], None
            if index and children[index - 1] is None:
                del lower_bounds[index], children[index]
            if subtree is not None:
                yield subtree.run()


class _Container:
    """A hash table with linear probing. A count of 0 marks an empty slot."""

    def __init__(self, width: int, slots: int):
        self._table = Counts(
            np.zeros((width, slots), np.int64), np.zeros(slots, np.int64)
        )
        self.size = 0

    def containers(self) -> int:
        return 1

    def entries(self) -> Counts:
        return self._table.at(np.flatnonzero(self._table.counts))

    def run(self) -> Counts:
        entries = self.entries()
        return entries.at(np.lexsort(entries.keys[::-1]))

    def add(self, pending: Counts) -> None:
        keys, counts = self._table
        slot_mask = len(counts) - 1
        slot_owners = np.empty(len(counts), np.int64)
        slots = hash_sequences(pending.keys).view(np.int64) & slot_mask
        while len(slots):
            # When several n-grams probe the same empty slot, only one is inserted.
            candidates = np.flatnonzero(counts[slots] == 0)
            slot_owners[slots[candidates]] = candidates
            inserted = candidates[slot_owners[slots[candidates]] == candidates]
            is_match = np.ones(len(slots), bool)
            for table_words, pending_words in zip(keys, pending.keys, strict=True):
                table_words[slots[inserted]] = pending_words[inserted]
                is_match &= table_words[slots] == pending_words
            np.add.at(counts, slots, pending.counts * is_match)
            self.size += len(inserted)
            collisions = np.flatnonzero(~is_match)
            pending = pending.at(collisions)
            slots = (slots[collisions] + 1) & slot_mask


class _Node:
    """A trie node. Child i holds n-grams whose word id at `depth` is in [lows[i], lows[i + 1])."""

    def __init__(self, depth: int, slots: int):
        self._depth, self._slots = depth, slots
        self.lows = [0]
        self.children: list[_Node | _Container | None] = [None]

    def containers(self) -> int:
        return sum(child.containers() for child in filter(None, self.children))

    def run(self) -> Counts:
        return concat_counts([child.run() for child in filter(None, self.children)])

    def add(self, entries: Counts) -> None:
        child_ids = (
            np.searchsorted(self.lows, entries.keys[self._depth], side="right") - 1
        )
        order = np.argsort(
            child_ids.astype(np.min_scalar_type(len(self.lows))), kind="stable"
        )
        sizes = np.bincount(child_ids)
        offsets = list_offsets(sizes)
        # Iterate in reverse, because a burst shifts the indices of later children.
        for index in np.flatnonzero(sizes)[::-1]:
            self._add_to_child(
                index, entries.at(order[offsets[index] : offsets[index + 1]])
            )

    def _add_to_child(self, index: int, entries: Counts) -> None:
        child = self.children[index] = self.children[index] or _Container(
            len(entries.keys), self._slots
        )
        if isinstance(child, _Node):
            child.add(entries)
            return
        batch_size = self._slots // 8
        for start in range(0, len(entries.counts), batch_size):
            child.add(entries.at(slice(start, start + batch_size)))
            if child.size > self._slots // 2:
                existing = child.entries()
                self._burst(index, existing.keys[self._depth])
                self.add(
                    concat_counts(
                        [existing, entries.at(slice(start + batch_size, None))]
                    )
                )
                return

    def _burst(self, index: int, word_ids: np.ndarray) -> None:
        """Replace a full container with empty children, split on its `word_ids` at this depth."""
        min_id = int(word_ids.min())
        if min_id == word_ids.max():
            splits = [min_id, min_id + 1]
            children = [None, _Node(self._depth + 1, self._slots), None]
        else:
            median = int(np.partition(word_ids, len(word_ids) // 2)[len(word_ids) // 2])
            splits = [max(median, min_id + 1)]
            children = [None, None]
        self.lows[index + 1 : index + 1] = splits
        self.children[index : index + 1] = children
