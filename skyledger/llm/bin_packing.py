"""Bin packing for one pool of item lengths: best-fit decreasing, followed by exchange-based local search."""

from __future__ import annotations

import itertools
from collections import defaultdict
from collections.abc import Sequence

from skyledger.session import pickle_module_by_value

pickle_module_by_value(__name__)

# The item lengths in a bin. Items of equal length are interchangeable, so no ids are needed.
Bin = list[int]

# (outgoing, incoming) item counts for the fuller bin. Ties in gain go to the first entry, saving small items for later.
_EXCHANGES = ((2, 1), (1, 1), (0, 1), (1, 2))


class _SizeIndex[T]:
    """Items indexed by size, with an integer bitmask tracking the available sizes."""

    def __init__(self) -> None:
        self._things: dict[int, list[T]] = defaultdict(list)
        self._sizes = 0

    def put(self, size: int, item: T) -> None:
        self._things[size].append(item)
        self._sizes |= 1 << size

    def take(self, size: int) -> T:
        """Remove and return the most recently added item of this size."""
        item = self._things[size].pop()
        if not self._things[size]:
            self._sizes ^= 1 << size
        return item

    def smallest_from(self, min_size: int) -> int | None:
        mask = self._sizes >> min_size
        return min_size + (mask & -mask).bit_length() - 1 if mask else None

    def largest_up_to(self, max_size: int) -> int:
        """Return the largest available size not exceeding ``max_size``, or -1 if there is none."""
        return (self._sizes & ((2 << max_size) - 1)).bit_length() - 1


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, longest first, in the fullest bin with enough free space."""
    bins: list[Bin] = []
    bins_by_free_space: _SizeIndex[Bin] = _SizeIndex()
    for length in sorted(lengths, reverse=True):
        free_space = bins_by_free_space.smallest_from(length)
        if free_space is None:
            free_space, target_bin = capacity, []
            bins.append(target_bin)
        else:
            target_bin = bins_by_free_space.take(free_space)
        target_bin.append(length)
        bins_by_free_space.put(free_space - length, target_bin)
    return bins


def improve_by_exchanges(bins: Sequence[Bin], capacity: int) -> list[Bin]:
    """Apply single-item moves and one-for-one or two-for-one swaps between underfull bins, dropping emptied bins.

    Each exchange shifts load into the fuller bin. This increases the sum of squared loads, which guarantees
    termination, and concentrates free space in a few bins until they are empty.
    """
    bins = [list(bin_items) for bin_items in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_exchange_pass(bins, capacity):
        bins = [bin_items for bin_items in bins if bin_items]
    return bins


def _run_exchange_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill each underfull bin, fullest first, with items from emptier bins. Return whether any exchange was made."""
    underfull = sorted(
        (bin_items for bin_items in bins if sum(bin_items) < capacity),
        key=sum,
        reverse=True,
    )
    # Combinations available for exchange, keyed by item count. An entry becomes stale when its bin's version changes.
    candidates = {1: _SizeIndex(), 2: _SizeIndex()}
    versions, exchanged = [0] * len(underfull), False

    def index_candidates(bin_idx: int) -> None:
        for count, size_index in candidates.items():
            for items in _item_combinations(underfull[bin_idx], count):
                size_index.put(sum(items), (bin_idx, versions[bin_idx], items))

    for bin_idx in range(len(underfull)):
        index_candidates(bin_idx)
    for bin_idx, target_bin in enumerate(underfull):
        # A bin already used as a source may no longer be the fullest remaining, so skip it as a target in this pass.
        if versions[bin_idx]:
            continue
        versions[bin_idx] += 1
        while free_space := capacity - sum(target_bin):
            options = (
                (
                    candidates[num_incoming].largest_up_to(sum(outgoing) + free_space)
                    - sum(outgoing),
                    num_incoming,
                    outgoing,
                )
                for num_outgoing, num_incoming in _EXCHANGES
                for outgoing in _item_combinations(target_bin, num_outgoing)
            )
            gain, num_incoming, outgoing = max(options, key=lambda option: option[0])
            if gain <= 0:
                break
            source_idx, version, incoming = candidates[num_incoming].take(
                sum(outgoing) + gain
            )
            if version == versions[source_idx]:
                _move_items(outgoing, target_bin, underfull[source_idx])
                _move_items(incoming, underfull[source_idx], target_bin)
                versions[source_idx] += 1
                index_candidates(source_idx)
                exchanged = True
    return exchanged


def _item_combinations(bin_items: Bin, count: int) -> list[tuple[int, ...]]:
    """Return the distinct combinations of ``count`` item lengths from a bin, longest items first."""
    length_groups = itertools.groupby(sorted(bin_items, reverse=True))
    candidate_lengths = [
        length
        for _, group in length_groups
        for length in itertools.islice(group, count)
    ]
    return list(dict.fromkeys(itertools.combinations(candidate_lengths, count)))


def _move_items(items: Sequence[int], source: Bin, target: Bin) -> None:
    for length in items:
        source.remove(length)
        target.append(length)
