"""Best-two-fit bin packing (Friesen and Langston, 1991) of the items in a single shard."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield bins as lists of indices into ``lengths``. Ties are broken by lowest index.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then replaced
    by the best-fitting pair of pending items, if that leaves less free space. The only item in a
    bin is never replaced, since it would only be harder to pack later.
    """
    pending = _PendingItems(lengths)
    while pending.lengths:
        items, free_space = [], capacity
        while (length := pending.longest_within(free_space)) is not None:
            items.append(pending.take(length))
            free_space -= length
        if not items:
            raise ValueError(
                f"a length of {pending.lengths[0]} exceeds the capacity {capacity}"
            )
        shortest = lengths[items[-1]]
        if (
            free_space
            and len(items) > 1
            and sum(pair := pending.best_pair(free_space + shortest)) > shortest
        ):
            pending.put_back(items.pop(), shortest)
            items.extend(map(pending.take, pair))
        yield items


class _PendingItems:
    """Unpacked items grouped by length, so search cost depends only on the distinct length count."""

    def __init__(self, lengths: Sequence[int]):
        self._items = defaultdict(list)
        for item in reversed(range(len(lengths))):
            self._items[lengths[item]].append(item)
        self.lengths = sorted(self._items)

    def longest_within(self, capacity: int) -> int | None:
        n_fitting = bisect_right(self.lengths, capacity)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def best_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the two pending lengths with the largest sum within ``capacity``, or ``()`` if none."""
        lengths = np.array(self.lengths[: bisect_right(self.lengths, capacity)], int)
        shorter = np.flatnonzero(2 * lengths <= capacity)
        longer = lengths.searchsorted(capacity - lengths[shorter], side="right") - 1
        sums = lengths[shorter] + lengths[longer]
        for index in np.flatnonzero(shorter == longer):
            sums[index] *= len(self._items[lengths[index]]) > 1
        if not sums.any():
            return ()
        return lengths.item(longer[sums.argmax()]), lengths.item(sums.argmax())

    def take(self, length: int) -> int:
        if len(self._items[length]) == 1:
            del self.lengths[bisect_left(self.lengths, length)]
        return self._items[length].pop()

    def put_back(self, item: int, length: int) -> None:
        if not self._items[length]:
            insort(self.lengths, length)
        self._items[length].append(item)
