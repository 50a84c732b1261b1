"""Double-array tries over byte sequences, built and walked by whole NumPy vectors.

A state is a slot of the arrays.  Its child by a byte lies at ``base[state] ^ byte``
and is really its child only if ``check`` there names the state.  A step thus costs
two look-ups, for one text position or for a million at once.
"""

from __future__ import annotations

import numpy as np

ROOT, DEAD = 1, 0
# A state with more children than this gets 256 slots to start with; others share what is left.
_MANY = 8


class DoubleArray:
    """The trie of ``keys``: a matrix with one sequence of bytes in each row, filled up with -1; rows may not repeat.

    ``value[state]`` is the row that ends at the state, or -1.
    """

    def __init__(self, keys: np.ndarray) -> None:
        keys = np.asarray(keys, dtype=np.int16)
        order = np.lexsort(keys.T[::-1]) if keys.size else np.zeros(0, dtype=np.int64)
        parent, symbol, ends = _nodes(keys[order])
        slot, base, size = _place(parent, symbol)
        self.base = np.zeros(size, dtype=np.int32)
        self.check = np.full(size, -1, dtype=np.int32)
        self.value = np.full(size, -1, dtype=np.int32)
        self.base[slot] = base
        self.check[slot[1:]] = slot[parent[1:]]
        self.value[slot[ends]] = order

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Each state's child by its symbol, ``DEAD`` where there is none."""
        to = self.base[states] ^ symbols
        return np.where(self.check[to] == states, to, DEAD)


def _nodes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each node's parent and symbol (the root is node 0), and the node at which each of the sorted keys ends."""
    parents, symbols, count = [np.zeros(1, dtype=np.int64)], [np.zeros(1, dtype=np.int64)], 1
    at, changed = np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    changed[:1] = True
    for column in keys.T:
        changed[1:] |= column[1:] != column[:-1]
        live = column >= 0
        new = live & changed
        parents.append(at[new])
        symbols.append(column[new].astype(np.int64))
        at = np.where(live, count - 1 + np.cumsum(new), at)
        count += int(new.sum())
    return np.concatenate(parents), np.concatenate(symbols), at


def _place(parent: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each node's slot and base, and how many slots there are; no two nodes share a slot."""
    draw = np.random.default_rng(5)
    children = np.argsort(parent[1:], kind="stable") + 1
    count = np.bincount(parent[1:], minlength=len(parent))
    first = np.cumsum(count) - count
    many = np.flatnonzero(count > _MANY)
    size = 256 * (len(many) + 2 + len(parent) // 200)
    base = np.zeros(len(parent), dtype=np.int64)
    base[many] = 256 * np.arange(1, len(many) + 1)
    used = np.zeros(size, dtype=bool)
    used[:2] = True

    def slots(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The slots of the nodes' children, node by node, and where each node's begin."""
        begin = np.cumsum(count[nodes]) - count[nodes]
        child = children[np.repeat(first[nodes] - begin, count[nodes]) + np.arange(count[nodes].sum())]
        return np.repeat(base[nodes], count[nodes]) ^ symbol[child], begin

    if len(many):
        used[slots(many)[0]] = True
    for n in range(_MANY, 1, -1):  # the more children, the earlier, while much is free
        left = np.flatnonzero(count == n)
        while len(left):
            base[left] = draw.integers(0, size, len(left))
            want, begin = slots(left)
            taker = np.zeros(size, dtype=np.int64)
            own = np.repeat(np.arange(len(left)), n)
            taker[want] = own
            fits = np.logical_and.reduceat(~used[want] & (taker[want] == own), begin)
            used[want[np.repeat(fits, n)]] = True
            if fits.mean() < 0.1:
                used, size = np.pad(used, (0, size // 256 // 4 * 256 + 256)), size + size // 256 // 4 * 256 + 256
            left = left[~fits]
    single = np.flatnonzero(count == 1)
    free = np.flatnonzero(~used)
    if len(free) < len(single):
        more = -(-(len(single) - len(free)) // 256) * 256
        free, size = np.append(free, np.arange(size, size + more)), size + more
    base[single] = free[: len(single)] ^ symbol[children[first[single]]]
    slot = np.full(len(parent), ROOT, dtype=np.int64)
    slot[children] = np.repeat(base, count) ^ symbol[children]
    return slot, base, size
