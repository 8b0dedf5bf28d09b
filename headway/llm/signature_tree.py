"""Signature trees: exact search for similar sets by traversing two trees at once.

A node stands for a run of sets. It holds the OR of their bitmaps, the range of their sizes and the most tokens
that any of them hides behind a shared bit. These bound the overlap of any two sets below a pair of nodes.
"""

from __future__ import annotations

import numpy as np

BITS = 1024
LEAF = 32
FAN_OUT = 4


class SignatureTree:
    """Over sets `members` (positions in `sets`, whose tokens are numbered from 0 to `n_tokens` - 1)."""

    def __init__(self, sets: list[np.ndarray], members: np.ndarray, n_tokens: int):
        sizes = np.array([len(sets[i]) for i in members])
        self.members = members[np.lexsort(([sets[i][0] if len(sets[i]) else -1 for i in members], sizes))]
        self.tokens = [sets[i] for i in self.members]
        self.sizes = np.sort(sizes)
        self.n_tokens = n_tokens
        self.masks: dict[int, np.ndarray] = {}
        maps = np.zeros((len(members), BITS), bool)
        for row, tokens in enumerate(self.tokens):
            maps[row, tokens % BITS] = True
        hidden = self.sizes - maps.sum(1)
        level = (np.packbits(maps, axis=1).view(np.uint64), self.sizes, self.sizes, hidden)
        self.levels = []
        width = LEAF
        while True:
            at = np.arange(0, len(level[0]), width)
            level = tuple(f.reduceat(x, at) for f, x in zip((np.bitwise_or, np.minimum, np.maximum, np.maximum), level))
            self.levels.append(level)
            if len(at) == 1:
                break
            width = FAN_OUT

    def span(self, depth: int, node: int) -> slice:
        width = LEAF * FAN_OUT ** depth
        return slice(node * width, (node + 1) * width)

    def children(self, depth: int, node: int) -> list[tuple[int, int]]:
        return [(depth - 1, c) for c in range(node * FAN_OUT, min((node + 1) * FAN_OUT, len(self.levels[depth - 1][0])))]

    def mask(self, leaf: int) -> np.ndarray:
        """For each token, one bit per set of the leaf that holds it."""
        if leaf not in self.masks:
            mask = np.zeros(self.n_tokens, np.uint32)
            for bit, tokens in enumerate(self.tokens[self.span(0, leaf)]):
                mask[tokens] |= np.uint32(1 << bit)
            self.masks[leaf] = mask
        return self.masks[leaf]


def _may_match(a: SignatureTree, b: SignatureTree, depth: tuple[int, int], node: tuple[int, int], percent: int) -> bool:
    (map_a, low_a, high_a, hidden_a), (map_b, low_b, high_b, hidden_b) = (
        [x[n] for x in tree.levels[d]] for tree, d, n in zip((a, b), depth, node))
    most = min(high_a, high_b, int(np.bitwise_count(map_a & map_b).sum()) + min(hidden_a, hidden_b))
    return 100 * most >= percent * (max(low_a, most) + max(low_b, most) - most)


def similar_links(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray | None, percent: int) -> list[tuple[int, int]]:
    """Links that join all sets connected by Jaccard similarities of at least `percent`.

    Compares the sets at `left` with those at `right`, or among themselves if that is None. Pairs that earlier
    links already connect are passed over; every other pair is compared exactly or excluded by its nodes' bounds.
    """
    known, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    sets = np.split(numbers, np.cumsum([len(s) for s in sets])[:-1])
    a = SignatureTree(sets, left, len(known))
    b = a if right is None else SignatureTree(sets, right, len(known))
    label, links = np.arange(len(sets)), []
    open_ = [((len(a.levels) - 1, len(b.levels) - 1), (0, 0))]
    while open_:
        depth, node = open_.pop()
        mine, other = a.members[a.span(depth[0], node[0])], b.members[b.span(depth[1], node[1])]
        first = label[mine[0]]
        if (label[mine] == first).all() and (label[other] == first).all() and len(mine) + len(other) > 2 - (a is b):
            continue
        if not _may_match(a, b, depth, node, percent):
            continue
        if depth != (0, 0):
            # The deeper node gives way to its children; within one tree both do.
            one = a.children(depth[0], node[0]) if a is b or depth[0] >= depth[1] else [(depth[0], node[0])]
            two = b.children(depth[1], node[1]) if a is b or depth[0] < depth[1] else [(depth[1], node[1])]
            open_ += [((da, db), (x, y)) for da, x in one for db, y in two if a is not b or x <= y]
            continue
        tokens = a.tokens[a.span(0, node[0])]
        bits = np.unpackbits(b.mask(node[1])[np.concatenate(tokens)].view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
        starts = np.cumsum([0, *(len(t) for t in tokens[:-1])])
        both = np.add.reduceat(bits, starts, axis=0, dtype=np.int64)[:, :len(other)]
        union = a.sizes[a.span(0, node[0])][:, None] + b.sizes[b.span(0, node[1])][None, :] - both
        for x, y in np.argwhere(100 * both >= percent * union):
            one, two = label[mine[x]], label[other[y]]
            if one != two:
                label[label == max(one, two)] = min(one, two)
                links.append((int(mine[x]), int(other[y])))
    return links
