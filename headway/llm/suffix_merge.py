"""Merging sorted runs of strings that carry their common prefixes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def front_code(rows: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Sorted rows of bytes as the length that each shares with the row before, and all remaining bytes."""
    differs = np.ones(rows.shape, bool)
    differs[1:] = rows[1:] != rows[:-1]
    shared = np.where(differs.any(1), differs.argmax(1), rows.shape[1]).astype(np.uint8)
    shared[:1] = 0
    return shared, rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def decode(shared: np.ndarray, rest: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    row, at = b"", 0
    for common in shared.tolist():
        end = at + width - common
        row = row[:common] + rest[at:end]
        at = end
        yield common, row


def merge_runs(runs: list[Iterator[tuple[int, bytes]]], width: int) -> Iterator[tuple[int, int, bytes]]:
    """All strings in order as (run, length shared with the string before, string).

    A loser tree in which every contender knows how much it shares with the last winner. The one that shares
    more is smaller; only contenders that share equally much are compared, and only from there on.
    """
    count = len(runs)
    current: list[bytes | None] = [None] * count
    shared = [0] * count

    def advance(run: int) -> None:
        shared[run], current[run] = next(runs[run], (0, None))

    def match(a: int, b: int) -> tuple[int, int]:
        """Winner and loser."""
        x, y = current[a], current[b]
        if x is None or y is None:
            return (b, a) if x is None else (a, b)
        known = shared[a]
        if known != shared[b]:
            return (a, b) if known > shared[b] else (b, a)
        one, two = int.from_bytes(x[known:]), int.from_bytes(y[known:])
        common = width - ((one ^ two).bit_length() + 7) // 8
        winner, loser = (a, b) if one <= two else (b, a)
        shared[loser] = common
        return winner, loser

    for run in range(count):
        advance(run)
    # Node i has the children 2i and 2i + 1; the runs are the leaves from `count` on.
    winners, losers = [0] * count + list(range(count)), [0] * count
    for node in range(count - 1, 0, -1):
        winners[node], losers[node] = match(winners[2 * node], winners[2 * node + 1])
    best = winners[1] if count > 1 else 0
    while count and current[best] is not None:
        yield best, shared[best], current[best]
        advance(best)
        node = (best + count) // 2
        while node:
            best, losers[node] = match(best, losers[node])
            node //= 2
