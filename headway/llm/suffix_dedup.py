"""Removing byte strings that an earlier document holds, over a sparse suffix array of the corpus.

Every string of `length` bytes contains an anchor: the 20-byte gram with the smallest hash in it. Equal strings
have equal anchors at equal places, so it is enough to sort the suffixes that start at anchors.

1. Anchors are counted over the corpus; those found once are left out.
2. Each shard sorts the suffixes at its repeated anchors, with the bytes before them, and sends them front-coded.
3. The runs are merged without comparing known prefixes again. Suffixes that share an anchor are neighbours
   then, and give the first document of every string around it.
   Very frequent anchors have too many surroundings for one task. Their strings are dealt by their own hashes
   instead, each once per shard with its smallest document.
4. Shards remove the bytes of all strings whose first document comes before their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from headway.llm.key_exchange import SENT, Exchange, answer, sum_keys
from headway.llm.suffix_merge import decode, front_code, merge_runs
from headway.llm.text_arrays import BYTE_CODES, powers, prefix_sums, range_hashes, slices, mix

GRAM = 20
#: Suffixes whose strings are compared at a time.
BATCH = 10_000
#: Places from which on an anchor is very frequent.
FREQUENT = 4096
LAST_ID = (1 << 63) - 1

RUNS = "range int, shard int, shared binary, rest binary, docs binary"
FIRSTS = "shard int, range int, entries binary, places binary, firsts binary"


def sliding(function: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """`function` over every run of `width` values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while 2 * size <= width:
        values = function(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return function(values[:len(values) - rest], values[rest:])


def anchors(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams that are smallest in any string of `length` bytes of one text."""
    if len(data) < length:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    end = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(len(data) - GRAM + 1)
    hashes = range_hashes(prefix_sums(BYTE_CODES[data]), at, at + GRAM) | np.uint64(1)
    low = sliding(np.minimum, hashes, length - GRAM + 1)
    low[np.arange(len(low)) + length > end[:len(low)]] = 0
    edge = np.zeros(length - GRAM, np.uint64)
    chosen = np.flatnonzero(hashes == sliding(np.maximum, np.concatenate([edge, low, edge]), length - GRAM + 1))
    return chosen, hashes[chosen]


class Suffixes:
    """Distinct surroundings of a shard's repeated anchors: the suffix, then the bytes before it and both lengths."""

    def __init__(self, table: pa.Table, answers: pa.Table, exchange: Exchange, length: int, frequent: int = FREQUENT):
        self.before, self.length, self.ranges = length - GRAM, length, exchange.ranges
        texts = [(first, data, bounds, *anchors(data, bounds, length)) for first, data, bounds in slices(table["text"])]
        keys, sizes = count_anchors(texts, exchange)[0], answer(answers)
        docs = pc.fill_null(table["doc_id"], LAST_ID).to_numpy()
        rows, hashes, owners, totals, self.texts = [], [], [], [], []
        around = np.arange(-self.before, length)
        for first, data, bounds, at, found in texts:
            size = sizes[np.searchsorted(keys, exchange.shorten(found))] if len(at) else np.empty(0, np.uint8)
            at, found = at[size > 0], found[size > 0]
            totals.append(size[size > 0])
            text = np.searchsorted(bounds, at, "right") - 1
            left, right = np.minimum(at - bounds[text], self.before), np.minimum(bounds[text + 1] - at, length)
            place = at[:, None] + around
            inside = (around >= -left[:, None]) & (around < right[:, None])
            bytes_ = np.where(inside, data[np.clip(place, 0, max(0, len(data) - 1))], 0).astype(np.uint8) if len(at) else np.empty((0, len(around)), np.uint8)
            rows.append(np.concatenate([bytes_[:, self.before:], bytes_[:, :self.before], left[:, None], right[:, None]], 1).astype(np.uint8))
            hashes.append(found)
            owners.append(docs[first + text])
            self.texts.append((first, data, bounds, at, docs[first + text]))
        self.width = length + self.before + 2
        rows = np.concatenate([np.empty((0, self.width), np.uint8), *rows])
        order = np.argsort(np.ascontiguousarray(rows).view(f"V{self.width}").ravel(), kind="stable")
        rows = rows[order]
        new = np.concatenate([[True], (rows[1:] != rows[:-1]).any(1)])[:len(rows)]
        self.entry = np.empty(len(rows), np.int64)
        self.entry[order] = np.cumsum(new) - 1
        self.rows = rows[new]
        owners = np.concatenate([np.empty(0, np.int64), *owners])[order]
        self.first_doc = np.minimum.reduceat(owners, np.flatnonzero(new)) if len(rows) else owners
        top = np.concatenate([np.empty(0, np.uint64), *hashes])[order][new] >> np.uint64(32)
        self.range = (top * np.uint64(exchange.ranges) >> np.uint64(32)).astype(np.int64)
        self.frequent = np.concatenate([np.empty(0, np.uint8), *totals])[order][new] >= int(np.log2(frequent))

    def runs(self) -> Iterator[tuple[int, np.ndarray]]:
        """The entries of each range, in order, without those of very frequent anchors."""
        order = np.argsort(self.range, kind="stable")
        order = order[~self.frequent[order]]
        cuts = np.flatnonzero(np.diff(self.range[order], prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            yield int(self.range[order[a]]), order[a:b]

    def strings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sorted hashes of the strings around very frequent anchors; then the entry, place and hash number of each."""
        entries = np.flatnonzero(self.frequent)
        hashes, whole = string_hashes(self.rows[entries], self.length)
        keys, number = np.unique(hashes[whole], return_inverse=True)
        row, place = np.nonzero(whole)
        return keys, entries[row], place, number

    def string_ranges(self, keys: np.ndarray) -> Iterator[tuple[int, slice]]:
        """The part of the sorted string hashes that each range gets; these ranges are numbered after those of `runs`."""
        of_key = ((keys >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(of_key, prepend=-1, append=-1))
        for a, b in zip(cuts, cuts[1:]):
            yield self.ranges + int(of_key[a]), slice(a, b)


def count_anchors(texts: list, exchange: Exchange) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(exchange.shorten(np.concatenate([np.empty(0, np.uint64), *(t[-1] for t in texts)])), return_counts=True)


def string_hashes(rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix, and each string that starts 0, 1, 2 ... bytes before it: its hash, and whether the text holds all of it."""
    before = length - GRAM
    text = np.concatenate([rows[:, length:length + before], rows[:, :length]], 1)
    left, right = rows[:, -2].astype(int), rows[:, -1].astype(int)
    up, down = powers(text.shape[1] + 1)
    start = before - np.arange(before + 1)
    hashes = np.empty((len(rows), before + 1), np.uint64)
    for at in range(0, len(rows), BATCH):  # a group of suffixes may be much larger than a batch
        part = text[at:at + BATCH]
        sums = np.zeros((len(part), text.shape[1] + 1), np.uint64)
        np.cumsum(BYTE_CODES[part] * up[:-1], axis=1, out=sums[:, 1:])
        hashes[at:at + BATCH] = mix((sums[:, start + length] - sums[:, start]) * down[start])
    back = np.arange(before + 1)
    return hashes, (back <= left[:, None]) & (length - back <= right[:, None])


def least_documents(number: np.ndarray, docs: np.ndarray, count: int) -> np.ndarray:
    """The smallest document of each of `count` numbers."""
    least = np.full(count, LAST_ID)
    np.minimum.at(least, number, docs)
    return least


def first_documents(rows: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """For each suffix, and each string that starts 0, 1, 2 ... bytes before it: the smallest document with that string."""
    hashes, held = string_hashes(rows, length)
    firsts = np.repeat(docs[:, None], held.shape[1], 1)
    for back in range(held.shape[1]):
        whole = np.flatnonzero(held[:, back])
        if not len(whole):
            continue
        order = np.argsort(hashes[whole, back])
        new = np.flatnonzero(np.concatenate([[True], np.diff(hashes[whole[order], back]) != 0]))
        least = np.minimum.reduceat(docs[whole[order]], new)
        firsts[whole[order], back] = np.repeat(least, np.diff(np.append(new, len(order))))
    return firsts


def drop_repeated_strings(docs: DataFrame, length: int = 50, frequent: int = FREQUENT) -> DataFrame:
    """One row per document: `doc_id`, `n_bytes`, `n_removed`, `n_spans` (maximal removed runs) and `kept` (bytes).

    A byte of the UTF-8 text goes if it lies in a string of `length` bytes (over 20, under 200) that also starts in a
    document with a smaller `doc_id`. Null texts are empty. Rows without a `doc_id` count as coming last.
    Anchors found about `frequent` times or more are spread over many tasks; this doesn't change the result.
    """
    exchange = Exchange.for_documents(docs)
    by_shard = exchange.deal(docs).groupBy("shard")
    width = 2 * length - GRAM + 2

    def count(table: pa.Table) -> pa.Table:
        texts = [anchors(data, bounds, length) for _, data, bounds in slices(table["text"])]
        return exchange.send(table["shard"][0].as_py(), *count_anchors(texts, exchange))

    def sort(table: pa.Table, answers: pa.Table) -> pa.Table:
        sent = []
        if len(table):
            suffixes = Suffixes(table, answers, exchange, length, frequent)
            for number, entries in suffixes.runs():
                shared, rest = front_code(suffixes.rows[entries])
                sent.append((number, table["shard"][0].as_py(), shared.tobytes(), pa.compress(rest, "zstd", asbytes=True),
                             suffixes.first_doc[entries].tobytes()))
            keys, entry, _, which = suffixes.strings()
            least = least_documents(which, suffixes.first_doc[entry], len(keys))
            sent += [(number, table["shard"][0].as_py(), None, keys[part].tobytes(), least[part].tobytes())
                     for number, part in suffixes.string_ranges(keys)]
        columns = zip(*sent) if sent else [[]] * 5
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), *[pa.binary()] * 3))],
                        names=["range", "shard", "shared", "rest", "docs"])

    def merge_strings(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in table["rest"].to_pylist()]
        known, which = np.unique(np.concatenate(keys), return_inverse=True)
        least = least_documents(which, np.frombuffer(b"".join(table["docs"].to_pylist()), np.int64), len(known))[which]
        firsts = np.split(least, np.cumsum([len(k) for k in keys])[:-1])
        return pa.table({"shard": table["shard"], "range": table["range"], **dict.fromkeys(("entries", "places"), pa.array([b""] * len(keys), pa.binary())),
                         "firsts": pa.array([x.tobytes() for x in firsts], pa.binary())})

    def merge(table: pa.Table) -> pa.Table:
        if table["range"][0].as_py() >= exchange.ranges:
            return merge_strings(table)
        shared = [np.frombuffer(x, np.uint8) for x in table["shared"].to_pylist()]
        docs_of = [np.frombuffer(x, np.int64) for x in table["docs"].to_pylist()]
        runs = [decode(s, pa.decompress(x, int((width - s.astype(int)).sum()), "zstd", asbytes=True), width)
                for s, x in zip(shared, table["rest"].to_pylist())]
        seen, found, batch, group = [0] * len(runs), [[] for _ in runs], [], []

        def compare() -> None:
            if not batch:
                return
            owner, entry = np.array([x[:2] for x in batch]).T
            own = np.array([docs_of[r][e] for r, e, _ in batch])
            firsts = first_documents(np.frombuffer(b"".join(x[2] for x in batch), np.uint8).reshape(-1, width), own, length)
            for run in np.unique(owner):
                mine = np.flatnonzero(owner == run)
                changes = np.diff(firsts[mine], axis=1, prepend=-1 - firsts[mine][:, :1]) != 0
                row, place = np.nonzero(changes)
                found[run].append((entry[mine][row].astype(np.int32), place.astype(np.uint8), firsts[mine][row, place]))
            batch.clear()

        for run, common, row in merge_runs(runs, width):
            if common < GRAM:
                if len(group) > 1:
                    batch += group
                group = []
                if len(batch) > BATCH:
                    compare()
            group.append((run, seen[run], row))
            seen[run] += 1
        if len(group) > 1:
            batch += group
        compare()
        parts = [[np.concatenate(x).tobytes() for x in zip(*f)] if f else [b""] * 3 for f in found]
        return pa.table({"shard": table["shard"], "range": table["range"], **{
            name: pa.array([p[i] for p in parts], pa.binary()) for i, name in enumerate(("entries", "places", "firsts"))}})

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        counted = answers.filter(pc.is_valid(answers["sizes"]))
        suffixes = Suffixes(table, counted, exchange, length, frequent)
        strings = length - GRAM + 1
        firsts = np.repeat(suffixes.first_doc[:, None], strings, 1)
        merged = {r["range"]: r for r in answers.filter(pc.is_valid(answers["entries"])).to_pylist()}
        for number, entries in suffixes.runs():
            if number in merged and merged[number]["entries"]:
                entry, place, first = (np.frombuffer(merged[number][c], t) for c, t in (("entries", np.int32), ("places", np.uint8), ("firsts", np.int64)))
                begins = np.flatnonzero(place == 0)
                flat = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(place)))) * strings + place
                firsts[entries[entry[begins]]] = np.repeat(first, np.diff(np.append(flat, len(begins) * strings))).reshape(-1, strings)
        keys, entry, place, which = suffixes.strings()
        least = [np.frombuffer(merged[number]["firsts"], np.int64) for number, _ in suffixes.string_ranges(keys)]
        firsts[entry, place] = np.concatenate([np.empty(0, np.int64), *least])[which]
        out, done = [], 0
        back = np.arange(strings)
        for _, data, bounds, at, owner in suffixes.texts:
            entry = suffixes.entry[done:done + len(at)]
            done += len(at)
            left, right = suffixes.rows[entry, -2].astype(int)[:, None], suffixes.rows[entry, -1].astype(int)[:, None]
            again = (firsts[entry] < owner[:, None]) & (back <= left) & (length - back <= right)
            starts = np.zeros(len(data) + length + 1, np.int64)
            starts[(at[:, None] - back)[again]] = 1
            starts[length:] -= starts[:-length].copy()
            gone = np.cumsum(starts)[:len(data)] > 0
            opens = gone.copy()
            opens[1:] &= ~gone[:-1]
            edges = bounds[:-1][np.diff(bounds) > 0]
            opens[edges] = gone[edges]
            raw, stays = np.ascontiguousarray(data), ~gone
            for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
                out.append((b - a, int(gone[a:b].sum()), int(opens[a:b].sum()), raw[a:b][stays[a:b]].tobytes()))
        columns = zip(*out) if out else [[]] * 4
        return pa.table([table["doc_id"], *(pa.array(c, t) for c, t in zip(columns, (*[pa.int64()] * 3, pa.binary())))],
                        names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    counts = sum_keys(by_shard.applyInArrow(count, SENT))
    runs = by_shard.cogroup(counts.groupBy("shard")).applyInArrow(sort, RUNS)
    firsts = runs.groupBy("range").applyInArrow(merge, FIRSTS)
    answers = counts.unionByName(firsts, allowMissingColumns=True)
    return by_shard.cogroup(answers.groupBy("shard")).applyInArrow(
        remove, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
