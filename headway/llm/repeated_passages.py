"""Removing passages that stand more than once in the corpus, by fixed-block anchors.

Any window of `window` words holds a whole reference block, one of the non-overlapping blocks of half that length
into which each document is cut. First every rolling window of a block's length probes the blocks. Where a
block is hit, the full windows around it are compared across the corpus; overlapping repeated windows join
into maximal repeats, which are removed.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from headway.llm.key_exchange import SENT, Exchange, answer, sum_keys
from headway.llm.text_arrays import Words, covered, slices, words_of


def _words(table: pa.Table) -> list[tuple[int, np.ndarray, np.ndarray, Words]]:
    return [(first, data, bounds, words_of(data, bounds)) for first, data, bounds in slices(table["text"])]


def _joined(parts: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([np.empty(0, np.uint64), *parts])


def drop_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """One row per document: `doc_id`, `n_words`, `n_removed` and `text`, the kept words joined by one space.

    Words are runs of characters other than ASCII blanks. A word goes if it lies in a run of `window` words that
    also starts at any other place of the corpus, in the same document or another; all copies go. Null or empty
    texts have no words. Runs are compared by 64-bit hashes.
    """
    exchange, block = Exchange.for_documents(docs), (window + 1) // 2
    shards = exchange.deal(docs)

    def probe_keys(texts: list) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(exchange.shorten(_joined([w.windows(block)[1] for *_, w in texts])), return_counts=True)

    def near_hits(texts: list, answers: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
        """Windows of full length that hold a block found elsewhere."""
        keys, found = probe_keys(texts)[0], []
        sizes = answer(answers)
        for *_, words in texts:
            at, hashes = words.windows(block)
            own = (at - words.first[words.text_of[at]]) % block == 0
            hits = np.zeros(len(words.start) + 1, np.int64)
            hits[1:][at[own][sizes[np.searchsorted(keys, exchange.shorten(hashes[own]))] > 0]] = 1
            hits = np.cumsum(hits)
            at, hashes = words.windows(window)
            near = hits[at + window - block + 1] > hits[at]
            found.append((at[near], hashes[near]))
        return found

    def probe(table: pa.Table) -> pa.Table:
        return exchange.send(table["shard"][0].as_py(), *probe_keys(_words(table)))

    def compare(table: pa.Table, answers: pa.Table) -> pa.Table:
        if not len(table):
            return exchange.send(0, np.empty(0, np.uint64), np.empty(0))
        found = near_hits(_words(table), answers)
        keys = np.unique(_joined([hashes for _, hashes in found]), return_counts=True)
        return exchange.send(table["shard"][0].as_py(), *keys, round_=2, width=8)

    def remove(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts = _words(table)
        found = near_hits(texts, answers)
        keys, again = np.unique(_joined([hashes for _, hashes in found])), answer(answers, 2)
        n_words, n_removed, kept = [], [], []
        for (_, data, bounds, words), (at, hashes) in zip(texts, found):
            gone = covered(at[again[np.searchsorted(keys, hashes)] > 0] if len(at) else at, window, len(words.start))
            raw = data.tobytes()
            for text in range(len(bounds) - 1):
                stays = ~gone[words.first[text]:words.first[text + 1]]
                own = raw[bounds[text]:bounds[text + 1]].split()
                n_words.append(len(own))
                n_removed.append(len(own) - int(stays.sum()))
                kept.append(b" ".join(own if stays.all() else itertools.compress(own, stays)))
        return pa.table({"doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                         "n_removed": pa.array(n_removed, pa.int64()), "text": pa.array(kept, pa.binary()).cast(pa.string())})

    by_shard = shards.groupBy("shard")
    hits = sum_keys(by_shard.applyInArrow(probe, SENT))
    repeats = sum_keys(by_shard.cogroup(hits.groupBy("shard")).applyInArrow(compare, SENT))
    return by_shard.cogroup(hits.unionByName(repeats).groupBy("shard")).applyInArrow(
        remove, "doc_id bigint, n_words bigint, n_removed bigint, text string")
