"""Benchmark decontamination: test phrases are searched in an FM-index of every shard of training text.

Only stretches of text made of benchmark words can hold a phrase, so a shard's index covers those stretches and
nothing else. The documents are read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.fm_index import FmIndex
from headway.llm.text_arrays import FOLDED_CODES, NOT_ALPHANUMERIC, Words, covered, slices, words_of

#: Benchmark text per block. Blocks are read and sent to the executors one by one, however many there are.
BLOCK_BYTES = 8 << 20
#: Training text per index.
SHARD_BYTES = 2 << 20


@dataclass
class Phrases:
    """Distinct windows of benchmark items as word numbers, and the items that hold each."""

    vocabulary: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    items: list[np.ndarray]


def phrases_of(items: pa.Table, window: int) -> Phrases | None:
    found: dict[bytes, set[int | None]] = {}
    vocabulary = [np.empty(0, np.uint64)]
    for first, data, bounds in slices(items["text"]):
        words = words_of(data, bounds, NOT_ALPHANUMERIC, FOLDED_CODES)
        vocabulary.append(words.hashes)
        for number, item in enumerate(items["item_id"].slice(first, len(bounds) - 1).to_pylist()):
            own = words.hashes[words.first[number]:words.first[number + 1]]
            for at in range(max(1, len(own) - window + 1) if len(own) else 0):
                found.setdefault(own[at:at + window].tobytes(), set()).add(item)
    if not found:
        return None
    known = np.unique(np.concatenate(vocabulary))
    matrix, lengths = np.zeros((len(found), window), np.int64), np.zeros(len(found), np.int64)
    for row, key in enumerate(found):
        own = np.frombuffer(key, np.uint64)
        lengths[row] = len(own)
        matrix[row, :len(own)] = np.searchsorted(known, own) + 1
    return Phrases(known, matrix, lengths, [np.array(sorted(x for x in s if x is not None), np.int64) for s in found.values()])


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Every (phrase, first word) at which a phrase stands in the texts."""
    place = np.minimum(np.searchsorted(phrases.vocabulary, words.hashes), len(phrases.vocabulary) - 1)
    number = np.where(phrases.vocabulary[place] == words.hashes, place + 1, 0)
    # Stretches of known words within a text, of at least the shortest phrase's length.
    starts = np.zeros(len(number) + 1, bool)
    starts[words.first] = True
    breaks = starts[:-1] | (number == 0) | np.concatenate([[True], number[:-1] == 0])[:len(number)]
    stretch = np.cumsum(breaks)
    long = (np.bincount(stretch, weights=number > 0, minlength=1)[stretch] >= phrases.lengths.min()) & (number > 0)
    at = np.flatnonzero(long)
    if not len(at):
        return at, at
    cut = np.flatnonzero(np.diff(stretch[at])) + 1
    symbols, word_at = np.insert(number[at], cut, 0), np.insert(at, cut, -1)
    index = FmIndex(np.append(symbols, 0), len(phrases.vocabulary))
    low, high = index.search(phrases.words, phrases.lengths)
    count = high - low
    which = np.repeat(np.arange(len(count)), count)
    rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[which]
    return which, word_at[index.locate(rows)]


def benchmark_blocks(benchmark: DataFrame, window: int) -> list:
    """Broadcast phrase blocks, each made from at most about BLOCK_BYTES of benchmark text."""
    context = benchmark.sparkSession.sparkContext
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first().size
    count, blocks = size // BLOCK_BYTES + 1, []
    for number in range(count):
        part = benchmark.select("item_id", "text").where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == number)
        if phrases := phrases_of(part.toArrow(), window):
            blocks.append(context.broadcast(phrases))
    return blocks


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, min_percent: int = 5) -> DataFrame:
    """One row per document: `doc_id`, `n_words`, `n_hit`, `items`, `spans` and `contaminated`.

    Words are runs of letters and digits, A-Z in lower case. A benchmark item's phrases are its windows of
    `window` words, or the whole item if it is shorter. `n_hit` counts the document's words inside any
    occurrence of a phrase, `spans` gives them as merged [first word, end) ranges, `items` lists the benchmark
    items found, and `contaminated` says whether hits make up `min_percent` of the words. Null or empty texts
    have no words and no hits; benchmark items without words hold no phrase, and those without an id are not listed.
    """
    blocks = benchmark_blocks(benchmark, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in slices(batch["text"], SHARD_BYTES):
                words = words_of(data, bounds, NOT_ALPHANUMERIC, FOLDED_CODES)
                texts, total = len(bounds) - 1, len(words.start)
                hit, items, text_of = np.zeros(total, bool), [set() for _ in range(texts)], words.text_of
                for block in blocks:
                    phrases = block.value
                    which, at = occurrences(words, phrases)
                    hit |= covered(at, phrases.lengths[which], total)
                    for text, phrase in np.unique(np.stack([text_of[at], which], 1), axis=0):
                        items[text].update(phrases.items[phrase].tolist())
                edge = np.zeros(total + 1, bool)
                edge[words.first] = True
                opens = np.flatnonzero(hit & (edge[:-1] | ~np.concatenate([[False], hit[:-1]])[:total]))
                ends = np.flatnonzero(hit & (edge[1:] | ~np.concatenate([hit[1:], [False]])[:total])) + 1
                spans = pa.StructArray.from_arrays([opens - words.first[text_of[opens]], ends - words.first[text_of[opens]]], ["first", "end"])
                n_words = np.diff(words.first)
                n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[words.first])
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(first, texts), pa.array(n_words), pa.array(n_hit),
                     pa.array([sorted(x) for x in items], pa.list_(pa.int64())),
                     pa.ListArray.from_arrays(np.searchsorted(opens, words.first).astype(np.int32), spans),
                     pa.array((n_hit > 0) & (100 * n_hit >= min_percent * n_words))],
                    names=["doc_id", "n_words", "n_hit", "items", "spans", "contaminated"])

    return docs.select("doc_id", "text").mapInArrow(
        run, """doc_id bigint, n_words bigint, n_hit bigint, items array<bigint>,
                spans array<struct<first: bigint, end: bigint>>, contaminated boolean""")
