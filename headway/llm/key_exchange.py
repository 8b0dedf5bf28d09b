"""Counting hashes over the whole corpus without a row per hash.

Documents are dealt to shards by id. A shard sends each of its distinct hashes once, sorted and packed by key
range; a range adds up what all shards sent and returns one byte per hash, in the order sent. A hash that a third
of all documents share thus travels once per shard, and no step gathers its documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Text per shard, which one task holds in memory. Shards and ranges grow with the corpus, and packets with their
#: product; far beyond some terabytes, give executors more memory and raise this.
SHARD_BYTES = 6 << 20
#: Text whose hashes one range sums up at once.
RANGE_BYTES = 4 << 20
#: A shard's packet for a range should stand for this much text at least, so that small corpora send few of them.
PACKET_BYTES = 1 << 10
SENT = "range int, round int, shard int, width int, keys binary, counts binary"
ANSWERS = "shard int, round int, range int, sizes binary"


@dataclass(frozen=True)
class Exchange:
    shards: int
    ranges: int
    #: Bytes kept of a hash. With about ten bits more than it takes to number all places, few hashes are confused.
    width: int

    @staticmethod
    def for_documents(docs: DataFrame) -> Exchange:
        size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("size")).first().size
        parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        shards = max(4 * parts, size // SHARD_BYTES + 1)
        ranges = max(size // RANGE_BYTES + 1, min(parts, size // (shards * PACKET_BYTES)))
        return Exchange(shards, ranges, min(8, (int(size).bit_length() + 17) // 8))

    def deal(self, docs: DataFrame) -> DataFrame:
        return docs.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(self.shards)).cast("int").alias("shard"))

    def shorten(self, hashes: np.ndarray, width: int | None = None) -> np.ndarray:
        return hashes >> np.uint64(64 - 8 * (width or self.width))

    def send(self, shard: int, keys: np.ndarray, counts: np.ndarray, round_: int = 1, width: int | None = None) -> pa.Table:
        """Rows with the sorted distinct keys of a shard, one per key range."""
        width = width or self.width
        starts = np.array([(i << (8 * width)) // self.ranges for i in range(self.ranges)], np.uint64)
        cuts = np.append(np.searchsorted(keys, starts), len(keys))
        packed = np.ascontiguousarray(keys.astype("<u8")).view(np.uint8).reshape(-1, 8)[:, :width].tobytes()
        few = np.minimum(counts, 255).astype(np.uint8).tobytes()
        full = np.flatnonzero(np.diff(cuts)).tolist()
        return pa.table({
            "range": pa.array(full, pa.int32()), "round": pa.array([round_] * len(full), pa.int32()),
            "shard": pa.array([shard] * len(full), pa.int32()), "width": pa.array([width] * len(full), pa.int32()),
            "keys": pa.array([packed[cuts[i] * width:cuts[i + 1] * width] for i in full], pa.binary()),
            "counts": pa.array([few[cuts[i]:cuts[i + 1]] for i in full], pa.binary())})


def sum_keys(sent: DataFrame) -> DataFrame:
    """Answers to `Exchange.send`: for each key 0 if its total count is 1, else the total's order of magnitude in bits."""

    def add(table: pa.Table) -> pa.Table:
        width = table["width"][0].as_py()
        blobs = table["keys"].to_pylist()
        raw = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, width)
        keys = np.zeros((len(raw), 8), np.uint8)
        keys[:, :width] = raw
        keys = keys.view("<u8").ravel()
        counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8)
        order = np.argsort(keys)
        new = np.flatnonzero(np.concatenate([[True], np.diff(keys[order]) != 0]))
        totals = np.add.reduceat(counts[order].astype(np.int64), new)
        sizes = np.empty(len(keys), np.uint8)
        sizes[order] = np.repeat(np.log2(totals).astype(np.uint8), np.diff(np.append(new, len(keys))))
        cuts = np.cumsum([0, *(len(b) // width for b in blobs)])
        return pa.table({"shard": table["shard"], "round": table["round"], "range": table["range"],
                         "sizes": pa.array([sizes[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())})

    return sent.groupBy("round", "range").applyInArrow(add, ANSWERS)


def answer(answers: pa.Table, round_: int = 1) -> np.ndarray:
    """The bytes for a shard's keys, in the order of the keys."""
    rows = sorted((r["range"], r["sizes"]) for r in answers.select(["round", "range", "sizes"]).to_pylist() if r["round"] == round_)
    return np.frombuffer(b"".join(x for _, x in rows), np.uint8)
