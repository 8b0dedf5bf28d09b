"""N-gram Jaccard join: groups of documents whose shingle sets are alike, found exactly.

1. Every distinct shingle is counted over the corpus. Two sets that are alike share one of their few rarest
   shingles, so a document whose rarest ones are its own alone has no partner and drops out here.
2. Documents with equal sets are joined to the first of them. Shared rare shingles tie the rest into blocks
   that no link can leave.
3. Within each block, signature trees find the links. Large blocks are cut into chunks, which are first compared
   with themselves and a few leaders of the block. That joins most near copies of one text, and only chunks whose
   sets are still apart are then compared in pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.components import connected_components
from headway.llm.key_exchange import SENT, Exchange, answer, sum_keys
from headway.llm.signature_tree import similar_links
from headway.llm.storage import stored
from headway.llm.text_arrays import BLANK, FOLDED_CODES, prefix_sums, range_hashes, slices, words_of

#: Sets per chunk of a large block.
CHUNK = 512
#: Sets of a large block that are compared with all others first.
LEADERS = 16
#: Parts into which the documents of one shingle, or of one set of equal copies, are spread when they look up the first.
COPY_PARTS = 32


def shingle_sets(texts: pa.ChunkedArray, length: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words has one shingle, one without words none."""
    sets = []
    for _, data, bounds in slices(texts):
        words = words_of(data, bounds, BLANK, FOLDED_CODES)
        sums, count = prefix_sums(words.hashes), np.diff(words.first)
        at, hashes = words.windows(length)
        cuts = np.searchsorted(at, words.first)
        short = np.flatnonzero((count > 0) & (count < length))
        whole = dict(zip(short.tolist(), range_hashes(sums, words.first[short], words.first[short + 1])))
        sets += [np.array([whole[i]]) if i in whole else np.unique(hashes[cuts[i]:cuts[i + 1]]) for i in range(len(count))]
    return sets


def chunk_of(node: str, chunks: str) -> Column:
    return F.pmod(F.xxhash64(node), F.col(chunks)).cast("bigint")


def first_units(blocks: DataFrame) -> DataFrame:
    """Each chunk of the blocks (`node`, `block`, `chunks`) with itself and the leaders of its block."""
    placed = blocks.withColumn("chunk", chunk_of("node", "chunks"))
    leaders = placed.where(f"chunks > 1 and chunk < {LEADERS}").groupBy("block", "chunks", "chunk").agg(F.min("node").alias("node"))
    leaders = leaders.select("node", "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks").cast("bigint") - 1)).alias("chunk"))
    return placed.select("node", "block", "chunk").unionByName(leaders).select("*", F.col("chunk").alias("one"), F.col("chunk").alias("two"))


def open_units(members: DataFrame) -> DataFrame:
    """Pairs of chunks whose sets lie in different components, from (`node`, `block`, `component`).

    A component of more than a chunk has chunks of its own, which need no comparison with each other; the small ones
    of a block share chunks.
    """
    sizes = members.groupBy("block", "component").agg(F.count("*").alias("size"))
    sizes = sizes.select("block", "component", "size", F.when(F.col("size") > CHUNK, F.col("component").cast("string")).otherwise("small").alias("kind"))
    kinds = sizes.groupBy("block", "kind").agg(F.ceil(F.sum("size") / CHUNK).alias("chunks"))
    chunk = F.xxhash64("kind", "number").alias("chunk")
    pieces = kinds.select("block", "kind", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("chunks") - 1)).alias("number")).select("block", "kind", chunk)
    others = pieces.select("block", F.col("kind").alias("other_kind"), F.col("chunk").alias("other"))
    pairs = (pieces.join(others, "block").where("kind <> other_kind or kind = 'small'")
             .select("block", "chunk", F.least("chunk", "other").alias("one"), F.greatest("chunk", "other").alias("two")))
    placed = (members.join(sizes.select("block", "component", "kind"), ["block", "component"]).join(kinds, ["block", "kind"])
              .withColumn("number", chunk_of("node", "chunks")).select("node", "block", chunk))
    return placed.join(pairs, ["block", "chunk"]).select("node", "block", "chunk", "one", "two")


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` and `component_id`.

    Words are split at ASCII blanks, A-Z in lower case. Two documents are linked when the intersection of their
    sets of `shingle_words`-word shingles has at least `percent` hundredths of the size of the union.
    `component_id` is the smallest `doc_id` that links reach. Null texts and texts without words have an empty
    set and no links. Shingles are compared by 64-bit hashes.
    """
    exchange = Exchange.for_documents(docs)
    shards = exchange.deal(docs)
    by_shard = shards.groupBy("shard")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def keys_of(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(exchange.shorten(np.concatenate([np.empty(0, np.uint64), *sets])), return_counts=True)

    def count(table: pa.Table) -> pa.Table:
        return exchange.send(table["shard"][0].as_py(), *keys_of(shingle_sets(table["text"], shingle_words)))

    def select(table: pa.Table, answers: pa.Table) -> pa.Table:
        sets = shingle_sets(table["text"], shingle_words)
        keys, sizes = keys_of(sets)[0], answer(answers)
        digests, rare, kept = [], [], []
        for tokens in sets:
            # With the size of the intersection this far below the set's own, one of so many rarest is shared.
            needed = len(tokens) - (percent * len(tokens) + 99) // 100 + 1 if len(tokens) else 0
            size = sizes[np.searchsorted(keys, exchange.shorten(tokens))] if len(tokens) else np.empty(0, np.uint8)
            first = np.argsort(size, kind="stable")[:needed]
            first = first[size[first] > 0]
            digests.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(first) else None)
            rare.append(tokens[first].view(np.int64) if len(first) else None)
            kept.append(tokens.tobytes() if len(first) else None)
        return pa.table({"doc_id": table["doc_id"], "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                         "digest": pa.array(digests, pa.binary()), "rare": pa.array(rare, pa.list_(pa.int64())),
                         "shingles": pa.array(kept, pa.binary())})

    def link(table: pa.Table) -> pa.Table:
        rows = table.sort_by([("block", "ascending"), ("one", "ascending"), ("two", "ascending")])
        unit = np.stack([rows[c].to_numpy() for c in ("block", "one", "two")], 1)
        ids, chunk = rows["doc_id"].to_numpy(), rows["chunk"].to_numpy()
        cuts = np.flatnonzero(np.concatenate([[True], (np.diff(unit, axis=0) != 0).any(1), [True]]))
        links = []
        for a, b in zip(cuts, cuts[1:]):
            sets = [np.frombuffer(x, np.uint64) for x in rows["shingles"].slice(a, b - a).to_pylist()]
            _, one, two = unit[a]
            left, right = np.flatnonzero(chunk[a:b] == one), None if one == two else np.flatnonzero(chunk[a:b] == two)
            if len(left) and (right is None or len(right)):
                links += [(ids[a + x], ids[a + y]) for x, y in similar_links(sets, left, right, percent)]
        return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([y for _, y in links], pa.int64())})

    counts = sum_keys(by_shard.applyInArrow(count, SENT))
    sets = stored(by_shard.cogroup(counts.groupBy("shard")).applyInArrow(
        select, "doc_id bigint, n_shingles bigint, digest binary, rare array<bigint>, shingles binary"), "shingle-sets")

    firsts = sets.where("digest is not null and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    first_rows = sets.join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    # Documents are tied to the first of their part that has the shingle, and the firsts of all parts to each other,
    # so that a shingle of very many documents is spread.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(COPY_PARTS)).cast("int")
    shared = first_rows.select("doc_id", part.alias("part"), F.explode("rare").alias("shingle"))
    near = shared.groupBy("shingle", "part").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last"))
    far = near.groupBy("shingle").agg(F.min("b").alias("first"), F.max("b").alias("top")).where("first < top")
    ties = (shared.join(near.where("b < last"), ["shingle", "part"]).select(F.col("doc_id").alias("a"), "b")
            .unionByName(near.join(far, "shingle").select(F.col("b").alias("a"), F.col("first").alias("b"))))
    blocks = stored(connected_components(ties), "blocks")

    chunks = F.ceil(F.col("members") / CHUNK).cast("int")
    sized = blocks.groupBy("component").agg(F.count("*").alias("members")).select("component", chunks.alias("chunks"))
    sized = blocks.join(sized, "component").select("node", F.col("component").alias("block"), "chunks")

    def links(units: DataFrame) -> DataFrame:
        rows = (units.join(first_rows.select(F.col("doc_id").alias("node"), "shingles"), "node").withColumnRenamed("node", "doc_id")
                .withColumn("task", F.pmod(F.xxhash64("block", "one", "two"), F.lit(16 * parts))))
        return rows.groupBy("task").applyInArrow(link, "a bigint, b bigint")

    formed = connected_components(links(first_units(sized)))
    members = sized.where("chunks > 1").join(formed, "node", "left").select("node", "block", F.coalesce("component", "node").alias("component"))
    components = connected_components(formed.select(F.col("node").alias("a"), F.col("component").alias("b"))
                                      .unionByName(links(open_units(stored(members, "members")))))

    copied = (sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
              .where("copies > 1").select("digest", "first_id", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("part")))
    alone = sets.where("digest is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    joined = (sets.where("digest is not null").select("doc_id", "n_shingles", "digest", part.alias("part"))
              .join(copied, ["digest", "part"], "left").withColumn("first_id", F.coalesce("first_id", "doc_id"))
              .join(components, F.col("first_id") == F.col("node"), "left")
              .select("doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
    return alone.unionByName(joined)
