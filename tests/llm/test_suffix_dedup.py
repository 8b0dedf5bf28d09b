import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from headway.llm.key_exchange import Exchange
from headway.llm.suffix_dedup import Suffixes, anchors, count_anchors, drop_repeated_strings
from headway.llm.suffix_merge import decode, front_code, merge_runs
from headway.llm.text_arrays import slices
from small_corpus import SCHEMA, corpus, texts


@pytest.mark.parametrize("frequent", [2, 16, 4096])
def test_matches_a_plain_loop(spark, frequent):
    docs = corpus(spark, texts(rows=70, words=40) + ["é" * 40, "aé" * 60, "é" * 70])
    raw = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    first = {}
    for doc_id in sorted(raw):
        for i in range(len(raw[doc_id]) - 49):
            first.setdefault(raw[doc_id][i:i + 50], doc_id)
    expected = {}
    for doc_id, text in raw.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc_id:
                gone[i:i + 50] = b"\1" * 50
        runs = sum(x and not (i and gone[i - 1]) for i, x in enumerate(gone))
        expected[doc_id] = (len(text), sum(gone), runs, bytes(b for b, x in zip(text, gone) if not x))
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in drop_repeated_strings(docs, frequent=frequent).collect()}
    assert got == expected
    assert sum(x[2] > 1 for x in got.values()) > 5


def test_surroundings_of_a_frequent_anchor_are_spread():
    rng = random.Random(4)
    around = ["".join(rng.choice("abcdefgh") for _ in range(60)) for _ in range(800)]
    passage = "The same forty bytes are in all of these"
    table = pa.table({"doc_id": range(400), "text": [a + passage + b for a, b in zip(around[::2], around[1::2])]})
    exchange = Exchange(1, 8, 8)
    found = [anchors(data, bounds, 50) for _, data, bounds in slices(table["text"])]
    keys, counts = count_anchors(found, exchange)
    sizes = np.log2(counts).astype(np.uint8).tobytes()
    suffixes = Suffixes(table, pa.table({"range": [0], "round": [1], "sizes": [sizes]}), exchange, 50, frequent=64)
    together = Counter(bytes(row[:20]) for _, entries in suffixes.runs() for row in suffixes.rows[entries])
    assert max(together.values()) < 64 < counts.max()
    strings = suffixes.strings()[0]
    parts = [part.stop - part.start for _, part in suffixes.string_ranges(strings)]
    assert len(parts) == 8 and max(parts) < len(strings) / 4 and len(strings) > 400


def test_merge_keeps_order_and_shared_prefixes():
    rng = random.Random(1)
    runs = [np.array(sorted([rng.choice([0, 1, 2]) for _ in range(6)] for _ in range(rng.randint(0, 30))), np.uint8).reshape(-1, 6) for _ in range(7)]
    merged = list(merge_runs([decode(*front_code(r), 6) for r in runs], 6))
    assert [x[2] for x in merged] == sorted(bytes(row) for r in runs for row in r.tolist())
    for before, (_, common, row) in zip(merged, merged[1:]):
        assert common == next((i for i in range(6) if before[2][i] != row[i]), 6)


def test_empty_table(spark):
    assert drop_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
