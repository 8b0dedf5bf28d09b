import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from headway.llm.target_resampling import resample_to_target
from small_corpus import SCHEMA, corpus, texts


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    """Number of words and the buckets of all n-grams, straight from the whole text."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    grams = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % 500 for g in grams]


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_ranks_match_whole_texts(spark, longest):
    wanted = texts(seed=9, rows=8)
    rows = texts(rows=50) + ["a\n\nb\nc a\nb", "a\nb"]
    found = {r.doc_id: r for r in resample_to_target(corpus(spark, rows), corpus(spark, wanted).drop("doc_id"), longest, buckets=500, percent=30).collect()}
    sources = [features(t, longest) for t in rows]
    s, t = (Counter(b for _, bs in group for b in bs) for group in (sources, [features(t, longest) for t in wanted]))
    big_s, big_t = s.total() + 500, t.total() + 500
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * big_s / ((s[b] + 1) * big_t))) for b in range(500)}
    scores = {}
    for i, (_, buckets) in enumerate(sources):
        h = int(hashlib.sha256(f"2024:{i * 3}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in buckets)
        scores[i * 3] = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))
        assert (found[i * 3].n_features, found[i * 3].weight, found[i * 3].score) == (len(buckets), weight, scores[i * 3])
    able = sorted((i * 3 for i, (n, _) in enumerate(sources) if n >= 20), key=lambda i: (-scores[i], i))
    expected = {d: place for place, d in enumerate(able[:30 * len(able) // 100], 1)}
    assert {d: r.rank for d, r in found.items() if r.rank} == expected and len(found) == len(rows)


def test_empty_tables_and_shared_ids(spark):
    empty = spark.createDataFrame([], SCHEMA)
    docs = corpus(spark, ["one two"] * 3).withColumn("doc_id", F.lit(None).cast("bigint"))
    assert resample_to_target(empty, docs).count() == 0
    assert [(r.doc_id, r.n_features, r.rank) for r in resample_to_target(docs, empty, min_words=1).collect()] == [(None, 6, None)]
