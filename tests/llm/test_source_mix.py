import re

import pytest
from pyspark.sql import functions as F

from headway.llm.source_mix import mix_sources
from small_corpus import SCHEMA, corpus, texts


def targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        for s in over or free:
            target[s] = 3.0 * sizes[s] if over else level * weight[s]
            left -= target[s] if over else 0
        free -= over or free
    return target


def test_budgets_epochs_and_repeatability(spark):
    docs = corpus(spark, texts(rows=150))
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    rows = mix_sources(docs).collect()
    assert {r.doc_id: r.size for r in rows} == size
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
    want = targets({s: sum(r.size for r in own) for s, own in by_source.items()})
    for source, own in by_source.items():
        assert own[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in own) == pytest.approx(want[source], abs=1)
        assert all(r.epochs * r.size <= r.taken <= min(3, r.epochs + 1) * r.size for r in own)
    assert sorted(map(tuple, mix_sources(docs.repartition(3)).drop("source").collect())) == sorted(
        tuple(x for x, name in zip(r, r.__fields__) if name != "source") for r in rows)


def test_likelier_documents_have_higher_weight(spark):
    prose, junk = "some plain words follow here " * 4, "x " * 20
    docs = corpus(spark, [prose if i % 2 else junk for i in range(1200)]).withColumn("source", F.lit("a"))
    taken = {r.doc_id: r.taken for r in mix_sources(docs, share=0.5).collect()}
    kind = {r.doc_id: r.text == prose for r in docs.collect()}
    share = lambda good: sum(taken[d] > 0 for d, k in kind.items() if k == good) / 600
    assert share(True) > 1.3 * share(False)


def test_empty_table_and_texts_without_words(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    assert [(r.taken, r.target) for r in mix_sources(corpus(spark, [None, " "])).collect()] == [(0, 0.0)] * 2
