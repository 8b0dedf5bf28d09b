import re
from collections import Counter

from headway.llm.repeated_passages import drop_repeated_passages
from small_corpus import SCHEMA, corpus, texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_matches_a_plain_loop(spark):
    docs = corpus(spark, texts(rows=80))
    words = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    windows = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    expected = {}
    for doc_id, own in words.items():
        gone = {j for i in range(len(own) - 34) if windows[tuple(own[i:i + 35])] > 1 for j in range(i, i + 35)}
        expected[doc_id] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in drop_repeated_passages(docs).collect()}
    assert got == expected
    assert sum(x[1] > 0 for x in got.values()) > 10


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
