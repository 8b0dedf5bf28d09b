import hashlib

from headway.llm.line_dedup import drop_repeated_lines
from small_corpus import SCHEMA, corpus, texts

FOLD = {i: i + 32 for i in range(65, 91)}


def expected(rows):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    out = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or min(holders[key(x)]) == doc_id]
        out[doc_id] = (len(lines), len(lines) - len(stay), hashlib.sha256("\n".join(stay).encode()).hexdigest())
    return out


def test_matches_a_plain_loop(spark):
    docs = corpus(spark, texts())
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    result = drop_repeated_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_dropped"]
    got = {r.doc_id: (r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in result.collect()}
    assert got == expected(rows)
    assert sum(x[1] for x in got.values()) > 20


def test_many_lines_and_empty_table(spark):
    long = "\n".join(f"line number {i}" for i in range(200))
    docs = corpus(spark, [long, "first own line\n" + long])
    second = {r.doc_id: r for r in drop_repeated_lines(docs).collect()}[3]
    assert (second.text, second.n_lines, second.n_dropped) == ("first own line", 201, 200)
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).count() == 0
