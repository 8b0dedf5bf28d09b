import random
import re

import numpy as np

from headway.llm.decontamination import find_contamination
from headway.llm.fm_index import FmIndex
from small_corpus import SCHEMA, corpus, texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FOLD = {i: i + 32 for i in range(65, 91)}


def words(text):
    return WORD.findall((text or "").translate(FOLD))


def expected(text, items):
    own = words(text)
    hit, found = set(), set()
    for item, item_text in items:
        target = words(item_text)
        for s in range(max(1, len(target) - 12) if target else 0):
            phrase = target[s:s + 13]
            for i in range(len(own) - len(phrase) + 1):
                if own[i:i + len(phrase)] == phrase:
                    found.add(item)
                    hit.update(range(i, i + len(phrase)))
    return len(own), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(own)


def test_matches_a_plain_search(spark):
    values = texts(rows=40)
    rng = random.Random(5)
    items = []
    for i in range(14):
        source = words(rng.choice([v for v in values if v and len(v) > 150]))
        at = rng.randrange(max(1, len(source) - 30))
        items.append((i % 12, " ".join(source[at:at + rng.choice([2, 12, 13, 14, 30])])))
    items += [(20, None), (21, "..."), (22, "never seen words"), (3, items[0][1]), (24, "a a a"), (25, "one two three")]
    docs = corpus(spark, values)
    got = {r.doc_id: r for r in find_contamination(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()}
    for row in docs.collect():
        r = got[row.doc_id]
        assert (r.n_words, r.n_hit, r["items"], r.contaminated) == expected(row.text, items)
        assert sum(s.end - s.first for s in r.spans) == r.n_hit
    assert sum(r.n_hit > 0 for r in got.values()) > 5


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], "item_id bigint, text string")
    assert find_contamination(spark.createDataFrame([], SCHEMA), nothing).count() == 0
    assert not find_contamination(corpus(spark, ["some words"]), nothing).first().contaminated


def test_index_finds_all_places():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(0, 5, 900), 0)
    index = FmIndex(text, 4)
    for _ in range(200):
        phrase = rng.integers(1, 5, rng.integers(1, 7))
        low, high = index.search(np.pad(phrase, (0, 2))[None, :], np.array([len(phrase)]))
        places = sorted(index.locate(np.arange(low[0], high[0])))
        assert places == [i for i in range(len(text) - len(phrase) + 1) if (text[i:i + len(phrase)] == phrase).all()]
