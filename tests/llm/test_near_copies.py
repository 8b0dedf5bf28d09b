import random
import re

import numpy as np
import pytest

from headway.llm.components import connected_components
from headway.llm.near_copies import near_copies, open_units
from headway.llm.signature_tree import similar_links
from small_corpus import SCHEMA, corpus, texts

FOLD = {i: i + 32 for i in range(65, 91)}


def groups(sets, percent):
    """Smallest key reachable by links between sets that are alike, by comparing all pairs."""
    label = {k: k for k in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return label


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, length, percent):
    docs = corpus(spark, texts(seed=length, rows=120))
    sets = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(FOLD))
        sets[r.doc_id] = {tuple(words[i:i + length]) for i in range(max(1, len(words) - length + 1))} if words else set()
    expected = groups(sets, percent)
    got = near_copies(docs, length, percent).collect()
    assert {r.doc_id: r.component_id for r in got} == expected
    assert {r.doc_id: r.n_shingles for r in got} == {k: len(s) for k, s in sets.items()}
    assert len(set(expected.values())) < len(expected) - 10


def test_only_chunks_that_are_still_apart_are_compared(spark):
    joined = spark.range(5000).selectExpr("id node", "0L block", "0L component")
    assert open_units(joined).count() == 0
    apart = joined.unionByName(spark.createDataFrame([(5000, 0, 5000), (5001, 0, 5001)], joined.schema))
    assert open_units(apart).count() == 5000 + 2 * (10 + 1)


def test_large_group_of_near_copies(spark):
    rng = random.Random(6)
    template = [f"w{i}" for i in range(60)]
    variants = [" ".join([*template, f"x{i}"]) for i in range(1200)]
    others = [" ".join([*template[:30], *(f"y{rng.randrange(9)}{j}" for j in range(30))]) for _ in range(3)]
    got = {r.doc_id // 3: r.component_id for r in near_copies(corpus(spark, variants + others)).collect()}
    assert got == {i: 0 if i < 1200 else 3 * i for i in range(1203)}


def test_trees_find_every_link():
    rng = random.Random(2)
    sets = []
    for _ in range(300):
        base = set(rng.choice(sets)) if sets and rng.random() < 0.8 else set(rng.sample(range(5000), rng.randint(1, 120)))
        for _ in range(rng.randint(0, 6)):
            base ^= {rng.randrange(5000)}
        sets.append(base)
    arrays = [np.array(sorted(s), np.uint64) for s in sets]
    half = np.arange(150), np.arange(150, 300)
    links = [x for pair in ((half[0], None), (half[1], None), half) for x in similar_links(arrays, *pair, 80)]
    label = list(range(300))
    for a, b in links:
        low, high = sorted((label[a], label[b]))
        label = [low if x == high else x for x in label]
    assert dict(enumerate(label)) == groups(dict(enumerate(sets)), 80)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 2) for i in range(60)] + [(100, 100)], "a bigint, b bigint")
    assert {r.node: r.component for r in connected_components(edges).collect()} == {i: i % 2 for i in range(62)}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], SCHEMA)).count() == 0
