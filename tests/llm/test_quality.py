import random
import re
from collections import Counter

import numpy as np

from headway.llm.quality import COMMON_WORDS, divergence, judge_quality
from small_corpus import SCHEMA, corpus, texts


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = Counter(x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r"))
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    again = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(lines.values()) - len(lines), len(again),
            len(words) < 20 or 100 * len(again) > 30 * len(words))


def test_base_measures_match_a_plain_loop(spark):
    values = texts() + ["a|b # <c> " * 9, "same line\nsame line\n\n\nsame line \nsame line", ("w%d " * 30) % tuple(range(30)) * 2]
    docs = corpus(spark, values)
    got = {r.doc_id: tuple(r)[1:6] + (r.base_failed,) for r in judge_quality(docs).collect()}
    assert got == {r.doc_id: expected(r.text) for r in docs.collect()}


def test_prose_stays_and_symbol_soup_goes(spark):
    prose = [f"The boat number {i} was on the river and it is by an old mill with a wheel. " * 1 + " ".join(
        f"They of the {w} to be in that {w}{i} are from this" for w in ("field", "town", "coast", "wood", "hill")) for i in range(60)]
    soup = " ".join(f"x{i}### $$$%%%&&& |||" for i in range(60))
    verdict = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(corpus(spark, [*prose, soup])).collect()}
    assert verdict.pop(180) == (False, False)
    assert set(verdict.values()) == {(False, True)}


def test_junk_is_not_its_own_reference(spark):
    """Junk made up for the test: most rows of the corpus, from one source, without a language or called English."""
    rng = random.Random(5)
    names = ["mill", "river", "boat", "field", "town", "coast", "wood", "hill", "wheel", "stone"]

    def prose(common):
        return " ".join(rng.choice(common.split() if rng.random() < 0.4 else names) for _ in range(80))

    def junk():
        return " ".join(f"{rng.randrange(10 ** 6)}|{rng.randrange(99)}%" for _ in range(80))

    polish = "w i na z do nie się to jest że o jak po za od przez dla ale co tak"
    rows = [(prose(COMMON_WORDS["en"]), "en", f"s{i % 6}", True) for i in range(60)]
    rows += [(prose(COMMON_WORDS["en"]), None, "s1", True), (prose(polish), "is", "s2", True)]
    rows += [(prose(polish), "pl", f"s{i % 3}", True) for i in range(40)]
    rows += [(junk(), lang, "s0", False) for lang in [None, "und", "en"] * 50 + ["xx"]]
    docs = spark.createDataFrame([(i, text, lang, source, None, "s", 1, None) for i, (text, lang, source, _) in enumerate(rows)], SCHEMA)
    got = {r.doc_id: (r.base_failed, r.kept) for r in judge_quality(docs).collect()}
    assert got == {i: (False, good) for i, (*_, good) in enumerate(rows)}


def test_divergence_and_empty_table(spark):
    assert np.allclose(divergence(np.array([[2, 0], [0, 3], [0, 0]]), np.array([5.0, 0])), [0, 1, 0])
    assert judge_quality(spark.createDataFrame([], SCHEMA)).count() == 0
