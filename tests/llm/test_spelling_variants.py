import random
from collections import Counter

from headway.llm.spelling_variants import spelling_variants, words_of
from small_corpus import corpus


def one_edit(a: str, b: str) -> bool:
    """Whether one inserted, deleted or replaced letter turns `a` into `b`."""
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1:] or len(a) == len(b) and a[at + 1:] == b[at + 1:])


def by_all_pairs(counts: dict[str, int], ratio: int) -> dict[str, tuple]:
    near = {w: [o for o in counts if one_edit(w, o)] for w in counts}
    best = {w: min(o, key=lambda x: (-counts[x], x)) for w, o in near.items() if o}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (form.get(w), root(w), counts[w], len(near[w]), counts.get(form.get(w))) for w in counts}


def test_variants_match_all_pairs(spark):
    # Invented words: chains of misspellings whose counts fall tenfold, letters reduced alike, runs and accents.
    rng, counts = random.Random(5), {}
    for base in ["abcdefgh", "aaaaaaaa", "ijklmnopq", "éèéèéèéè", "abababab"]:
        counts[base] = 500
        for n in (40, 4, 3, 2, 1) * 12:
            word = list(rng.choice(list(counts)))
            place = rng.randrange(len(word))
            word[place:place + rng.randint(0, 1)] = rng.choices("aibqyéÿ", k=rng.randint(0, 1))
            counts.setdefault("".join(word), n)
    counts |= {"x" * 5000: 2, "x" * 4999: 30, "short": 9}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [(None,)] * 3
    words = spark.createDataFrame(rows, "word string").repartition(7)
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(words).collect()}
    assert found == by_all_pairs({w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}, 10)
    assert found["x" * 5000][1] == "x" * 4999
    assert any(f and f != r for f, r, *_ in found.values())     # a chain of two forms
    assert spelling_variants(words.where("false")).count() == 0


def test_words_are_runs_of_letters(spark):
    docs = corpus(spark, ["Éclairs ÉCLAIRS-abc1defghij Zeitung", None, "", "straßen×weise 日本 naïveté"])
    found = Counter(r.word for r in words_of(docs).collect())
    assert found == Counter(["Éclairs", "Éclairs", "defghij", "zeitung", "straßen×weise", "naïveté"])
