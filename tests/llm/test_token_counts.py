import random

from headway.llm.token_counts import PreTokenCounts, TokenTree, apply_edits, count_tokens, rank_file
from pyspark.sql import functions as F
from small_corpus import SCHEMA, corpus, texts


def test_counts_match_the_tokenizer(spark):
    ranks = rank_file()
    encode = PreTokenCounts(ranks).encoding.encode_ordinary
    docs = corpus(spark, texts(rows=30) + ["a\x1c b   c  ", "it's  I'll\n\n  x", "𝔘 1²½"])
    for r in count_tokens(docs, ranks).collect():
        assert r.n_tokens == len(encode(r.text or "")) == sum(r.leaf_tokens)
        assert sum(r.leaf_chars) == len(r.text or "")


def test_random_edits_match_a_full_count():
    counts, rng = PreTokenCounts(rank_file()), random.Random(8)
    bits = ["a", "b c", " ", "  ", "\n", "'s", "1", "22", "é", ".", "!?", "word", " word", "\t \n", ""]
    for _ in range(150):
        text = "".join(rng.choice(bits) for _ in range(rng.randint(0, 200)))
        pieces = counts.pattern.findall(text)
        groups = [pieces[i:i + 3] for i in range(0, len(pieces), 3)] or [[]]
        tree = TokenTree([sum(map(len, g)) for g in groups], [sum(counts[p] for p in g) for g in groups])
        for _ in range(8):
            start = rng.randint(0, len(text))
            end = min(len(text), start + rng.choice([0, 0, 1, 2, 30]))
            text = tree.edit(text, start, end, "".join(rng.choice(bits) for _ in range(rng.randint(0, 3))), counts)
            assert tree.tokens == len(counts.encoding.encode_ordinary(text))
            assert tree.sums[0][1] == len(text)


def test_edits_of_a_table(spark):
    ranks = rank_file()
    edits = [F.struct(F.lit(a).alias("start"), F.lit(b).alias("end"), F.lit(new).alias("new")) for a, b, new in ((0, 0, "new "), (0, 3, "ONE"), (1, 2, "overlaps"))]
    docs = corpus(spark, ["one two three", None, "ten", "keep"]).withColumn("edits", F.when(F.length("text") != 4, F.array(*edits)))
    encode = PreTokenCounts(ranks).encoding.encode_ordinary
    rows = {r.doc_id: r for r in apply_edits(count_tokens(docs, ranks), ranks).collect()}
    assert [rows[i].text for i in (0, 3, 6, 9)] == ["new ONE two three", None, "new ONE", "keep"]
    assert all(r.n_tokens == len(encode(r.text or "")) for r in rows.values())
    assert count_tokens(spark.createDataFrame([], SCHEMA), ranks).count() == 0
