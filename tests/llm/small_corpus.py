"""Small corpora built for the tests: invented words, copies, repeated passages and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string, bucket int, size int"


def texts(seed: int = 3, rows: int = 60, words: int = 90) -> list[str | None]:
    """Random prose over a small vocabulary with shared passages, near copies, repeated lines and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["The", "the", "of", "und", "Éa", "éa", "straße", "x1", "a", "river,", "bank.", "日本", "run", "RUN", "tide"]
    vocabulary += ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "  ", "\n", "\t", " \n"]) for _ in range(n))

    passages = [prose(70) for _ in range(4)]
    made: list[str | None] = []
    for _ in range(rows):
        kind = rng.random()
        if kind < 0.3 and made:
            base = (rng.choice(made) or "").split(" ")
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(len(base))] = rng.choice(vocabulary)
            made.append(" ".join(base))
        elif kind < 0.6:
            made.append(prose(rng.randint(0, words)) + rng.choice(passages) + prose(rng.randint(0, words)))
        else:
            made.append(prose(rng.randint(1, words)))
    odd = [None, "", " ", "\n", "\n\n \n", "one", "one two", "one two three", "ab\x00cd ab\x00cd", "a" * 300, "a" * 300, "z " * 200,
           prose(3000), made[0], made[0], "line of ten\nLINE of ten \nline of ten", "É line of ten\né line of ten", "é line of ten"]
    return made + odd


def corpus(spark: SparkSession, values: list[str | None]) -> DataFrame:
    """One document per text; the extra columns carry names that an operator may use itself, and nulls."""
    rows = [(i * 3, t, [None, "en", "fr"][i % 3], [None, "a", "b", "c", "é", "B"][i % 6], None, "s", 1, None)
            for i, t in enumerate(values)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)
