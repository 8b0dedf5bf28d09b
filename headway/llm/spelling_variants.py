"""Spelling variants: words of a corpus that differ by one letter, and the common form each rare one stands for.

Letters are hashed to a few symbols. The one-edit neighbourhoods of all reduced words are looked up among the reduced
words, and what meets there is compared letter by letter. Words one edit apart are at most one edit apart when
reduced, so none is missed, and with eight symbols few others meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.storage import stored
from headway.llm.text_arrays import mix, powers, slices

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LETTERS = CAPITALS + CAPITALS.lower() + "".join(map(chr, range(0xC0, 0x100)))
#: How many symbols the letters are reduced to.
SYMBOLS = 8
CODES = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64))
#: Letters worked on at a time (a longer word is worked on whole); each makes about five rows.
SLICE = 1 << 16


def words_of(docs: DataFrame, min_letters: int = 7) -> DataFrame:
    """`doc_id` and `word` for each run of at least `min_letters` Latin letters in a text, A-Z in lower case."""
    runs = F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", CAPITALS, CAPITALS.lower()))


def reduced(word: str) -> Column:
    return F.translate(word, LETTERS, "".join(str(ord(c) % SYMBOLS) for c in LETTERS))


class ReducedWords:
    """Keys of reduced words: symbol codes times powers of an odd base, summed, so that an edit takes a few steps
    however long the word is."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.symbols, self.size = data - ord("0"), np.diff(bounds)
        self.word = np.repeat(np.arange(len(self.size)), self.size)
        self.start, self.end = bounds[self.word], bounds[self.word + 1]
        self.power, inverse = powers(len(data) + 2)
        self.step_back = inverse[1]
        self.terms = CODES[self.symbols] * self.power[np.arange(len(data)) - self.start]
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.terms, dtype=np.uint64)])
        self.whole = self.sums[bounds[1:]] - self.sums[bounds[:-1]]
        self.keys = mix(self.whole + self.size.astype(np.uint64))

    def without_letter(self) -> tuple[np.ndarray, np.ndarray]:
        """Words and the keys they have without one letter, each different outcome once."""
        first = np.ones(len(self.symbols), bool)
        first[1:] = (np.diff(self.symbols) != 0) | (np.diff(self.word) != 0)
        at = np.flatnonzero(first)
        word, rest = self.word[at], self.sums[self.end[at]] - self.sums[at + 1]
        return word, mix(self.whole[word] - self.terms[at] - rest + rest * self.step_back + (self.size[word] - 1).astype(np.uint64))

    def with_higher(self, symbol: int) -> tuple[np.ndarray, np.ndarray]:
        """Words and the keys they have with `symbol` in the place of a lower one."""
        at = np.flatnonzero(self.symbols < symbol)
        word = self.word[at]
        return word, mix(self.whole[word] - self.terms[at] + CODES[symbol] * self.power[at - self.start[at]] + self.size[word].astype(np.uint64))


def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`word`, `n` and `reduced` with the `key` of the reduced word."""
    for batch in batches:
        keys = [ReducedWords(data, bounds).keys for _, data, bounds in slices(batch["reduced"], SLICE)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(keys or [np.empty(0, np.uint64)]).view(np.int64))],
                                         [*batch.schema.names, "key"])


def neighbourhoods(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of the reduced words (`key`) and of the words one edit from them (`near_key`).

    What an insertion makes of one word, a deletion makes of the other, and a replacement can be undone. Deletions and
    replacements by a higher symbol therefore let each pair meet once. The word itself comes along for those that
    are reduced to the same.
    """
    for batch in batches:
        for _, data, bounds in slices(batch["reduced"], SLICE):
            words = ReducedWords(data, bounds)
            for word, near in ((slice(None), words.keys), words.without_letter(), *map(words.with_higher, range(1, SYMBOLS))):
                yield pa.RecordBatch.from_arrays([pa.array(words.keys[word].view(np.int64)), pa.array(near.view(np.int64))], ["key", "near_key"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of words one inserted, deleted or replaced letter apart, in both directions (`word`, `other`, `other_n`)."""
    meetings = (vocabulary.select("reduced").distinct().mapInArrow(neighbourhoods, "key bigint, near_key bigint")
                .join(vocabulary.select(F.col("key").alias("near_key")).distinct().hint("shuffle_hash"), "near_key"))
    left = vocabulary.select("key", "word", "n")
    right = vocabulary.select(F.col("key").alias("near_key"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = meetings.join(left, "key").join(right, "near_key").where(
        "(key <> near_key or word < other) and levenshtein(word, other, 1) = 1")
    return pairs.select(F.explode(F.array(
        F.struct("word", "other", "other_n"),
        F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("other_n")))).alias("pair")).select("pair.*")


def last_forms(forms: DataFrame, steps: int) -> DataFrame:
    """`word` and `root`, the end of the chain of forms that starts at the word, for chains of up to `steps` forms."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "forms")
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "forms")
    return roots


def spelling_variants(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """The distinct values of `word` with the common forms they are variants of.

    `words` has a row per occurrence; null, short and rare words are left out. `n` counts the occurrences, `n_near` the
    words one edit away. `form` is the most frequent of these (in a tie the smallest) if it occurs at least `ratio`
    times as often, with its count `form_n`. `root` follows the forms to the last one. Other columns are ignored.
    """
    counts = words.groupBy("word").agg(F.count("word").alias("n")).where((F.char_length("word") >= min_letters) & (F.col("n") >= min_count))
    vocabulary = stored(counts.withColumn("reduced", reduced("word")).mapInArrow(add_keys, "word string, n bigint, reduced string, key bigint"), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))
    common = -F.col("best.n") >= ratio * F.col("n")
    judged = stored(vocabulary.select("word", "n").join(near, "word", "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.n")).alias("form_n")), "variants")
    most = vocabulary.agg(F.max("n")).first()[0] or 1
    roots = last_forms(judged.where("form is not null"), int(math.log(most, ratio)) + 1)
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
