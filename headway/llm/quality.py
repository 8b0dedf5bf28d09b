"""Document quality rules: repetition and length rules, then distribution divergence.

A document's histograms of character classes and of common words are compared with those of whole languages by
Jensen-Shannon distance. Only documents that pass the other rules shape a language's histogram, and it is a median
over groups of sources, so that a large source of junk can't become the norm. Documents too short for a histogram to
mean anything are judged by the other rules alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headway.llm.storage import stored
from headway.llm.text_arrays import BLANK, FOLDED_CODES, prefix_sums, range_hashes, slices, sums_between, words_of

#: Frequent function words; a language is told by which of them its texts use.
COMMON_WORDS = {
    "en": "the of and to in is that for it was on with as at by an be this are from",
    "fr": "le la les de des du et un une en est que qui dans pour par sur pas au avec",
    "de": "der die das und ist in zu den von mit sich auf für nicht ein eine als auch dem es",
    "es": "el la los las de y en que un una por con para no es se del al lo como",
}
VOCABULARY = sorted({word for words in COMMON_WORDS.values() for word in words.split()})
#: For each language, which words of the vocabulary are its own.
WORDS_OF_LANGUAGE = np.array([[word in words.split() for word in VOCABULARY] for words in COMMON_WORDS.values()])
#: Least share of common words that tells the language of a text without `lang`.
TELLING_SHARE = 0.1
#: Values of `lang` that name no language.
UNNAMED = {None, "", "und", "mis", "mul", "zxx", "unknown", "other"}
#: Documents that a language beyond the known ones needs for a histogram of its own.
LANGUAGE_DOCUMENTS = 30
#: Groups into which the sources of a language are dealt.
SOURCE_GROUPS = 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Of each byte: lower case, upper case, digit, blank, sentence punctuation, other ASCII, first byte beyond ASCII, none.
CHARACTER_CLASS = np.array([
    0 if 97 <= i < 123 else 1 if 65 <= i < 91 else 2 if 48 <= i < 58 else 3 if BLANK[i] else
    4 if i in b".,;:!?'\"()-" else 5 if i < 128 else 6 if i >= 192 else 7 for i in range(256)])
N_CLASSES = 7
REPEAT_WINDOW = 8

MEASURED = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    language string, source string, counts array<bigint>"""


def _vocabulary_hashes() -> np.ndarray:
    data = np.frombuffer(" ".join(VOCABULARY).encode(), np.uint8)
    return words_of(data, np.array([0, len(data)]), codes=FOLDED_CODES).hashes


def _repeated(values: np.ndarray) -> np.ndarray:
    _, which, count = np.unique(values, return_inverse=True, return_counts=True)
    return count[which] > 1


def _measure(data: np.ndarray, bounds: np.ndarray, common: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Base measures and histograms of a run of texts."""
    texts = len(bounds) - 1
    words = words_of(data, bounds)
    first_bytes = (data & 0xC0) != 0x80
    lines = words_of(data, bounds, separator=np.arange(256) == 10)
    with_word = sums_between(~BLANK[data], np.stack([lines.start, lines.end], 1).ravel())[::2] > 0
    line_text = lines.text_of[with_word]
    line_keys = lines.hashes[with_word] ^ range_hashes(np.arange(texts + 1, dtype=np.uint64), line_text, line_text + 1)
    distinct = np.bincount(line_text[np.unique(line_keys, return_index=True)[1]], minlength=texts)
    at, hashes = words.windows(REPEAT_WINDOW)
    again = np.zeros(len(words.start) + 1, np.int64)
    twice = at[_repeated(hashes ^ range_hashes(np.arange(texts + 1, dtype=np.uint64), words.text_of[at], words.text_of[at] + 1))]
    again[twice] += 1
    again[twice + REPEAT_WINDOW] -= 1
    base = [np.diff(words.first), sums_between(first_bytes & ~BLANK[data], bounds), sums_between(SYMBOLS[data], bounds),
            np.bincount(line_text, minlength=texts) - distinct, sums_between(np.cumsum(again[:-1]) > 0, words.first)]

    text_of_byte = np.repeat(np.arange(texts), np.diff(bounds))
    classes = np.bincount(text_of_byte * 8 + CHARACTER_CLASS[data], minlength=texts * 8).reshape(texts, 8)[:, :N_CLASSES]
    folded = range_hashes(prefix_sums(FOLDED_CODES[data]), words.start, words.end)
    order = np.argsort(common)
    place = np.minimum(np.searchsorted(common, folded, sorter=order), len(common) - 1)
    place = np.where(common[order[place]] == folded, order[place], len(common))
    width = len(common) + 1
    used = np.bincount(words.text_of * width + place, minlength=texts * width).reshape(texts, width)
    return base, np.concatenate([classes, used], 1)


def told_languages(used: np.ndarray) -> np.ndarray:
    """The known language whose common words each row of word counts uses most; None if it uses few."""
    own = used[:, :-1] @ WORDS_OF_LANGUAGE.T
    return np.where(own.max(1) > TELLING_SHARE * used.sum(1), np.array(list(COMMON_WORDS), object)[own.argmax(1)], None)


def measure(docs: DataFrame) -> DataFrame:
    """Base measures and histograms (character classes, then common words and all others) of every document.

    `language` is `lang`, or told by common words where that names none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = _vocabulary_hashes()
        for batch in batches:
            for first, data, bounds in slices(batch["text"]):
                base, counts = _measure(data, bounds, common)
                rows = batch.slice(first, len(bounds) - 1)
                told = told_languages(counts[:, N_CLASSES:])
                language = [t if x in UNNAMED else x for x, t in zip(rows["lang"].to_pylist(), told)]
                lists = pa.ListArray.from_arrays(np.arange(0, counts.size + 1, counts.shape[1], dtype=np.int32), counts.ravel())
                yield pa.RecordBatch.from_arrays([rows["doc_id"], *map(pa.array, base), pa.array(language, pa.string()), rows["source"], lists],
                                                 names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "language", "source", "counts"])

    return docs.select("doc_id", "text", "lang", "source").mapInArrow(run, MEASURED)


def language_references(good: DataFrame) -> dict[str, np.ndarray]:
    """Usual histogram of each language, as shares of characters and of words.

    Sources are dealt to groups, and each share is the median over the groups: junk moves it only if it prevails in
    half of them. A mean would move by more than the limits allow with one source in twenty.
    """
    width = N_CLASSES + len(VOCABULARY) + 1
    sums = good.where("language is not null").groupBy("language", F.pmod(F.xxhash64("source"), F.lit(SOURCE_GROUPS)).alias("sources")).agg(
        F.count("*").alias("documents"), *[F.sum(F.get("counts", F.lit(i))).alias(f"c{i}") for i in range(width)])
    characters, words = (sum((F.col(f"c{i}") for i in part), F.lit(0)) for part in (range(N_CLASSES), range(N_CLASSES, width)))
    usual = sums.withColumns({"characters": characters, "words": words}).groupBy("language").agg(
        F.sum("documents").alias("documents"),
        F.array(*[F.median(F.col(f"c{i}") / F.col("characters" if i < N_CLASSES else "words")) for i in range(width)]).alias("shares"))
    enough = F.col("language").isin(*COMMON_WORDS) | (F.col("documents") >= LANGUAGE_DOCUMENTS)
    return {r.language: np.array(r.shares, float) for r in usual.where(enough).collect()}


def divergence(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (0 to 1) of each row of counts to the reference; 0 for rows without counts."""
    p = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    q = np.broadcast_to(reference / (reference.sum() or 1), p.shape)
    middle = (p + q) / 2

    def relative(a: np.ndarray) -> np.ndarray:
        return np.where(a > 0, a * np.log2(np.where(a > 0, a, 1) / np.where(middle > 0, middle, 1)), 0).sum(1)

    return np.where(counts.sum(1) > 0, np.sqrt(np.maximum(0, relative(p) + relative(q)) / 2), 0)


def closest(counts: np.ndarray, languages: np.ndarray, references: dict[str, np.ndarray], part: slice) -> np.ndarray:
    """Distance of each row to the closest known language or to its own; 0 if there is none to compare with."""
    known = [divergence(counts[:, part], references[x][part]) for x in COMMON_WORDS if x in references]
    near = np.min(known, 0) if known else np.full(len(counts), np.inf)
    for language in {x for x in languages if x in references} - set(COMMON_WORDS):
        rows = np.flatnonzero(languages == language)
        near[rows] = np.minimum(near[rows], divergence(counts[rows, part], references[language][part]))
    return np.where(np.isinf(near), 0, near)


def judge_quality(docs: DataFrame, min_words: int = 20, max_repeat_percent: int = 30, min_histogram_words: int = 30,
                  max_character_distance: float = 0.13, max_word_distance: float = 0.235) -> DataFrame:
    """One row per document with its measures, `character_distance`, `word_distance`, `base_failed` and `kept`.

    `base_failed`: fewer than `min_words` words, or more than `max_repeat_percent` of the words in 8-word windows
    found twice in the text. Distances are to the closest of the languages in `COMMON_WORDS` and the document's own,
    and reject only documents of at least `min_histogram_words` words; as chance alone moves a text of n words by up
    to about 1/sqrt(n), the limits are raised by that much. The common words of a language with few documents
    aren't known, so its texts are compared by characters only. Null texts have no words and fail. Empty tables give
    no rows.
    """
    measured = stored(measure(docs), "quality-measures")
    references = language_references(measured.where(
        (F.col("n_words") >= min_words) & (100 * F.col("n_repeat_words") <= max_repeat_percent * F.col("n_words"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = batch["counts"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            languages = np.array(batch["language"].to_pylist(), object)
            near = [closest(counts, languages, references, part) for part in (slice(0, N_CLASSES), slice(N_CLASSES, None))]
            comparable = np.array([x is None or x in COMMON_WORDS or x in references for x in languages])
            n_words, again = batch["n_words"].to_numpy(), batch["n_repeat_words"].to_numpy()
            failed = (n_words < min_words) | (100 * again > max_repeat_percent * n_words)
            chance = 1 / np.sqrt(np.maximum(n_words, 1))
            odd = (near[0] - chance > max_character_distance) | (comparable & (near[1] - chance > max_word_distance))
            odd &= n_words >= min_histogram_words
            yield pa.RecordBatch.from_arrays([*batch.columns[:6], *map(pa.array, (*near, failed, ~failed & ~odd))],
                                             names=[*batch.schema.names[:6], "character_distance", "word_distance", "base_failed", "kept"])

    schema = MEASURED.split("language")[0] + "character_distance double, word_distance double, base_failed boolean, kept boolean"
    return measured.mapInArrow(run, schema)
