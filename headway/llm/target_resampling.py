"""Drawing documents that look like a target collection, by importance weights of hashed word n-grams.

Newlines cut texts into lines. The features of each distinct line are found once, however often the corpus holds it:
the line's number of occurrences multiplies them in the corpus counts, and its weight is looked up by every document
that has it. N-grams that run across lines belong to no line and are added per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.storage import stored

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Runs of letters and digits; everything beyond ASCII counts as a letter.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A row number within a partition takes this many bits of `monotonically_increasing_id`.
ROW_BITS = 33


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def bucket(feature: Column, buckets: int) -> Column:
    return F.pmod(F.crc32(F.encode(feature, "UTF-8")), F.lit(buckets)).cast("int")


def runs(items: Column, length: int, feature, keep=None) -> Column:
    """`feature` of every run of `length` items, or of those that `keep` accepts."""
    starts = F.when(F.size(items) >= length, F.sequence(F.lit(1), F.size(items) - (length - 1))).otherwise(F.array().cast("array<int>"))
    if keep:
        starts = F.filter(starts, lambda i: keep(F.element_at(items, i), F.element_at(items, i + (length - 1))))
    return F.transform(starts, lambda i: feature(F.slice(items, i, length)))


def line_features(found: Column, longest: int, buckets: int) -> Column:
    """Buckets of all n-grams of a line's words."""
    single = F.transform(found, lambda w: bucket(w, buckets))
    longer = [runs(found, n, lambda r: bucket(F.array_join(r, " "), buckets)) for n in range(2, longest + 1)]
    return F.concat(single, *longer) if longer else single


def crossing_features(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """`doc_id` and the buckets of the n-grams that begin in one line and end in another."""
    numbered = F.flatten(F.transform(F.split("text", "\n"), lambda line, i: F.transform(words(line), lambda w: F.struct(w.alias("word"), i.alias("line")))))
    found = [runs(F.col("words"), n, lambda r: bucket(F.array_join(r["word"], " "), buckets), lambda a, b: a["line"] != b["line"])
             for n in range(2, longest + 1)]
    return docs.select("doc_id", numbered.alias("words")).select("doc_id", F.concat(*found).alias("buckets"))


def lower_text(docs: DataFrame) -> DataFrame:
    return docs.withColumn("text", F.translate(F.coalesce("text", F.lit("")), CAPITALS, CAPITALS.lower()))


def distinct_lines(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Every distinct line once: its hashes, occurrences `n`, number of words and buckets of its features."""
    lines = docs.select(F.explode(F.split("text", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))
    found = lines.select(*line_key(), "n", words(F.col("line")).alias("words"))
    return found.select("key", "check", "n", F.size("words").alias("n_words"), line_features(F.col("words"), longest, buckets).alias("buckets"))


def line_key() -> list[Column]:
    return [F.xxhash64("line").alias("key"), F.xxhash64("line", F.lit(1)).alias("check")]


def bucket_counts(lines: DataFrame, crossing: DataFrame | None, name: str) -> DataFrame:
    """Occurrences of the features of each bucket; rows without features count for a null bucket.

    With a plain `explode`, Spark would first filter by the size of `buckets` and find the words anew for every feature.
    """
    counted = lines.select("n", F.explode_outer("buckets").alias("bucket"))
    if crossing is not None:
        counted = counted.unionByName(crossing.select(F.lit(1).cast("bigint").alias("n"), F.explode_outer("buckets").alias("bucket")))
    return counted.groupBy("bucket").agg(F.sum("n").alias(name))


def bucket_gains(spark, corpus: DataFrame, target: DataFrame, buckets: int) -> Column:
    """An array with the gain of each bucket: 1000 times the log of how much more the target uses it, rounded down.

    One number per bucket passes through the driver.
    """
    counts = spark.range(buckets).withColumnRenamed("id", "bucket").join(corpus, "bucket", "left").join(target, "bucket", "left").select(
        "bucket", *(F.coalesce(c, F.lit(0)).cast("double").alias(c) for c in ("s", "t")))
    every = Window.partitionBy(F.lit(1))
    total = {c: F.sum(c).over(every) + F.lit(float(buckets)) for c in ("s", "t")}
    gain = F.floor(1000 * F.log((F.col("t") + 1) * total["s"] / ((F.col("s") + 1) * total["t"])))
    gains = [str(r.gain) for r in counts.select("bucket", gain.alias("gain")).orderBy("bucket").collect()]
    return F.split(F.lit(",".join(gains)), ",").cast("array<int>")


def total_gain(buckets: str, gains: Column) -> Column:
    return F.aggregate(buckets, F.lit(0).cast("bigint"), lambda total, b: total + F.get(gains, b))


def with_rank(rows: DataFrame, *order: Column) -> DataFrame:
    """The rows with `rank`, their place in the order from 1 on, without gathering them in one task."""
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("place", ROW_BITS)
    before = placed.groupBy(part.alias("part")).agg(F.count("*").alias("size")).select(
        "part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    ranked = placed.withColumn("part", part).join(F.broadcast(before), "part")
    return ranked.withColumn("rank", F.col("before") + F.col("place").bitwiseAND((1 << ROW_BITS) - 1) + 1).select(*rows.columns, "rank")


def resample_to_target(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = 10_000, percent: int = 10,
                       min_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw `percent` of the documents, those that resemble the texts of `target` more likely than others.

    Features are all runs of 1 to `longest` words, hashed to `buckets`. `weight` sums the gains of a document's features.
    `score` adds noise from the seed and the `doc_id`, so that taking the highest scores samples by weight without
    replacement. Documents of fewer than `min_words` words are never drawn.

    Returns `doc_id`, `n_features`, `weight`, `score` and `rank` (null if not drawn) for every `doc_id`. A null text is
    empty. Rows that share a `doc_id`, null included, count as one document. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs, target = lower_text(docs.select("doc_id", "text")), lower_text(target.select("text"))
    lines = stored(distinct_lines(docs, longest, buckets), "lines")
    crossing = [None, None]
    if longest > 1:
        crossing = [crossing_features(f, longest, buckets) for f in (docs, target.withColumn("doc_id", F.lit(None)))]
    gains = bucket_gains(spark, bucket_counts(lines, crossing[0], "s"), bucket_counts(distinct_lines(target, longest, buckets), crossing[1], "t"), buckets)

    held = docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line")).select("doc_id", *line_key())
    weighed = lines.select("key", "check", "n_words", F.size("buckets").alias("n_features"), total_gain("buckets", gains).alias("weight"))
    parts = held.groupBy("doc_id", "key", "check").agg(F.count("*").alias("n")).join(weighed, ["key", "check"]).select(
        "doc_id", *((F.col(c) * F.col("n")).alias(c) for c in ("n_words", "n_features", "weight")))
    if longest > 1:
        parts = parts.unionByName(crossing[0].select("doc_id", F.lit(0).alias("n_words"), F.size("buckets").alias("n_features"),
                                                     total_gain("buckets", gains).alias("weight")))
    summed = parts.groupBy("doc_id").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("n_words", "n_features", "weight")))

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))
    scored = stored(summed.withColumn("score", F.col("weight") + noise), "scores")
    long_enough = scored.where(F.col("n_words") >= min_words)
    limit = percent * long_enough.count() // 100
    ranked = with_rank(long_enough, F.desc("score"), F.asc("doc_id")).withColumn("rank", F.when(F.col("rank") <= limit, F.col("rank")))
    rest = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("bigint"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", "rank")
