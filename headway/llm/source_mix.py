"""Mixing sources to target weights, with DataFrame functions only.

Every source gets a word budget. Whole epochs of the source come first; the rest is drawn by weighted
sampling without replacement (each document's exponential key is divided by its quality weight, the smallest
keys win) and a running sum of words cuts the draw off at the budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
#: Slices of the key range for which word sums are kept; only the slice where a budget ends is sorted.
KEY_SLICES = 4096


def quality_weight(text: Column, words: Column) -> Column:
    """1 for prose of usual word length (four to nine characters with the blank), falling to 0.1 far from it."""
    mean = F.length(text) / F.greatest(words, F.lit(1))
    off = F.greatest(F.lit(4.0) - mean, mean - F.lit(9.0), F.lit(0.0))
    return F.greatest(F.lit(0.1), F.lit(1.0) - off / 5)


def source_targets(sizes: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Word budgets from one row (`source`, `source_size`) per source.

    Weights are 1, 2, 3, repeating, over the sources in code point order, null last. A source never gets more
    than `max_epochs` times its size; what it can't take goes to the others by weight, until all fit.
    """
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (sizes.withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
              .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))))
    # By rising cap per weight, capped sources come first. The level (words per unit of weight) that is left
    # for the others rises over the capped ones and falls after them, so its maximum is the final level.
    order = Window.orderBy(F.col("cap") / F.col("weight"), "weight", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    return (ranked.withColumn("level", (total - before) / left)
            .withColumn("level", F.max("level").over(everything))
            .withColumn("target", F.least("cap", F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def mix_sources(docs: DataFrame, share: float = 1.0, max_epochs: int = 3, seed: int = 7) -> DataFrame:
    """One row per document: `doc_id`, `source`, `size` (words), `source_size`, `target`, `epochs`, `taken`.

    `taken` counts the words of this document in the mix, repeats included: whole epochs, plus the document
    once more if it is drawn for the rest of the budget. The document in which a budget ends gives just the
    words that still fit. Null texts have size 0. The draw depends on `doc_id` and `seed` alone.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    sized = stored(
        docs.select("doc_id", "source", "text", words.alias("size"))
        .select("doc_id", "source", "size", (-F.log(draw) / F.coalesce(quality_weight(F.col("text"), F.col("size")), F.lit(1.0))).alias("draw_key"))
        .withColumn("key_slice", F.floor((1 - F.exp(-F.col("draw_key"))) * KEY_SLICES).cast("int")), "mix-sizes")

    slices = sized.groupBy("source", "key_slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("slice_size").alias("source_size")), share, max_epochs)
    targets = (targets.withColumn("epochs", F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0)).cast("int"))
               .withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size")))
    running = Window.partitionBy("source").orderBy("key_slice")
    plan = (slices.withColumn("before", F.sum("slice_size").over(running) - F.col("slice_size")).alias("s")
            .join(targets.alias("t"), F.expr("s.source <=> t.source"))
            .select(F.col("s.source").alias("plan_source"), F.col("key_slice").alias("plan_slice"), "source_size", "target",
                    "epochs", "rest", "before", F.expr("before < rest and before + slice_size > rest").alias("budget_ends")))
    # Source and slice together spread a source that holds a large part of all documents.
    planned = sized.join(plan, F.expr("source <=> plan_source and key_slice = plan_slice"))

    columns = ["doc_id", "source", "size", "source_size", "target", "epochs"]
    clear = planned.where("not budget_ends").select(
        *columns, F.expr("epochs * size + if(before < rest, size, 0)").alias("taken"))
    in_order = Window.partitionBy("source", "key_slice").orderBy("draw_key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    room = F.round("rest").cast("long") - F.col("before") - F.coalesce(F.sum("size").over(in_order), F.lit(0))
    cut = planned.where("budget_ends").select(
        *columns, (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", room))).alias("taken"))
    return clear.unionByName(cut)
