"""Exact grouped distributions without gathering a group into one task.

Spark's ``percentile`` keeps every distinct value of a group in one aggregation
buffer, so a hot group (say one route with a third of all pings) would have to
fit in one task. Here values are exact decimals handled as unscaled integers:

1. count per (group, value), pre-aggregated before the shuffle;
2. a histogram per (group, coarse bucket) gives each group's count and
   the buckets holding the ranks needed by each percentile;
3. only those buckets are expanded back to values to read the exact order
   statistics, and the continuous percentile is interpolated exactly.

Per-task state is bounded by the number of buckets per group and the number of
distinct values inside one bucket, never by the size of a group. Step 1's
result is persisted and read by both later steps; group counts, sums and
extremes ride along the histogram, so the whole operator needs five shuffles.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.operators.joins import broadcast_if_small


def _p_name(p: float) -> str:
    return f"p{str(Decimal(str(p)).normalize()).replace('.', '_')}"


def grouped_distribution(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float],
                         scale: int = 6, bucket_units: int = 1_000_000) -> DataFrame:
    """Per group: n, mean, min, max and exact continuous percentiles of a decimal column.

    ``value_col`` is a decimal with ``scale`` fractional digits (nulls ignored).
    Percentile p is the linear interpolation between the sorted values at
    0-based rank p*(n-1). Output: group columns, n (bigint), mean, min, max and
    one column per p named like ``p0_5`` / ``p0_95``; mean and percentiles are
    decimal(38,12), min and max decimal(38, scale).
    """
    per_value = value_counts(df, group_cols, value_col, scale)
    return distribution_from_counts(per_value, group_cols, probs, scale, bucket_units)


def distribution_in_two_passes(df: DataFrame, group_cols: list[str], value_col: str, probs: list[float], scale: int = 6,
                               bucket_units: int = 5_000_000) -> DataFrame:
    """``grouped_distribution`` of rows that are too many to keep but cheap to compute again.

    The first pass counts values per bucket before the shuffle. The second one shuffles only the values in buckets that
    hold a wanted rank, so little is written however many rows there are.
    """
    values = df.where(F.col(value_col).isNotNull()).select(
        *group_cols, (F.col(value_col) * F.lit(10 ** scale)).cast("bigint").alias("_v"), F.lit(1).cast("bigint").alias("_c"))
    buckets = histogram(values, group_cols, bucket_units).persist(StorageLevel.MEMORY_AND_DISK)
    return distribution_from_histogram(buckets, values, group_cols, probs, scale, bucket_units, filter_first=True)


def value_counts(df: DataFrame, group_cols: list[str], value_col: str, scale: int = 6) -> DataFrame:
    """Rows per (group, value): group columns, ``_v`` (unscaled bigint value) and ``_c`` (count)."""
    unit = 10 ** scale
    vals = df.where(F.col(value_col).isNotNull()).select(
        *group_cols, (F.col(value_col) * F.lit(unit)).cast("bigint").alias("_v"))
    return vals.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))


def distribution_from_counts(counts: DataFrame, group_cols: list[str], probs: list[float], scale: int = 6,
                             bucket_units: int = 1_000_000) -> DataFrame:
    """``grouped_distribution`` over value counts (group columns, ``_v``, ``_c``)."""
    # Both later steps read this aggregate; it is persisted so the upstream work
    # (and its shuffle) runs once. A lost block is recomputed from lineage.
    per_value = counts.groupBy(*group_cols, "_v").agg(F.sum("_c").alias("_c")).persist(StorageLevel.MEMORY_AND_DISK)
    return distribution_from_histogram(histogram(per_value, group_cols, bucket_units), per_value, group_cols, probs, scale, bucket_units)


def bucket_of(bucket_units: int) -> Column:
    return F.expr(f"div(_v - pmod(_v, {bucket_units}), {bucket_units})")


def histogram(counts: DataFrame, group_cols: list[str], bucket_units: int = 1_000_000) -> DataFrame:
    """Number, sum, minimum and maximum of the values per group and bucket; such histograms can be merged."""
    return counts.withColumn("_b", bucket_of(bucket_units)).groupBy(*group_cols, "_b").agg(
        F.sum("_c").alias("_bc"), F.sum(F.col("_v").cast("decimal(20,0)") * F.col("_c").cast("decimal(18,0)")).alias("_bs"),
        F.min("_v").alias("_bmin"), F.max("_v").alias("_bmax"))


def merged_histogram(parts: DataFrame, group_cols: list[str]) -> DataFrame:
    """One histogram from the rows of several."""
    return parts.groupBy(*group_cols, "_b").agg(F.sum("_bc").alias("_bc"), F.sum("_bs").cast("decimal(38,0)").alias("_bs"),
                                                F.min("_bmin").alias("_bmin"), F.max("_bmax").alias("_bmax"))


def distribution_from_histogram(buckets: DataFrame, counts: DataFrame, group_cols: list[str], probs: list[float], scale: int = 6,
                                bucket_units: int = 1_000_000, filter_first: bool = False) -> DataFrame:
    """``grouped_distribution`` from a histogram and value counts, of which only the buckets with a wanted rank are used.

    A value may have several rows in ``counts``. With ``filter_first`` the wanted buckets are found at once and, if they
    are few enough, sent to the counts, so that the others aren't shuffled.
    """
    unit = 10 ** scale
    g = F.struct(*[F.col(c) for c in group_cols]).alias("_g")
    hist = buckets.select(g, "_b", "_bc", "_bs", "_bmin", "_bmax")
    bucket = bucket_of(bucket_units)
    wg = Window.partitionBy("_g")
    hist = hist.select(
        "_g", "_b", "_bc",
        F.sum("_bc").over(wg.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_bc").over(wg).alias("n"), F.sum("_bs").over(wg).alias("_sum"),
        F.min("_bmin").over(wg).alias("_min"), F.max("_bmax").over(wg).alias("_max"),
        F.row_number().over(wg.orderBy("_b")).alias("_rn"))

    def in_units(x: Column) -> Column:
        """Unscaled values as decimal(38,12); a decimal division here would round to six places."""
        return (x.cast("decimal(25,6)") * F.lit(Decimal(1).scaleb(-scale))).cast("decimal(38,12)")

    stats_cols = [
        in_units(F.col("_sum").cast("decimal(38,6)") / F.col("n").cast("decimal(20,0)")).alias("mean"),
        (F.col("_min").cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal(38,{scale})").alias("min"),
        (F.col("_max").cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal(38,{scale})").alias("max")]
    names = [_p_name(p) for p in probs]
    if not probs:
        return hist.where(F.col("_rn") == 1).select(
            *[F.col(f"_g.{c}").alias(c) for c in group_cols], "n", *stats_cols)

    plist = F.array(*[F.struct(F.lit(i).alias("_pi"), F.lit(Decimal(str(p))).cast("decimal(10,6)").alias("_p"))
                      for i, p in enumerate(probs)])
    pos = F.col("_pp._p") * (F.col("n") - 1).cast("decimal(20,0)")
    tgt = hist.withColumn("_pp", F.explode(plist)).withColumn("_pos", pos) \
        .withColumn("_rlo", F.floor("_pos").cast("bigint")).withColumn("_rhi", F.ceil("_pos").cast("bigint"))
    tgt = tgt.withColumn("_side", F.explode(F.array(
        F.struct(F.lit(0).alias("s"), F.col("_rlo").alias("r")),
        F.struct(F.lit(1).alias("s"), F.col("_rhi").alias("r")))))
    start = F.col("_cum") - F.col("_bc")
    # One target row per (group, percentile, side): the bucket holding that rank.
    tgt = tgt.where((start <= F.col("_side.r")) & (F.col("_side.r") < F.col("_cum"))).select(
        F.col("_g").alias("_tg"), F.col("_b").alias("_tb"), F.col("_pp._pi").alias("_pi"),
        F.col("_side.s").alias("_s"), (F.col("_side.r") - start).alias("_rin"),
        (F.col("_pos") - F.col("_rlo")).alias("_frac"), *stats_cols, "n")

    # Expand only the target buckets back to their values. The target table is
    # small (groups x percentiles x 2) and adaptive execution broadcasts it.
    wanted = tgt.select(F.col("_tg").alias("_g"), F.col("_tb").alias("_b")).distinct()
    if filter_first:
        wanted = broadcast_if_small(wanted.persist(StorageLevel.MEMORY_AND_DISK))
    fine = counts.select(g, "_v", "_c", bucket.alias("_b")).join(wanted, ["_g", "_b"], "inner") \
        .groupBy("_g", "_b", "_v").agg(F.sum("_c").alias("_c"))
    wb = Window.partitionBy("_g", "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    fine = fine.withColumn("_cum2", F.sum("_c").over(wb))
    hit = fine.join(tgt, (fine["_g"] == tgt["_tg"]) & (fine["_b"] == tgt["_tb"])
                    & (fine["_cum2"] - fine["_c"] <= tgt["_rin"]) & (tgt["_rin"] < fine["_cum2"]), "inner")
    aggs = []
    for i, name in enumerate(probs):
        lo = F.max(F.when((F.col("_pi") == i) & (F.col("_s") == 0), F.col("_v")))
        hi = F.max(F.when((F.col("_pi") == i) & (F.col("_s") == 1), F.col("_v")))
        fr = F.max(F.when(F.col("_pi") == i, F.col("_frac")))
        aggs += [lo.alias(f"_lo{i}"), hi.alias(f"_hi{i}"), fr.alias(f"_fr{i}")]
    per_g = hit.groupBy("_tg").agg(F.first("n").alias("n"), F.first("mean").alias("mean"),
                                   F.first("min").alias("min"), F.first("max").alias("max"), *aggs)
    outs = []
    for i, name in enumerate(names):
        lo, hi, fr = F.col(f"_lo{i}"), F.col(f"_hi{i}"), F.col(f"_fr{i}")
        outs.append(in_units(lo.cast("decimal(38,6)") + fr * (hi - lo).cast("decimal(38,6)")).alias(name))
    return per_g.select(*[F.col(f"_tg.{c}").alias(c) for c in group_cols], "n", "mean", "min", "max", *outs)


def percentile_column(p: float) -> str:
    """Name of the output column holding percentile ``p``."""
    return _p_name(p)
