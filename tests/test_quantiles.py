"""Exact distributions computed in two passes."""

from pyspark.sql import functions as F

from headway.operators.quantiles import distribution_in_two_passes, grouped_distribution


def _plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_two_passes_give_the_same_and_shuffle_only_wanted_buckets(spark, capsys):
    rows = spark.range(30_000).select(
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("r"), (F.col("id") % 3).cast("string"))).alias("route"),
        F.when(F.col("id") % 11 > 0, ((F.col("id") * 7919) % 3_600_000_000 / 1e6 - 1800)).cast("decimal(18,6)").alias("late"))
    two = distribution_in_two_passes(rows, ["route"], "late", [0.5, 0.95])
    one = grouped_distribution(rows, ["route"], "late", [0.5, 0.95])
    assert sorted(map(str, two.collect())) == sorted(map(str, one.collect())) and two.count() == one.count() > 2
    assert "BroadcastHashJoin" in _plan(two, capsys)
