"""Stop hierarchy: resolve each stop to its top-level station."""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stop_station_roots(stops: DataFrame) -> DataFrame:
    """Root station and link depth of every stop, by pointer doubling.

    Each round replaces a stop's pending ancestor by that ancestor's own
    pending ancestor, doubling the links covered, so a chain of depth d
    resolves in about log2(d) joins. A link to a missing stop ends the chain;
    a stop still unresolved after log2(n) + 2 rounds is on or behind a cycle
    and gets null root and depth.
    """
    nodes = stops.select("stop_id", "parent_station").where(F.col("stop_id").isNotNull()).distinct()
    ids = nodes.select(F.col("stop_id").alias("_pid"))
    # parent that exists in stops, else null (a missing parent ends the chain)
    linked = nodes.join(ids, nodes["parent_station"] == ids["_pid"], "left").select(
        "stop_id", F.col("_pid").alias("anc"))
    state = linked.select("stop_id", "anc", F.when(F.col("anc").isNull(), F.col("stop_id")).alias("root"),
                          F.when(F.col("anc").isNull(), F.lit(0)).otherwise(F.lit(1)).alias("depth"))
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    n = max(state.count(), 1)
    rounds = int(math.ceil(math.log2(n))) + 2
    kept = [state]
    for _ in range(rounds):
        pending = state.where(F.col("root").isNull())
        if pending.limit(1).count() == 0:
            break
        look = state.select(F.col("stop_id").alias("_a"), F.col("anc").alias("_a_anc"), F.col("root").alias("_a_root"),
                            F.col("depth").alias("_a_depth"))
        step = pending.join(look, pending["anc"] == look["_a"], "inner")
        step = step.select("stop_id",
                           F.when(F.col("_a_root").isNull(), F.col("_a_anc")).alias("anc"),
                           F.col("_a_root").alias("root"),
                           (F.col("depth") + F.col("_a_depth")).alias("depth"))
        done = state.where(F.col("root").isNotNull())
        state = done.unionByName(step).persist(StorageLevel.MEMORY_AND_DISK)
        state.count()
        kept.append(state)
    resolved = state.select("stop_id", F.col("root").alias("root_stop_id"),
                            F.when(F.col("root").isNotNull(), F.col("depth")).cast("int").alias("depth"))
    return resolved
