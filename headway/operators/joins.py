"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of a lookup side shipped whole to every executor; the driver holds it twice, at 100 to 200 bytes a row.
DEFAULT_MAX_BROADCAST_ROWS = 500_000
# Rows of a partition that is sorted by one task.
ROWS_PER_PARTITION = 200_000
# Rows of a table that Spark may broadcast by its own estimate.
MAX_ESTIMATED_ROWS = 100_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; every partition counts its own."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is within the bound.

    Beyond the bound the side is left to a shuffle join, where adaptive query
    execution splits skewed keys.
    """
    bound = DEFAULT_MAX_BROADCAST_ROWS if max_rows is None else max_rows
    return F.broadcast(df) if fits(df, bound) else df.hint("merge")


def shuffled_if_large(df: DataFrame, counted: DataFrame | None = None, max_rows: int = MAX_ESTIMATED_ROWS) -> DataFrame:
    """Keep Spark from broadcasting a table of many rows, and what is selected or aggregated from it.

    Spark estimates a table by its compressed files and doesn't expect an explode to add rows, so it would send hundreds of
    megabytes through the driver. ``counted`` is a table with as many rows that is cheaper to count.
    """
    return df if fits(df if counted is None else counted, max_rows) else df.hint("merge")


def dealt_by(df: DataFrame, key: str, counted: DataFrame) -> DataFrame:
    """Partition ``df`` by ``key`` so that the partitions of a larger table grow in number, not in size.

    ``counted`` is a table with about as many rows that is cheap to count.
    """
    least = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(least, counted.count() // ROWS_PER_PARTITION + 1), key)
