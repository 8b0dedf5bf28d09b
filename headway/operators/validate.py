"""Snapshot validation: column alignment, cast failures, required columns, keys and references.

Every check returns violation rows (no rows means the check passed), computed
with one aggregate per table over the raw text, so a load can fail with a
precise reason before anything is published.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.sources.schedule import DECLARED, FOREIGN_KEYS, KEYS, REQUIRED, align_columns, parse_text

TYPED = {"int", "smallint", "bigint", "double", "boolean", "date", "time"}


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), dfs)


def snapshot_column_alignment(spark: SparkSession, raw: dict[str, DataFrame]) -> DataFrame:
    """Per (file, column): 'shared', 'absent' (declared, loaded as null) or 'skipped' (undeclared)."""
    rows = []
    for table, df in raw.items():
        rows += [(r.table_name, r.column_name, r.status) for r in align_columns(df, table)[1]]
    return spark.createDataFrame(rows, "table_name string, column_name string, status string")


def snapshot_cast_failures(raw: dict[str, DataFrame]) -> DataFrame:
    """Per present typed column: non-null values and how many do not convert to the declared type."""
    parts = []
    for table, df in raw.items():
        aligned, report = align_columns(df, table)
        present = {r.column_name for r in report if r.status == "shared"}
        cols = [(c, t) for c, t in DECLARED[table] if t in TYPED and c in present]
        if not cols:
            continue
        aggs = []
        for c, t in cols:
            v = F.col(c)
            aggs += [F.count(v).alias(f"v_{c}"), F.count_if(v.isNotNull() & parse_text(v, t).isNull()).alias(f"f_{c}")]
        agg = aligned.agg(*aggs)
        stack = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.col(f"v_{c}").alias("values"), F.col(f"f_{c}").alias("failures"))
                          for c, _ in cols])
        parts.append(agg.select(F.explode(stack).alias("s")).select("s.*"))
    return _union(parts)


def required_column_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Required columns holding nulls (a required column absent from the file counts every row)."""
    parts = []
    for table, df in raw.items():
        aligned, _ = align_columns(df, table)
        cols = REQUIRED[table]
        agg = aligned.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stack = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                   F.col(c).cast("bigint").alias("null_rows")) for c in cols])
        parts.append(agg.select(F.explode(stack).alias("s")).select("s.*"))
    return _union(parts).where(F.col("null_rows") > 0)


def _key_text(c: str, type_name: str) -> F.Column:
    """Canonical text of a key part: integers as digits, dates as YYYY-MM-DD, text as written."""
    raw = F.col(c)
    if type_name in ("int", "smallint", "bigint"):
        return F.coalesce(parse_text(raw, type_name).cast("string"), raw)
    if type_name == "date":
        return F.coalesce(F.date_format(parse_text(raw, "date"), "yyyy-MM-dd"), raw)
    return raw


def key_uniqueness_violations(raw: dict[str, DataFrame]) -> DataFrame:
    """Primary-key values that occur in more than one row, with their occurrence count."""
    parts = []
    for table, df in raw.items():
        aligned, _ = align_columns(df, table)
        types = dict(DECLARED[table])
        key = F.concat_ws("|", *[F.coalesce(_key_text(c, types[c]), F.lit("")) for c in KEYS[table]])
        dup = aligned.groupBy(key.alias("key_value")).agg(F.count(F.lit(1)).alias("occurrences")) \
            .where(F.col("occurrences") > 1)
        parts.append(dup.select(F.lit(table).alias("table_name"), "key_value", "occurrences"))
    return _union(parts)


def foreign_key_orphans(raw: dict[str, DataFrame]) -> DataFrame:
    """Child values (non-null) without an equal parent key, with the number of child rows."""
    parts = []
    for child, col, parent, pk in FOREIGN_KEYS:
        c, _ = align_columns(raw[child], child)
        p, _ = align_columns(raw[parent], parent)
        keys = p.select(F.col(pk).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
        vals = c.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
        orphans = vals.join(keys, vals["value"] == keys["_pk"], "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "value", "rows"))
    return _union(parts)
