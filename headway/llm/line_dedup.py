"""Corpus-wide line de-duplication with DataFrame functions only.

Line hashes are range-partitioned and ordered by document, so the first
document of every hash is read off a running window. What travels back is one
64-bit word of drop flags per 64 lines of a document, never the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends and with A-Z in lower case; equal keys mean repeated lines.

    `lower` would also fold letters beyond ASCII. For those lines it is applied to the UTF-8 bytes read
    as Latin-1: that folds A-Z and maps lead bytes one to one (the number of continuation bytes still
    tells them apart), so two lines get one key exactly when they agree up to the case of A-Z.
    """
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.length(bare), F.lower(bare)).otherwise(
        F.lower(F.decode(F.encode(bare, "UTF-8"), "ISO-8859-1")))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Every column of `docs`, `text` replaced, plus `n_lines` and `n_dropped`.

    A line whose key has at least `min_chars` code points and stands in two or more documents stays only in
    the one with the smallest `doc_id` (all its copies there stay). A null or empty text is one empty line.
    Rows without a `doc_id` are passed on unchanged. Other columns are not looked at.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines = (docs.where("doc_id is not null and text is not null")
             .select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("line_no", "line"))
             .where(F.length(F.btrim("line", F.lit(BLANKS))) >= min_chars)
             .select("doc_id", "line_no", line_key(F.col("line")).alias("key"))
             .select("doc_id", "line_no", F.xxhash64("key").alias("line_hash"), F.hash("key").alias("more_hash"),
                     F.pmod(F.hash("doc_id"), F.lit(parts)).alias("doc_group")))

    # One row per line and group of documents: a line that a third of all documents share stays spread out.
    firsts = (lines.groupBy("line_hash", "more_hash", "doc_group")
              .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
              .repartitionByRange(parts, "line_hash"))
    same_line = Window.partitionBy("line_hash", "more_hash").orderBy("first_doc")
    whole = same_line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    repeated = (firsts.withColumn("kept_doc", F.first("first_doc").over(same_line))
                .withColumn("last_doc", F.max("last_doc").over(whole))
                .where("kept_doc < last_doc").drop("first_doc", "last_doc"))

    flags = (lines.join(repeated, ["line_hash", "more_hash", "doc_group"]).where("doc_id > kept_doc")
             .groupBy("doc_id", F.floor(F.col("line_no") / 64).cast("int").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, line_no % 64)")).alias("bits"))
             .groupBy("doc_id").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("_dropped")))

    all_lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    joined = docs.withColumn("_doc", F.col("doc_id")).join(flags.withColumnRenamed("doc_id", "_doc"), "_doc", "left")

    def stays(line: Column, at: Column) -> Column:
        bits = F.coalesce(F.element_at("_dropped", F.floor(at / 64).cast("int")), F.lit(0))
        return F.getbit(bits, at % 64) == 0

    kept = F.array_join(F.filter(all_lines, stays), "\n")
    n_dropped = F.aggregate(F.coalesce(F.map_values("_dropped"), F.array().cast("array<bigint>")), F.lit(0).cast("bigint"),
                            lambda total, bits: total + F.bit_count(bits))
    return (joined.withColumn("n_lines", F.size(all_lines).cast("long")).withColumn("n_dropped", n_dropped)
            .withColumn("text", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(kept))
            .select(*docs.columns, "n_lines", "n_dropped"))
