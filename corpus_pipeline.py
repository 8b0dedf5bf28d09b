"""From raw documents to a training mix: each stage takes the documents that the one before kept.

Documents without a `doc_id` can't be judged one by one and pass the filters unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import decontamination, line_dedup, near_copies, quality, source_mix
from headway.llm.storage import stored


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without(docs, quality.judge_quality(docs).where("not kept"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents; lines that several share stay in the first."""
    kept = line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group that shares most of its 5-word shingles."""
    return without(docs, near_copies.near_copies(docs).where("component_id <> doc_id"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that don't repeat benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return without(docs, decontamination.find_contamination(docs, benchmark).where("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents of the mix with the number of words (`taken`) that each gives to it."""
    mix = source_mix.mix_sources(docs).where("taken > 0").drop("source")
    return docs.join(mix, "doc_id").select(*docs.columns, *[c for c in mix.columns if c != "doc_id"])


STAGES = [
    ("quality rules", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_copies),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a dataset folder; every result but the last is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, folder)
        if number < len(STAGES) - 1:
            docs = stored(docs, "pipeline")
    return docs
