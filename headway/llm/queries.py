"""Corpus jobs over a dataset folder: each reads whole tables and returns one row per document."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import (decontamination, licenses, line_dedup, near_copies, private_data, quality, repeated_passages, sentence_pieces,
                         source_mix, suffix_dedup, target_resampling, token_counts)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_digest(column: str = "text") -> Column:
    return F.sha2(F.encode(F.coalesce(column, F.lit("")), "UTF-8"), 256)


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines kept and dropped per document when lines that documents share stay only in the first of them."""
    kept = line_dedup.drop_repeated_lines(documents(spark, folder).select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", text_digest().alias("kept_sha256"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document gives to a mix whose sources weigh 1, 2, 3, repeating."""
    return source_mix.mix_sources(documents(spark, folder)).drop("source")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats benchmark items, and which."""
    found = decontamination.find_contamination(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.encode(names, "UTF-8"), 256).alias("items_sha256"), "contaminated")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 90% of their 3-word shingles."""
    return near_copies.near_copies(documents(spark, folder), shingle_words=3, percent=90)


def unrepeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the passages of 35 or more words that the corpus repeats."""
    kept = repeated_passages.drop_repeated_passages(documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", text_digest().alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licence sentences and the licences they make up, per document."""
    return licenses.scan_licenses(documents(spark, folder))


def text_without_earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without the 50-byte strings that earlier documents hold."""
    kept = suffix_dedup.drop_repeated_strings(documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def tokens_after_masking(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document before and after its addresses and numbers are masked."""
    ranks = token_counts.rank_file()
    edits = F.transform(private_data.base_spans(F.col("text")), lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("new")))
    counted = token_counts.count_tokens(documents(spark, folder).select("doc_id", "text", edits.alias("edits")), ranks)
    masked = token_counts.apply_edits(counted.withColumn("n_tokens_before", F.col("n_tokens")).withColumn("n_edits", F.size("edits")), ranks)
    return masked.select("doc_id", "n_tokens_before", "n_edits", F.col("n_tokens").alias("n_tokens_after"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data per document, with the terms that give it away."""
    found = private_data.find_private_data(documents(spark, folder))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(number, private_data.PATTERNS), F.sha2(F.encode(places("base"), "UTF-8"), 256).alias("base_sha256"), places("spans").alias("spans"))


def piece_ids(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to.

    `model` is the path of a merge-type model on the driver; without it, the one in the folder `TOKENIZER_DIR`.
    """
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        content = file.read()
    encoded = sentence_pieces.encode_texts(documents(spark, folder).select("doc_id", "text"), content).drop("text")
    decoded = sentence_pieces.decode_ids(encoded, content)
    return decoded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          text_digest("decoded").alias("decoded_sha256"), "same_as_library")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that resembles the benchmark's texts most, drawn by importance weights."""
    return target_resampling.resample_to_target(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
