"""Corpus reports: each takes a session and the folder of the Parquet tables.

They apply the operators of this package with their default settings to whole tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm import (byte_bpe, fingerprints, interleave, licenses, line_frequency, mixing, repeats, shingle_join, top_scores,
                          toxicity, vector_codes, warc)
from roadlens.llm.folders import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def ranks_file(name: str = "byte_bpe_multi_50k.tiktoken") -> str:
    """Path of a ranks file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Base statistics of every document, and whether it survives the line frequency rule."""
    return line_frequency.line_frequency_quality(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot; all shards match the mixture of sources."""
    return interleave.interleaved_shards(_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates."""
    return shingle_join.near_duplicates(_table(spark, folder, "documents"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, and how like it an edited version and the next document are."""
    return fingerprints.edit_likeness(_table(spark, folder, "documents"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states."""
    return licenses.document_licenses(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document with digests of its ids and of the decoded bytes."""
    return byte_bpe.encoded(_table(spark, folder, "documents"), byte_bpe.read_vocabulary(ranks_file()))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without long strings that occur more than once."""
    return repeats.removal_report(_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as read back from the WARC archives written of all pages."""
    return warc.archive_round_trip(_table(spark, folder, "pages"), f"{shared_folder(spark)}/archives")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    return toxicity.toxicity_scores(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_counts(_table(spark, folder, "documents"))


def most_similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors most similar to every twentieth one, by exact search."""
    return top_scores.top_scores(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's four-byte code and what the compression costs."""
    return vector_codes.vector_codes(_table(spark, folder, "embeddings"))
