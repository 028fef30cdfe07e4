"""Prepare the exported documents for training: filter, deduplicate, decontaminate, encode.

Every stage takes all that the one before it kept. Its result is written as Parquet and read
again, so a failed stage can be repeated from the last finished one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emporia.llm.decontamination import clean_documents
from emporia.llm.exact_duplicates import drop_exact_duplicates
from emporia.llm.near_duplicates import drop_near_duplicates
from emporia.llm.pieces import Pieces, default_model, encode_and_decode
from emporia.llm.quality import keep_good
from emporia.session import fresh_dir


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the exported labels."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of the exported benchmark."""
    return clean_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every remaining document, with the next best segmentations and the decoded text."""
    return encode_and_decode(docs, Pieces.load(default_model()))


STAGES = [
    ("quality classifier", quality),
    ("exact dedup", exact_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("piece encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the exported documents; returns the encoded ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    work = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
