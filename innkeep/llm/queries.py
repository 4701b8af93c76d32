"""Entry points: each job over the tables of one folder, with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm import (
    bpe, divergence, fingerprints, languages, near_duplicates, neighbours, packing, personal_data,
    quality, repeats, token_counts, vector_codes,
)


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_budget(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of every document, and which exceed a context of 4,096 tokens."""
    return token_counts.token_budget(table(spark, sf_dir, "documents"),
                                     vocabulary("piece_bpe_32k.model"))


def encoding_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests to compare runs by."""
    return bpe.encoding_digests(table(spark, sf_dir, "documents"),
                                vocabulary("word_bpe_49k.json"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into full training sequences of at most 4,096 tokens."""
    return packing.packed_pieces(table(spark, sf_dir, "documents"),
                                 vocabulary("word_bpe_49k.json"))


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the documents hold e-mail and IP addresses, card and phone numbers."""
    return personal_data.personal_data_report(table(spark, sf_dir, "documents"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near copies and number of near copies of every document."""
    return near_duplicates.similar_documents(table(spark, sf_dir, "documents"))


def repeat_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of every document are passages of 35 words or more that occur elsewhere too."""
    return repeats.repeat_report(table(spark, sf_dir, "documents"))


def edit_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint of every document, before and after half of its text is replaced."""
    return fingerprints.edit_report(table(spark, sf_dir, "documents"))


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality.quality_report(table(spark, sf_dir, "documents"),
                                  table(spark, sf_dir, "labels"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors nearest to every twentieth one."""
    return neighbours.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def language_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learnt from those that name theirs."""
    return languages.language_report(table(spark, sf_dir, "documents"),
                                     vocabulary("piece_bpe_32k.model"))


def vector_code_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Four-byte code of every vector, and how far the code is from the vector."""
    return vector_codes.vector_codes(table(spark, sf_dir, "embeddings"))


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and by which terms they stand out."""
    return divergence.source_divergence(table(spark, sf_dir, "documents"))
