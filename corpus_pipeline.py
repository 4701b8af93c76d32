"""Prepare a folder's documents for training, in stages that each write and reread Parquet.

Low-quality documents go, one of each group of near copies stays, passages that occur more than
once are cut, personal data is replaced, and what is left is packed into training sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from innkeep.llm.near_duplicates import drop_near_duplicates
from innkeep.llm.packing import pack_documents
from innkeep.llm.personal_data import redact
from innkeep.llm.quality import keep_good
from innkeep.llm.queries import vocabulary
from innkeep.llm.repeats import remove_repeats


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 35 words or more that occur elsewhere too; other texts stay as they are."""
    cut = remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return with_text(cut, text, docs.columns)


def redacted(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    clean = redact(docs)
    return with_text(clean, F.col("text"), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the texts into sequences; a row for each piece, with its token ids."""
    return pack_documents(docs, vocabulary("word_bpe_49k.json"))


def with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The given columns, with a new text and its length."""
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*(new[c].alias(c) if c in new else F.col(c) for c in columns))


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", distinct_documents),
    ("substring dedup", without_repeats),
    ("PII", redacted),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over the documents of a folder; returns the packed pieces.

    The tables between stages are written to a new folder beside the checkpoints, or beside the
    warehouse's tables where the session has no checkpoint folder.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.sql.warehouse.dir")
    folder = f"{shared.rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
