"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame. ``run`` writes each
result as Parquet and hands what it reads back to the next stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroute.llm.jobs import CAPACITY, TOKENIZER
from sortroute.llm.mixing import mixed_documents
from sortroute.llm.packing import pack, token_pieces
from sortroute.llm.private_data import redacted
from sortroute.llm.quality import accepted
from sortroute.llm.simhash import near_duplicates
from sortroute.llm.storage import stored


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality rules reject, and boilerplate lines from the others."""
    return accepted(docs)


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Rows that repeat an id count as copies. Without an id, only equal texts do.
    """
    copies = near_duplicates(docs, shingle_words=4, max_bits=4).where("doc_id > component_id").select(F.col("doc_id").alias("_id"))
    firsts = docs.join(copies, F.col("doc_id") == F.col("_id"), "left_anti")
    return firsts.withColumn("_text", F.when(F.col("doc_id").isNull(), F.col("text"))).dropDuplicates(["doc_id", "_text"]).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redacted(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and leave out documents so that the sources have their target weights."""
    return mixed_documents(docs, weights=(5, 2, 1), share=1.5, most=2.0)


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all pieces with their places in sequences of at most 4096 tokens."""
    return pack(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), CAPACITY), CAPACITY)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", first_of_near_duplicates),
    ("personal data", without_personal_data),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents table of the folder ``root``."""
    docs = spark.read.parquet(os.path.join(root, "documents.parquet"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
