"""From raw documents to packed training sequences.

Each stage reads what the stage before it kept, written as Parquet in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.llm.batches import read_corpus, stored
from leadflow.llm.mixing import repeat_documents
from leadflow.llm.near_duplicates import keep_one_of_each
from leadflow.llm.packing import pack_documents
from leadflow.llm.passages import remove_repeated_passages
from leadflow.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the toxicity network rejects."""
    return drop_toxic(docs, read_corpus(spark, tables, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut passages that an earlier document has; documents that keep their words stay as they are."""
    return remove_repeated_passages(docs).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target weights."""
    return repeat_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the documents, with their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near duplicates", without_near_duplicates),
    ("repeated passages", without_repeated_passages),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``tables``."""
    docs = read_corpus(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
