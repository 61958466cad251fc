"""Prepares the ``documents`` table for training a language model.

Each stage takes what the one before it kept: bad documents go, one document of
each near-duplicate group stays, documents that hold benchmark items go, and the
rest is packed into training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from skygrid.llm.contamination import drop_contaminated
from skygrid.llm.near_duplicates import drop_near_duplicates
from skygrid.llm.packing import pack_documents
from skygrid.llm.quality import drop_bad_documents
from skygrid.llm.storage import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops low-quality and toxic documents; trained with the ``labels`` table."""
    return drop_bad_documents(spark, docs, read_table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops near duplicates: five-word shingles, similarity of 0.8 or more."""
    return drop_near_duplicates(spark, docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that nearly repeat an item of the ``benchmark`` table."""
    return drop_contaminated(spark, docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs documents into sequences of 4096 ids of the tokenizer in ``TOKENIZER_DIR``."""
    return pack_documents(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("contamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table, writing each result before the next begins."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, folder), name)
    return docs
