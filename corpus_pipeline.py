"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, and its result is written before the next one starts:
a failed run costs the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.llm.common import saved
from shoplens.llm.contamination import clean_documents
from shoplens.llm.near_dups import one_of_each_group
from shoplens.llm.packing import pack_pieces, token_pieces
from shoplens.llm.quality import good_documents
from shoplens.llm.tokens import tokenizer_path
from shoplens.llm.toxicity import civil_documents
from shoplens.sources.tables import read_table

SEQUENCE_TOKENS, END_ID = 1024, 2


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents of good quality, judged by their text statistics."""
    return good_documents(docs, read_table(spark, base, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents unlike the labelled toxic ones."""
    return civil_documents(docs, read_table(spark, base, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs, shingle_words=4, max_bits=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return clean_documents(docs, read_table(spark, base, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of every document with their places in the training sequences."""
    return pack_pieces(token_pieces(docs, tokenizer_path(), SEQUENCE_TOKENS, END_ID), SEQUENCE_TOKENS)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of folder ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base), name.replace(" ", "-"))
    return docs
