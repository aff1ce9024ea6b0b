"""Turns raw documents into packed training sequences.

Each stage takes what its predecessor kept, as a table with the columns of ``documents``: rules drop bad
documents and hosts, a classifier drops text unlike trusted text, one of each group of similar texts
stays, personal data is replaced, and the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keymend.llm.batches import read, stored
from keymend.llm.packing import pack
from keymend.llm.quality_rules import keep_good
from keymend.llm.similar_texts import keep_one_of_each
from keymend.llm.surrogates import replace_personal_data, surrogate_key
from keymend.llm.text_model import keep_trustworthy
from keymend.llm.trie_encoding import vocabulary_definition


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, from hosts that mostly do."""
    return keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is like trusted text of their language."""
    return keep_trustworthy(docs, read(spark, sf_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar texts."""
    return keep_one_of_each(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data."""
    return replace_personal_data(docs, surrogate_key(spark))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of tokens."""
    return pack(docs, vocabulary_definition())


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each stored before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
