"""From raw documents to packed token sequences for training.

Each stage takes what the one before it kept, written as Parquet and read again, so a stopped run loses one stage at
most.  All stages but the last return documents with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from episodia.llm import packing, passages, quality_rules, repeats, simhash
from episodia.llm.tables import read, written


def drop_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that break no rule of running prose."""
    return quality_rules.keep_by_rules(docs)


def drop_by_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a classifier, trained on the labelled ones among them, takes for good."""
    return passages.keep_by_score(docs, read(spark, data_dir, "labels"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-copies."""
    return simhash.drop_near_copies(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return repeats.cut_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the documents, packed into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_by_rules),
    ("quality classifier", drop_by_classifier),
    ("near-copies", drop_near_copies),
    ("shared passages", cut_shared_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
