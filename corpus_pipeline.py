"""Pipeline from raw documents to packed training sequences.

Each stage takes what the one before it kept and is stored before the next one starts, so a
failed run loses one stage at most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pulseframe.llm.packing import pack_documents
from pulseframe.llm.quality_classifier import fit_on_ratings, keep_accepted
from pulseframe.llm.quality_rules import keep_passing
from pulseframe.llm.simhash import keep_one_per_group
from pulseframe.llm.storage import Scratch
from pulseframe.llm.suffix_dedup import without_repeats
from pulseframe.sources.tables import table_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or come from a failing host."""
    return keep_passing(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the stored ratings does not expect to be good."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    return keep_accepted(docs, fit_on_ratings(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group with nearly equal fingerprints."""
    return keep_one_per_group(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document already has."""
    return without_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    scratch = Scratch(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
    return docs
