"""Turns crawled documents into a token file for training.

Junk, near duplicates and documents that leak benchmark items are dropped, the
sources mixed to their weights, and the result written as token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clusterlens.llm.decontaminate import without_leaks
from clusterlens.llm.mixing import mix_sources
from clusterlens.llm.quality import good_documents
from clusterlens.llm.queries import trusted_texts
from clusterlens.llm.simhash import one_of_each
from clusterlens.llm.token_file import token_index, write_tokens
from clusterlens.session import work_path
from clusterlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like those labellers found good."""
    return good_documents(docs, trusted_texts(spark, sf_dir, docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each(docs)


def keep_unleaked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that each source has its share."""
    return mix_sources(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The index of a new token file of all documents."""
    path = work_path(spark, "llm", "tokens")
    write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_index(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_unleaked),
    ("mixing", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each to what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "pipeline", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
