"""Cleans a corpus and packs it for training, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one before has kept. All but the last give
documents with the columns they got; the last gives the places of all tokens in training sequences.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import jobs, near_duplicates, packing, quality, repeats, secrets
from hourwise.plans.warehouse import shared_root

READ = ("doc_id", "text", "lang", "source")


def _apart(docs: DataFrame) -> DataFrame:
    """`docs` with other columns than READ renamed, so that none clashes with what an operator adds."""
    return docs.withColumnsRenamed({x: f"own_{x}" for x in docs.columns if x not in READ})


def _back(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of `docs` under their names."""
    return found.select(*(F.col(x if x in READ else f"`own_{x}`").alias(x) for x in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return _back(quality.judge(quality.with_statistics(_apart(docs))).where("kept"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest doc_id, of each group of near-duplicates."""
    return near_duplicates.keep_first(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without strings of 100 bytes or more that earlier texts hold; characters stay whole."""
    found = repeats.remove_repeated_strings(_apart(docs), whole_characters=True)
    return _back(found.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))), docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with a mask in place of each secret."""
    return secrets.mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all documents' tokens in sequences of 2,048."""
    return packing.pack_documents(docs, jobs.tokenizer_file())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near duplicates", keep_one_of_near_copies),
    ("repeated strings", cut_repeated_strings),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in `sf_dir`, each written to the shared folder and read again."""
    root = shared_root(spark, "corpus")
    docs = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    for number, (name, stage) in enumerate(STAGES):
        path = os.path.join(root, f"{number}-{re.sub(' ', '-', name)}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
