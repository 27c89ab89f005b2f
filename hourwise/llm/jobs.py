"""Runnable jobs over stored tables: job(spark, data_dir) -> DataFrame.

Each job applies one operator of this package to a whole table with production parameters and adds
digest columns, by which results can be compared without storing the texts again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm import curve_packing, language_model, near_duplicates, neighbours, packing, passages, quality, repeats, secrets, sentence_pieces, shards
from hourwise.plans.warehouse import materialize


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet")).select(*columns)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the words of passages of 35 words or more that occur more than once."""
    kept = passages.remove_repeated_passages(_documents(spark, data_dir, "doc_id", "text"), size=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the bytes of strings of 100 bytes or more that occur earlier."""
    kept = repeats.remove_repeated_strings(_documents(spark, data_dir, "doc_id", "text"), size=100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents, by a model of the four fifths that are not held out."""
    docs = _documents(spark, data_dir, "doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    return language_model.score_texts(docs.withColumn("held_out", held_out)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their three-word shingles, directly or over others."""
    return near_duplicates.near_duplicates(_documents(spark, data_dir, "doc_id", "text"), size=3, percent=85)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, packed into sequences of 2,048."""
    return packing.pack_documents(_documents(spark, data_dir, "doc_id", "text"), tokenizer_file())


def sequences_of_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as tokens, in sequences of 2,048 that hold like texts."""
    return curve_packing.pack_along_curve(_documents(spark, data_dir, "doc_id", "text"), tokenizer_file())


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shards_by_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of near equal size."""
    placed = shards.assign_shards(_documents(spark, data_dir, "doc_id", "text"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What quality rules count in all documents, and which documents they keep."""
    counted = materialize(quality.with_statistics(_documents(spark, data_dir, "doc_id", "text", "lang", "source")).drop("text"))
    columns = ("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
    return quality.judge(counted).select(*columns)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts of the known forms, and all places."""
    found = secrets.find_secrets(_documents(spark, data_dir, "doc_id", "text"))
    known = F.filter("secrets", lambda x: x["kind"] != secrets.RANDOM)
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select("doc_id", *(count(x).alias(f"n_{x}") for x in secrets.FORMS), F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to each one whose number is divisible by 50."""
    vectors = spark.read.parquet(os.path.join(data_dir, "embeddings.parquet"))
    return neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as SentencePiece ids, and whether decoding gives the text again."""
    docs, model = _documents(spark, data_dir, "doc_id", "text"), tokenizer_file("piece_bpe_32k.model")
    digest = F.crc32(F.replace(F.coalesce("text", F.lit("")), F.lit(sentence_pieces.BLANK), F.lit(" ")))
    encoded = sentence_pieces.encode_texts(docs.withColumn("digest", digest), model)
    decoded = sentence_pieces.decode_texts(encoded.withColumn("pieces", F.col("ids")), model)
    return decoded.select("doc_id", F.size("pieces").alias("n_pieces"), F.col("pieces").alias("ids"), (F.crc32("text") == F.col("digest")).alias("round_trip"))
