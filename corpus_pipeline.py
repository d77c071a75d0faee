"""Turns raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that the step
before it kept and the folder of tables, and returns documents with the same columns; the
last returns the place of every piece in its sequence.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mortalis.llm import exact_dedup, packing, quality, simhash, substring_dedup
from mortalis.llm.corpus import documents, tokenizer_file
from mortalis.sources.storage import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without the documents that a model of trusted text predicts badly."""
    return quality.drop_rejected(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with equal texts."""
    return exact_dedup.drop_copies(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without passages that occur earlier; ``n_chars`` is counted anew."""
    shorter = substring_dedup.remove_repeats(docs)
    return shorter.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("quality", keep_good),
    ("exact copies", keep_one_copy),
    ("near copies", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents in ``folder``.  Each result is stored in the
    folder that all executors share before the next stage reads it."""
    out, docs = run_folder(spark, "pipeline"), documents(spark, folder)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
