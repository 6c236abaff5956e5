"""Prepares ``documents`` for training: filter, deduplicate, mix and encode.

Every stage takes the documents that the one before it wrote, and all but the last
return the same columns.  ``run`` applies them in turn and keeps each stage's result as
Parquet in the session's checkpoint folder, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm import mixing, passages, quality_rules, sentence_pieces, simhash
from linkwright.llm.queries import PIECE_MODEL, tokenizer_file
from linkwright.session import scratch_path


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the fixed rules or lie far outside their language and source."""
    return quality_rules.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages out that an earlier document holds."""
    cut = passages.remove_repeats(docs).select(*docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    return mixing.repeat_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every text by its token ids."""
    return sentence_pieces.encode_texts(docs, tokenizer_file(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality rules", keep_good_texts),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = scratch_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
