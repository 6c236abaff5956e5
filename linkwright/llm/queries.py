"""Corpus queries over the tables of a folder: each reads them whole and returns a table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwright.llm import (centroids, language_model, mixing, passages, quality_rules, quality_votes,
                            sentence_pieces, simhash, token_counts, topk_search, toxicity, vector_copies)
from linkwright.llm.textops import held_out, read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
MOST_TOKENS = 2048


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every text, whether it fails the fixed rules, and whether it is kept."""
    judged = quality_rules.judge(read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *[F.col(f"_{c}").alias(c) for c in counts],
                         F.col("_base_failed").alias("base_failed"), F.col("_kept").alias("kept"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best other vectors of every fiftieth vector by exact integer inner product."""
    return topk_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0, 5)


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of every text, and whether they decode to the same text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = sentence_pieces.encode_texts(docs, tokenizer_file(PIECE_MODEL), verify="round_trip")
    return encoded.select("doc_id", F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"), "token_ids",
                          "round_trip")


def _labelled(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    """Labels that may be learned from: those of documents that aren't held out."""
    return (read_table(spark, data_dir, "labels").where(F.col(column).isNotNull() & ~held_out(F.col("doc_id"), 4))
            .select("doc_id", column))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each text is toxic; documents with remainder 2 are held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "text")
    model = toxicity.fit_toxicity(docs.where("not held_out"), _labelled(spark, data_dir, "toxic"))
    return toxicity.add_toxicity(docs, model).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bytes and tokens of every text, and whether it is too long for a context."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    counted = token_counts.add_token_counts(docs, tokenizer_file(WORD_TOKENIZER))
    return counted.withColumn("over_limit", F.col("n_tokens") > MOST_TOKENS)


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's target."""
    return mixing.taken_words(read_table(spark, data_dir, "documents")).drop("row")


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of each text by its nearest labelled texts; remainder 2 is held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id"), 4).alias("held_out"), "text")
    labels = _labelled(spark, data_dir, "quality").withColumnRenamed("quality", "label")
    voters = quality_votes.learn_quality(docs.select("doc_id", "text"), labels)
    return quality_votes.add_quality(docs, voters).withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """log10 probability of every text under a model of those that aren't held out."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out(F.col("doc_id"), 7).alias("held_out"), "text")
    model = language_model.train(docs.where("not held_out"))
    return (language_model.add_scores(docs, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of earlier ones, and the offsets cut out."""
    return passages.remove_repeats(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every text and the group of near copies that it belongs to."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components, of 40, and how tight the clusters are."""
    vectors = read_table(spark, data_dir, "embeddings")
    return centroids.describe(centroids.cluster(vectors, 40, 5, 64, seed="2:"))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many other vectors are near copies of each, and which of a group is kept."""
    return vector_copies.near_copies(read_table(spark, data_dir, "embeddings"), 0.9).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))
