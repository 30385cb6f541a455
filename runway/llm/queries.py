"""The training-data operators applied to whole tables of a tables folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm import (
    bisector_clusters, ngram_model, packing, pseudonyms, quality_model, quality_rules, sharding, shingle_join,
    sketch_dedup, source_mix, token_index, vector_search,
)
from runway.sources.tables_dir import read_table


def _fold(folds: int):
    """Remainder of a document id's checksum, for holding documents out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    return quality_model.score_quality(
        read_table(spark, tables_dir, "documents"),
        read_table(spark, tables_dir, "labels"),
        held_out=_fold(5) == 0,
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and adaptive verdict of every document."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document so that sources meet their target weights."""
    return source_mix.planned_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymised(docs, pseudonyms.key_from_environment()).withColumnRenamed("_replaced", "n_replaced")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard among 16 and its place there."""
    return sharding.assign_shards(read_table(spark, tables_dir, "documents"))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 1,024 ids."""
    docs = read_table(spark, tables_dir, "documents")
    return packing.pack_documents(docs, _tokenizer("byte_bpe_50k.json"), keep_ids=False).drop("ids")


def indexed_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the token index files, read back from them."""
    docs = read_table(spark, tables_dir, "documents")
    return token_index.read_token_files(token_index.write_token_files(docs, _tokenizer("word_bpe_49k.json")))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's component of near copies."""
    return shingle_join.join_similar(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return vector_search.top_matches(vectors, vectors.where("vec_id % 50 = 0"))


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    return ngram_model.score_texts(read_table(spark, tables_dir, "documents"), held_out=_fold(7) == 2)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies and whether it is the one to keep."""
    return sketch_dedup.find_near_copies(read_table(spark, tables_dir, "documents"))


def clustered_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every vector of 64 components among 40, after five rounds."""
    vectors = vector_search.whole_vectors(read_table(spark, tables_dir, "embeddings")).where("size = 64")
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return (
        bisector_clusters.cluster_vectors(vectors, k=40, rounds=5, seed=2)
        .withColumn("centroid_sha256", F.sha2(centroid, 256))
        .drop("centroid")
    )
