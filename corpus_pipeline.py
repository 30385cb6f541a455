"""Turn raw documents into packed training sequences in five stages.

Each stage takes the documents that the one before kept, reads them from a
written table, and writes its own. So a stage can be rerun on its own, and a
lost executor costs no more than the tasks it was running.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway.llm import packing, pseudonyms, quality_rules, shingle_join, source_mix
from runway.sources.tables_dir import read_table
from runway.workspace import cut_lineage

# Near copies: this share of five-word shingles in common, in percent.
SHINGLE_WORDS, SIMILAR_PERCENT = 5, 80


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that pass the quality rules of their language and source."""
    return quality_rules.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near copies."""
    return shingle_join.keep_one_of_each(docs, SHINGLE_WORDS, SIMILAR_PERCENT)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    changed = pseudonyms.pseudonymised(docs, pseudonyms.key_from_environment()).drop("_replaced")
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.when(F.col("n_chars").isNotNull(), F.char_length("text")).cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop or repeat documents so that every source meets its target weight."""
    return source_mix.mix_sources(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 1,024."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", drop_poor_documents),
    ("near_copies", drop_near_copies),
    ("personal_data", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder; returns the packed pieces with their ids."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir))
    return docs
