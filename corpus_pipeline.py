"""From raw documents to the shards of a training corpus.

Each stage takes what the one before it kept, as a stored table, and returns
documents; the last one adds each document's shard and its place in there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm import decontaminate, language, mixing, sharding, simhash
from tillroll.llm.common import staged
from tillroll.sources.tables import read_table

SHARDS = 40


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose text has no language: no text, or no letters."""
    return language.drop_unidentified(docs, language.fit_languages(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their targets."""
    return mixing.mix_sources(docs)


def assign_to_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's ``shard`` and its ``slot`` there."""
    return sharding.assign_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("language", identify_languages),
    ("near copies", drop_near_copies),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_to_targets),
    ("shards", assign_to_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each result stored in between."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
