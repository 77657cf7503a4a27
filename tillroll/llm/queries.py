"""Corpus reports over the stored tables.

Each function takes ``(spark, data_dir)``, applies one operator with its
production settings to the whole table and returns one row per input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    decontaminate,
    embeddings,
    html_text,
    language,
    mixing,
    quality,
    sharding,
    simhash,
    token_counts,
    toxicity,
    warc,
    whitening,
)
from tillroll.llm.common import staged
from tillroll.session import fresh_dir
from tillroll.sources.tables import read_table

SHARDS = 40


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it is in."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard (of 40) and slot of each document, and its shard if there were one
    more."""
    docs = read_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    grown = sharding.rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1))
    placed = sharding.assign_shards(rows.withColumn("grown_shard", grown), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint"), "grown_shard")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's target."""
    plan = mixing.plan_copies(read_table(spark, data_dir, "documents"))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the corpus for every context limit."""
    docs = read_table(spark, data_dir, "documents").select("text")
    return token_counts.length_histogram(token_counts.token_lengths(docs, token_counts.default_ranks_file()))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of near-equal vectors for each embedding."""
    return embeddings.similar_vectors(read_table(spark, data_dir, "embeddings"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in a benchmark passage, and the items."""
    hits = decontaminate.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload and record type of each page after a round trip through WARC
    files. A revisit's payload is that of the record it names."""
    path = fresh_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)

    def page(record_id: str) -> Column:
        return F.regexp_extract(record_id, r"<urn:x-page:(.*)>", 1).try_cast("bigint")

    records = staged(
        warc.read_archives(spark, path).select(
            page("record_id").alias("page_id"),
            "record_type",
            page("refers_to").alias("refers_to"),
            F.octet_length("payload").cast("bigint").alias("bytes"),
            F.sha2("payload", 256).alias("digest"),
        ),
        "archived",
    )
    full = records.where("record_type = 'response'").groupBy(F.col("page_id").alias("refers_to")).agg(
        F.first("bytes").alias("full_bytes"), F.first("digest").alias("full_digest")
    )
    responses = records.where("record_type = 'response'")
    revisits = records.where("record_type = 'revisit'").join(full, "refers_to")
    return responses.select(
        "page_id", F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", "refers_to"
    ).union(revisits.select("page_id", "full_bytes", "full_digest", "record_type", "refers_to"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of each web page."""
    texts = html_text.main_text(read_table(spark, data_dir, "pages")).select("page_id", "url", "text")
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def _held_out() -> Column:
    """A fifth of the documents, by their id, from which no model learns."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~_held_out()))
    told = language.with_language(docs.select("doc_id", "text"), model)
    return told.select("doc_id", _held_out().alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~_held_out()))
    scored = toxicity.with_toxicity(docs, model)
    return scored.select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of each document, and whether the quality rules keep it."""
    judged = quality.judge_texts(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select(F.col("id").alias("doc_id"), *counts, "base_failed", "kept", "severity", "cutoff")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding along the eight directions of largest variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings")).withColumnRenamed("id", "vec_id")
