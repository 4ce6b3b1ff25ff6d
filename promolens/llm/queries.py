"""Reports over whole corpus tables, ``(spark, root)`` to a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm import (decontamination, language, line_templates, main_text, mixing, repeated_bytes, secret_scan,
                           set_join, shard_placement)
from promolens.sources.tables import read_table

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def secrets_by_document(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: how many of each known format, and where."""
    return secret_scan.summary(secret_scan.scan(read_table(spark, root, "documents")))


def words_mixed(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources takes of each document, and for which
    output shards (``shard:words`` for each block drawn)."""
    drawn = F.transform("shards", lambda s: F.concat_ws(":", s["shard"], s["words"]))
    return mixing.taken_words(read_table(spark, root, "documents")).withColumn("shards", F.array_join(drawn, ","))


def without_recurring_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each document without the lines of templates that recur in others."""
    return line_templates.drop_recurring(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract(read_table(spark, root, "pages"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    found = decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document."""
    return shard_placement.place(read_table(spark, root, "documents").select("doc_id"), "doc_id", SHARDS)


def repeated_bytes_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without long strings that stand earlier."""
    return repeated_bytes.summary(repeated_bytes.remove_repeated(read_table(spark, root, "documents")))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-equal documents that each one belongs to."""
    return set_join.components(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of them."""
    documents = read_table(spark, root, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"))
    parser = language.learn(documents.where("NOT held_out"))
    return language.identify(documents, parser, ("doc_id", "held_out"))
