"""From raw documents to training shards, stage by stage.

Each stage takes ``(spark, docs, root)`` and returns what the next one works
on; all but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from promolens.llm import decontamination, language, mixing, set_join, shard_placement
from promolens.llm.queries import SHARDS
from promolens.session import materialize
from promolens.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without any letters, and sets ``lang`` of the rest to the
    language they are written in.  If no document has a language to learn
    from, ``lang`` stays as it was."""
    found = language.identify(docs.where(F.col("text").rlike(r"\p{L}")), language.learn(docs), tuple(docs.columns))
    known = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred")).otherwise(F.col("lang"))
    return found.withColumn("lang", known).select(*docs.columns)


def join_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near-equal ones: those that share
    80 % of their 5-word passages."""
    return set_join.one_of_each(docs, percent=80, n=5)


def remove_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark."""
    return decontamination.clean(docs, read_table(spark, root, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Takes words of each source up to its target: a row for each passage that
    a pass takes of a document."""
    return mixing.mixed_texts(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def place_on_shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Adds the shard that each document is written to."""
    return shard_placement.place(docs, "doc_id", SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", join_near_duplicates),
    ("benchmark", remove_benchmark),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored and read again."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus-{name}")
    return docs
