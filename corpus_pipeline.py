"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, applies one operator of
:mod:`circlekit.llm` to all of ``docs`` and returns what goes on: documents
with their own columns, and after the last stage pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from circlekit.llm import exact_copies, languages, mixing, near_duplicates, packing, queries
from circlekit.llm.common import read_table
from circlekit.session import scratch_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the learned languages."""
    models = queries.language_models(docs)
    rows = docs.select(F.struct("*").alias("row"), F.col("text"))
    return languages.identify(rows, models, "row").where("not rejected").select("id.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group with equal texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of every group of near duplicates."""
    key = near_duplicates.text_key(docs)
    linked = near_duplicates.link_texts(docs.select(key.alias("id"), "text"), "id", "text")
    kept = linked.where(F.col("id") == F.col("group_id")).select("id")
    return docs.join(kept, key == kept["id"], "left_semi")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that the sources have their target weights.

    Documents that share id, source and text are taken equally often.
    """
    key = F.struct("doc_id", "source", F.xxhash64("text"))
    mixed = mixing.mix_sources(docs.select(key.alias("doc_id"), "source", "text"), queries.SOURCE_WEIGHTS)
    times = mixed.where("times > 0").groupBy("id").agg(F.first("times").cast("int").alias("times"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("id")).join(times, "id")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2048 tokens."""
    return queries.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``folder``.

    What a stage returns is written below the shared checkpoint folder and
    read from there by the next one.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
