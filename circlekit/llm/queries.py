"""The corpus operators applied to whole tables: ``(spark, folder) -> DataFrame``.

Each function reads its table from ``folder``, runs one operator with
production settings and derives plain result columns from what it returns.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from circlekit.llm import exact_copies, languages, mixing, packing, secret_scan, sharding, vector_clusters
from circlekit.llm.chat import format_chats
from circlekit.llm.common import number_rows, read_table
from circlekit.llm.main_text import extract_pages
from circlekit.llm.near_duplicates import link_near_duplicates
from circlekit.llm.token_counts import count_tokens

SOURCE_WEIGHTS = [5.0, 2.0, 1.0]


def tokenizer_file(name: str) -> str:
    """Path of a public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_copies.mark_exact_copies(read_table(spark, folder, "documents"))


def sharding_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Documents on 24 shards in two regions, and where they lie after a 25th is added.

    The shard depends on ``doc_id`` and the shard count.  ``slot`` numbers the
    rows of a shard from 0.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    topology = sharding.Topology.even(regions=2, racks=3, shards=4)
    placed = sharding.place(docs, "doc_id", topology)
    placed = sharding.place(placed, "doc_id", topology.with_shard_in_new_region(), "grown_shard")
    return number_rows(placed, "shard", "doc_id", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("times")).alias("taken"), "times", "missing",
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """The tokens of ``docs`` in pieces, each with its place in a sequence of 2048."""
    pieces = packing.cut_documents(docs, tokenizer_file("word_bpe_49k.json"))
    pieces = pieces.select(
        F.col("id").alias("doc_id"), "start", "length",
        F.crc32("ids").alias("ids_crc32"), "doc_tokens",
    )
    return packing.pack(pieces, order="doc_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048."""
    return pack_documents(read_table(spark, folder, "documents"))


def language_models(docs: DataFrame) -> languages.LanguageModels:
    """Models learned from the labelled documents that are not held out."""
    return languages.train(docs.where(~languages.held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning."""
    docs = read_table(spark, folder, "documents")
    found = languages.identify(docs, language_models(docs))
    return found.select(
        F.col("id").alias("doc_id"), languages.held_out(F.col("id")).alias("held_out"),
        F.col("lang").alias("lang_pred"), "score", "rejected",
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of words and of unigram tokens in every document."""
    docs = read_table(spark, folder, "documents")
    counted = count_tokens(docs, tokenizer_file("piece_bpe_32k.model"))
    return counted.withColumnRenamed("id", "doc_id")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page, without menus, adverts and other surroundings."""
    pages = read_table(spark, folder, "pages")
    texts = extract_pages(pages.select(F.struct("page_id", "url").alias("page"), "html"), "page")
    return texts.select("id.page_id", "id.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation with its roles repaired, as one text."""
    return format_chats(read_table(spark, folder, "conversations"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near duplicates, and how many documents it is linked to."""
    linked = link_near_duplicates(read_table(spark, folder, "documents"))
    return linked.select(F.col("id").alias("doc_id"), F.col("group_id").alias("class_id"), "copy_of", "links")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: how many by each pattern, and all places as ``kind:start:end``."""
    docs = read_table(spark, folder, "documents")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.training_strings(docs)))

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("bigint").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    by_pattern = F.filter("spans", lambda s: s.kind != secret_scan.RANDOM)
    return found.select(
        F.col("id").alias("doc_id"), *map(number, secret_scan.KINDS),
        F.sha2(places(by_pattern), 256).alias("base_sha256"), places(F.col("spans")).alias("spans"),
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding among 40, after five rounds, and how tight the clusters are.

    Embeddings with missing or infinite components or another number of them than
    64 are left out; components count in steps of 1/256.  The clusters start from
    the 40 vectors whose ids hash lowest.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    vectors = read_table(spark, folder, "embeddings").where((F.size("embedding") == 64) & finite).select(
        F.col("vec_id").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"),
    )
    by_hash = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256)
    start = vector_clusters.first_by(vectors, by_hash, 40)
    found = vector_clusters.cluster_vectors(vectors, start, rounds=5)
    spread = dict(found.members.groupBy("cluster").agg(F.sum("distance")).collect())  # one row per cluster
    centroids = spark.createDataFrame(
        [(i, spread.get(i, 0), sum(spread.values()), c.tolist()) for i, c in enumerate(found.centroids)],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return found.members.join(F.broadcast(centroids), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
