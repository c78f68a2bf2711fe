"""The operations of this folder applied to whole tables of a data folder.

Each function takes a session and the folder that holds one Parquet table per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm import (
    boilerplate, divergence, filter_audit, language, language_model, mixing, near_vectors, nearest, packing, passages,
    sharding, simhash,
)
from tallyho.llm.tokens import tokenizer_file
from tallyho.plans.tables import read_table
from tallyho.session import fresh_path


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order in which documents of all sources are served at tempered weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mixing.mix(docs)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pieces that documents are cut into for training, stored in buckets of one length, with a
    checksum of their ids."""
    packed = packing.pack(read_table(spark, data_dir, "documents"), tokenizer_file())
    pieces = packing.write_buckets(packed, fresh_path(spark, "pieces"))
    return pieces.select(
        "doc_id", "start", F.col("length").cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document that it is linked to."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the lines that many sources share, and how many each one lost."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return boilerplate.remove_shared_lines(docs, count_col="removed_lines")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shard of nearly equal bytes for each document, equal texts together."""
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles those labelled as good, by cross-entropy difference."""
    good = read_table(spark, data_dir, "labels").where("quality = 1")
    found = language_model.cross_entropy_difference(read_table(spark, data_dir, "documents"), good)
    return found.withColumnRenamed("id", "doc_id")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.train(docs.where(~held_out))
    found = language.language_of(spark, model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's number of near-duplicates and the smallest one that it is linked to."""
    found = near_vectors.near_duplicates(read_table(spark, data_dir, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        (F.col("id") == F.col("component")).alias("kept"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    stored = read_table(spark, data_dir, "embeddings")
    return nearest.search(stored, stored.where("vec_id % 20 = 0")).withColumnRenamed("id", "vec_id")


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five common filters remove from each language, for every order of them.

    A: under 200 words. B: less than half of the words are different. C: over 3 % capitals. D: holds
    a character of markup or code. E: the text of an earlier document.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    # Whole texts stay where they are read: only what is found out about them meets the labels.
    checked = read_table(spark, data_dir, "documents").withColumn("words", words).select(
        "doc_id", "lang", F.sha2(text, 256).alias("text"), (F.size("words") < 200).alias("A"),
        (100 * F.size(F.array_distinct("words")) < 50 * F.size("words")).alias("B"),
        (100 * capitals > 3 * F.length(text)).alias("C"), text.rlike("[#$%&*|]").alias("D"),
    )
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality", "toxic")
    found = filter_audit.audit_filters(
        checked.join(labels, "doc_id", "left"), {name: F.col(name) for name in "ABCD"}, repeats="E",
        marks={"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1},
    )
    return found.select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
        F.col("lost_good").alias("good_lost"), F.col("lost_toxic").alias("toxic_lost"), "shapley",
    )


def source_term_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that mark each source."""
    return divergence.source_divergence(read_table(spark, data_dir, "documents"))


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur earlier, and a digest of the rest."""
    found = passages.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
