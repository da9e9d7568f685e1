"""The operators bound to the tables of a warehouse folder.

Each function takes the session and the folder that holds ``documents``,
``labels``, ``pages`` and ``embeddings``, and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm import (inner_product, language, licenses, minhash, mixing, neighbours, packing, recurrent,
                            simhash, toxicity, warc)
from talentflow.sources.tables import read_table
from talentflow.sources.workspace import scratch_path


def _in_fold(id_col: str, fold: int, folds: int) -> Column:
    """True for documents of one of ``folds`` stable folds."""
    return F.crc32(F.col(id_col).cast("string")) % folds == fold


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    placed = packing.pack_documents(read_table(spark, sf_dir, "documents"))
    return placed.select(F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labelled ones is held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = language.fit_language_model(docs.where(~_in_fold("doc_id", 2, 4)))
    found = language.predict_language(docs.select("doc_id", "text"), model, keep=["doc_id"])
    return found.select("row.doc_id", _in_fold("row.doc_id", 2, 4).alias("held_out"), "lang_pred", "score")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in documents, with coverage and place."""
    found = licenses.license_notices(read_table(spark, sf_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    taken = mixing.taken_sizes(*mixing.mix_sources(read_table(spark, sf_dir, "documents")))
    return taken.withColumnRenamed("key", "doc_id")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ten nearest neighbours of every hundredth embedding among all embeddings."""
    rows = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), k=10)


def document_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language-model scores of all documents; a fifth is held out from training."""
    scored = recurrent.score_documents(read_table(spark, sf_dir, "documents"), _in_fold("doc_id", 1, 5))
    return scored.withColumnRenamed("id", "doc_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, max_bits=3)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles; the first of each is kept."""
    found = minhash.similar_documents(read_table(spark, sf_dir, "documents"), shingle=4, percent=80)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def best_matching_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five highest inner products of every fiftieth embedding with all embeddings."""
    rows = read_table(spark, sf_dir, "embeddings")
    return inner_product.highest_inner_products(rows, rows.where("vec_id % 50 = 0"), k=5)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of low quality and toxicity of every document, and whether it counts as toxic."""
    scored = toxicity.score_toxicity(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"),
                                     keep=["doc_id"])
    return scored.select("row.doc_id", "low_quality", "toxicity", "toxic")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as web archives in the cluster's shared folder and list what they hold."""
    folder = scratch_path(spark, "warc")
    archives = warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    records = warc.read_archives(archives, payloads=False)
    return records.select(warc.record_key("record_id").cast("long").alias("page_id"), "payload_bytes",
                          "payload_digest", "record_type",
                          F.when(F.col("refers_to").isNotNull(), warc.record_key("refers_to")).cast("long")
                          .alias("refers_to"))
