"""Prepare a training corpus: clean, deduplicate, mix and pack the ``documents`` table.

Each stage takes (spark, docs, sf_dir), works on all documents its
predecessor kept and returns a DataFrame that is stored before the next one
reads it.  All but the last return the columns of ``documents``.  Stages that
hand texts to Python set the session to small Arrow batches, since workers
keep the memory that their largest batch took.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentflow.llm import language, mixing, packing, simhash, toxicity
from talentflow.sources.tables import read_table
from talentflow.sources.workspace import scratch_path


BATCH_ROWS = "500"


def _small_batches(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told."""
    _small_batches(spark)
    return language.with_known_language(docs, language.fit_language_model(docs))


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on ``labels`` does not find toxic."""
    return toxicity.without_toxic(docs, read_table(spark, sf_dir, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    _small_batches(spark)
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=3)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    _small_batches(spark)
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages over ``documents``; each result is stored in the cluster's shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
