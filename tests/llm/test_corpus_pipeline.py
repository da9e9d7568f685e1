"""Each stage of the corpus pipeline on a small warehouse, given what the stage before it kept."""

import corpus_pipeline
from pyspark.sql import functions as F


def test_every_stage(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept = {"documents": docs}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001).checkpoint()
        kept[name] = docs
    for name in ("language", "toxicity", "near_duplicates", "mixing"):
        assert kept[name].schema == kept["documents"].schema
    lettered = kept["documents"].where(F.col("text").rlike(r"\p{L}"))
    assert kept["language"].count() == lettered.count()
    assert 0.5 * lettered.count() < kept["toxicity"].count() <= lettered.count()
    texts = [r.text for r in kept["near_duplicates"].collect()]
    assert len(texts) == len({" ".join(text.lower().split(" ")) for text in texts})
    assert kept["mixing"].select("source").distinct().count() == kept["near_duplicates"].select("source").distinct().count()
    pieces = kept["packing"]
    whole = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert whole.where("n > 2048 or n <> end").isEmpty()
    assert pieces.where("piece = 0").count() == kept["mixing"].count()
