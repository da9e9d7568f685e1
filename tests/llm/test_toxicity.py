import pytest
from pyspark.sql import functions as F

from talentflow.llm import toxicity


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = F.col("doc_id") % 4 == 0
    scored = toxicity.score_toxicity(docs, labels.where(~held_out), keep=["doc_id"]).select("row.doc_id", "toxic")
    counts = {(r[0], r[1]): r[2] for r in scored.join(labels.where(held_out), "doc_id")
              .groupBy(scored["toxic"], labels["toxic"]).count().collect()}
    caught, missed, wrong = counts.get((True, 1), 0), counts.get((False, 1), 0), counts.get((True, 0), 0)
    assert caught / (caught + missed) >= 0.8 and wrong <= 0.05 * counts[False, 0]


def test_odd_documents_and_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1, 0), (3, None, 1), (5, 0, None), (8, 1, 1), (77, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    found = toxicity.score_toxicity(odd_docs, labels)
    assert found.count() == odd_docs.count() and found.where("toxic is null").count() == 0
    assert toxicity.without_toxic(odd_docs, labels).schema == odd_docs.schema
    unlabelled = toxicity.without_toxic(odd_docs, labels.where("false"))
    assert unlabelled.count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, labels).count() == 0


@pytest.mark.parametrize("labels", [[(1, 1, 1)], [(i, None, i % 2) for i in range(10)], [(i, i % 2, None) for i in range(10)],
                                    [(i, 1, 1) for i in range(10)], [(i, None, None) for i in range(10)]])
def test_categories_without_both_labels_are_never_predicted(spark, odd_docs, labels):
    given = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = toxicity.score_toxicity(odd_docs, given).collect()
    assert len(found) == odd_docs.count()
    for column, at in (("low_quality", 1), ("toxicity", 2)):
        if len({row[at] for row in labels} - {None}) < 2:
            assert {r[column] for r in found} == {0.0}
