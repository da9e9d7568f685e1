from pyspark.sql import functions as F

from talentflow.llm import language

# Made-up sentences for the tests.
ENGLISH = "the house is on the hill and the road goes to the river with nothing but trees"
GERMAN = "das haus steht auf dem berg und die strasse geht zum fluss mit nichts als wald"


def model(spark):
    rows = [(i, [ENGLISH, GERMAN][i % 2], ["en", "de"][i % 2]) for i in range(40)] + [(50, None, "en"), (51, "x", None)]
    return language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_known_words_and_unseen_words(spark):
    found = model(spark)
    assert found.languages == ["de", "en"]
    docs = spark.createDataFrame([(0, "The river."), (1, "Der Fluss"), (2, "strassen"), (3, "hills")],
                                 "doc_id long, text string")
    predicted = language.predict_language(docs, found, keep=["doc_id"]).select("row.doc_id", "lang_pred").collect()
    assert dict(predicted) == {0: "en", 1: "de", 2: "de", 3: "en"}
    assert "strassen" not in found.places and found.word("strassen")[0] > found.word("strassen")[1]


def test_odd_texts(spark, odd_docs, no_docs):
    found = language.predict_language(odd_docs, model(spark))
    for r in found.select("row.text", "lang_pred", "score").collect():
        letters = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not letters)
        assert 0 <= r.score <= 1 and (letters or r.score == 0)
    kept = language.with_known_language(odd_docs, model(spark))
    assert kept.schema == odd_docs.schema and kept.count() == odd_docs.where(F.col("text").rlike(r"\p{L}")).count()
    empty = language.fit_language_model(no_docs)
    assert [r.lang_pred for r in language.predict_language(odd_docs, empty).collect()] == ["und"] * odd_docs.count()
    assert language.predict_language(no_docs, empty).count() == 0


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null")
    held_out = F.col("doc_id") % 4 == 0
    found = language.predict_language(docs.where(held_out), language.fit_language_model(docs.where(~held_out)))
    right = found.agg(F.avg((F.col("row.lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.98


def test_rare_languages_are_learned_whatever_the_size_of_the_others(spark):
    dutch = "het huis staat op de heuvel en de weg gaat naar de rivier met niets dan bomen"
    rows = [(i, [ENGLISH, GERMAN][i % 2], ["en", "de"][i % 2]) for i in range(3000)]
    rows += [(5000 + i, dutch, "nl") for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for entries in (60, None):
        found = language.fit_language_model(docs, rows_per_language=20, entries_per_language=entries)
        texts = spark.createDataFrame([(0, "de weg naar het huis"), (1, "the road to the house"), (2, "die strasse zum haus")],
                                      "doc_id long, text string")
        predicted = language.predict_language(texts, found).select("row.doc_id", "lang_pred")
        assert dict(predicted.collect()) == {0: "nl", 1: "en", 2: "de"}
