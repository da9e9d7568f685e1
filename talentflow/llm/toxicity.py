"""Toxic documents, found by a chain of classifiers.

Categories are predicted one after the other by linear models over the words
and word stems of a text.  Each model also sees the probabilities of the
categories before it.  When it is trained, those come from models that have
not seen the row (out-of-fold), so that it learns how far to trust them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentflow.llm.shared import settled, share_of_rows

FOLDS = 3
FLAGGED = 0.5
FIT_TASKS = 4
STEM = 4  # first letters that inflected forms of a word share


def _words(text: str) -> Column:
    """Runs of letters in lower case and the stems of longer ones; null texts have none."""
    words = F.coalesce(F.split(F.lower(F.col(text)), r"[^\p{L}]+"), F.array().cast("array<string>"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM),
                        lambda w: F.concat(F.substring(w, 1, STEM), F.lit("-")))
    return F.concat(words, stems)


@dataclass
class CategoryChain:
    """One linear model per category, in the order of prediction."""

    categories: list[str]
    vocabulary: CountVectorizerModel
    models: list[LogisticRegressionModel | None]  # none where there was nothing to learn from

    def predict(self, docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
        """(row, one probability per category) for every row; ``row`` holds the columns in ``keep``."""
        rows = docs.select(F.struct(*(keep or docs.columns)).alias("row"), _words(text_col).alias("words"))
        rows = self.vocabulary.transform(rows).drop("words")
        for n, model in enumerate(self.models):
            rows = _with_probability(rows, model, n)
        return rows.select("row", *[F.col(f"p{n}").alias(c) for n, c in enumerate(self.categories)])


def _with_probability(rows: DataFrame, model: LogisticRegressionModel | None, n: int) -> DataFrame:
    """Add the ``n``-th category's probability, given those before it; 0 without a model."""
    if model is None:
        return rows.withColumn(f"p{n}", F.lit(0.0))
    inputs = VectorAssembler(inputCols=["features", *[f"p{i}" for i in range(n)]], outputCol="inputs")
    return (model.transform(inputs.transform(rows)).withColumn(f"p{n}", vector_to_array("probability")[1])
            .drop("inputs", "rawPrediction", "probability", "prediction"))


def _fit(rows: DataFrame, n: int) -> LogisticRegressionModel | None:
    """A sparse linear model of the ``n``-th category; rare and frequent labels weigh the same in total.

    Null unless ``rows`` hold both labels.
    """
    inputs = VectorAssembler(inputCols=["features", *[f"p{i}" for i in range(n)]], outputCol="inputs")
    rows = inputs.transform(rows.where(f"y{n} is not null"))
    share = rows.agg(F.avg(f"y{n}")).first()[0]
    if share in (None, 0.0, 1.0):
        return None
    share = min(max(share, 1e-3), 1 - 1e-3)
    weighted = rows.withColumn("weight", F.when(F.col(f"y{n}") == 1, 0.5 / share).otherwise(0.5 / (1 - share)))
    return LogisticRegression(featuresCol="inputs", labelCol=f"y{n}", weightCol="weight", regParam=0.01,
                              elasticNetParam=1.0, maxIter=30, family="binomial").fit(weighted)


def _telling_words(sample: DataFrame, categories: int, words: int, least_docs: int) -> list[str]:
    """Per category, the ``words`` words whose presence correlates most with its label."""
    marks = [f"y{n}" for n in range(categories)]
    rows, *labelled = sample.agg(F.count("*"), *[F.avg(y) for y in marks]).first()
    counted = (sample.select(F.explode(F.array_distinct("words")).alias("word"), *marks).where("word <> ''")
               .groupBy("word").agg(F.count("*").alias("docs"), *[F.sum(y).alias(y) for y in marks])
               .where(F.col("docs") >= least_docs))
    chosen: set[str] = set()
    for y, share in zip(marks, labelled):
        expected = F.col("docs") * F.lit(share or 0.0)
        strength = F.pow(F.coalesce(y, F.lit(0.0)) - expected, F.lit(2)) / (
            F.col("docs") * (rows + 1 - F.col("docs")))
        chosen |= {r.word for r in counted.orderBy(F.desc(strength), "word").limit(words).collect()}
    return sorted(chosen)


def fit_category_chain(docs: DataFrame, labels: DataFrame, categories: dict[str, Column], id_col: str = "doc_id",
                       text_col: str = "text", sample_rows: int = 20_000, words: int = 1_000,
                       least_docs: int = 5) -> CategoryChain | None:
    """Train the chain on labelled documents; null if none has text and labels.

    ``categories`` maps names, in the order of the chain, to 0/1 columns of
    ``labels``; nulls are left out of that category's training.  About
    ``sample_rows`` labelled rows are used, chosen by a hash of the id.  Of the
    words in at least ``least_docs`` documents, each category adds the
    ``words`` that tell most about it.
    """
    number = labels.count()
    chosen = labels.where(share_of_rows(F.col(id_col), min(1.0, sample_rows / max(1, number)), seed=9))
    marks = chosen.select(F.col(id_col).alias("id"),
                          *[c.cast("double").alias(f"y{n}") for n, c in enumerate(categories.values())])
    # The sample's size is bounded, so it goes to the texts and not the texts to it.
    sample = settled(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(marks), "id"))
    if sample.isEmpty():
        return None
    sample = sample.withColumn("words", _words("text")).drop("text")
    vocabulary = CountVectorizerModel.from_vocabulary(_telling_words(sample, len(categories), words, least_docs)
                                                      or [" "], "words", "features")
    vocabulary.setBinary(True)
    rows = vocabulary.transform(sample).drop("words").withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(FOLDS)))
    # A few thousand short vectors: few tasks keep the many passes over them quick.
    rows, models = settled(rows.coalesce(FIT_TASKS)), []
    for n in range(len(categories)):
        models.append(_fit(rows, n))
        if n + 1 < len(categories):
            parts = [_with_probability(rows.where(F.col("fold") == k), _fit(rows.where(F.col("fold") != k), n), n)
                     for k in range(FOLDS)]
            rows = parts[0]
            for part in parts[1:]:
                rows = rows.unionByName(part)
            rows = settled(rows)
    return CategoryChain(list(categories), vocabulary, models)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   keep: list[str] | None = None, **options) -> DataFrame:
    """(row, low_quality, toxicity, toxic) for every row of ``docs``.

    ``labels`` has (id, quality, toxic) with 0 or 1.  Low quality is predicted
    first, toxicity second; ``toxic`` tells whether its probability is over
    one half.  Null and empty texts are scored by their lack of words.
    A category needs documents with either label to be learned; without them,
    or without any labelled document, its probability is 0 everywhere.
    """
    chain = fit_category_chain(docs, labels, {"low_quality": 1 - F.col("quality"), "toxicity": F.col("toxic")},
                               id_col, text_col, **options)
    if chain is None:
        zero = F.lit(0.0)
        scored = docs.select(F.struct(*(keep or docs.columns)).alias("row"), zero.alias("low_quality"),
                             zero.alias("toxicity"))
    else:
        scored = chain.predict(docs, text_col, keep)
    return scored.withColumn("toxic", F.col("toxicity") > FLAGGED)


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  **options) -> DataFrame:
    """The rows of ``docs`` that are not predicted to be toxic, with all their columns."""
    return score_toxicity(docs, labels, id_col, text_col, **options).where("not toxic").select("row.*")
