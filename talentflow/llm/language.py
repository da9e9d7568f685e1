"""Language identification, word by word.

A word that the model knows counts with its logarithmic frequency in each
language.  An unseen word falls back to its character n-grams: the longest
ones that the model knows decide, then shorter and shorter ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from talentflow.llm.shared import RUN_BYTES, SPACE, ids_and_bytes, settled, share_of_rows

UNKNOWN = "und"
LONGEST = 4
UNSEEN = 0.05
LETTERS = regex.compile(r"\p{L}+")


def _words(text: bytes) -> Iterator[list[str]]:
    """Lower-case runs of letters of a whole text, a bounded part at a time."""
    start = 0
    while start < len(text):
        cut = SPACE.search(text, start + RUN_BYTES) if start + RUN_BYTES < len(text) else None
        end = cut.start() if cut else len(text)
        yield LETTERS.findall(text[start:end].decode("utf-8", "replace").lower())
        start = end


def _ngrams(word: str, n: int) -> list[str]:
    """Character n-grams with the word's ends marked, told from words by a leading digit."""
    marked = f"<{word}>" if n > 1 else word
    return [f"{n}{marked[i:i + n]}" for i in range(len(marked) - n + 1)]


@dataclass
class LanguageModel:
    """Log frequencies per language of known words and n-grams."""

    languages: list[str]
    places: dict[str, int]
    scores: np.ndarray  # place, language

    def word(self, word: str) -> np.ndarray:
        """Per language, the log frequency of a word or of what it falls back to."""
        known = self.places.get(word)
        if known is not None:
            return self.scores[known]
        for n in range(LONGEST, 0, -1):
            found = [at for g in _ngrams(word, n) if (at := self.places.get(g)) is not None]
            if found:
                return self.scores[found].mean(axis=0)
        return np.zeros(len(self.languages))


class _WordTable(dict):
    """Word to row of a matrix of scores; rows of unseen words are added when met."""

    def __init__(self, model: LanguageModel, limit: int = 100_000):
        super().__init__()
        self.model, self.limit = model, limit
        self.rows = np.zeros((1024, len(model.languages)))

    def __missing__(self, word: str) -> int:
        at = self[word] = len(self)
        if at >= len(self.rows):
            self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        self.rows[at] = self.model.word(word)
        return at

    def total(self, words: list[str]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        at = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        return self.rows[at].sum(axis=0)


def fit_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                       key_col: str = "doc_id", rows_per_language: int = 2_500,
                       entries_per_language: int | None = 30_000) -> LanguageModel:
    """Learn word and n-gram frequencies per language from labelled rows.

    Of each language about ``rows_per_language`` rows are used, chosen by a
    hash of ``key_col`` (all of them if there are fewer), so a rare language
    is learned as well in a large table as in a small one.  Each language's
    ``entries_per_language`` most frequent words and n-grams are kept, which
    bounds the size of the model; with None, all are.  Rows without text or
    language are ignored.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    per_lang = dict(labelled.groupBy(lang_col).count().collect())
    languages = sorted(per_lang)
    if not languages:
        return LanguageModel([], {}, np.zeros((0, 0), np.float32))
    large = [lang for lang in languages if per_lang[lang] > rows_per_language]
    chosen = ~F.col(lang_col).isin(large)
    for lang in large:
        chosen |= (F.col(lang_col) == lang) & share_of_rows(F.col(key_col), rows_per_language / per_lang[lang], seed=2)

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_lang: dict[str, Counter] = {}
        for batch in parts:
            for lang, text in ids_and_bytes(batch):
                seen = by_lang.setdefault(lang, Counter())
                for words in _words(text):
                    seen.update(words)
        for lang in list(by_lang):
            seen = by_lang.pop(lang)
            grams: Counter = Counter()
            for word, count in seen.items():
                for n in range(1, LONGEST + 1):
                    for gram in _ngrams(word, n):
                        grams[gram] += count
            for part in (seen, grams):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(part), pa.string()), pa.array(list(part), pa.string()),
                     pa.array(list(part.values()), pa.int64())], ["lang", "entry", "count"])

    counts = (labelled.where(chosen).select(lang_col, F.col(text_col).cast("binary"))
              .mapInArrow(batches, "lang string, entry string, count long")
              .groupBy("lang", "entry").agg(F.sum("count").alias("count")))
    if entries_per_language is not None:
        counts = settled(counts)
        frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "entry")
        kept = (counts.withColumn("rank", F.row_number().over(frequent)).where(F.col("rank") <= entries_per_language)
                .select("entry").distinct())
        counts = counts.join(kept, "entry", "left_semi")
    found = counts.toArrow()
    names = found["entry"].unique()
    places = {name: i for i, name in enumerate(names.to_pylist())}
    table = np.zeros((len(places), len(languages)), np.float32)
    table[pc.index_in(found["entry"], names).to_numpy(),
          pc.index_in(found["lang"], pa.array(languages)).to_numpy()] = found["count"].to_numpy()
    # Words and n-grams of each length are distributions of their own.  The share kept for what a
    # language was not seen to use is the same in all, so that it tells nothing about how much text they had.
    kind = np.array([int(e[0]) if e[0] in "1234" else 0 for e in places], np.int8)
    for k in range(LONGEST + 1):
        if (own := kind == k).any():
            table[own] = np.log((1 - UNSEEN) * table[own] / np.maximum(table[own].sum(axis=0), 1) + UNSEEN / own.sum())
    return LanguageModel(languages, places, table)


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                     keep: list[str] | None = None) -> DataFrame:
    """(row, lang_pred, score) for every row of ``docs``; ``row`` holds the columns in ``keep`` (default: all).

    ``lang_pred`` is a language of the model, or ``und`` with score 0 if the
    text is null or holds no letter, or if the model knows no language.
    ``score`` is the predicted language's share of the probability.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def one(table: _WordTable, text: bytes) -> tuple[str, float]:
        total, found = np.zeros(len(table.model.languages)), False
        for words in _words(text):
            if words:
                found, total = True, total + table.total(words)
        if not found or not len(total):
            return UNKNOWN, 0.0
        best = int(total.argmax())
        return table.model.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())

    kept = keep or docs.columns
    # The text is sent once: from the kept columns, or beside them.
    at = kept.index(text_col) if text_col in kept else None

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _WordTable(sent.value)
        for batch in rows:
            texts = batch.column(1) if at is None else batch.column(0).field(at)
            found = [one(table, (text.as_py() or "").encode()) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], ["row", "lang_pred", "score"])

    row = F.struct(*kept).alias("row")
    sources = docs.select(row) if at is not None else docs.select(row, text_col)
    schema = StructType([sources.schema["row"], StructField("lang_pred", StringType()),
                         StructField("score", DoubleType())])
    return sources.mapInArrow(batches, schema)


def with_known_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` in a language the model can tell; texts without letters go."""
    return (predict_language(docs, model, text_col).where(F.col("lang_pred") != UNKNOWN)
            .select("row.*"))
