"""Language identification by known words, with character n-grams for the others."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN, LONGEST, SMOOTH = "und", 4, 0.5
WORDS_KEPT, WORDS_AT_ONCE = 400_000, 50_000
_SIGNS = re.compile(r"[^\W\d_]+").findall


def letters_of(text: str) -> list[str]:
    """Runs of letters, lower-cased.  Fractions, exponents and other number signs are no letters."""
    found = _SIGNS(text.lower())
    if text.isascii() or all(map(str.isalpha, found)):
        return found
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def grams(word: str, n: int) -> list[str]:
    """Character n-grams of a word with its borders marked; single letters have none."""
    marked = f" {word} " if n > 1 else word
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


class Frequencies:
    """Smoothed log frequency of each key in each language."""

    def __init__(self, counts: list[dict[str, int]]):
        keys = sorted(set().union(*counts))
        self.place = {key: n for n, key in enumerate(keys)}
        table = np.array([[found.get(key, 0) + SMOOTH for found in counts] for key in keys])
        self.logs = np.log(table.reshape(len(keys), len(counts)) / (table.sum(axis=0) + SMOOTH))

    def of(self, keys: list[str]) -> np.ndarray:
        """Rows of the keys that are known."""
        return self.logs[[self.place[key] for key in keys if key in self.place]]


class WordScores(dict):
    """Row number of every word met so far; a new word is scored once."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, np.empty((WORDS_KEPT, len(model.languages)))

    def __missing__(self, word: str) -> int:
        self.rows[len(self)] = self.model.word(word)
        self[word] = place = len(self)
        return place


class LanguageModel:
    """Log frequencies of words and of character n-grams per language."""

    def __init__(self, counts: dict[str, dict[str, int]]):
        """``counts``: occurrences of each word in each language."""
        self.languages = sorted(counts)
        self.tables = [Frequencies([counts[x] for x in self.languages])]
        for n in range(LONGEST, 0, -1):
            found = [Counter() for _ in self.languages]
            for own, language in zip(found, self.languages):
                for word, count in counts[language].items():
                    for gram in grams(word, n):
                        own[gram] += count
            self.tables.append(Frequencies(found))
        self.scores: WordScores | None = None

    def word(self, word: str) -> np.ndarray:
        """Scores of a word: its own, or the mean of its longest n-grams that are known."""
        for n, table in enumerate(self.tables):
            found = table.of(grams(word, LONGEST + 1 - n) if n else [word])
            if len(found):
                return found.sum(axis=0) / len(found)
        return np.zeros(len(self.languages))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its share of the likelihood."""
        words = letters_of(text or "")
        if not words or not self.languages:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(words), WORDS_AT_ONCE):
            some = words[at:at + WORDS_AT_ONCE]
            if self.scores is None or len(self.scores) + len(some) > WORDS_KEPT:
                self.scores = WordScores(self)
            places = np.fromiter(map(self.scores.__getitem__, some), "int64", len(some))
            total += self.scores.rows[places].sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(1 / np.exp(np.maximum(total - total[best], -700)).sum())


def learn(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          sample_docs: int = 2_000) -> LanguageModel:
    """Fit a model on labelled texts.

    About ``sample_docs`` texts per language, chosen by a hash of their ids and texts,
    bound the model, which keeps all their words.  Rows without text or language are
    ignored.
    """
    labelled = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"),
        F.pmod(F.xxhash64(id_col, text_col), F.lit(1 << 30)).alias("draw"))
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel({})
    share = F.create_map(*[F.lit(x) for row in sizes for x in (row[0], min(1.0, sample_docs / row[1]))])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter((lang, w) for lang, text in zip(*(c.to_pylist() for c in batch.columns))
                            for w in letters_of(text))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
                 pa.array(found.values(), pa.int64())], names=["lang", "word", "n"])

    counted = labelled.where(F.col("draw") < share[F.col("lang")] * (1 << 30)).select("lang", "text").mapInArrow(
        count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    counts: dict[str, dict[str, int]] = {row[0]: {} for row in sizes}
    for lang, word, n in counted.collect():
        counts[lang][word] = n
    return LanguageModel(counts)


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, replacing columns of those names.

    Whole texts are read, nothing else is.  A text that is null or has no letters
    gets ``und`` and score 0, as does any text if the model knows no language.
    """
    docs = docs.drop(*[c for c in docs.columns if c.lower() in ("lang_pred", "score")])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(text) for text in texts], columns=["lang_pred", "score"])

    # So declared, it runs once for each text, also where a filter and a selection use what it finds.
    found = F.pandas_udf(predict, "lang_pred string, score double").asNondeterministic()
    return docs.withColumn("_found", found(text_col)).select(*docs.columns, "_found.*")
