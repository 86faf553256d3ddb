"""Language identification by words, backing off to character n-grams.

A word that the training texts hold is scored by its log frequency in each
language.  An unseen word is scored by its longest known n-grams instead: all of
five characters, else of four, and so on.  A text's language has the highest
sum over all its words.  How many of a text's n-grams the model holds tells
whether the text is in a learned language at all.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTERS = re.compile(r"[^\W\d_]+")
LONGEST = 5
#: Length of the n-grams that tell learned languages from others: nearly all of a
#: new text's are known in a learned language, less than half in a related one.
TELLING = 4
#: Key of the number of such n-grams in a language's training texts.
ALL = (-1, "")
#: Labelled documents of each language sampled for training, about, and the most
#: words and n-grams of each that the model keeps.
MOST_DOCUMENTS = 5_000
MOST_ENTRIES = 50_000
#: Scores of unseen words that a task has room for.
KEPT_WORDS = 100_000

UNKNOWN = "und"


def grams(word: str, n: int) -> list[str]:
    """The word's n-grams, with a space for each of its ends.  A bare end says
    nothing about the word, so single characters come without them."""
    padded = f" {word} " if n > 1 else word
    return [padded[i : i + n] for i in range(len(padded) - n + 1)]


class LanguageModel:
    """Log frequencies of words (key 0) and n-grams (key n) by language."""

    def __init__(self, languages: list[str], entries: dict[tuple[int, str], list[int]]):
        self.languages = languages
        asked = entries.pop(ALL, [0] * len(languages))
        held = [[0] * len(languages)]
        held += [own for (n, g), own in entries.items() if n == TELLING or (n == 0 and len(g) == 1)]
        #: The share of a new text's n-grams that is known, by language: n-grams
        #: met only once in training are as frequent as those never met.
        self.usual = np.sum(held, axis=0) / np.maximum(asked, 1)
        self.row = {key: i for i, key in enumerate(entries)}
        counts = np.array(list(entries.values()), dtype=np.float64).reshape(len(entries), len(languages))
        kinds = np.array([n for n, _ in entries], dtype=int)
        self.scores = np.zeros_like(counts)
        for n in range(LONGEST + 1):
            own = counts[kinds == n] + 0.5
            self.scores[kinds == n] = np.log(own / own.sum(axis=0, keepdims=True))


def size(word: str) -> int:
    """The number of the word's telling n-grams; a single letter counts as one."""
    return max(1, len(word) + 3 - TELLING)


def learn_languages(
    documents: DataFrame, most_documents: int = MOST_DOCUMENTS, most_entries: int = MOST_ENTRIES
) -> LanguageModel:
    """Learns from ``text`` and ``lang``; rows where either is null are left out.

    Without such rows the model knows no language and calls every text ``und``.
    """
    labelled = documents.select("text", "lang").where("text is not null and lang is not null")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    most_frequent = Window.partitionBy("lang").orderBy(F.desc("count"), "n", "gram")
    counted = (
        labelled.sampleBy("lang", {lang: min(1.0, most_documents / n) for lang, n in rows.items()}, seed=1)
        .mapInArrow(_count, "lang string, n int, gram string, count long")
        .groupBy("n", "gram", "lang")
        .agg(F.sum("count").alias("count"))
    )
    # A language keeps its own entries, however large the others are.
    kept = counted.withColumn("rank", F.row_number().over(most_frequent)).where(F.col("rank") <= most_entries)
    counts = (
        kept.groupBy("n", "gram")
        .agg(
            F.sum("count").alias("all"),
            F.collect_list("lang").alias("langs"),
            F.collect_list("count").alias("counts"),
        )
        .where("all > 1")
        .select("n", "gram", "langs", "counts")
        .toArrow()
        .to_pydict()
    )
    languages = sorted({lang for langs in counts["langs"] for lang in langs})
    place = {lang: i for i, lang in enumerate(languages)}
    entries = {}
    for n, gram, langs, own in zip(*counts.values(), strict=True):
        entries[n, gram] = row = [0] * len(languages)
        for lang, count in zip(langs, own, strict=True):
            row[place[lang]] = count
    return LanguageModel(languages, entries)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words: dict[str, Counter] = {}
        for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist(), strict=True):
            words.setdefault(lang, Counter()).update(LETTERS.findall(text.lower()))
        for lang, counted in words.items():
            found: Counter = Counter()
            for word, count in counted.items():
                found[0, word] += count
                for n in range(1, LONGEST + 1):
                    for gram in grams(word, n):
                        found[n, gram] += count
                found[ALL] += count * size(word)
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": pa.array([lang] * len(found), pa.string()),
                    "n": pa.array([n for n, _ in found], pa.int32()),
                    "gram": pa.array([gram for _, gram in found], pa.string()),
                    "count": pa.array(found.values(), pa.int64()),
                }
            )


class _Rows(dict):
    """Word to its row in ``scores``: first the model's own words, then others as they
    turn up.  The last two columns hold the number of a word's known n-grams and of all."""

    def __init__(self, model: LanguageModel):
        words = [(word, row) for (n, word), row in model.row.items() if n == 0]
        super().__init__((word, i) for i, (word, _) in enumerate(words))
        #: An n-gram has n characters, so those of different lengths never meet.
        self.grams = {gram: row for (n, gram), row in model.row.items() if n > 0}
        self.gram_scores = model.scores
        self.own = self.filled = len(words)
        self.scores = np.zeros((self.own + KEPT_WORDS, len(model.languages) + 2))
        self.scores[: self.own, :-2] = model.scores[[row for _, row in words]]
        self.scores[: self.own, -2:] = np.array([size(word) for word in self]).reshape(-1, 1)
        self.new: list[str] = []

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.new.append(word)
        return row

    def full(self) -> bool:
        return len(self) - self.own >= KEPT_WORDS // 2

    def total(self, words: list[str]) -> np.ndarray:
        """The sum of the words' rows."""
        used = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        if self.new:
            self._fill()
        return self.scores[used].sum(axis=0)

    def _fill(self) -> None:
        """Scores all new words of a text at once."""
        while len(self) > len(self.scores):  # a single text with very many new words
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        found = [self._longest_known(word) for word in self.new]
        lengths = np.array([len(rows) for rows in found])
        rows = self.scores[self.filled : len(self)]
        some = lengths > 0
        if some.any():
            starts = (np.cumsum(lengths) - lengths)[some]
            sums = np.add.reduceat(self.gram_scores[list(chain.from_iterable(found))], starts, axis=0)
            rows[some, :-2] = sums / lengths[some, None]
        rows[:, -2] = [sum(gram in self.grams for gram in grams(word, TELLING)) for word in self.new]
        rows[:, -1] = [size(word) for word in self.new]
        self.filled, self.new = len(self), []

    def _longest_known(self, word: str) -> list[int]:
        """Rows of the n-grams that stand in for a word the model does not hold."""
        for n in range(LONGEST, 0, -1):
            rows = [row for gram in grams(word, n) if (row := self.grams.get(gram)) is not None]
            if rows:
                return rows
        return []


def predict(model: LanguageModel) -> Callable[[pd.Series], pd.DataFrame]:
    """A function from texts to their language, its probability and how well the
    model knows the text."""

    rows = None

    def languages(texts: pd.Series) -> pd.DataFrame:
        nonlocal rows
        found = []
        for text in texts:
            words = LETTERS.findall(text.lower()) if text else []
            # Signs such as one half count as letters in the pattern.
            if not model.languages or not any(c.isalpha() for word in words for c in word):
                found.append((UNKNOWN, 0.0, 0.0))
                continue
            if rows is None or rows.full():
                rows = _Rows(model)
            *total, held, asked = rows.total(words)
            best = int(np.argmax(total))
            score = 1 / np.exp(np.array(total) - total[best]).sum()
            known = min(1.0, held / asked / max(model.usual[best], 1e-9))
            found.append((model.languages[best], score, known))
        return pd.DataFrame(found, columns=["lang", "score", "known"])

    return languages


def language_of(text: str, model: LanguageModel) -> Column:
    """``lang``, ``score`` and ``known`` (0 to 1) of a text column.

    ``score`` compares the learned languages with each other only.  ``known`` is
    the share of the text's n-grams that the model holds, against what is usual
    for a text in ``lang``; it is low for texts in any other language.  A null
    text and one without letters are ``und`` with 0 for both.
    """
    # Marked so that a filter on the result does not compute it twice.
    returned = "lang string, score double, known double"
    return F.pandas_udf(predict(model), returned).asNondeterministic()(text)
