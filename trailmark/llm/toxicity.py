"""Toxic spans in texts, tagged by a linear-chain conditional random field.

Only whole documents are labelled, so token labels are derived first: in a toxic
document, a token is toxic if it has a feature (the word or one of its
beginnings) that is found almost only in toxic documents.  A chain of two tags
is trained on these tokens, sentence by sentence.  The forward-backward marginals
of all tokens add up to a document's evidence, which a logistic curve turns into
its score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]")
SENTENCE_ENDS = frozenset(".!?\n")
BEGINNINGS = (4, 5, 6)
#: Labelled documents to learn from, at most about so many of either label.
MOST_DOCUMENTS = 6_000
#: Chains trained apart and averaged, however many partitions the session uses.
CHAINS = 4
STEPS = 60
KEPT_WORDS = 300_000
#: Texts whose words are in memory at a time.
SLICE = 256


def features(word: str) -> list[str]:
    """The word in lower case, and its beginnings marked with a hyphen."""
    word = word.lower()
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) >= n)]


@dataclass
class Tagger:
    """Weights of a chain with the tags clean (0) and toxic (1)."""

    weights: dict[str, float]
    bias: float
    transitions: np.ndarray  # 2 x 2
    slope: float = 1.0
    middle: float = 0.0

    def emission(self, word: str) -> float:
        return self.bias + sum(self.weights.get(f, 0.0) for f in features(word))


def marginals(
    emissions: np.ndarray,
    starts: np.ndarray,
    transitions: np.ndarray,
    counted: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of every token, and the expected number of each transition.

    ``emissions`` holds all sentences in a row; ``starts`` says where each one
    begins.  Sentences advance together, a token a step.  A transition counts as
    often as ``counted`` says for its second token, or once.
    """
    lengths = np.diff(np.append(starts, len(emissions)))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    running = np.searchsorted(-lengths, -np.arange(1, lengths.max(initial=0) + 1), side="right")
    (t00, t01), (t10, t11) = transitions
    forward, backward = emissions.astype(np.float64), np.zeros(len(emissions))
    for step, count in enumerate(running[1:], 1):
        at = starts[:count] + step
        x = forward[at - 1]
        forward[at] += np.logaddexp(t01, t11 + x) - np.logaddexp(t00, t10 + x)
    for step in range(len(running) - 1, 0, -1):
        at = starts[: running[step]] + step
        x = backward[at] + emissions[at]
        backward[at - 1] = np.logaddexp(t10, t11 + x) - np.logaddexp(t00, t01 + x)
    toxic = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))

    inner = np.ones(len(emissions), dtype=bool)
    inner[starts] = False
    second = np.flatnonzero(inner)
    a, b = forward[second - 1], backward[second] + emissions[second]
    joint = np.stack([np.full_like(a, t00), t01 + b, t10 + a, t11 + a + b])
    joint = np.exp(joint - joint.max(axis=0, initial=-1e300))
    often = np.ones(len(second)) if counted is None else counted[second]
    return toxic, (joint / joint.sum(axis=0) @ often).reshape(2, 2)


def sentences(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words of the texts, where each sentence starts, and each word's text."""
    words: list[str] = []
    starts, owners = [0], []
    for i, text in enumerate(texts):
        for token in TOKEN.findall(text):
            if token in SENTENCE_ENDS:
                starts.append(len(words))
            else:
                words.append(token)
                owners.append(i)
        starts.append(len(words))
    starts = np.unique(starts)
    return words, starts[starts < len(words)], np.array(owners, dtype=int)


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> Tagger:
    """Learns from ``text`` of the documents that ``labels`` marks (``doc_id``,
    ``toxic`` 0 or 1).  Rows with a null label are left out.  Without any toxic
    document every score is near 0.

    Of large tables a sample is used that holds more of the rarer label; each text
    then counts for the documents it stands for, so that scores do not depend on
    the table's size."""
    marked = labels.select("doc_id", "toxic").where("doc_id is not null and toxic in (0, 1)")
    counts = {r["toxic"]: r["count"] for r in marked.groupBy("toxic").count().collect()}
    shares = {t: min(1.0, MOST_DOCUMENTS / n) for t, n in counts.items()}
    if 1 not in shares:
        return Tagger({}, -20.0, np.zeros((2, 2)))
    # The mean is 1; without sampling every weight is.
    mean = sum(counts.values()) / sum(n * shares[t] for t, n in counts.items())
    weights = {t: 1 / share / mean for t, share in shares.items()}
    weight = F.when(F.col("toxic") == 1, weights[1]).otherwise(weights.get(0, 1.0))
    # At most about 2 x MOST_DOCUMENTS ids, so the join sends them to the texts.
    chosen = marked.sampleBy("toxic", shares, seed=1)
    texts = (
        documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("text")  # copies of one text would make its words look telling
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .withColumn("weight", weight)
        .withColumn("chain", F.pmod(F.xxhash64("text"), F.lit(CHAINS)))
    ).persist()
    try:
        telling = _telling_features(texts, weights.get(0, 1.0) / weights[1])
        tagger = _train(texts, telling)
        evidence = texts.select(
            "toxic", "weight", F.pandas_udf(_evidence(tagger), "double")("text").alias("x")
        ).toArrow()
    finally:
        texts.unpersist()
    tagger.slope, tagger.middle = logistic(
        evidence["x"].to_numpy(),
        evidence["toxic"].to_numpy().astype(float),
        evidence["weight"].to_numpy(),
    )
    return tagger


def _telling_features(texts: DataFrame, clean_weight: float) -> frozenset[str]:
    """Features of toxic documents that the others hardly have.  A clean text
    stands for ``clean_weight`` times as many documents as a toxic one."""
    found = (
        texts.mapInArrow(_document_counts, "feature string, toxic long, clean long")
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    found = found.persist()
    toxic, rows = texts.agg(F.sum("toxic"), F.count("*")).first()
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    rate = max(toxic or 0, 1) / max(rows, 2)
    gain = F.col("toxic") * F.log(share / min(rate, 0.5))
    # The log-likelihood at which chance alone would yield about one feature.
    least = math.log(max(found.count(), 1))
    # Chance acts on the texts at hand, the share is that among all documents.
    true_share = F.col("toxic") / (F.col("toxic") + clean_weight * F.col("clean"))
    # No more than the bounded sample's toxic texts can tell apart.
    telling = frozenset(r["feature"] for r in found.where((true_share >= 0.9) & (gain >= least)).collect())
    found.unpersist()
    return telling


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update({f for w in set(TOKEN.findall(text)) for f in features(w)})
        # A feature without toxic documents cannot be telling.
        found = list(counts[1])
        yield pa.RecordBatch.from_pydict(
            {
                "feature": pa.array(found, pa.string()),
                "toxic": pa.array([counts[1][f] for f in found], pa.int64()),
                "clean": pa.array([counts[0][f] for f in found], pa.int64()),
            }
        )


def _train(texts: DataFrame, telling: frozenset[str]) -> Tagger:
    """Trains a chain on each part of the sample and averages the weights."""
    fitted = texts.groupBy("chain").applyInArrow(_fit(telling), "feature string, weight double")
    sums = fitted.groupBy("feature").agg(F.sum("weight").alias("weight"), F.count("*").alias("chains"))
    found = sums.collect()
    # Every chain has a bias, but only the features of its own texts.
    chains = max((r["chains"] for r in found if r["feature"] == " bias"), default=1)
    weights = {r["feature"]: r["weight"] / chains for r in found}
    bias = weights.pop(" bias", -20.0)
    transitions = np.array([[weights.pop(f" {i}{j}", 0.0) for j in (0, 1)] for i in (0, 1)])
    return Tagger(weights, bias, transitions)


@dataclass
class Sentences:
    """Tagged sentences to learn from, one after the other."""

    tags: np.ndarray  # of every token: 1 is toxic
    counted: np.ndarray  # how many times every token counts
    starts: np.ndarray
    token: np.ndarray  # pairs of a token and a telling feature that it has
    feature: np.ndarray


def tagged_sentences(
    texts: list[str], toxic: np.ndarray, weight: np.ndarray, telling: dict[str, int]
) -> Sentences:
    """The texts' sentences; tokens of toxic texts with a telling feature are toxic.

    Sentences without any telling feature differ in length only, whatever the weights
    are.  One of each length stands for all, so most words need no memory.
    """
    own: dict[str, list[int]] = {}
    plain: Counter[int] = Counter()
    lengths, counted, tags, found = [], [], [], []
    for at in range(0, len(texts), SLICE):
        words, starts, owners = sentences(texts[at : at + SLICE])
        for word in set(words).difference(own):
            own[word] = [telling[f] for f in features(word) if f in telling]
        for first, end in zip(starts.tolist(), [*starts[1:].tolist(), len(words)], strict=True):
            text = at + owners[first]
            told = [own[w] for w in words[first:end]]
            if not any(told):
                plain[end - first] += weight[text]
                continue
            lengths.append(end - first)
            counted.append(weight[text])
            tags += [bool(t) * toxic[text] for t in told]
            found += told
    each = np.array([*lengths, *plain], dtype=int)
    size = int(each.sum())
    ends = np.cumsum(each)
    all_tags = np.zeros(size)
    all_tags[: len(tags)] = tags
    return Sentences(
        all_tags,
        np.repeat([*counted, *plain.values()], each),
        ends - each,
        np.repeat(np.arange(len(found)), list(map(len, found))),
        np.fromiter(chain.from_iterable(found), int),
    )


def fit_chain(known: Sentences, count: int) -> tuple[np.ndarray, float, np.ndarray]:
    """Weights of ``count`` features, bias and transitions, by gradient ascent on the
    likelihood of the tags."""
    tags, counted, token, feature = known.tags, known.counted, known.token, known.feature
    after = np.setdiff1d(np.arange(1, len(tags)), known.starts)
    seen = np.zeros((2, 2))
    np.add.at(seen, (tags[after - 1].astype(int), tags[after].astype(int)), counted[after])
    weights, bias, transitions = np.zeros(count), -3.0, np.zeros((2, 2))
    squares = [np.full(count, 1e-6), 1e-6, np.full((2, 2), 1e-6)]
    for _ in range(STEPS):
        emissions = np.full(len(tags), bias)
        np.add.at(emissions, token, weights[feature])
        expected, joint = marginals(emissions, known.starts, transitions, counted)
        missing = counted * (tags - expected)
        slopes = [
            np.bincount(feature, missing[token], count) - 0.1 * weights,
            missing.sum() - 0.1 * bias,
            seen - joint - 0.1 * transitions,
        ]
        squares = [s + g * g for s, g in zip(squares, slopes, strict=True)]
        steps = [0.5 * g / np.sqrt(s) for g, s in zip(slopes, squares, strict=True)]
        weights, bias, transitions = weights + steps[0], bias + steps[1], transitions + steps[2]
    return weights, float(bias), transitions


def _fit(telling: frozenset[str]) -> Callable:
    def fit(part: pa.Table) -> pa.Table:
        names = sorted(telling)
        known = tagged_sentences(
            part["text"].to_pylist(),
            part["toxic"].to_numpy(),
            part["weight"].to_numpy(),
            {f: i for i, f in enumerate(names)},
        )
        if not len(known.tags):
            return pa.table({"feature": pa.array([], pa.string()), "weight": pa.array([], pa.float64())})
        weights, bias, transitions = fit_chain(known, len(names))
        fitted = {names[i]: float(weights[i]) for i in np.unique(known.feature)} | {" bias": bias}
        fitted |= {f" {i}{j}": float(transitions[i, j]) for i in (0, 1) for j in (0, 1)}
        return pa.table(
            {"feature": pa.array(fitted, pa.string()), "weight": pa.array(fitted.values(), pa.float64())}
        )

    return fit


class _Emissions(dict):
    """Emission of each word met so far."""

    def __init__(self, tagger: Tagger):
        super().__init__()
        self.tagger = tagger

    def __missing__(self, word: str) -> float:
        self[word] = value = self.tagger.emission(word)
        return value


def tag(tagger: Tagger, texts: list[str], known: dict) -> tuple[np.ndarray, np.ndarray]:
    """P(toxic) of every word of the texts, and each word's text."""
    words, starts, owners = sentences(texts)
    emissions = np.fromiter(map(known.__getitem__, words), np.float64, len(words))
    return marginals(emissions, starts, tagger.transitions)[0], owners


def _sum_evidence(toxic: np.ndarray, owners: np.ndarray, count: int) -> np.ndarray:
    """The power keeps the many near-zero words of long texts from adding up."""
    return np.log(np.bincount(owners, toxic**4, count) + 1e-6)


def _evidence(tagger: Tagger) -> Callable[[pd.Series], pd.Series]:
    def evidence(texts: pd.Series) -> pd.Series:
        found, known = [np.zeros(0)], _Emissions(tagger)
        for at in range(0, len(texts), SLICE):
            part = texts.iloc[at : at + SLICE].tolist()
            found.append(_sum_evidence(*tag(tagger, part, known), len(part)))
        return pd.Series(np.concatenate(found))

    return evidence


def logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and middle of the logistic curve through the weighted points (x, y),
    lightly regularised."""
    weight = weight / max(weight.sum(), 1e-9)
    design, fit = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(design @ fit, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 1e-3 * fit
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        fit += np.linalg.solve(curve, slope)
    return max(float(fit[0]), 1e-3), float(-fit[1] / max(fit[0], 1e-3))


def score_texts(tagger: Tagger) -> Callable[[pd.Series], pd.DataFrame]:
    known = None

    def score(texts: pd.Series) -> pd.DataFrame:
        nonlocal known
        scores, spans = [], []
        for at in range(0, len(texts), SLICE):  # bounds the memory of a batch's words
            if known is None or len(known) > KEPT_WORDS:
                known = _Emissions(tagger)
            part = [text or "" for text in texts.iloc[at : at + SLICE]]
            toxic, owners = tag(tagger, part, known)
            x = tagger.slope * (_sum_evidence(toxic, owners, len(part)) - tagger.middle)
            scores.append(1 / (1 + np.exp(-np.clip(x, -500, 500))))
            marked: list[list[dict]] = [[] for _ in part]
            first = np.searchsorted(owners, np.arange(len(part)))
            for i in np.unique(owners[toxic >= 0.5]):
                found = [m for m in TOKEN.finditer(part[i]) if m[0] not in SENTENCE_ENDS]
                marked[i] = [
                    {"start": m.start(), "end": m.end()}
                    for m, p in zip(found, toxic[first[i] :], strict=False)
                    if p >= 0.5
                ]
            spans += marked
        return pd.DataFrame({"score": np.concatenate(scores or [[]]), "spans": spans})

    return score


def toxicity_of(text: str, tagger: Tagger) -> Column:
    """``score`` (0 to 1) of a text column, and ``spans``: where its toxic words
    start and end, in characters.  Null and empty texts have no words and so the
    lowest score."""
    returned = "score double, spans array<struct<start: int, end: int>>"
    # Marked so that a filter on the result does not compute it twice.
    return F.pandas_udf(score_texts(tagger), returned).asNondeterministic()(text)
