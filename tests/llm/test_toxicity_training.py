"""Merged sentences and token offsets of the toxicity tagger.  All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from trailmark.llm import toxicity


def test_merged_sentences_give_the_weights_of_all_sentences():
    rnd = random.Random(2)
    words = ["calm", "tea", "boat", "river", "grunk", "snarf", "snarfle"]
    texts = [" ".join(rnd.choices(words, k=rnd.randint(0, 30))).replace("tea", "tea.") for _ in range(400)]
    toxic = np.array([int("grunk" in t) for t in texts])
    weight = np.where(toxic == 1, 0.5, 1.5)
    telling = {"grunk": 0, "snar-": 1}
    merged = toxicity.tagged_sentences(texts, toxic, weight, telling)

    tokens, starts, owners = toxicity.sentences(texts)
    own = [[telling[f] for f in toxicity.features(w) if f in telling] for w in tokens]
    every = toxicity.Sentences(
        np.array([bool(t) for t in own]) * toxic[owners].astype(float),
        weight[owners],
        starts,
        np.array([i for i, t in enumerate(own) for _ in t]),
        np.array([f for t in own for f in t]),
    )
    assert len(merged.tags) < len(every.tags)
    for found, expected in zip(toxicity.fit_chain(merged, 2), toxicity.fit_chain(every, 2), strict=True):
        assert found == pytest.approx(expected, abs=1e-6)


def test_offsets_after_letters_that_lower_case_lengthens():
    tagger = toxicity.Tagger({"grunk": 20.0}, -10.0, np.zeros((2, 2)))
    text = "İİ clean words GRUNK here now"
    spans = toxicity.score_texts(tagger)(pd.Series([text]))["spans"][0]
    assert [text[s["start"] : s["end"]] for s in spans] == ["GRUNK"]
