"""Corpus operators and pipeline stages on odd rows.  All texts are made up."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trailmark.llm import encoding, language, packing, vector_search


def test_signs_are_no_letters():
    model = language.LanguageModel(["xa", "xb"], {(0, "word"): [2, 1]})
    found = language.predict(model)(pd.Series(["½ ² ① Ⅻ", "x½", None, ""]))
    assert found["lang"].tolist()[0] == "und" and found["lang"].tolist()[1] != "und"
    assert found["lang"].tolist()[2:] == ["und", "und"]


def test_rare_languages_keep_their_words(spark):
    rows = [(f"haus baum tisch stuhl wort{i} satz{i % 40}", "xa") for i in range(300)]
    rows += [("maja puu tool", "xb")] * 3
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"), most_entries=60)
    assert model.languages == ["xa", "xb"] and (0, "puu") in model.row


def test_known_words_are_scored_once(monkeypatch):
    """A task keeps the scores of the model's words, however many words it meets."""
    sized = []
    size = language.size
    monkeypatch.setattr(language, "KEPT_WORDS", 4)
    monkeypatch.setattr(language, "size", lambda word: sized.append(word) or size(word))
    words = {(0, f"word{c}"): [2, 1] for c in "abcdef"}
    model = language.LanguageModel(["xa", "xb"], words)
    found = language.predict(model)(pd.Series([" ".join(word for _, word in words)] * 20))
    assert set(found["lang"]) == {model.languages[int(model.scores[0].argmax())]}
    assert len(sized) == len(words)


def test_new_words_are_scored_by_their_longest_known_parts():
    parts = {(0, "tree"): [4, 4], (3, " ba"): [9, 1], (3, "ats"): [1, 2], (1, "b"): [1, 90], (1, "o"): [1, 7]}
    model = language.LanguageModel(["xa", "xb"], parts)
    found = language.predict(model)(pd.Series(["bats", "o tree", "bats o zzz"]))
    bats = model.scores[[model.row[3, " ba"], model.row[3, "ats"]]].mean(axis=0)
    o = model.scores[model.row[1, "o"]]
    for row, total in zip(found.itertuples(), [bats, o + model.scores[0], bats + o], strict=True):
        assert row.lang == model.languages[total.argmax()]
        assert row.score == pytest.approx(1 / np.exp(total - total.max()).sum())


def test_large_components_are_scored_exactly(spark):
    vectors = spark.createDataFrame([(1, [3e5]), (2, [2.7e5]), (3, [4e5])], "id long, v array<double>")
    vectors = vectors.select("id", vector_search.quantized("v").alias("vector"))
    found = vector_search.top_k(vectors, vectors.where("id = 1"), 2).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 256**2 * 12 * 10**10), (2, 256**2 * 81 * 10**9)]
    with pytest.raises(ValueError, match="64 bits"):
        large = vectors.select("id", F.transform("vector", lambda x: x * 10000).alias("vector"))
        vector_search.top_k(large, large, 1)


@pytest.mark.parametrize("space", [" ", "\n"])
def test_very_long_white_space_is_packed(spark, space):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = f"a{space * 1_000_000}b"
    ids = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert encoding.byte_encoder(path).encode(text).tolist() == ids
    documents = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert packing.pack_documents(documents, path).agg(F.sum("length")).first()[0] == len(ids) + 1


def test_pipeline_on_odd_rows(spark, tmp_path):
    clean = [(i, f"the river boat number {i} went down to the quiet harbour with tea and bread {i * 7}") for i in range(60)]
    toxic = [(100 + i, f"you grunk people are all grunk {i} and nobody likes the {i * 3} of you") for i in range(20)]
    rows = [*clean, *toxic, (200, None), (201, ""), (202, clean[0][1]), (0, clean[0][1])]
    names = ["_toxicity", "_language", "_possible", "_filter", "row", "found", "key"]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit("xa"))
    for name in names:
        documents = documents.withColumn(name, F.lit(name))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(i >= 100)) for i, _ in clean + toxic]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        documents = stage(spark, documents, str(tmp_path))
        assert documents.columns[3:] == names
    assert sorted(r.doc_id for r in documents.collect()) == [i for i, _ in clean]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id for r in packed}) == [i for i, _ in clean]
    for _, stage in corpus_pipeline.STAGES[1:]:  # an empty table stays empty
        assert stage(spark, documents.where("doc_id < 0"), str(tmp_path)).isEmpty()
