"""Corpus operators against brute force, round trips and held-out texts.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from trailmark.llm import (
    chunked_encoding,
    encoding,
    exact_copies,
    language,
    near_copies,
    packing,
    shards,
    token_files,
    toxicity,
    vector_search,
)

COLUMNS = "doc_id long, text string, lang string, word string, key string"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(rnd: random.Random, count: int) -> str:
    return " ".join("".join(rnd.choices("abcdeot", k=rnd.randint(1, 7))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rnd = random.Random(3)
    base = words(rnd, 400)
    other = base.split()
    other[200] = "changed"
    odd = [None, "", " \n\t ", "a", "A b", "a B", "It's 'still <|endoftext|> 12²\x00\x1c", "日本語 Σας é"]
    odd += [base, base.replace(" ", "\n"), base, " ".join(other), "x" * 50_000, words(rnd, 9000)]
    return dict(enumerate(odd + [words(rnd, rnd.randint(1, 60)) for _ in range(60)]))


@pytest.fixture(scope="module")
def documents(spark, texts):
    """With columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "xx", "w", "k") for i, t in texts.items()], COLUMNS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoders_agree_with_the_tokenizers_library(name, texts):
    make = encoding.WordEncoder if name.startswith("word") else encoding.ByteEncoder
    encoder, library = make(vocabulary(name)), Tokenizer.from_file(vocabulary(name))
    rnd = random.Random(5)
    noise = ["".join(rnd.choices("absltz'  \n\t.,!_19éÉœ-<|>", k=30)) for _ in range(2000)]
    for text in [*(t for t in texts.values() if t), *noise]:
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_return_all_ids_in_order(spark, documents, texts, empty, scratch):
    token_files.write_token_files(documents, f"{scratch}/f", vocabulary("word_bpe_49k.json"), 1)
    rows = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/f").collect()}
    library, start = Tokenizer.from_file(vocabulary("word_bpe_49k.json")), 0
    for i, text in sorted(texts.items()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (rows[i].start, np.frombuffer(rows[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    token_files.write_token_files(empty, f"{scratch}/e", vocabulary("word_bpe_49k.json"), 1)
    assert token_files.read_token_files(spark, f"{scratch}/e").isEmpty()


def test_chunked_encoding_equals_whole_texts(documents, texts, empty):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    assert len(chunked_encoding.cut_points(texts[13].encode())) > 10
    for row in chunked_encoding.encode_and_decode(documents, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    assert chunked_encoding.encode_and_decode(empty, path).isEmpty()


@pytest.mark.parametrize("partitions", [1, 73])  # all documents in one, or each in its own
def test_packing_places_every_id_once(documents, texts, empty, partitions):
    path = vocabulary("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(documents.repartition(partitions), path, capacity=256).collect()
    found, sequences = defaultdict(dict), defaultdict(list)
    for p in pieces:
        found[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.piece == 0 or p.length == 256
    for i, text in texts.items():
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((found[i][s] for s in sorted(found[i])), []) == ids
    for places in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(places))]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    least = -(-sum(p.length for p in pieces) // 256)
    assert len(sequences) <= 1.05 * least + 1
    assert packing.pack_documents(empty, path).isEmpty()


def test_packing_holds_ids_once(monkeypatch):
    """The ids' column is the buffer they were written to, not a copy."""
    task = SimpleNamespace(partitionId=lambda: 0)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: task))
    pack = packing._pack(vocabulary("byte_bpe_50k.json"), 0, 2048, 4096)
    texts = ["red and blue " * 2000, None] * 50
    documents = pa.RecordBatch.from_pydict({"doc_id": range(100), "text": texts})
    before = pa.total_allocated_bytes()
    (packed,) = pack(iter([documents]))
    held = pa.total_allocated_bytes() - before
    assert held < sum(map(len, packed["ids"].to_pylist())) / 4


def test_best_fit_closes_the_fullest():
    bins = packing.BestFit(10, open_sequences=2)
    assert [bins.place(n) for n in (9, 6, 5)] == [(0, 0), (1, 0), (2, 0)]
    assert bins.place(1) == (1, 6)  # sequence 0 was closed with one free place
    assert bins.place(5) == (2, 5)


def test_exact_copies_against_brute_force(documents, texts, empty):
    groups = defaultdict(list)
    for i, text in texts.items():
        plain = re.sub("[\x20\x09-\x0d]", "", text or "")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append((-len(text or ""), i))
    expected = {(i, min(g)[1], len(g), i == min(g)[1], h) for h, g in groups.items() for _, i in g}
    assert {tuple(r) for r in exact_copies.find_copies(documents).collect()} == expected
    kept = exact_copies.drop_copies(documents.union(documents))
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(min(g)[1] for g in groups.values())
    assert exact_copies.find_copies(empty).isEmpty()
    assert exact_copies.drop_copies(empty).isEmpty()


def test_near_copies_in_a_crowd(spark):
    """A text with few to many changed words each time: some variants are links of the
    text, some of each other only, and most are just too different."""
    rnd = random.Random(8)
    base, sets, rows = words(rnd, 120).split(), {}, []
    for i in range(240):
        text = list(base if i % 6 else rows[-1][1].split() if rows else base)
        for at in rnd.sample(range(len(text)), rnd.randint(0, 9)):
            text[at] = f"w{rnd.randint(0, 400)}"
        rows.append((i, " ".join(text)))
        sets[i] = set(near_copies.shingles(rows[-1][1], 3).tolist())
    component = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = sorted((component[a], component[b]), reverse=True)
                component = {i: new if c == old else c for i, c in component.items()}
    assert len(set(component.values())) > near_copies.CROWD
    found = near_copies.find_near_copies(
        spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=85
    )
    assert {r.doc_id: r.component_id for r in found.collect()} == component


def test_near_copies_against_all_pairs(spark, documents, texts, empty):
    rnd = random.Random(8)
    base = words(rnd, 300).split()
    rows = dict(texts)
    for i in range(100, 140):  # a group in which not every pair is similar enough
        changed = base[:]
        for place in rnd.sample(range(300), rnd.randint(1, 14)):
            changed[place] = f"new{i}"
        rows[i] = " ".join(changed)
    table = spark.createDataFrame([*rows.items(), (None, rows[100])], "doc_id long, text string")
    sets = {i: set(near_copies.shingles(t or "", 3).tolist()) for i, t in rows.items()}
    smallest = {i: i for i in rows}
    for _ in rows:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    smallest[i] = smallest[j] = min(smallest[i], smallest[j])
        if all(smallest[smallest[i]] == smallest[i] for i in rows):
            break
    found = near_copies.find_near_copies(table, words=3, percent=85).collect()
    assert {r.doc_id: r.component_id for r in found} == smallest | {None: None}
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_copies.find_near_copies(empty).isEmpty()
    kept = near_copies.drop_near_copies(documents)
    assert kept.columns == documents.columns and 0 < kept.count() < documents.count()


def test_vector_search_against_brute_force(spark):
    rnd = np.random.default_rng(4)
    vectors = {i: rnd.normal(0, 0.2, 8).tolist() for i in range(700)}
    vectors |= {7: vectors[3], 8: None, 9: [None] * 8, 10: [float("nan")] * 8, 11: vectors[3]}
    rows = spark.createDataFrame([*vectors.items()], "id long, embedding array<float>")
    rows = rows.withColumn("vector", vector_search.quantized("embedding"))
    usable = {r.id: np.array(r.vector) for r in rows.collect() if r.vector is not None}
    assert set(vectors) - set(usable) == {8, 9, 10}
    expected = set()
    for q in (i for i in usable if i % 50 == 0):
        scored = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:5], 1)}
    assert {tuple(r) for r in vector_search.top_k(rows, rows.where("id % 50 = 0"), 5).collect()} == expected
    assert vector_search.top_k(rows.limit(0), rows, 5).isEmpty()


def test_vector_search_broadcasts_no_copies_of_the_queries(spark):
    vector = F.array(F.hash("id") % 100, F.hash("id", F.lit(1)) % 100).cast("array<long>")
    rows = spark.range(9000).select("id", vector.alias("vector"))
    found = vector_search.top_k(rows, rows.where("id % 50 = 0"), 5)
    assert len(found.collect()) == 900
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_shards_are_even_and_keep_copies_together(spark, documents, empty):
    copies = [(i, f"text {i // 3}") for i in range(300)] + [(i, "often") for i in range(300, 461)]
    rows = shards.balanced_shards(spark.createDataFrame(copies, "doc_id long, text string"), 8).collect()
    slots = defaultdict(list)
    where = defaultdict(set)
    for r in rows:
        slots[r.shard].append(r.slot)
        where[r.text_crc32].add(r.shard)
    assert sorted(map(len, slots.values())) == [57] * 3 + [58] * 5
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) == 1 for s in where.values()) >= 80
    assert {r.text_crc32 for r in rows} == {zlib.crc32(t.encode()) for _, t in copies}
    assert shards.balanced_shards(documents.union(documents), 8).count() == 2 * documents.count()
    assert shards.balanced_shards(empty, 8).isEmpty()


def test_shards_keep_small_groups_whole_beside_a_large_one(spark):
    copies = [(i, f"pair {i // 2}") for i in range(4000)] + [(i, "often") for i in range(4000, 8000)]
    copies += [(i, f"single {i}") for i in range(8000, 12000)]
    table = spark.createDataFrame(copies, "doc_id long, text string")
    where, sizes = defaultdict(set), defaultdict(int)
    for r in shards.balanced_shards(table, 8).collect():
        where[copies[r.doc_id][1]].add(r.shard)
        sizes[r.shard] += 1
    assert set(sizes.values()) == {1500}
    assert len(where.pop("often")) <= 4
    assert all(len(s) == 1 for s in where.values())


def test_language_of_unseen_words(spark, empty):
    rnd = random.Random(2)
    parts = {"xa": ["ka", "to", "mi"], "xb": ["sch", "erg", "ung"]}

    def text(lang: str) -> str:
        return " ".join("".join(rnd.choices(parts[lang], k=4)) for _ in range(12))

    rows = [(text(lang), lang) for lang in parts for _ in range(80)] + [(None, "xa"), ("kato", None)]
    model = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(text(lang), lang) for lang in parts for _ in range(30)]
    asked += [(None, "und"), ("", "und"), ("12 !", "und")]
    table = spark.createDataFrame(asked, "text string, expected string")
    found = table.select("expected", language.language_of("text", model).alias("f")).collect()
    assert all(r.expected == r.f.lang and 0 <= r.f.score <= 1 for r in found)
    assert language.learn_languages(empty).languages == []


def test_only_texts_in_learned_languages_are_kept(spark):
    rnd = random.Random(2)
    parts = {"xa": ["ka", "to", "mi", "ne"], "xb": ["sch", "erg", "ung", "ein"]}
    rows = [
        (" ".join("".join(rnd.choices(parts[lang], k=rnd.randint(1, 3))) for _ in range(30)), lang)
        for lang in parts
        for _ in range(60)
    ]
    foreign = [
        "Вечером жители города собрались на площади, чтобы послушать музыку.",
        "今天天气很好，我们一起去公园散步，然后回家吃饭。",
        "Wczoraj wieczorem poszliśmy do kina, żeby obejrzeć nowy film.",
        "слово",
        "12 !",
    ]
    table = spark.createDataFrame([*rows, *((t, None) for t in foreign)], "text string, lang string")
    kept = corpus_pipeline.in_known_language(spark, table, "")
    assert sorted(r.text for r in kept.collect()) == sorted(t for t, _ in rows)


def test_toxic_words_are_found_with_their_places(spark, empty):
    rnd = random.Random(6)
    # "grunk..." stands for an insult with changing endings.
    rows, labels = [], []
    for i in range(400):
        found = words(rnd, 40).split()
        if i % 4 == 0:
            for _ in range(2):
                found[rnd.randrange(40)] = "grunk" + rnd.choice(["a", "est", "ob", "eed"])
        rows.append((i, " ".join(found)))
        labels.append((i, int(i % 4 == 0)))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    tagger = toxicity.learn_toxicity(documents, marks.where("doc_id < 300"))
    asked = documents.where("doc_id >= 300").union(spark.createDataFrame([(-1, None), (-3, "")], "a long, b string"))
    for r in asked.select("*", toxicity.toxicity_of("text", tagger).alias("t")).collect():
        assert (r.t.score >= 0.5) == (r.doc_id % 4 == 0)
        assert all(r.text[s.start : s.end].startswith("grunk") for s in r.t.spans)
    clean = toxicity.learn_toxicity(documents, empty.selectExpr("doc_id", "1 as toxic"))
    assert clean.weights == {}


def test_toxicity_sample_keeps_the_labels_proportions(spark, monkeypatch):
    """Every toxic text holds "mild", but so do half as many clean ones."""
    monkeypatch.setattr(toxicity, "MOST_DOCUMENTS", 200)
    rnd = random.Random(9)
    rows = [(i, f"{words(rnd, 12)} grunk mild {words(rnd, 5)}", 1) for i in range(200)]
    rows += [(i, f"{words(rnd, 17)} {'mild' if i % 20 == 0 else ''}", 0) for i in range(200, 2200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tagger = toxicity.learn_toxicity(table.drop("toxic"), table.drop("text"))
    assert "grunk" in tagger.weights and "mild" not in tagger.weights
    scored = table.select("toxic", toxicity.toxicity_of("text", tagger)["score"].alias("score"))
    assert scored.where("(score >= 0.5) != (toxic = 1)").isEmpty()


def test_logistic_counts_weights_as_repeated_points():
    x, y, weight = np.array([0.0, 1, 2, 3]), np.array([0.0, 1, 0, 1]), np.array([9, 1, 4, 2])
    repeated = toxicity.logistic(np.repeat(x, weight), np.repeat(y, weight), np.ones(16))
    assert toxicity.logistic(x, y, weight) == pytest.approx(repeated)


def test_marginals_against_all_taggings():
    rnd = np.random.default_rng(1)
    emissions, transitions = rnd.normal(size=7), rnd.normal(size=(2, 2))
    starts = np.array([0, 4, 5])
    toxic, joint = toxicity.marginals(emissions, starts, transitions)
    for begin, end in ((0, 4), (4, 5), (5, 7)):
        weights = {}
        for tags in np.ndindex(*[2] * (end - begin)):
            score = emissions[begin:end] @ np.array(tags)
            weights[tags] = np.exp(score + sum(transitions[a, b] for a, b in zip(tags, tags[1:])))
        for t in range(begin, end):
            share = sum(w for tags, w in weights.items() if tags[t - begin]) / sum(weights.values())
            assert toxic[t] == pytest.approx(share)
    assert joint.sum() == pytest.approx(4)
