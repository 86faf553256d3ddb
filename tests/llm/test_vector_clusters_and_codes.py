"""Clusters and codes of vectors, against comparing every vector with every centre."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailmark.llm import vector_blocks
from trailmark.llm.block_tables import BlockTables
from trailmark.llm.centroids import Neighbours, Remembered, cluster_vectors
from trailmark.llm.queries import clustered_vectors, vector_codes_by_label
from trailmark.llm.vector_codes import compress_vectors


def floor_means(rows, groups, centres):
    """Each group's mean, rounded down; empty groups keep their centre."""
    new = centres.copy()
    for j in range(len(centres)):
        if (groups == j).any():
            new[j] = rows[groups == j].sum(axis=0) // (groups == j).sum()
    return new


def all_distances(rows, centres):
    return ((rows[:, None] - centres[None]) ** 2).sum(axis=2)


def lloyd(rows, centres, rounds):
    for _ in range(rounds):
        centres = floor_means(rows, all_distances(rows, centres).argmin(axis=1), centres)
    distances = all_distances(rows, centres)
    return centres, distances.argmin(axis=1), distances.min(axis=1)


def expected_clusters(rows, clusters, rounds, scale, seed):
    """``rows`` are (id, vector); the plain algorithm."""
    whole = {(i, tuple(math.floor(x * scale) for x in v)): 0 for i, v in rows}
    order = sorted(whole, key=lambda r: (hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[0], r[1]))
    every = sorted((i, tuple(math.floor(x * scale) for x in v)) for i, v in rows)
    by_seed = [r for r in order for _ in range(every.count(r))]
    matrix = np.array([v for _, v in every])
    centres, nearest, distance = lloyd(matrix, np.array([v for _, v in by_seed[:clusters]]), rounds)
    return sorted(zip([i for i, _ in every], nearest.tolist(), distance.tolist(), strict=True)), centres


@pytest.mark.parametrize(("clusters", "spread"), [(1, 50), (2, 3), (7, 2), (12, 1000)])
def test_clusters_equal_full_comparison(spark, clusters, spread):
    random = np.random.default_rng(clusters)
    rows = [(i, (random.integers(-spread, spread, 5) / 4).tolist()) for i in range(300)]
    rows += rows[:40]  # repeated rows count twice
    table = spark.createDataFrame(rows, "id long, vector array<double>").repartition(5)
    found, centres = cluster_vectors(table.withColumn("cluster", F.lit("x")), clusters, rounds=6, scale=4, seed=1)
    expected, expected_centres = expected_clusters(rows, clusters, 6, 4, 1)
    assert sorted(map(tuple, found.collect())) == expected
    assert centres.tolist() == expected_centres.tolist()


def test_bounds_spare_comparisons_without_changing_them():
    random = np.random.default_rng(5)
    middles = random.integers(-900, 900, (20, 8))
    rows = middles[random.integers(0, 20, 3000)] + random.integers(-40, 40, (3000, 8))
    known, centres, before = Remembered.nothing(len(rows)), rows[:20].copy(), None
    for _ in range(8):
        Neighbours(centres, before).assign(rows, known)
        assert (known.nearest == all_distances(rows, centres).argmin(axis=1)).all()
        before, centres = centres, floor_means(rows, known.nearest, centres)


def test_unusable_and_short_vectors(spark):
    rows = [(1, None), (2, [1.0, None]), (3, [math.nan, 1.0]), (4, [math.inf, 0.0]), (5, [2.0, 3.0]), (6, [2.0]), (7, [])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    found, _ = cluster_vectors(table, 2, scale=1)
    assert {r.id for r in found.collect()} == {5, 6, 7}
    found, _ = cluster_vectors(table, 2, scale=1, width=2)
    assert [tuple(r) for r in found.collect()] == [(5, 0, 0)]
    coded, _ = compress_vectors(table, parts=2, entries=3, scale=1)
    assert {(r.id, r.error) for r in coded.collect()} == {(5, 0), (6, 0), (7, 0)}
    none = table.where("id < 0")
    assert cluster_vectors(none, 3)[0].collect() == [] and compress_vectors(none)[0].collect() == []


def test_components_too_large_for_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e17]), (2, [0.0])], "id long, vector array<double>")
    with pytest.raises(ValueError, match="too long"):
        cluster_vectors(table, 2)


@pytest.mark.parametrize("spread", [2, 400])
def test_codes_equal_full_comparison(spark, spread):
    random = np.random.default_rng(spread)
    rows = [(i, random.integers(-spread, spread, 6).astype(float).tolist(), f"n{i % 3}") for i in range(400)]
    rows += rows[:30]
    table = spark.createDataFrame(rows, "id long, vector array<double>, code string").withColumn("kept", F.col("code"))
    found, books = compress_vectors(table.repartition(4), parts=3, entries=5, rounds=4, scale=1)
    rows.sort()
    matrix = np.array([v for _, v, _ in rows]).astype(int)
    codes, errors = [], 0
    for part in range(3):
        own = matrix[:, part * 2 : part * 2 + 2]
        entries, nearest, distance = lloyd(own, own[:5].copy(), 4)
        assert books[part].tolist() == entries.tolist()
        codes.append(nearest)
        errors = errors + distance
    expected = [
        (i, kept, "".join(f"{c[at]:02x}" for c in codes), int(errors[at])) for at, (i, _, kept) in enumerate(rows)
    ]
    assert sorted((r.id, r.kept, r.code, r.error) for r in found.collect()) == sorted(expected)


def test_blocks_stay_in_place_between_rounds(spark):
    size = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(size)
    spark.conf.set(size, "-1")  # as for tables that are too large to broadcast
    rows = spark.range(100).select("id", F.array(F.col("id").cast("double")).alias("vector"))
    with BlockTables(spark, 3) as tables:
        blocks, _ = vector_blocks.pack_vectors(rows, 1, tables, 1, 100.0)
        state = tables.keep(blocks.select("block", F.lit(0).alias("state")), "state")
        plan = vector_blocks.with_state(blocks, state)._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(size, before)
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def test_stored_vectors(spark, odd):
    """The stored table, with null vectors, repeated ids and null labels."""
    stored = spark.read.parquet(f"{odd}/embeddings.parquet").collect()
    usable = [r for r in stored if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected, centres = expected_clusters([(r.vec_id, r.embedding) for r in usable], 8, 10, 1024, 3)
    tight = {c: sum(d for _, of, d in expected if of == c) for _, c, _ in expected}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    found = sorted(map(tuple, clustered_vectors(spark, odd).collect()))
    assert found == [(i, c, d, tight[c], sum(tight.values()), digests[c]) for i, c, d in expected]

    coded = vector_codes_by_label(spark, odd).collect()
    assert len(coded) == len(usable) and len({r.codebooks_sha256 for r in coded}) == 1
    labels = {r.vec_id: r.label for r in usable}
    for r in coded:
        assert r.label_error == sum(o.error for o in coded if labels[o.vec_id] == labels[r.vec_id])
        assert len(r.code) == 16
