"""Near copies of documents: MinHash candidates, verified step by step.

Texts become sets of word shingles.  Equal sets are joined first.  Documents
whose MinHash signatures agree in a band meet in a bucket.  First all members of a
bucket are compared with one of them, the one that meets the most documents; that
connects most copies.  Then members that are not yet connected are compared with
each other.  In a crowded bucket, two members are only compared if they share a
shingle that few documents have, or if the shingles that many have would suffice
for a link; so a crowd of texts just under the threshold costs no comparison of all
its pairs, and still no link between components is missed.  A pair's signatures are
compared in batches, and it is given up as soon as the posterior probability of a
link falls below ``MISS``.  What survives is confirmed on the whole shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.llm.bloom import bloom_filter, mark_possible, words_for
from trailmark.llm.components import connected_components
from trailmark.workspace import Scratch, materialize

HASHES = 144
BATCH = 24
#: Buckets with more unconnected members than this count as crowded.
CROWD = 32
#: In at most so many documents of crowded buckets, a shingle counts as rare.
RARE = 48
#: Highest probability that two documents at the threshold share no band.
MISS_BANDS = 1e-4
#: Highest posterior probability of a link at which a pair is given up.
MISS = 1e-7

_random = np.random.default_rng(20)
FACTORS = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1)
SHIFTS = _random.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32)
MIXERS = _random.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def rows_per_band(percent: int) -> int:
    """The most selective band width that keeps misses under ``MISS_BANDS``."""
    fitting = [
        r for r in range(1, 13) if (1 - (percent / 100) ** r) ** (HASHES // r) <= MISS_BANDS
    ]
    return max(fitting, default=1)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's shingles.

    A-Z count as a-z, and words end at ASCII white space.  A text with fewer
    words than a shingle has one, its whole sequence; without words, none.
    """
    found = text.encode().lower().split()
    if len(found) < words:
        whole = [xxhash.xxh3_64_intdigest(b" ".join(found))] if found else []
        return np.array(whole, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    count = len(found) - words + 1
    mixed = np.zeros(count, dtype=np.uint64)
    for i in range(words):
        mixed += hashes[i : i + count] * MIXERS[i]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signature(hashes: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values of a non-empty set."""
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(values), 2048):
        part = FACTORS * values[at : at + 2048]
        part += SHIFTS
        np.minimum(least, part.min(axis=1), out=least)
    return least


def fewest_matches(percent: int) -> list[tuple[int, int]]:
    """After so many compared values, the fewest matches that leave a link's
    posterior probability at ``MISS`` or more (uniform prior)."""
    similarity = np.linspace(0, 1, 2001)
    match = similarity + (1 - similarity) / 256  # the signature keeps one byte
    linked, steps = similarity >= percent / 100, []
    for n in range(BATCH, HASHES + 1, BATCH):
        for m in range(n + 1):
            with np.errstate(divide="ignore", invalid="ignore"):
                weight = m * np.log(match) + np.where(m < n, (n - m) * np.log1p(-match), 0)
            weight = np.exp(weight - weight.max())
            if weight[linked].sum() >= MISS * weight.sum():
                steps.append((n, m))
                break
    return steps


def find_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Links documents whose shingle sets have a Jaccard similarity of at least
    ``percent`` / 100, and returns per document ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id it is connected with, itself included) and
    ``kept`` (it has that id).

    Null, empty and blank texts have no shingles and are linked with nothing.
    Rows with a null ``doc_id`` are returned unlinked and kept.  Rows that
    repeat an id are marked alike.  Other columns are ignored.
    """
    with Scratch(documents.sparkSession) as scratch:
        sketches = materialize(
            documents.select("doc_id", "text").mapInArrow(
                _sketch(words, rows_per_band(percent)),
                "doc_id long, n_shingles long, key binary, signature binary, bands array<long>",
            ),
            "sketches",
        )
        sets = scratch.table(
            sketches.where("n_shingles > 0 and doc_id is not null")
            .groupBy("key")
            .agg(
                F.min("doc_id").alias("node"),
                F.count("*").alias("copies"),
                F.first("n_shingles").alias("n"),
                F.first("signature").alias("signature"),
                F.first("bands").alias("bands"),
            ),
            "sets",
        )
        links = _links(scratch, documents, sets, words, percent)
        components = connected_components(links)
        joined = materialize(
            sets.select("key", "node", "copies")
            .join(components, "node", "left")
            .where("copies > 1 or component is not null")
            .select("key", F.coalesce("component", "node").alias("component")),
            "joined-sets",
        )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "key")
        .join(joined, "key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The documents that ``find_near_copies`` keeps, with all their columns.

    Rows that repeat an id are kept or dropped together.
    """
    dropped = find_near_copies(documents, words, percent).where("not kept").select("doc_id")
    dropped = materialize(dropped.distinct(), "near-copies")
    size = words_for(dropped.count())
    bits = materialize(bloom_filter(dropped, "doc_id", size), "filter")
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    # Only what the filter lets through is shuffled and looked up.
    marked = mark_possible(rows, F.col("doc_id"), bits, size, "possible")
    looked_up = marked.where("possible").join(dropped, "doc_id", "left_anti")
    return marked.where("not possible").select("row.*").unionByName(looked_up.select("row.*"))


def _sketch(words: int, rows: int) -> Callable:
    bands = HASHES // rows

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text in batch["text"]:
                hashes = shingles(text.as_py() or "", words)
                if not len(hashes):
                    out.append((0, None, None, None))
                    continue
                least = signature(hashes)
                mixed = least[: bands * rows].astype(np.uint64) * MIXERS[: bands * rows]
                mixed = mixed.reshape(bands, rows).sum(axis=1, dtype=np.uint64)
                mixed ^= mixed >> np.uint64(31)
                key = xxhash.xxh3_128_digest(hashes.tobytes())
                low = (least & np.uint32(255)).astype(np.uint8).tobytes()
                out.append((len(hashes), key, low, mixed.astype(np.int64)))
            if out:
                count, key, low, band = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"],
                        pa.array(count, pa.int64()),
                        pa.array(key, pa.binary()),
                        pa.array(low, pa.binary()),
                        pa.array(band, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "n_shingles", "key", "signature", "bands"],
                )

    return sketch


def _links(
    scratch: Scratch, documents: DataFrame, sets: DataFrame, words: int, percent: int
) -> DataFrame:
    """Confirmed links (a, b) between sets that connect all that is similar."""
    banded = sets.select("node", "n", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = scratch.table(banded.join(shared, "bucket"), "members")
    nodes = scratch.table(members.select("node").distinct(), "nodes")

    # Only these documents' texts are read again; the filter keeps the others
    # out of the shuffle.
    size = words_for(nodes.count())
    wanted = scratch.table(bloom_filter(nodes, "node", size), "filter")
    again = mark_possible(
        documents.select("doc_id", "text"), F.col("doc_id"), wanted, size, "possible"
    )
    shingled = scratch.table(
        again.where("possible")
        .select("doc_id", "text")
        .mapInArrow(_shingle_sets(words), "node long, shingles array<long>")
        .join(nodes, "node", "left_semi")
        .dropDuplicates(["node"]),
        "shingles",
    )

    # What meets the most others is most likely similar to them.
    met = members.groupBy("node").agg(F.sum("size").alias("met"))
    central = F.max(F.struct("met", (-F.col("node")).alias("order"), "node", "n"))
    centres = members.join(met, "node").groupBy("bucket").agg(central.alias("centre"))
    centres = centres.select("bucket", "centre.node", "centre.n")
    pairs = _meetings(members, centres, "bucket", percent)
    links = _confirmed(scratch, pairs, sets, shingled, percent)

    labels = connected_components(links, turns=2).withColumnRenamed("component", "label")
    labelled = members.drop("size").join(labels, "node", "left")
    labelled = labelled.withColumn("label", F.coalesce("label", "node"))
    # Buckets within one component have nothing more to tell.
    parted = labelled.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("label").alias("least"), F.max("label").alias("most")
    )
    parted = parted.where("least != most").select("bucket", "size")
    rest = scratch.table(labelled.join(parted, "bucket"), "unconnected")
    few, crowd = rest.where(F.col("size") <= CROWD), rest.where(F.col("size") > CROWD)
    apart = (F.col("x.label") != F.col("y.label")) & (F.col("x.node") < F.col("y.node"))
    pairs = _meetings(few, few, "bucket", percent, apart).union(
        _crowded_pairs(scratch, crowd, shingled, percent)
    )
    return links.union(_confirmed(scratch, pairs.distinct(), sets, shingled, percent))


def _meetings(
    left: DataFrame, right: DataFrame, key: str, percent: int, condition: Column | None = None
) -> DataFrame:
    """Distinct pairs a < b of nodes that share a ``key`` and whose sets are not of
    too different sizes to be similar enough."""
    fitting = F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * percent
    fitting &= F.col("x.node") != F.col("y.node")
    if condition is not None:
        fitting &= condition
    return (
        left.alias("x")
        .join(right.alias("y"), (F.col(f"x.{key}") == F.col(f"y.{key}")) & fitting)
        .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
        .distinct()
    )


def _crowded_pairs(
    scratch: Scratch, crowd: DataFrame, shingled: DataFrame, percent: int
) -> DataFrame:
    """Pairs of different components in crowded buckets that can be links.

    Sets x and y that share no rare shingle have at most min(common(x), common(y))
    shingles in common.  They are a link only if (100 + percent) times that is at
    least percent times the sum of their sizes.
    """
    nodes = crowd.select("node", "n", "label").distinct()
    terms = shingled.join(nodes, "node").select(
        "node", "n", "label", F.explode("shingles").alias("shingle")
    )
    terms = scratch.table(terms, "terms")
    holders = terms.groupBy("shingle").agg(F.count("*").alias("holders"))
    rare = scratch.table(terms.join(holders.where(F.col("holders") <= RARE), "shingle"), "rare")
    apart = F.col("x.label") != F.col("y.label")
    held = rare.where("holders > 1")
    once = F.col("x.node") < F.col("y.node")
    sharing = _meetings(held, held, "shingle", percent, apart & once)

    # The largest partner with which the common shingles alone make a link.
    rare_of = rare.groupBy("node").agg(F.count("*").alias("rare"))
    common = F.col("n") - F.coalesce("rare", F.lit(0))
    reach = F.floor(common * (100 + percent) / percent + 1e-6) - F.col("n")
    reaches = nodes.join(rare_of, "node", "left").select("node", reach.alias("reach"))
    smallest = crowd.groupBy("bucket").agg(F.min("n").alias("smallest"))
    reaching = crowd.join(reaches, "node").join(smallest, "bucket").where("reach >= smallest")
    reaching = scratch.table(reaching, "reaching")
    # One side of every pair is outside the bucket's largest component.
    largest = (
        reaching.groupBy("bucket", "label")
        .agg(F.count("*").alias("size"))
        .groupBy("bucket")
        .agg(F.max(F.struct("size", "label")).alias("largest"))
    )
    outside = reaching.join(largest, "bucket").where("label != largest.label")
    within = (F.col("x.n") <= F.col("y.reach")) & (F.col("y.n") <= F.col("x.reach"))
    return sharing.union(_meetings(outside, reaching, "bucket", percent, apart & within))


def _confirmed(
    scratch: Scratch, pairs: DataFrame, sets: DataFrame, shingled: DataFrame, percent: int
) -> DataFrame:
    """The pairs that are links."""

    def with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
        for side in ("a", "b"):
            values = table.select(F.col("node").alias(side), F.col(column).alias(f"{column}_{side}"))
            pairs = pairs.join(values, side)
        return pairs

    likely = with_both(pairs, sets, "signature").mapInArrow(
        _likely(fewest_matches(percent)), "a long, b long"
    )
    common = F.size(F.array_intersect("shingles_a", "shingles_b")).cast("long")
    both = with_both(likely, shingled, "shingles").select(
        "a", "b", common.alias("common"), (F.size("shingles_a") + F.size("shingles_b")).alias("sum")
    )
    linked = F.col("common") * 100 >= (F.col("sum") - F.col("common")) * percent
    return scratch.table(both.where(linked).select("a", "b"), "links")


def _likely(steps: list[tuple[int, int]]) -> Callable:
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch[f"signature_{s}"].to_pylist()), np.uint8)
                for s in ("a", "b")
            )
            a, b = a.reshape(-1, HASHES), b.reshape(-1, HASHES)
            left, matches, done = np.arange(len(a)), np.zeros(len(a), dtype=int), 0
            for n, fewest in steps:
                matches[left] += (a[left, done:n] == b[left, done:n]).sum(axis=1)
                left, done = left[matches[left] >= fewest], n
            yield pa.RecordBatch.from_arrays(
                [batch[side].take(pa.array(left)) for side in ("a", "b")], names=["a", "b"]
            )

    return likely


def _shingle_sets(words: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                found = [shingles(t or "", words).view(np.int64) for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(found, pa.list_(pa.int64()))],
                    names=["node", "shingles"],
                )

    return sets
