"""Balanced shards that keep linked documents together.

Documents with the same text are linked.  Every document starts in a shard
chosen by its id.  Then linked documents move to the shard where most of their
group is (label propagation; in a group all are linked to each other, so one
round settles it).  If that shard is full, the whole group moves to the emptiest
one.  Only a group for which no shard has room is divided, among as few shards
as possible.  Documents without links fill up what is left, so that the shards'
row counts differ by one at most.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.llm.numbering import number_rows
from trailmark.workspace import Scratch, materialize

#: Groups larger than this part of a shard are placed one by one, the others in
#: this many lots for each shard they start from.
LOTS = 1024


def balanced_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """Puts every document in one of ``shards`` shards.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``linked`` (another document has the same text), ``shard`` and ``slot``, the
    document's place in its shard, from 0 without gaps.  A null text counts as
    empty.  Repeated rows and null ids are placed like any other row.  Other
    columns are ignored.
    """
    spark = documents.sparkSession
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    with Scratch(spark) as scratch:
        rows = scratch.table(
            documents.select(
                "doc_id",
                (F.octet_length(text) + 1).cast("long").alias("size"),
                F.crc32(text).alias("text_crc32"),
                F.xxhash64(text, F.octet_length(text)).alias("link"),
                F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("home"),
            ),
            "sized",
        )
        count = rows.count()
        quota = [count // shards + (s < count % shards) for s in range(shards)]
        draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 20)) / float(1 << 20)
        to = F.filter("parts", lambda part: part["upto"] > F.col("draw"))
        placed = scratch.table(
            rows.join(_propagate(scratch, rows, quota), ["link", "home"], "left")
            .withColumn("draw", draw)
            .select(
                "doc_id",
                "size",
                "text_crc32",
                F.col("parts").isNotNull().alias("linked"),
                F.coalesce(F.get(to, F.lit(0))["shard"], "home").alias("shard"),
                # What leaves an overfull shard last.
                F.when(F.size("parts") == 1, 0).when(F.size("parts") > 1, 1).otherwise(2).alias("ties"),
            ),
            "placed",
        )
        return materialize(_level(scratch, placed, count, quota), "shards")


def _propagate(scratch: Scratch, rows: DataFrame, quota: list[int]) -> DataFrame:
    """``link``, ``home``, ``parts``: where the documents of each group go.

    There is a row for each shard that a group starts from, so that a very large
    group can be looked up by many tasks.
    """
    group = Window.partitionBy("link")
    most = F.struct("n", F.xxhash64("link", "home"))  # the hash breaks ties
    alone = F.col("all") > max(quota) // LOTS
    units = scratch.table(
        rows.groupBy("link", "home")
        .agg(F.count("*").alias("n"))
        .withColumns({"all": F.sum("n").over(group), "favourite": F.max_by("home", most).over(group)})
        .where("all > 1")
        .withColumn("lot", F.when(alone, F.col("link")).otherwise(F.pmod("link", F.lit(LOTS))))
        .withColumn("alone", alone),
        "units",
    )
    key = ["favourite", "alone", "lot"]
    lots = units.groupBy(*key).agg(F.sum("n").alias("n")).collect()
    parts = pack([(r["n"], r["favourite"], r["alone"]) for r in lots], quota)
    part = pa.struct([("upto", pa.float64()), ("shard", pa.int32())])
    columns = {
        "favourite": pa.array([r["favourite"] for r in lots], pa.int32()),
        "alone": pa.array([r["alone"] for r in lots], pa.bool_()),
        "lot": pa.array([r["lot"] for r in lots], pa.int64()),
        "parts": pa.array(
            [[{"upto": upto, "shard": shard} for upto, shard in p] for p in parts], pa.list_(part)
        ),
    }
    found = rows.sparkSession.createDataFrame(pa.table(columns))
    return units.join(F.broadcast(found), key).select("link", "home", "parts")


def pack(lots: list[tuple[int, int, bool]], quota: list[int]) -> list[list[tuple[float, int]]]:
    """Shards for lots of (rows, favourite shard, whether it is a single group).

    Each lot gets a list of (``upto``, shard), where ``upto`` is the share of its
    rows in this and the earlier shards.  Larger lots choose first.
    """
    free, parts = list(quota), [[] for _ in lots]
    waiting = [(-n, i) for i, (n, _, _) in enumerate(lots)]
    heapq.heapify(waiting)
    while waiting:
        n, i = heapq.heappop(waiting)
        n, (rows, favourite, alone) = -n, lots[i]
        shard = favourite
        if free[shard] < n:
            shard = max(range(len(free)), key=free.__getitem__)
        # What a lot of small groups has too much is left to the levelling.
        here = min(n, free[shard]) if alone and free[shard] > 0 else n
        free[shard] -= here
        before = parts[i][-1][0] if parts[i] else 0.0
        parts[i].append((before + here / rows if here < n else 1.0, shard))
        if here < n:
            heapq.heappush(waiting, (here - n, i))
    return parts


def _level(scratch: Scratch, placed: DataFrame, count: int, quota: list[int]) -> DataFrame:
    """Moves what exceeds each shard's quota: documents without links first, then
    those of groups that are divided anyway."""
    order = ["doc_id", "text_crc32", "size"]
    ranked = scratch.table(
        number_rows(placed, "shard", F.col("ties"), order, count, "slot"), "ranked"
    )
    held = {r["shard"]: r["n"] for r in ranked.groupBy("shard").agg(F.count("*").alias("n")).collect()}
    quotas = F.array(*map(F.lit, quota))
    over = F.col("slot") >= F.get(quotas, F.col("shard"))
    spare = scratch.table(ranked.where(over).drop("slot"), "spare")
    spare = number_rows(spare.withColumn("one", F.lit(0)), "one", F.lit(0), order, count, "place")
    # The open places of all shards in a row; each is a range of `place`.
    to, slot, begin = F.lit(None).cast("int"), F.lit(None).cast("long"), 0
    for s in range(len(quota)):
        free = quota[s] - held.get(s, 0)
        if free > 0:
            here = (F.col("place") >= begin) & (F.col("place") < begin + free)
            to = F.when(here, s).otherwise(to)
            slot = F.when(here, F.col("place") - begin + held.get(s, 0)).otherwise(slot)
            begin += free
    columns = ["doc_id", "size", "text_crc32", "linked"]
    moved = spare.select(*columns, to.alias("shard"), slot.cast("long").alias("slot"))
    stayed = ranked.where(~over).select(*columns, "shard", F.col("slot").cast("long").alias("slot"))
    return stayed.unionByName(moved)
