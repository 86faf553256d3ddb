"""Bloom filters as small tables, tested by Spark without moving the rows.

A filter is a table of 64-bit words and the bits set in them.  A key sets
``BITS_SET`` bits of one word, so testing a row needs one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_SET = 4
#: The bound on a filter's words, which keeps its broadcast under about 200 MB.
#: Beyond four times as many keys, false positives grow; results stay exact
#: where the caller checks what passes.
MOST_WORDS = 1 << 22


def words_for(keys: int) -> int:
    """Words for a filter over so many keys: 16 bits a key, up to the bound."""
    return min(MOST_WORDS, max(1, keys // 4))


def _word(key: Column, words: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(words))


def _bits(key: Column) -> list[Column]:
    other = F.xxhash64(key, F.lit(1))
    return [F.shiftrightunsigned(other, 6 * i).bitwiseAND(63).cast("int") for i in range(BITS_SET)]


def _one_at(bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def bloom_filter(keys: DataFrame, key: str, words: int, rows: int = 1) -> DataFrame:
    """``word``, ``mask``: the bits that at least so many ``rows`` set."""
    return (
        keys.select(
            _word(F.col(key), words).alias("word"),
            F.explode(F.array_distinct(F.array(*_bits(F.col(key))))).alias("bit"),
        )
        .groupBy("word", "bit")
        .count()
        .where(F.col("count") >= rows)
        .groupBy("word")
        .agg(F.bit_or(_one_at(F.col("bit"))).alias("mask"))
    )


def mark_possible(df: DataFrame, key: Column, filter_: DataFrame, words: int, name: str) -> DataFrame:
    """Adds ``name``: whether the filter has all bits of ``key``."""
    needed = F.lit(0).cast("long")
    for bit in _bits(key):
        needed = needed.bitwiseOR(_one_at(bit))
    masks = filter_.select(F.struct("word", "mask").alias("_filter"))
    found = F.coalesce(F.col("_filter.mask").bitwiseAND(needed) == needed, F.lit(False))
    return df.join(
        F.broadcast(masks), _word(key, words) == F.col("_filter.word"), "left"
    ).select(*(F.col(f"`{c}`") for c in df.columns), found.alias(name))
