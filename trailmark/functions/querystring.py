"""Tracking-pixel query strings as JSON objects of strings.

Rules: split on '&'; drop empty pairs and pairs holding ';' or a '%' that is
not followed by two hex digits; split each pair at its first '='; a bare key
gets ""; '+' is a space and %XX a UTF-8 byte; the first kept pair of a key
wins; keys are sorted.  A query with no kept pair yields null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pair is dropped when it holds a ';' or a malformed percent escape.
REJECTED_PAIR = r";|%(?![0-9A-Fa-f]{2})"


def kept_pairs(query: Column) -> Column:
    """The raw pairs of a query string that survive the dropping rules."""
    return F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(REJECTED_PAIR))


_MEMBERS = "array<struct<k:string,v:string>>"


def query_string_members(query: Column | str) -> Column:
    """Array of (k, v) structs, decoded, first value per key, keys ascending.

    Pairs are decoded once, sorted by (key, position) with the natural
    ordering, and one pass keeps the first entry of each key.
    """
    q = F.col(query) if isinstance(query, str) else query

    def decode(p: Column, i: Column) -> Column:
        parts = F.split(p, "=", 2)
        return F.struct(
            F.try_url_decode(F.element_at(parts, 1)).alias("k"),
            i.alias("i"),
            F.try_url_decode(F.coalesce(F.try_element_at(parts, F.lit(2)), F.lit(""))).alias("v"),
        )

    ordered = F.sort_array(F.transform(kept_pairs(q), decode))

    def keep_first(acc: Column, m: Column) -> Column:
        new_key = (F.size(acc) == 0) | (F.try_element_at(acc, F.lit(-1))["k"] != m["k"])
        entry = F.array(F.struct(m["k"].alias("k"), m["v"].alias("v")))
        return F.when(new_key, F.concat(acc, entry)).otherwise(acc)

    return F.aggregate(ordered, F.array().cast(_MEMBERS), keep_first)


def query_string_payload(query: Column | str) -> Column:
    """JSON object text of the query's members, or null when none is kept."""
    return F.nullif(F.to_json(F.map_from_entries(query_string_members(query))), F.lit("{}"))


def has_kept_pair(query: Column | str) -> Column:
    """Whether a query string keeps at least one pair (false for null)."""
    q = F.col(query) if isinstance(query, str) else query
    return F.coalesce(F.size(kept_pairs(q)) > 0, F.lit(False))
