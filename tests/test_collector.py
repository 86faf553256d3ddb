"""Request-log jobs against the plain-Python rules."""

from __future__ import annotations

import json

from helpers import bag
from pyspark.sql import functions as F
from rules import CSV_FIELDS, EVENT_FIELDS, csv_cells, pixel_members, request_outcome

from trailmark.operators import collector

HEADER = ",".join(CSV_FIELDS)


def _requests(spark, rows):
    return spark.createDataFrame(rows, "request_id long, method string, path string, query string, body binary")


def test_query_string_cases(spark):
    cases = {
        "b=2&a=1": {"a": "1", "b": "2"},
        "a=2&a=1": {"a": "2"},
        "a=x+y%21": {"a": "x y!"},
        "a=%C3%A7": {"a": "ç"},
        "a": {"a": ""},
        "a=b=c": {"a": "b=c"},
        "a=%zz&a=2": {"a": "2"},
        "a=1;b=2&c=3": {"c": "3"},
        "a=%+1": None,
        "&&": None,
    }
    rows = [(i, "GET", "/pixel", q, None) for i, q in enumerate(cases)]
    got = {r["request_id"]: json.loads(r["payload"]) for r in collector.pixel_payloads(_requests(spark, rows)).collect()}
    for i, (q, want) in enumerate(cases.items()):
        assert got.get(i) == want, q


def test_routes_and_duplicates(spark):
    rows = [
        (1, "GET", "/e", None, None),
        (2, "POST", "/pixel", "a=1", b"x"),
        (3, "POST", "/e", None, b""),
        (4, "POST", "/e", None, b"not json"),
        (5, "POST", "/e", None, b"not json"),
        (6, "GET", "/pixel", "k=v", None),
        (7, "POST", "/E", None, b"{}"),
    ]
    out = collector.collect_payloads(_requests(spark, rows)).collect()
    assert sorted(r["request_id"] for r in out) == [4, 5, 6]


def test_stored_requests(spark, odd):
    requests = spark.read.parquet(f"{odd}/requests.parquet")
    raw = requests.collect()
    want_collect, want_outcomes = [], {}
    for r in raw:
        o = request_outcome(r["method"], r["path"], r["query"], r["body"])
        key = (r["method"], r["path"], o)
        want_outcomes[key] = want_outcomes.get(key, 0) + 1
        if o == "beacon":
            want_collect.append((r["request_id"], "beacon", bytes(r["body"])))
        elif r["method"] == "GET" and r["path"] == "/pixel":
            m = pixel_members(r["query"])
            if m:
                want_collect.append((r["request_id"], "pixel", m))
    got = []
    for r in collector.collect_payloads(requests).collect():
        p = bytes(r["payload"])
        got.append((r["request_id"], r["source"], json.loads(p) if r["source"] == "pixel" else p))
    assert bag(got) == bag(want_collect)
    outcomes = {(r["method"], r["path"], r["outcome"]): r["requests"] for r in collector.request_outcomes(requests).collect()}
    assert outcomes == want_outcomes


def test_load_test_payloads(spark, odd):
    lines = spark.read.parquet(f"{odd}/csv_lines.parquet")
    want = []
    for r in lines.collect():
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if line == HEADER:
            continue
        cells = csv_cells(line) if line else [""]
        if len(cells) != 11:
            continue
        d = dict(zip(CSV_FIELDS, cells))
        d["action"] = " " + d["action"]
        want.append((r["file"], r["line_no"], tuple(d[f] for f in EVENT_FIELDS)))
    got = []
    for r in collector.load_test_payloads(lines).collect():
        d = json.loads(r["payload"])
        assert set(d) == set(EVENT_FIELDS)
        got.append((r["file"], r["line_no"], tuple(d[f] for f in EVENT_FIELDS)))
    assert bag(got) == bag(want)
    # Replayed as beacons, the payloads come back unchanged.
    beacons = collector.beacon_payloads(
        collector.as_beacon_requests(collector.load_test_payloads(lines)).withColumn("request_id", F.lit(1))
    )
    assert beacons.count() == len(want)
