"""Session, product and traffic reports against brute force in Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from helpers import bag
from rules import EVENT_FIELDS, event_time, fold_query

from trailmark.operators import models, products, sessions, traffic
from trailmark.operators.events import routed_events
from trailmark.schema import EVENT_SCHEMA

HOT = "hot-session"


def _event(**fields):
    return tuple(fields.get(f) for f in EVENT_FIELDS)


def _synthetic(seed=3, n=3000):
    """Made-up events: one session holds a third of the rows; gaps of exactly
    30 minutes, duplicate rows and null fields are mixed in."""
    rnd = random.Random(seed)
    base = datetime(2024, 11, 8, tzinfo=timezone.utc)
    rows = []
    for i in range(n):
        sid = HOT if i % 3 == 0 else f"s{rnd.randrange(60)}"
        if rnd.random() < 0.02:
            sid = None
        t = base + timedelta(minutes=rnd.choice([0, 10, 29, 30, 31, 45, 60, 300]) * rnd.randrange(40), seconds=rnd.randrange(3))
        ts = t.strftime("%Y-%m-%dT%H:%M:%S.%f") if rnd.random() < 0.9 else rnd.choice(["junk", None, t.strftime("%Y-%m-%dT%H:%M:%SZ")])
        rows.append(
            _event(
                sid=sid,
                timestamp=ts,
                type=rnd.choice(["search", "component", "ad", "component"]),
                action=rnd.choice(["click", "impression", "impression", " click"]),
                productId=rnd.choice([None, "1", "2", "3", "4", "5", "6", "007", "7"]),
                channel=rnd.choice(["web", "mobile", None]),
                culture=rnd.choice(["en_US", "tr_TR", None]),
                searchQuery=rnd.choice(["Red  Shoes", "red shoes", "ＲＥＤ shoes", "blue", " "]),
            )
        )
        if rnd.random() < 0.05:
            rows.append(rows[-1])
    return rows


def _windows(rows, gap=timedelta(minutes=30)):
    per = defaultdict(list)
    for r in rows:
        d = dict(zip(EVENT_FIELDS, r))
        et = event_time(d["timestamp"])
        if d["sid"] is not None and et is not None:
            per[d["sid"]].append(et)
    out = []
    for sid, times in per.items():
        times.sort()
        start = prev = times[0]
        count = 1
        for t in times[1:]:
            if t - prev >= gap:
                out.append((sid, start, prev + gap, count))
                start, count = t, 0
            count += 1
            prev = t
        out.append((sid, start, prev + gap, count))
    return out


def test_session_windows_brute_force(spark):
    rows = _synthetic()
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    got = [(r["sid"], r["window_start"], r["window_end"], r["events"]) for r in sessions.session_windows(df).collect()]
    assert bag(got) == bag(_windows(rows))


def _ordered_products(rows):
    per = defaultdict(list)
    for r in rows:
        d = dict(zip(EVENT_FIELDS, r))
        et = event_time(d["timestamp"])
        if d["sid"] is not None and et is not None and d["productId"] is not None:
            per[d["sid"]].append((et, d["productId"]))
    return {sid: [p for _, p in sorted(v)] for sid, v in per.items()}


def test_paths_and_transitions_brute_force(spark):
    rows = _synthetic(seed=5)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    paths = _ordered_products(rows)
    got_paths = {r["sid"]: list(r["products"]) for r in sessions.session_product_paths(df).collect()}
    assert got_paths == paths
    counts, sids = Counter(), defaultdict(set)
    for sid, ps in paths.items():
        for a, b in zip(ps, ps[1:]):
            counts[(a, b)] += 1
            sids[(a, b)].add(sid)
    got = {(r["from_product"], r["to_product"]): (r["transitions"], r["sessions"]) for r in sessions.product_transitions(df).collect()}
    assert got == {k: (v, len(sids[k])) for k, v in counts.items()}


def test_co_occurrence_brute_force(spark):
    rnd = random.Random(11)
    rows = []
    for s in range(40):
        for _ in range(rnd.randrange(1, 6)):
            rows.append(_event(sid=f"s{s}", type="component", productId=str(rnd.randrange(12))))
    for heavy in range(6):
        for p in range(12):
            rows.append(_event(sid=f"heavy{heavy}", type="ad", productId=str(p)))
    rows.append(_event(sid="s1", type=None, productId="1"))
    rows.append(_event(sid="s1", type="ad", productId=""))
    df = routed_events(spark.createDataFrame(rows, EVENT_SCHEMA))
    touch = defaultdict(set)
    for r in rows:
        d = dict(zip(EVENT_FIELDS, r))
        if d["type"] not in (None, "") and d["sid"] is not None and d["productId"] not in (None, ""):
            touch[d["sid"]].add(d["productId"])
    pairs = Counter()
    for ps in touch.values():
        for a in ps:
            for b in ps:
                if a < b:
                    pairs[(a, b)] += 1
    want = {k: v for k, v in pairs.items() if v >= 5}
    for min_sessions in (5,):
        got = {(r["product_a"], r["product_b"]): r["sessions"] for r in products.product_co_occurrence(df, min_sessions).collect()}
        assert got == want


def test_co_occurrence_of_equally_large_sessions(spark, monkeypatch):
    monkeypatch.setattr(products, "SESSION_BLOCK", 7)
    rows = [
        tuple({"sid": f"s{s}", "type": "ad", "productId": f"p{p}"}.get(f) for f in EVENT_FIELDS)
        for s in range(10)
        for p in range(s, s + 30)
    ]
    touched = [set(range(s, s + 30)) for s in range(10)]
    want = {}
    for a in range(39):
        for b in range(a + 1, 39):
            shared = sum(a in t and b in t for t in touched)
            if shared >= 5:
                want[tuple(sorted((f"p{a}", f"p{b}")))] = shared
    found = products.product_co_occurrence(spark.createDataFrame(rows, EVENT_SCHEMA)).collect()
    assert {(r["product_a"], r["product_b"]): r["sessions"] for r in found} == want
    assert len(found) == len(want)


@pytest.mark.parametrize(("top_n", "min_sessions"), [(10, 5), (3, 1), (2, 12)])
def test_recommendations_brute_force(spark, top_n, min_sessions):
    rows = _synthetic(seed=9)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    pairs = {
        (r["product_a"], r["product_b"]): r["sessions"]
        for r in products.product_co_occurrence(routed_events(df), min_sessions).collect()
    }
    touch = defaultdict(set)
    for r in rows:
        d = dict(zip(EVENT_FIELDS, r))
        if d["type"] not in (None, "") and d["sid"] is not None and d["productId"] not in (None, ""):
            touch[d["sid"]].add(d["productId"])
    touches = Counter(p for ps in touch.values() for p in ps)
    popular = sorted(touches, key=lambda p: (-touches[p], p))
    want = {}
    for sid, ps in touch.items():
        score = {}
        for (a, b), s in pairs.items():
            for own, other in ((a, b), (b, a)):
                if own in ps and other not in ps:
                    score[other] = min(score.get(other, (0, "")), (-s, own))
        best = [(p, -s, own) for p, (s, own) in sorted(score.items(), key=lambda kv: (kv[1][0], kv[0]))]
        best = best or [(p, 0, None) for p in popular if p not in ps]
        for rank, row in enumerate(best[:top_n], 1):
            want[(sid, rank)] = row
    found = products.recommend_products(df, top_n, min_sessions).collect()
    got = {(r["sid"], r["rank"]): (r["productId"], r["score"], r["because_of"]) for r in found}
    assert got == want and len(found) == len(want)


def test_search_folding_and_top_queries(spark):
    rows = _synthetic(seed=13)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    counts, sids = Counter(), defaultdict(set)
    for r in rows:
        d = dict(zip(EVENT_FIELDS, r))
        if d["type"] == "search" and d["searchQuery"] is not None:
            q = fold_query(d["searchQuery"])
            if q:
                counts[(d["culture"], q)] += 1
                if d["sid"] is not None:
                    sids[(d["culture"], q)].add(d["sid"])
    got = {(r["culture"], r["query"]): (r["searches"], r["sessions"]) for r in traffic.top_search_queries(df).collect()}
    assert got == {k: (v, len(sids[k])) for k, v in counts.items()}
    assert fold_query("ＲＥＤ  Shoes ") == "red shoes"


def test_sketches_stay_within_bounds(spark):
    rows = _synthetic(seed=17, n=4000)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    routed = [dict(zip(EVENT_FIELDS, r)) for r in rows]
    routed = [d for d in routed if d["type"] not in (None, "")]
    per_type = defaultdict(set)
    for d in routed:
        if d["sid"] is not None:
            per_type[d["type"]].add(d["sid"])
    for r in traffic.approx_distinct_sessions_by_type(df).collect():
        exact = len(per_type[r["type"]])
        assert abs(r["sessions_estimate"] - exact) <= 0.05 * exact
    counts = Counter(d["productId"] for d in routed if d["productId"] is not None)
    top = traffic.approx_top_products(df).collect()
    c20 = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    assert len(top) == min(20, len(counts))
    for r in top:
        assert r["events_estimate"] == counts[r["productId"]] and counts[r["productId"]] >= 0.98 * c20
    per_channel = defaultdict(Counter)
    for d in routed:
        if d["sid"] is not None:
            per_channel[d["channel"]][d["sid"]] += 1
    for r in traffic.approx_events_per_session_quantiles(df).collect():
        values = sorted(per_channel[r["channel"]].values())
        n = len(values)
        assert r["sessions"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            import math

            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_segments_follow_rules(spark):
    rows = _synthetic(seed=19)
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    for r in models.segment_sessions(df).collect():
        click = r["clicks"] / r["events"]
        search = r["searches"] / r["events"]
        want = "clicker" if click >= 0.25 else ("searcher" if search >= 0.5 else "browser")
        assert r["segment"] == want
