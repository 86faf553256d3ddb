"""Properties over generated events: decoding undoes encoding, and routing
splits the input exactly."""

from __future__ import annotations

from helpers import bag, rows_of
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from rules import EVENT_FIELDS, f32

from trailmark.operators import events
from trailmark.schema import EVENT_SCHEMA

text = st.one_of(st.none(), st.text(max_size=12), st.sampled_from(["", " ", "search", "Search", "ad ", "../x", "007"]))
coordinate = st.one_of(st.none(), st.floats(allow_nan=False, allow_infinity=False, width=32))
event = st.tuples(*[coordinate if f in ("latitude", "longitude") else text for f in EVENT_FIELDS])
# Fixed examples, so that every run checks the same cases.
slow = settings(
    max_examples=8,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    derandomize=True,
    database=None,
    phases=[Phase.generate],  # shrinking a failure would run thousands of Spark jobs
)


@slow
@given(st.lists(event, max_size=40))
def test_routed_and_unroutable_make_the_input(spark, rows):
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    routed = bag(rows_of(events.routed_events(df)))
    unrouted = bag(rows_of(events.unroutable_events(df)))
    assert routed + unrouted == bag(rows_of(df))
    assert all(r[5] not in (None, "") for r in routed)


keys = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), min_size=1, max_size=6)
values = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=8)


@slow
@given(st.lists(st.dictionaries(keys, values, min_size=1, max_size=5), min_size=1, max_size=20))
def test_pixel_query_strings_round_trip(spark, maps):
    import json
    from urllib.parse import urlencode

    from trailmark.operators import collector

    rows = [(i, "GET", "/pixel", urlencode(m), None) for i, m in enumerate(maps)]
    requests = spark.createDataFrame(rows, "request_id long, method string, path string, query string, body binary")
    got = {r["request_id"]: json.loads(r["payload"]) for r in collector.pixel_payloads(requests).collect()}
    assert got == dict(enumerate(maps))


# Made-up lines of raw files: numbers in all spellings, arrays of anything, odd spacing.
number = st.sampled_from(["0", "-0", "1.10", "1e5", "5E-3", "007", "-2.50", "12345678901234567890.12345678901234567890"])
string = st.sampled_from(['"ad"', '"1.10"', '"a\\\\"', '"\\u00e9 \\"5.0\\", 1.0"', '"{\\"type\\":\\"ad\\"}"', '""'])
scalar = st.one_of(number, string, st.sampled_from(["null", "true"]))
inner = st.one_of(scalar, st.lists(scalar, max_size=3).map(lambda v: f"[{','.join(v)}]"), scalar.map(lambda v: f'{{"k":{v}}}'))
member = st.tuples(st.sampled_from(["type", "productId", "latitude", "other"]), st.sampled_from([":", " : "]), inner)
record = st.lists(member, max_size=4).map(lambda m: "{" + ",".join(f'"{k}"{c}{v}' for k, c, v in m) + "}")
line = st.one_of(record, inner, st.lists(st.one_of(record, inner), max_size=4).map(lambda v: f" [{', '.join(v)}]"))


# CSV exports are read line by line, so fields cannot hold line breaks; the
# CSV parser also drops NUL characters.
csv_text = st.one_of(
    st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",), blacklist_characters="\r\n\x00"), max_size=12)
)
csv_event = st.tuples(*[coordinate if f in ("latitude", "longitude") else csv_text for f in EVENT_FIELDS])


@slow
@given(st.lists(csv_event, max_size=30))
def test_csv_export_round_trip(spark, tmp_path_factory, rows):
    from trailmark.sources import events as event_files

    folder = str(tmp_path_factory.mktemp("csv"))
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    event_files.write_events_csv(df, f"{folder}/out")
    back = rows_of(event_files.read_events_csv(spark, f"{folder}/out"), EVENT_FIELDS)
    want = [tuple(None if v == "" else (f32(v) if isinstance(v, float) else v) for v in r) for r in rows]
    assert bag(back) == bag(want)


json_value = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(10**6), max_value=10**6),
    st.text(max_size=8),
    st.sampled_from(["1.5", "-0.25", "north", ""]),
    st.lists(st.integers(0, 9), max_size=2),
)
coordinate_value = st.one_of(json_value, st.floats(allow_nan=False, allow_infinity=False, width=32))
member = st.one_of(
    st.tuples(st.sampled_from([f for f in EVENT_FIELDS if f not in ("latitude", "longitude")] + ["SID", "other"]), json_value),
    st.tuples(st.sampled_from(["latitude", "longitude"]), coordinate_value),
)


def _payload(members, pretty) -> bytes:
    import json

    body = ", ".join(f"{json.dumps(k)}: {json.dumps(v)}" for k, v in members)
    return ("{\r\n " + body + "\r\n}" if pretty else "{" + body + "}").encode("utf-8")
