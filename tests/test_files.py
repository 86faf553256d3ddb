"""Event files: JSON Lines, the final table, CSV, and their refusals."""

from __future__ import annotations

import os

import pytest
from helpers import bag, rows_of
from rules import CSV_FIELDS, EVENT_FIELDS, csv_cells, f32, json_line_events

from trailmark.schema import EVENT_SCHEMA
from trailmark.sources import events as event_files
from trailmark.streaming import ingest


def _event(**fields):
    return tuple(fields.get(f) for f in EVENT_FIELDS)


def _write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
        out.write("".join(line + "\n" for line in lines))


def test_json_lines_reader(spark, scratch, odd):
    raw = spark.read.parquet(f"{odd}/raw_lines.parquet").collect()
    files = {}
    for r in sorted(raw, key=lambda r: (r["file"], r["line_no"])):
        files.setdefault(r["file"], []).append(r["line"])
    for name, lines in files.items():
        _write_lines(f"{scratch}/raw", name, lines)
    got = rows_of(event_files.read_events_json(spark, f"{scratch}/raw"), EVENT_FIELDS)
    want = [tuple(e[f] for f in EVENT_FIELDS) for lines in files.values() for line in lines for e in json_line_events(line)]
    assert bag(got) == bag(want)
    with pytest.raises(ValueError):
        event_files.read_events_json(spark, f"{scratch}/raw", schema=None)


def test_write_by_type_keeps_odd_types_inside(spark, scratch):
    types = ["../x", "a/b", "007", "a", "A", "ad ", "​", "", None, "x=y", "50%"]
    df = spark.createDataFrame([_event(sid=str(i), type=t) for i, t in enumerate(types)], EVENT_SCHEMA)
    final = f"{scratch}/final"
    assert event_files.write_by_type(df, final)
    back = {r["sid"]: r["type"] for r in event_files.read_final(spark, final, view_name=None).collect()}
    assert back == {str(i): t for i, t in enumerate(types) if t not in (None, "")}
    for entry in os.listdir(scratch):
        assert entry == "final"
    assert spark.sql("SELECT 1").count() == 1
    only = event_files.read_final(spark, final, types=["007", "ad "], view_name=None)
    assert sorted(r["type"] for r in only.collect()) == ["007", "ad "]
    plan = only._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "007" in plan
    assert event_files.read_final(spark, final).columns == EVENT_FIELDS
    assert spark.sql("SELECT count(*) FROM final_events").collect()[0][0] == len(back)


def test_line_breaks_survive_a_csv_export(spark, scratch):
    # Made-up queries with every kind of line break.
    rows = [_event(sid=str(i), searchQuery=q) for i, q in enumerate(["a\nb", "a\r\nb", "\ra", 'a"\n"b\n'])]
    event_files.write_events_csv(spark.createDataFrame(rows, EVENT_SCHEMA), f"{scratch}/csv")
    back = event_files.read_events_csv(spark, f"{scratch}/csv", line_breaks_in_fields=True)
    assert bag(rows_of(back, EVENT_FIELDS)) == bag(rows)


def test_empty_inputs_write_nothing(spark, scratch):
    empty = spark.createDataFrame([], EVENT_SCHEMA)
    assert not event_files.append_events(empty, f"{scratch}/appended")
    assert not event_files.write_by_type(empty, f"{scratch}/final")
    only_unroutable = spark.createDataFrame([_event(type=None), _event(type="")], EVENT_SCHEMA)
    assert not event_files.write_by_type(only_unroutable, f"{scratch}/final")
    assert not os.path.exists(f"{scratch}/appended") and not os.path.exists(f"{scratch}/final")


def test_appends_accumulate_and_refuse_stream_folders(spark, scratch):
    rows = [_event(sid="a", latitude=1.25), _event(sid="a", latitude=1.25), _event()]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    event_files.append_events(df, f"{scratch}/zone")
    event_files.append_events(df, f"{scratch}/zone")
    assert bag(rows_of(event_files.read_events_json(spark, f"{scratch}/zone"), EVENT_FIELDS)) == bag(rows * 2)
    stream = spark.readStream.schema(EVENT_SCHEMA).json(f"{scratch}/zone")
    ingest.run_to_end(ingest.write_raw_stream(stream, f"{scratch}/sink", f"{scratch}/ck", ingest.BOUNDED))
    with pytest.raises(ValueError):
        event_files.append_events(df, f"{scratch}/sink")
    with pytest.raises(ValueError):
        event_files.write_by_type(df, f"{scratch}/sink")


def test_csv_roundtrip_and_reader(spark, scratch, odd):
    # Made-up rows with quotes, commas, spaces and Unicode.
    rows = [
        _event(sid='q "x", y', searchQuery="  padded ", channel="", latitude=f32(1.1), longitude=-0.25),
        _event(sid="ç", productId="007"),
        _event(),
    ]
    df = spark.createDataFrame(rows, EVENT_SCHEMA)
    event_files.write_events_csv(df, f"{scratch}/csv")
    for name in os.listdir(f"{scratch}/csv"):
        if name.endswith(".csv"):
            with open(f"{scratch}/csv/{name}", encoding="utf-8") as f:
                assert f.readline().rstrip("\n") == ",".join(CSV_FIELDS)
    back = rows_of(event_files.read_events_csv(spark, f"{scratch}/csv"), EVENT_FIELDS)
    want = [tuple(None if v == "" else v for v in r) for r in rows]
    assert bag(back) == bag(want)

    lines = spark.read.parquet(f"{odd}/csv_lines.parquet").collect()
    files = {}
    for r in sorted(lines, key=lambda r: (r["file"], r["line_no"])):
        files.setdefault(r["file"], []).append(r["line"])
    for name, text in files.items():
        _write_lines(f"{scratch}/exports", name, text)
    header = ",".join(CSV_FIELDS)
    want = []
    for text in files.values():
        for line in text:
            line = line[:-1] if line.endswith("\r") else line
            if line.strip() == "" or line == header:
                continue
            cells = (csv_cells(line) + [""] * 11)[:11]
            d = {k: (v if v != "" else None) for k, v in zip(CSV_FIELDS, cells)}
            for k in ("latitude", "longitude"):
                try:
                    d[k] = f32(float(d[k])) if d[k] is not None else None
                except ValueError:
                    d[k] = None
            want.append(tuple(d[f] for f in EVENT_FIELDS))
    got = rows_of(event_files.read_events_csv(spark, f"{scratch}/exports"), EVENT_FIELDS)
    assert bag(got) == bag(want)
