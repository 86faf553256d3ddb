"""Plain-Python statements of the event rules, row by row, used by the tests
as brute-force references for the Spark jobs."""

from __future__ import annotations

import csv
import io
import json
import re
import struct
import unicodedata
from datetime import datetime, timedelta, timezone
from urllib.parse import unquote_to_bytes

EVENT_FIELDS = [
    "sid", "channel", "timestamp", "culture", "action", "type",
    "ipAddress", "latitude", "longitude", "productId", "searchQuery",
]
CSV_FIELDS = [
    "sid", "productId", "searchQuery", "channel", "action", "type",
    "timestamp", "culture", "ipAddress", "latitude", "longitude",
]
FLOATS = ("latitude", "longitude")
DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\Z")


def f32(x: float) -> float:
    return struct.unpack("f", struct.pack("f", x))[0]


class _NotJson(ValueError):
    pass


def _reject_constant(name):
    raise _NotJson(name)


def parse_json(text: str):
    """Strict RFC 8259 parse; repeated keys keep the last value."""
    return json.loads(text, parse_constant=_reject_constant)


def _number_text(raw_number) -> str:
    return raw_number


def decode_payload(value: bytes | None, coerce_numbers: bool = False) -> dict:
    """One payload as an event dict (all None when it is not one object).

    Members apply in order.  A text field takes any value's text, so the last
    one wins.  A coordinate takes numbers and null; a value it cannot read
    (a string, unless ``coerce_numbers`` and it is a decimal number; a
    boolean; an object) leaves what an earlier member set.  With
    ``coerce_numbers`` coordinates are read as text, so the last member wins
    and is kept only when it is a decimal number.
    """
    empty = {f: None for f in EVENT_FIELDS}
    if value is None:
        return empty
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return empty
    try:
        pairs = _marked_json(text)
    except ValueError:
        return empty
    if not (isinstance(pairs, tuple) and pairs[0] == "obj"):
        return empty
    return _event(pairs[1], coerce_numbers)


def _marked_json(text: str):
    """Strict parse that keeps numbers as written and repeated keys."""
    return json.loads(
        text,
        parse_constant=_reject_constant,
        parse_float=lambda s: ("num", s),
        parse_int=lambda s: ("num", s),
        object_pairs_hook=lambda kv: ("obj", kv),
    )


def _event(pairs: list, coerce_numbers: bool = False) -> dict:
    out = dict.fromkeys(EVENT_FIELDS)
    for name, v in pairs:
        if name not in out:
            continue
        if name in FLOATS:
            if coerce_numbers:
                raw = None if v is None else (v[1] if _is_number(v) else (v if isinstance(v, str) else None))
                out[name] = f32(float(raw)) if raw is not None and DECIMAL.match(raw) else None
            elif v is None:
                out[name] = None
            elif _is_number(v):
                out[name] = f32(float(v[1]))
        elif v is None:
            out[name] = None
        elif isinstance(v, str):
            out[name] = v
        elif _is_number(v):
            out[name] = v[1]
        elif isinstance(v, bool):
            out[name] = "true" if v else "false"
        else:
            # Objects and arrays under a text field give their compact JSON text.
            out[name] = _json_text(v)
    return out


def _is_number(v) -> bool:
    return isinstance(v, tuple) and v[0] == "num"


def _json_text(v) -> str:
    """Compact JSON text of a value that ``_marked_json`` gave."""
    if _is_number(v):
        return v[1]
    if isinstance(v, tuple):
        return "{" + ",".join(f"{_json_text(k)}:{_json_text(x)}" for k, x in v[1]) + "}"
    if isinstance(v, list):
        return "[" + ",".join(map(_json_text, v)) + "]"
    return json.dumps(v, ensure_ascii=False)


def payload_kind(value: bytes | None) -> str:
    if value is None:
        return "null"
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8"
    try:
        obj = parse_json(text)
    except (ValueError, _NotJson):
        return "not_json"
    return "object" if isinstance(obj, dict) else "not_object"


def object_keys(value: bytes | None) -> list[str] | None:
    if payload_kind(value) != "object":
        return None
    pairs = json.loads(value.decode("utf-8"), object_pairs_hook=lambda kv: kv)
    return [k for k, _ in pairs]


_BAD_PAIR = re.compile(r";|%(?![0-9A-Fa-f]{2})")


def _unescape(s: str) -> str:
    return unquote_to_bytes(s.replace("+", " ")).decode("utf-8", errors="replace")


def pixel_members(query: str | None) -> dict | None:
    if query is None:
        return None
    out: dict[str, str] = {}
    for pair in query.split("&"):
        if pair == "" or _BAD_PAIR.search(pair):
            continue
        key, _, val = pair.partition("=")
        k = _unescape(key)
        if k not in out:
            out[k] = _unescape(val)
    return dict(sorted(out.items())) if out else None


def request_outcome(method, path, query, body) -> str:
    if method == "POST" and path == "/e":
        return "beacon" if body is not None and len(body) >= 1 else "empty_body"
    if method == "GET" and path == "/pixel":
        kept = [p for p in (query or "").split("&") if p != "" and not _BAD_PAIR.search(p)] if query is not None else []
        return "pixel" if kept else "pixel_empty"
    return "ignored"


_ISO = re.compile(
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?\Z"
)


def event_time(text: str | None) -> datetime | None:
    if text is None:
        return None
    m = _ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        t = datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0), int((frac or "").ljust(6, "0")))
    except ValueError:
        return None
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        t = t - sign * timedelta(hours=hh, minutes=mm)
    return t.replace(tzinfo=timezone.utc)


def fold_query(q: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", q).lower().split())


def csv_cells(line: str) -> list[str]:
    return next(csv.reader(io.StringIO(line)))


def json_line_events(line: str) -> list[dict]:
    """What the JSON Lines reader yields for one line."""
    if line.strip() == "":
        return []
    try:
        found = _marked_json(line)
    except ValueError:
        return [decode_payload(b"x")]
    if isinstance(found, list):
        return [_event(e[1]) for e in found if isinstance(e, tuple) and e[0] == "obj"]
    return [decode_payload(line.encode("utf-8"))]
