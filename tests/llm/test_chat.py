"""Tool-call linking; all chat turns are made up for the tests."""

from __future__ import annotations

import json

import pandas as pd

from trailmark.llm import chat
from trailmark.llm.chat import link_tool_calls, schema_errors

SCHEMAS = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}}}
MESSAGES = "conv_id long, turn long, role string, text string, call_id string, name string, arguments string, after string"


def test_calls_are_linked_ordered_and_checked(spark):
    rows = [
        (1, 0, "user", "hello", None, None, None, None),
        (1, 1, "assistant", None, "c", "find", '{"q": "é", "b": 1}', "b"),
        (1, 2, "assistant", None, "b", "find", '{"q":"x"}', "a"),
        (1, 3, "assistant", None, "a", "find", '{"q":1}', None),
        (1, 4, "tool", "result a", "a", None, None, None),
        (1, 5, "tool", "result b", "b", None, None, None),
        (1, 6, "tool", "stray", "z", None, None, None),
        (2, 0, "assistant", None, "p", "other", "not json", "q"),
        (2, 1, "assistant", None, "q", "find", "{}", "p"),
        (2, 2, "assistant", None, "r", "find", '{"q":"x"}', "nowhere"),
        (2, 3, None, None, None, None, None, None),
    ]
    table = spark.createDataFrame(rows + rows[:1], MESSAGES)
    found = link_tool_calls(table, SCHEMAS).collect()
    assert len(found) == len(rows) + 1
    chain = [r for r in found if r.conv_id == 1 and r.call_id in ("a", "b", "c")]
    first = sorted(chain, key=lambda r: (r.at, r.step, r.turn))
    assert [(r.role, r.call_id) for r in first] == [
        ("assistant", "a"), ("tool", "a"), ("assistant", "b"), ("tool", "b"), ("assistant", "c")
    ]
    problems = {(r.conv_id, r.turn): r.problems for r in found}
    assert problems[1, 0] == problems[1, 2] == []
    assert problems[1, 1] == ["no result"]
    assert problems[1, 3] == ["q: not string"]
    assert problems[1, 6] == ["no call"]
    assert problems[2, 0] == ["no result", "circular dependency", "arguments: not JSON"]
    assert problems[2, 1] == ["no result", "circular dependency", "q: missing"]
    assert problems[2, 2] == ["no result", "unknown dependency"]
    call = next(r.json for r in found if r.call_id == "c")
    assert call == '{"content":null,"role":"assistant","tool_calls":[{"arguments":{"b":1,"q":"é"},"id":"c","name":"find"}]}'
    assert all(json.loads(r.json)["role"] == r.role for r in found)
    assert link_tool_calls(table.limit(0), SCHEMAS).isEmpty()


def test_schema_errors_name_the_place():
    schema = {"type": "object", "properties": {"a": {"type": "array", "items": {"type": "integer"}}}}
    assert schema_errors({"a": [1, True, 2.5]}, schema) == ["a[1]: not integer", "a[2]: not integer"]


def test_arguments_that_canonical_json_cannot_hold():
    """Made-up arguments: each stays as text, with the problem noted."""
    odd = ['{"q": NaN}', '{"q": 1e999}', '{"q": "\\ud800"}', "[" * 100_000 + "]" * 100_000, '{"q": -Infinity}']
    write = chat._write({"find": {"type": "object"}})
    same = [pd.Series([value] * len(odd)) for value in ("assistant", None, "c1", "find")]
    found = write(*same, pd.Series(odd))
    assert found["errors"].tolist() == [["arguments: not JSON"]] * len(odd)
    for text, arguments in zip(found["json"], odd, strict=True):
        assert json.loads(text.encode())["tool_calls"][0]["arguments"] == arguments
