"""Chat transcripts with tool calls as canonical JSON messages.

A transcript is a table of messages: ``conv_id``, ``turn``, ``role``, ``text``.  A
tool call is a message with a ``call_id``, a tool's ``name`` and JSON
``arguments``; it may name in ``after`` the call whose result it uses.  A message
of role ``tool`` with a ``call_id`` is that call's result.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.workspace import Scratch, materialize

KINDS = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "object": dict,
    "array": list,
    "null": type(None),
}


def schema_errors(value: object, schema: dict, at: str = "") -> list[str]:
    """Where ``value`` departs from a JSON schema's ``type``, ``enum``,
    ``required``, ``properties``, ``additionalProperties`` and ``items``."""
    kinds = schema.get("type", list(KINDS))
    kinds = [kinds] if isinstance(kinds, str) else kinds
    fits = any(
        isinstance(value, KINDS[k]) and (k == "boolean" or not isinstance(value, bool))
        for k in kinds
    )
    if not fits:
        return [f"{at or 'arguments'}: not {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{at or 'arguments'}: not a listed value")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{at}{k}: missing" for k in schema.get("required", []) if k not in value]
        for key, inner in value.items():
            if key in known:
                errors += schema_errors(inner, known[key], f"{at}{key}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{at}{key}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, inner in enumerate(value):
            errors += schema_errors(inner, schema["items"], f"{at}[{i}]")
    return errors


def canonical(value: object) -> str:
    """JSON with sorted keys and no optional white space."""
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def _finite(number: str) -> float:
    value = float(number)
    if not math.isfinite(value):
        raise ValueError(f"{number} is no JSON number")
    return value


def read_arguments(text: str) -> object:
    """The value of a JSON text; a ValueError for what canonical JSON cannot hold:
    NaN, infinite numbers, lone surrogates and very deep nesting."""
    try:
        value = json.loads(text, parse_constant=_finite, parse_float=_finite)
        canonical([[[[value]]]]).encode()  # a message puts the value some levels deeper
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    return value


def link_tool_calls(messages: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """One row per message: ``conv_id``, ``turn``, ``role``, ``call_id``, ``at``,
    ``step``, ``problems`` and ``json``.

    Ordering a conversation by (``at``, ``step``, ``turn``, ``call_id``) puts every
    call after the results it uses and every result after its call; other
    messages keep their turn.  ``problems`` lists what a trainer should not
    learn from: ``no result``, ``no call``, ``repeated id``, ``unknown
    dependency``, ``circular dependency``, ``unknown tool`` and arguments that
    break the tool's schema.  Nothing is dropped: repeated rows, null texts and
    null ids stay, the latter as ordinary messages.  Other columns are ignored.
    """
    fields = ["conv_id", "turn", "role", "text", "call_id", "name", "arguments", "after"]
    is_result = F.col("role") == "tool"
    with Scratch(messages.sparkSession) as scratch:
        linked = F.col("call_id").isNotNull() & F.col("conv_id").isNotNull()
        tool_messages = messages.select(*fields).where(linked)
        # One row per identifier, however often it was used.
        links = scratch.table(
            tool_messages.groupBy("conv_id", "call_id").agg(
                F.count_if(~is_result).alias("calls"),
                F.count_if(is_result).alias("results"),
                F.min(F.when(~is_result, F.struct("turn", "after"))).alias("first"),
            ),
            "links",
        )
        order = materialize(_topological(scratch, links), "call-order")
    problems = F.array_compact(
        F.array(
            F.when(linked & (F.col("results") == 0), F.lit("no result")),
            F.when(linked & (F.col("calls") == 0), F.lit("no call")),
            F.when((F.col("calls") > 1) | (F.col("results") > 1), F.lit("repeated id")),
            F.col("order_problem"),
        )
    )
    written = F.pandas_udf(_write(schemas), "json string, errors array<string>")(*fields[2:7])
    step = F.coalesce(2 * F.col("depth"), F.lit(0)) + F.when(linked & is_result, 1).otherwise(0)
    return (
        messages.select(*fields)
        .join(order, ["conv_id", "call_id"], "left")
        .withColumn("written", written)
        .select(
            "conv_id",
            "turn",
            "role",
            "call_id",
            F.coalesce("root_turn", "turn").alias("at"),
            step.cast("long").alias("step"),
            F.concat(problems, "written.errors").alias("problems"),
            "written.json",
        )
    )


def _topological(scratch: Scratch, links: DataFrame) -> DataFrame:
    """Each call's ``depth`` below the first call of its chain, and that call's turn.

    Every turn of the loop doubles how far a call looks back, so chains need as
    many joins as their length has binary digits.
    """
    key = ["conv_id", "call_id"]
    calls = links.select(
        *key, "calls", "results", F.col("first.turn").alias("root_turn"), F.col("first.after").alias("up")
    )
    state = scratch.table(
        calls.withColumns(
            {
                "depth": F.when(F.col("up").isNull(), 0).otherwise(1).cast("long"),
                "order_problem": F.lit(None).cast("string"),
            }
        ),
        "order",
    )
    limit = 2 * max(1, state.where("up is not null").count())
    reach = 1
    while reach <= limit and not state.where("up is not null").isEmpty():
        above = state.where("calls > 0").select(
            "conv_id",
            F.col("call_id").alias("up"),
            F.struct("root_turn", F.col("up").alias("up"), "depth", "order_problem").alias("above"),
        )
        waiting = F.col("up").isNotNull()
        found = waiting & F.col("above").isNotNull()
        lost = F.when(waiting & ~found, F.lit("unknown dependency"))
        state = scratch.table(
            state.join(above, ["conv_id", "up"], "left").select(
                *key,
                "calls",
                "results",
                F.when(found, F.col("above.root_turn")).otherwise(F.col("root_turn")).alias("root_turn"),
                F.when(found, F.col("above.up")).alias("up"),
                (F.col("depth") + F.when(found, F.col("above.depth")).otherwise(0)).alias("depth"),
                F.coalesce("order_problem", "above.order_problem", lost).alias("order_problem"),
            ),
            "order",
        )
        reach *= 2
    circular = F.col("up").isNotNull()
    return state.select(
        *key,
        "calls",
        "results",
        "root_turn",
        F.when(circular, 0).otherwise(F.col("depth")).alias("depth"),
        F.when(circular, F.lit("circular dependency")).otherwise(F.col("order_problem")).alias(
            "order_problem"
        ),
    )


def _write(schemas: dict[str, dict]) -> Callable[..., pd.DataFrame]:
    def message(role, text, call_id, name, arguments) -> tuple[str, list[str]]:
        if call_id is None or role == "tool":
            link = {} if call_id is None else {"tool_call_id": call_id}
            return canonical({"role": role, "content": text} | link), []
        try:
            values = read_arguments(arguments or "")
            errors = schema_errors(values, schemas[name]) if name in schemas else ["unknown tool"]
        except ValueError:
            values, errors = arguments, ["arguments: not JSON"]
        call = {"id": call_id, "name": name, "arguments": values}
        return canonical({"role": role, "content": text, "tool_calls": [call]}), errors

    def write(
        role: pd.Series, text: pd.Series, call_id: pd.Series, name: pd.Series, arguments: pd.Series
    ) -> pd.DataFrame:
        rows = [message(*row) for row in zip(role, text, call_id, name, arguments, strict=True)]
        return pd.DataFrame(rows, columns=["json", "errors"])

    return write
