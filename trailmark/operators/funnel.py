"""How far sessions get through a row of steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.operators.events import with_event_time

MICROS_PER_MINUTE = 60_000_000


def page_steps() -> dict[str, Column]:
    """From a search to seeing a product component to clicking one."""
    component = F.col("type") == "component"
    return {
        "search": F.col("type") == "search",
        "impression": component & (F.col("action") == "impression"),
        "click": component & (F.col("action") == "click"),
    }


def session_funnel(
    events: DataFrame, steps: dict[str, Column] | None = None, by: str = "channel", slot_minutes: float = 1.0
) -> DataFrame:
    """Per value of ``by`` and step: how many sessions reach it, as ``sessions``, and
    their ``share`` of those that reach the first step.

    A session reaches a step when rows for the first step up to this one follow each
    other at strictly later times; other rows may lie between them.  Values of ``by`` in
    which no session reaches the first step are left out.

    For each slot of time, ``moves`` says which step a session has reached after the slot
    for every step that it may have reached before.  Slots are therefore worked out apart
    from each other, and only one short row per slot is put in order for a whole session.
    """
    steps = page_steps() if steps is None else steps
    us = F.unix_micros("event_time")
    marks = [F.when(matches, 1 << k).otherwise(0) for k, matches in enumerate(steps.values())]
    timed = with_event_time(events).where("sid is not null and event_time is not null")
    instants = (
        timed.select(by, "sid", us.alias("us"), sum(marks, F.lit(0)).alias("marks"))
        .where("marks > 0")
        .groupBy(by, "sid", F.floor(F.col("us") / (slot_minutes * MICROS_PER_MINUTE)).alias("slot"), "us")
        .agg(F.bit_or("marks").alias("marks"))
    )
    # One instant takes a session one step further at most.
    moves = [
        F.expr(f"aggregate(instants, {k}, (step, at) -> step + (shiftright(at.marks, step) & 1))")
        for k in range(len(steps) + 1)
    ]
    slots = (
        instants.groupBy(by, "sid", "slot")
        .agg(F.sort_array(F.collect_list(F.struct("us", "marks"))).alias("instants"))
        .select(by, "sid", "slot", F.array(*moves).alias("moves"))
    )
    reached = slots.groupBy(by, "sid").agg(F.sort_array(F.collect_list(F.struct("slot", "moves"))).alias("slots"))
    reached = reached.select(by, F.expr("aggregate(slots, 0, (step, slot) -> slot.moves[step])").alias("reached"))
    rows = [
        F.struct(
            F.lit(k).alias("step"),
            F.lit(name).alias("name"),
            F.count_if(F.col("reached") >= k).alias("sessions"),
            (F.count_if(F.col("reached") >= k) / F.count("*")).alias("share"),
        )
        for k, name in enumerate(steps, 1)
    ]
    return reached.where("reached > 0").groupBy(by).agg(F.array(*rows).alias("rows")).select(by, F.inline("rows"))
