"""The command line runs the daily job in its own Spark process."""

from __future__ import annotations

import os
import subprocess
import sys


def test_promote_from_the_command_line(spark, scratch):
    root = f"{scratch}/zones"
    os.makedirs(f"{root}/raw")
    with open(f"{root}/raw/a.json", "w") as f:
        f.write('{"sid":"a","type":"ad"}\n{"sid":"b","type":""}\n\n{"sid":"c","type":"search"}\n')
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo, "PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.ui.enabled=false pyspark-shell"}
    done = subprocess.run(
        [sys.executable, "-m", "trailmark", "promote", "--root", root],
        env=env,
        capture_output=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    final = spark.read.schema("sid string, type string").json(f"{root}/final")
    assert sorted((r["sid"], r["type"]) for r in final.collect()) == [("a", "ad"), ("c", "search")]
    archived = sorted(r["value"] for r in spark.read.text(f"{root}/archive").collect())
    assert archived == sorted(["", '{"sid":"a","type":"ad"}', '{"sid":"b","type":""}', '{"sid":"c","type":"search"}'])
