"""Run the pipeline's jobs from the command line or ``spark-submit``.

    python -m trailmark ingest  --root hdfs:///clickstream --servers broker:9092 --topic clickstream.events
    python -m trailmark promote --root hdfs:///clickstream
    python -m trailmark replay  --root hdfs:///clickstream --dest hdfs:///clickstream/rebuilt

``ingest`` runs until stopped (five-minute trigger; ``--once`` processes what
is available and exits).  ``promote`` is the daily job.  ``replay`` rebuilds
the per-type table from the archive into a new folder.  Exit status is
non-zero when a job fails.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from trailmark.sources.events import compact_final
from trailmark.sources.topic import Topic
from trailmark.streaming import daily, ingest
from trailmark.streaming.days import publish_event_days
from trailmark.streaming.zones import Zones


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trailmark", description="Clickstream pipeline jobs")
    jobs = parser.add_subparsers(dest="job", required=True)
    run = jobs.add_parser("ingest", help="decode the topic into the raw zone")
    run.add_argument("--root", required=True, help="folder holding the zones")
    run.add_argument("--topic", default="clickstream.events")
    run.add_argument("--servers", help="Kafka bootstrap servers")
    run.add_argument("--topic-path", help="folder of record files, for a file-backed topic")
    run.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="option of the topic's source, such as maxOffsetsPerTrigger=1000000; can be repeated",
    )
    run.add_argument("--validated", action="store_true", help="quarantine events lacking required fields")
    run.add_argument("--once", action="store_true", help="process what is available, then stop")
    promote = jobs.add_parser("promote", help="daily: new raw files to the final table and archive")
    promote.add_argument("--root", required=True)
    compact = jobs.add_parser("compact", help="join the final table's small files")
    compact.add_argument("--root", required=True)
    days = jobs.add_parser("days", help="daily: add new final rows to the copy by event day")
    days.add_argument("--root", required=True)
    replay = jobs.add_parser("replay", help="rebuild the per-type table from the archive")
    replay.add_argument("--root", required=True)
    replay.add_argument("--dest", required=True, help="new folder for the rebuilt table")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"trailmark-{args.job}").getOrCreate()
    zones = Zones(args.root)
    if args.job == "ingest":
        if not (args.servers or args.topic_path):
            raise SystemExit("ingest needs --servers or --topic-path")
        path = None if args.servers else args.topic_path
        options = dict(option.split("=", 1) for option in args.option)
        topic = Topic(args.topic, servers=args.servers, path=path, options=options)
        trigger = ingest.BOUNDED if args.once else None
        if args.validated:
            queries = list(ingest.validated_ingest_stream(spark, topic, zones, trigger))
        else:
            queries = [ingest.ingest_stream(spark, topic, zones, trigger)]
        ingest.run_all_to_end(spark, queries)
    elif args.job == "promote":
        daily.promote_events(spark, zones)
    elif args.job == "compact":
        compact_final(spark, zones.final)
    elif args.job == "days":
        publish_event_days(spark, zones)
    else:
        daily.replay_archive(spark, zones.archive, args.dest)
    return 0


if __name__ == "__main__":
    sys.exit(main())
