"""Clickstream event engine on Spark.

Turns collector request logs and topic messages into typed events, lands them
with Structured Streaming, promotes them into a table partitioned by event type,
keeps an archive the table can be rebuilt from, and answers reader questions
(traffic, sessions, products, campaigns) over that table.

Every operator is a DataFrame function built from Spark SQL expressions, so the
same code runs on a laptop and on a cluster.
"""

from trailmark.schema import EVENT_FIELDS, EVENT_SCHEMA, REQUIRED_FIELDS

__all__ = ["EVENT_FIELDS", "EVENT_SCHEMA", "REQUIRED_FIELDS"]
