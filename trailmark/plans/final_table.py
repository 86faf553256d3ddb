"""Reports over the final table.

The final table holds the landed events whose type is neither null nor
empty.  ``type_action_counts`` routes the landed events into a real final
table and reads it back; the other reports read the same rows directly from
the landed events, which is the plan Spark would run on the read-back table
anyway.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trailmark.operators import audiences, funnel, models, products, sequences, sessions, traffic
from trailmark.operators.events import routed_events
from trailmark.sources.events import read_final, write_by_type
from trailmark.sources.tables import read_table
from trailmark.workspace import new_dir

# Shared DuckDB fragments.  EVENT_TIME_SQL parses the ISO timestamp text the
# same way the library does; FINAL_SQL is the final table.
EVENT_TIME_SQL = r"""CASE WHEN regexp_matches("timestamp", '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?(Z|[+-][0-9]{2}:[0-9]{2})?$')
  THEN try_cast(
    regexp_extract("timestamp", '^([0-9-]{10})', 1) || ' ' || regexp_extract("timestamp", '^.{11}([0-9:]{5})', 1)
    || ':' || coalesce(nullif(regexp_extract("timestamp", '^.{16}:([0-9]{2})', 1), ''), '00')
    || '.' || rpad(regexp_extract("timestamp", '^.{19}\.([0-9]{1,6})', 1), 6, '0')
    || CASE WHEN regexp_extract("timestamp", '(Z|[+-][0-9]{2}:[0-9]{2})$', 1) IN ('', 'Z') THEN '+00:00'
            ELSE regexp_extract("timestamp", '([+-][0-9]{2}:[0-9]{2})$', 1) END
    AS TIMESTAMPTZ) END"""

FINAL_SQL = "(SELECT * FROM landed_events WHERE type IS NOT NULL AND type <> '')"


def _final(spark: SparkSession, tables_dir: str) -> DataFrame:
    return routed_events(read_table(spark, tables_dir, "landed_events"))


TYPE_ACTION_COUNTS_SQL = f"""
SELECT type, action, count(*) AS events, count(DISTINCT sid) AS sessions
FROM {FINAL_SQL} f GROUP BY type, action
"""


def type_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and sessions per type and action, after routing the landed
    events into a final table and reading it back."""
    landed = read_table(spark, tables_dir, "landed_events")
    final_path = new_dir(spark, "final")
    write_by_type(landed, final_path)
    return traffic.type_action_counts(read_final(spark, final_path, view_name=None))


EVENTS_PER_DAY_BY_TYPE_SQL = f"""
SELECT CAST(timezone('UTC', {EVENT_TIME_SQL}) AS DATE) AS day, type,
       count(*) AS events, count(DISTINCT sid) AS sessions
FROM {FINAL_SQL} f GROUP BY ALL
"""


def events_per_day_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events and sessions per type in the final table."""
    return traffic.events_per_day_by_type(_final(spark, tables_dir))


SESSION_SUMMARY_SQL = f"""
SELECT sid, count(*) AS events, min(et) AS first_time, max(et) AS last_time,
       (epoch_us(max(et)) - epoch_us(min(et))) / 1e6 AS duration_seconds,
       count(*) FILTER (WHERE type = 'search') AS searches,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       count(DISTINCT productId) AS products
FROM (SELECT *, {EVENT_TIME_SQL} AS et FROM {FINAL_SQL} f) WHERE sid IS NOT NULL GROUP BY sid
"""


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One summary row per session: size, time span, searches, clicks, products."""
    return sessions.session_summary(_final(spark, tables_dir))


SESSION_WINDOWS_SQL = f"""
WITH t AS (SELECT sid, {EVENT_TIME_SQL} AS et FROM {FINAL_SQL} f WHERE sid IS NOT NULL),
o AS (SELECT sid, et, CASE WHEN lag(et) OVER (PARTITION BY sid ORDER BY et) IS NULL
        OR et - lag(et) OVER (PARTITION BY sid ORDER BY et) >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS opens
      FROM t WHERE et IS NOT NULL),
n AS (SELECT sid, et, sum(opens) OVER (PARTITION BY sid ORDER BY et ROWS UNBOUNDED PRECEDING) AS w FROM o)
SELECT sid, min(et) AS window_start, max(et) + INTERVAL 30 MINUTE AS window_end, count(*) AS events
FROM n GROUP BY sid, w
"""


def session_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity windows per session id, split by 30 idle minutes."""
    return sessions.session_windows(_final(spark, tables_dir))


PRODUCT_CTR_SQL = f"""
SELECT productId, count(*) FILTER (WHERE action = 'impression') AS impressions,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       CASE WHEN count(*) FILTER (WHERE action = 'impression') > 0
            THEN count(*) FILTER (WHERE action = 'click') / count(*) FILTER (WHERE action = 'impression') END AS ctr
FROM {FINAL_SQL} f WHERE productId IS NOT NULL AND action IN ('impression', 'click') GROUP BY productId
"""


def product_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-through rate per product."""
    return products.product_ctr(_final(spark, tables_dir))


AD_CTR_BY_CULTURE_CHANNEL_SQL = """
SELECT culture, channel, count(*) FILTER (WHERE action = 'impression') AS impressions,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       CASE WHEN count(*) FILTER (WHERE action = 'impression') > 0
            THEN count(*) FILTER (WHERE action = 'click') / count(*) FILTER (WHERE action = 'impression') END AS ctr
FROM landed_events WHERE type = 'ad' AND action IN ('impression', 'click') GROUP BY culture, channel
"""


def ad_ctr_by_culture_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad click-through rate per culture and channel, for campaign planning."""
    return products.ad_ctr_by_culture_channel(read_table(spark, tables_dir, "landed_events"))


COMPONENT_CTR_BY_CHANNEL_SQL = """
SELECT channel, count(*) FILTER (WHERE action = 'impression') AS impressions,
       count(*) FILTER (WHERE action = 'click') AS clicks,
       CASE WHEN count(*) FILTER (WHERE action = 'impression') > 0
            THEN count(*) FILTER (WHERE action = 'click') / count(*) FILTER (WHERE action = 'impression') END AS ctr,
       count(DISTINCT productId) AS products
FROM landed_events WHERE type = 'component' GROUP BY channel
"""


def component_ctr_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How page components perform per channel, for layout analysis."""
    return products.component_ctr_by_channel(read_table(spark, tables_dir, "landed_events"))


CULTURE_CHANNEL_MIX_SQL = f"""
SELECT culture, channel, count(*) AS events, count(DISTINCT sid) AS sessions,
       count(*) / (SELECT count(*) FROM {FINAL_SQL} g) AS share
FROM {FINAL_SQL} f GROUP BY culture, channel
"""


def culture_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where traffic comes from: events, sessions and share per culture and channel."""
    return traffic.culture_channel_mix(_final(spark, tables_dir))


GEO_GRID_COUNTS_SQL = f"""
SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell, CAST(floor(longitude) AS INTEGER) AS lon_cell,
       count(*) AS events, count(DISTINCT sid) AS sessions
FROM {FINAL_SQL} f WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL
"""


def geo_grid_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and sessions per one-degree cell of latitude and longitude."""
    return traffic.geo_grid_counts(_final(spark, tables_dir))


def top_search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most searched folded queries per culture."""
    return traffic.top_search_queries(read_table(spark, tables_dir, "landed_events"))


SEARCH_TO_CLICK_CONVERSION_SQL = f"""
WITH t AS (SELECT *, {EVENT_TIME_SQL} AS et FROM landed_events),
s AS (SELECT sid,
        min(et) FILTER (WHERE type = 'search') AS first_search,
        max(et) FILTER (WHERE type = 'component' AND action = 'click' AND productId IS NOT NULL) AS last_click,
        (list(culture ORDER BY et, culture NULLS LAST))[1] AS culture
      FROM t WHERE sid IS NOT NULL AND et IS NOT NULL GROUP BY sid)
SELECT culture, count(*) AS search_sessions,
       count(*) FILTER (WHERE last_click > first_search) AS converted_sessions,
       count(*) FILTER (WHERE last_click > first_search) / count(*) AS rate
FROM s WHERE first_search IS NOT NULL GROUP BY culture
"""


def search_to_click_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of searching sessions that later click a product component, per culture."""
    return sessions.search_to_click_conversion(read_table(spark, tables_dir, "landed_events"))


PRODUCT_CO_OCCURRENCE_SQL = f"""
WITH t AS (SELECT DISTINCT sid, productId FROM {FINAL_SQL} f
           WHERE sid IS NOT NULL AND productId IS NOT NULL AND productId <> '')
SELECT a.productId AS product_a, b.productId AS product_b, count(*) AS sessions
FROM t a JOIN t b ON a.sid = b.sid AND a.productId < b.productId
GROUP BY ALL HAVING count(*) >= 5
"""


def product_co_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product pairs touched together by at least five sessions (also-viewed)."""
    return products.product_co_occurrence(_final(spark, tables_dir))


PRODUCT_TRANSITIONS_SQL = f"""
WITH t AS (SELECT sid, productId, {EVENT_TIME_SQL} AS et FROM {FINAL_SQL} f
           WHERE sid IS NOT NULL AND productId IS NOT NULL),
p AS (SELECT sid, lag(productId) OVER (PARTITION BY sid ORDER BY et, productId) AS from_product,
             productId AS to_product FROM t WHERE et IS NOT NULL)
SELECT from_product, to_product, count(*) AS transitions, count(DISTINCT sid) AS sessions
FROM p WHERE from_product IS NOT NULL GROUP BY ALL
"""


def product_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moves from one product to the next within sessions, for next-product recommendation."""
    return sessions.product_transitions(_final(spark, tables_dir))


IP_ACTIVITY_SQL = f"""
SELECT ipAddress, count(*) AS events, count(DISTINCT sid) AS sessions, min(et) AS first_time, max(et) AS last_time
FROM (SELECT *, {EVENT_TIME_SQL} AS et FROM {FINAL_SQL} f) WHERE ipAddress IS NOT NULL GROUP BY ipAddress
"""


def ip_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity per client address, to spot crawlers and shared addresses."""
    return traffic.ip_activity(_final(spark, tables_dir))


SESSION_PRODUCT_PATHS_SQL = f"""
SELECT sid, list(productId ORDER BY et, productId) AS products
FROM (SELECT sid, productId, {EVENT_TIME_SQL} AS et FROM {FINAL_SQL} f WHERE sid IS NOT NULL AND productId IS NOT NULL)
WHERE et IS NOT NULL GROUP BY sid
"""


def session_product_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ordered list of products each session touched, for sequence models."""
    return sessions.session_product_paths(_final(spark, tables_dir))


TOP_SESSIONS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY events DESC, sid) AS INTEGER) AS rank, sid, events,
       events / (SELECT count(*) FROM {FINAL_SQL} g) AS share
FROM (SELECT sid, count(*) AS events FROM {FINAL_SQL} f WHERE sid IS NOT NULL GROUP BY sid)
ORDER BY events DESC, sid LIMIT 20
"""


def top_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty busiest session ids with their share of all events."""
    return traffic.top_sessions(_final(spark, tables_dir))


def approx_distinct_sessions_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact events and estimated distinct sessions per type, cheap enough for dashboards."""
    return traffic.approx_distinct_sessions_by_type(_final(spark, tables_dir))


def approx_events_per_session_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of events per session, per channel."""
    return traffic.approx_events_per_session_quantiles(_final(spark, tables_dir))


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent products in the final table with their counts."""
    return traffic.approx_top_products(_final(spark, tables_dir))


def approx_distinct_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct folded search queries per culture, with exact search counts."""
    return traffic.approx_distinct_queries(read_table(spark, tables_dir, "landed_events"))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten item-to-item recommendations per session."""
    return products.recommend_products(_final(spark, tables_dir))


def predict_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click probability for ad and component impressions, with held-out sessions marked."""
    return models.predict_click(_final(spark, tables_dir))


def segment_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segment (clicker, searcher, browser) per session."""
    return models.segment_sessions(_final(spark, tables_dir))


RETARGETING_AUDIENCE_SQL = f"""
SELECT sid, productId, count(*) FILTER (WHERE action = 'impression') AS impressions,
       max({EVENT_TIME_SQL}) FILTER (WHERE action = 'impression') AS last_seen
FROM {FINAL_SQL} f WHERE sid IS NOT NULL AND productId IS NOT NULL GROUP BY sid, productId
HAVING count(*) FILTER (WHERE action = 'impression') > 0 AND count(*) FILTER (WHERE action = 'click') = 0
"""


def retargeting_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products each session was shown but never clicked."""
    return audiences.retargeting_audience(_final(spark, tables_dir))


def products_for_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products that sessions click after searching for a query."""
    return audiences.products_for_query(_final(spark, tables_dir))


SESSION_FUNNEL_SQL = f"""
WITH t AS (SELECT coalesce('=' || channel, '') AS c, sid, type, action, {EVENT_TIME_SQL} AS et
           FROM landed_events WHERE sid IS NOT NULL),
s1 AS (SELECT c, sid, min(et) AS since FROM t WHERE type = 'search' AND et IS NOT NULL GROUP BY ALL),
s2 AS (SELECT c, sid, min(et) AS since FROM t JOIN s1 USING (c, sid)
       WHERE type = 'component' AND action = 'impression' AND et > since GROUP BY ALL),
s3 AS (SELECT c, sid, min(et) AS since FROM t JOIN s2 USING (c, sid)
       WHERE type = 'component' AND action = 'click' AND et > since GROUP BY ALL),
n AS (SELECT c, count(*) AS n1, count(s2.since) AS n2, count(s3.since) AS n3
      FROM s1 LEFT JOIN s2 USING (c, sid) LEFT JOIN s3 USING (c, sid) GROUP BY c)
SELECT CASE WHEN c <> '' THEN c[2:] END AS channel, step, name, sessions, sessions / n1 AS share
FROM (SELECT c, n1, 1 AS step, 'search' AS name, n1 AS sessions FROM n
      UNION ALL SELECT c, n1, 2, 'impression', n2 FROM n
      UNION ALL SELECT c, n1, 3, 'click', n3 FROM n)
"""


def session_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far sessions get from a search to seeing a product to clicking one, per channel."""
    return funnel.session_funnel(read_table(spark, tables_dir, "landed_events"))


AD_LIFT_SQL = f"""
WITH t AS (SELECT sid, productId, type = 'ad' AND action = 'impression' AS viewed,
                  type = 'component' AND action = 'click' AS clicked, {EVENT_TIME_SQL} AS et
           FROM landed_events WHERE sid IS NOT NULL),
s AS (SELECT productId, sid, min(et) FILTER (WHERE viewed) AS view, max(et) FILTER (WHERE clicked) AS click
      FROM t WHERE et IS NOT NULL AND productId IS NOT NULL GROUP BY ALL),
n AS (SELECT productId, count(view) AS shown, count(*) FILTER (WHERE click > view) AS shown_clicked,
             (SELECT count(DISTINCT sid) FROM t WHERE et IS NOT NULL) - count(view) AS others,
             count(*) FILTER (WHERE view IS NULL AND click IS NOT NULL) AS others_clicked
      FROM s GROUP BY productId)
SELECT *, shown_clicked / shown AS shown_rate,
       CASE WHEN others > 0 THEN others_clicked / others END AS others_rate
FROM n WHERE shown > 0
"""


def ad_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether sessions that saw a product's ad click the product more often than others."""
    return audiences.ad_lift(read_table(spark, tables_dir, "landed_events"))


def frequent_product_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product sequences of any length that many sessions follow."""
    return sequences.frequent_product_sequences(_final(spark, tables_dir))
