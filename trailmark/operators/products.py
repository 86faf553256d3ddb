"""Product analytics: click-through, co-occurrence, recommendations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.operators.events import routed_events
from trailmark.workspace import Scratch, materialize

# Products of one session that one task pairs up with as many others.
SESSION_BLOCK = 1000

# Partners of a product that are looked up together.
PARTNER_BLOCK = 16

# Parts into which the sessions that ask for the most touched products are dealt.
SALTS = 64


def _ctr(clicks: Column, impressions: Column) -> Column:
    return F.when(impressions > 0, clicks / impressions)


def click_through(events: DataFrame, *keys: str) -> DataFrame:
    """Impressions, clicks and their ratio per key, counting only rows whose
    action is exactly 'impression' or 'click'."""
    rated = events.where(F.col("action").isin("impression", "click"))
    counts = rated.groupBy(*keys).agg(
        F.count_if(F.col("action") == "impression").alias("impressions"),
        F.count_if(F.col("action") == "click").alias("clicks"),
    )
    return counts.withColumn("ctr", _ctr(F.col("clicks"), F.col("impressions")))


def product_ctr(final_events: DataFrame) -> DataFrame:
    """Click-through rate per product id (exact text) in the final table."""
    return click_through(final_events.where(F.col("productId").isNotNull()), "productId")


def ad_ctr_by_culture_channel(events: DataFrame) -> DataFrame:
    """Click-through rate of ads per culture and channel."""
    return click_through(events.where(F.col("type") == "ad"), "culture", "channel")


def component_ctr_by_channel(events: DataFrame) -> DataFrame:
    """Per channel: component impressions, clicks, rate and distinct products."""
    components = events.where(F.col("type") == "component")
    counts = components.groupBy("channel").agg(
        F.count_if(F.col("action") == "impression").alias("impressions"),
        F.count_if(F.col("action") == "click").alias("clicks"),
        F.count_distinct("productId").alias("products"),
    )
    return counts.select(
        "channel",
        "impressions",
        "clicks",
        _ctr(F.col("clicks"), F.col("impressions")).alias("ctr"),
        "products",
    )


def session_products(final_events: DataFrame) -> DataFrame:
    """Distinct (sid, productId) touches: non-null sid, non-empty product."""
    return (
        final_events.where(
            F.col("sid").isNotNull() & F.col("productId").isNotNull() & (F.col("productId") != "")
        )
        .select("sid", "productId")
        .distinct()
    )


def product_co_occurrence(final_events: DataFrame, min_sessions: int = 5) -> DataFrame:
    """Unordered product pairs touched together by at least ``min_sessions``
    sessions, with that number of sessions.

    Exact, without pairing up the products of the busiest sessions:

    * products touched by fewer than ``min_sessions`` sessions cannot be in a
      qualifying pair and are dropped first;
    * the ``min_sessions - 1`` sessions with the most products are set aside.
      A qualifying pair has at least ``min_sessions`` sessions, so at least one
      of them is an ordinary session: pairs enumerated within ordinary sessions
      are a complete candidate list;
    * the set-aside sessions then add their count to each candidate by two
      lookups, at most ``min_sessions - 1`` rows per candidate;
    * an ordinary session with many products is paired up in blocks of them,
      so that no task gets all pairs of a large session.
    """
    return _co_occurrence(materialize(session_products(final_events), "touches"), min_sessions)


def _co_occurrence(touches: DataFrame, min_sessions: int) -> DataFrame:
    """Co-occurrence from materialized (sid, productId) touches, which every
    branch below reads."""
    frequent = (
        touches.groupBy("productId")
        .agg(F.count(F.lit(1)).alias("_support"))
        .where(F.col("_support") >= min_sessions)
        .select("productId")
    )
    kept = materialize(touches.join(frequent, "productId", "left_semi"), "frequent-touches")
    sizes = kept.groupBy("sid").agg(F.count(F.lit(1)).alias("_size"))
    heavy = (
        sizes.orderBy(F.col("_size").desc(), F.col("sid").asc())
        .limit(max(min_sessions - 1, 0))
        .select("sid")
    )
    # At most min_sessions - 1 rows: a proven bound, so broadcasting is safe.
    ordinary = (
        kept.join(F.broadcast(heavy), "sid", "left_anti")
        .join(sizes, "sid")
        .withColumn("_blocks", F.ceil(F.col("_size") / SESSION_BLOCK))
        .select(
            "sid",
            "productId",
            F.pmod(F.xxhash64("productId"), "_blocks").alias("_own"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)).alias("_other"),
        )
    )
    heavy_touches = kept.join(F.broadcast(heavy), "sid", "left_semi")

    a = ordinary.select("sid", "_own", "_other", F.col("productId").alias("product_a"))
    b = ordinary.select(
        "sid", F.col("_other").alias("_own"), F.col("_own").alias("_other"), F.col("productId").alias("product_b")
    )
    candidates = (
        a.join(b, ["sid", "_own", "_other"])
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("_ordinary"))
    )
    ha = heavy_touches.select(F.col("sid").alias("_sid_a"), F.col("productId").alias("product_a"))
    hb = heavy_touches.select(F.col("sid").alias("_sid_b"), F.col("productId").alias("_pb"))
    with_heavy = candidates.join(ha, "product_a", "left").join(
        hb, (F.col("product_b") == F.col("_pb")) & (F.col("_sid_a") == F.col("_sid_b")), "left"
    )
    return (
        with_heavy.groupBy("product_a", "product_b", "_ordinary")
        .agg((F.col("_ordinary") + F.count("_sid_b")).alias("sessions"))
        .where(F.col("sessions") >= min_sessions)
        .select("product_a", "product_b", "sessions")
    )


def recommend_products(final_events: DataFrame, top_n: int = 10, min_sessions: int = 5) -> DataFrame:
    """Up to ``top_n`` products for each session, none of which it has touched.

    A product's ``score`` is its strongest link to a product of the session: the
    number of sessions that touched both, if at least ``min_sessions`` did.
    ``because_of`` is that product.  Ties go to the smaller productId.  Sessions
    without any such product get the most touched products, with score 0.

    Sessions and products get surrogate ids, so the joins run on long keys.
    """
    with Scratch(final_events.sparkSession) as scratch:
        named = scratch.table(session_products(routed_events(final_events)), "touches")
        number = F.monotonically_increasing_id()
        sessions = scratch.table(named.select("sid").distinct().withColumn("_s", number), "session-ids")
        # Numbered in the order of their names, so that ties need no names.
        products = scratch.table(
            named.select("productId").distinct().orderBy("productId").withColumn("_p", number), "product-ids"
        )
        touches = scratch.table(
            named.join(sessions, "sid")
            .join(products, "productId")
            .select(F.col("_s").alias("sid"), F.col("_p").alias("productId")),
            "touch-ids",
        )
        pairs = scratch.table(_co_occurrence(touches, min_sessions), "pairs")
        linked = scratch.table(_best_partners(touches, pairs, top_n), "linked")
        rest = _most_touched(touches, touches.join(linked, "sid", "left_anti"), top_n)
        reasons = products.select(F.col("_p").alias("_src"), F.col("productId").alias("because_of"))
        return materialize(
            linked.unionByName(rest)
            .join(reasons, "_src", "left")
            .withColumnsRenamed({"sid": "_s", "productId": "_p"})
            .join(sessions, "_s")
            .join(products, "_p")
            .select("sid", "rank", "productId", "score", "because_of"),
            "recommendations",
        )


def _first(found: DataFrame, top_n: int, *order: Column) -> DataFrame:
    best = Window.partitionBy("sid").orderBy(*order)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_n)


def _best_partners(touches: DataFrame, pairs: DataFrame, top_n: int) -> DataFrame:
    """Per session the products with the strongest links to those it touched.

    A product among a session's best is preceded, in the partner list of the
    product that links it, only by better or touched ones.  So a session with k
    products needs just the first ``top_n + k - 1`` partners of each.
    """
    columns = ["_src", "productId", "sessions"]
    edges = pairs.toDF(*columns).unionByName(pairs.select("product_b", "product_a", "sessions").toDF(*columns))
    strongest = Window.partitionBy("_src").orderBy(F.desc("sessions"), "productId")

    def block(place: Column) -> Column:
        return F.floor((place - 1) / PARTNER_BLOCK).cast("int")

    partners = edges.withColumn("_place", F.row_number().over(strongest)).withColumn(
        "_block", block(F.col("_place"))
    )
    sizes = touches.groupBy("sid").agg((F.count(F.lit(1)) + top_n - 1).alias("_needed"))
    asked = touches.join(sizes, "sid").select(
        "sid",
        F.col("productId").alias("_src"),
        "_needed",
        F.explode(F.sequence(F.lit(0), block(F.col("_needed")))).alias("_block"),
    )
    found = (
        asked.join(partners, ["_src", "_block"])
        .where(F.col("_place") <= F.col("_needed"))
        .groupBy("sid", "productId")
        .agg(F.max(F.struct("sessions", (-F.col("_src")).alias("_minus"))).alias("_link"))
        .join(touches, ["sid", "productId"], "left_anti")
        .select("sid", "productId", F.col("_link.sessions").alias("score"), (-F.col("_link._minus")).alias("_src"))
    )
    return _first(found, top_n, F.desc("score"), F.col("productId"))


def _most_touched(touches: DataFrame, asking: DataFrame, top_n: int) -> DataFrame:
    """For each session in ``asking`` the most touched products it lacks: at
    most its own number of products stand before them."""
    sizes = asking.groupBy("sid").agg((F.count(F.lit(1)) + top_n).cast("int").alias("_needed"))
    longest = sizes.agg(F.max("_needed")).first()[0] or 0
    counts = touches.groupBy("productId").agg(F.count(F.lit(1)).alias("_touches"))
    order = [F.desc("_touches"), F.col("productId")]
    popular = (
        counts.orderBy(*order)
        .limit(longest)
        .select("productId", F.row_number().over(Window.orderBy(*order)).alias("_place"))
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    )
    found = (
        sizes.select(
            "sid",
            F.pmod(F.xxhash64("sid"), F.lit(SALTS)).cast("int").alias("_salt"),
            F.explode(F.sequence(F.lit(1), F.col("_needed"))).alias("_place"),
        )
        .join(popular, ["_place", "_salt"])
        .join(asking, ["sid", "productId"], "left_anti")
    )
    none = F.lit(None).cast("long").alias("_src")
    score = F.lit(0).cast("long").alias("score")
    return _first(found, top_n, F.col("_place")).select("sid", "productId", score, none, "rank")
