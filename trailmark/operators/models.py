"""Campaign models learned from the final table with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmark.operators.events import routed_events, with_event_time
from trailmark.operators.sessions import session_summary

# Categorical features of a click model.  Product ids are left out by
# default: with few impressions per product they mostly add variance.
CLICK_FEATURES = ["type", "channel", "culture", "hour"]


def click_training_rows(final_events: DataFrame) -> DataFrame:
    """Ad and component rows with an exact 'impression' or 'click' action,
    labelled 1 for a click, with their categorical features."""
    rows = with_event_time(routed_events(final_events)).where(
        F.col("type").isin("ad", "component") & F.col("action").isin("impression", "click")
    )
    return rows.select(
        "sid",
        "type",
        "channel",
        "culture",
        "productId",
        "event_time",
        F.coalesce(
            F.pmod(F.floor(F.unix_micros("event_time") / F.lit(3_600_000_000)), F.lit(24)).cast("string"),
            F.lit("none"),
        ).alias("hour"),
        (F.col("action") == "click").cast("int").alias("label"),
    )


def predict_click(
    final_events: DataFrame,
    holdout_fraction: float = 0.2,
    num_features: int = 1 << 12,
    reg_param: float = 0.1,
    seed: int = 7,
    features: list[str] | None = None,
) -> DataFrame:
    """Probability that an ad or component impression is clicked.

    Hashed one-hot features (by default type, channel, culture and hour of
    day; ``productId`` can be added) feed a regularised logistic regression;
    hashing needs no dictionary on the driver, so any number of distinct
    values is fine.  Whole sessions are held out for evaluation; every row is
    scored and marked ``train`` or ``test``.
    """
    rows = click_training_rows(final_events)
    bucket = F.abs(F.xxhash64("sid", F.lit(seed))) % 1000
    rows = rows.withColumn(
        "split", F.when(bucket < int(holdout_fraction * 1000), F.lit("test")).otherwise(F.lit("train"))
    )
    cols = features or CLICK_FEATURES
    hasher = FeatureHasher(
        inputCols=cols, outputCol="features", numFeatures=num_features, categoricalCols=cols
    )
    model = Pipeline(
        stages=[
            hasher,
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50),
        ]
    ).fit(rows.where(F.col("split") == "train"))
    scored = model.transform(rows)
    return scored.select(
        "sid",
        "type",
        "channel",
        "culture",
        "productId",
        "event_time",
        "label",
        vector_to_array("probability")[1].alias("click_probability"),
        F.col("prediction").cast("int").alias("predicted"),
        "split",
    )


def segment_sessions(
    final_events: DataFrame, clicker_share: float = 0.25, searcher_share: float = 0.5
) -> DataFrame:
    """Behaviour segment per session id.

    ``clicker`` when at least ``clicker_share`` of its events are clicks,
    else ``searcher`` when at least ``searcher_share`` are searches, else
    ``browser``.  Features come from the session summary, one aggregation.
    """
    summary = session_summary(routed_events(final_events))
    search = F.col("searches") / F.col("events")
    click = F.col("clicks") / F.col("events")
    return summary.select(
        "sid",
        "events",
        "searches",
        "clicks",
        "products",
        search.alias("search_share"),
        click.alias("click_share"),
        F.when(click >= clicker_share, F.lit("clicker"))
        .when(search >= searcher_share, F.lit("searcher"))
        .otherwise(F.lit("browser"))
        .alias("segment"),
    )
