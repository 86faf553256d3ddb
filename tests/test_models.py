"""Click model: held-out accuracy on rows with a planted signal."""

from __future__ import annotations

import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from rules import EVENT_FIELDS

from trailmark.operators import models
from trailmark.schema import EVENT_SCHEMA


def test_click_model_learns_a_planted_signal(spark):
    # Made-up impressions: web ads are clicked far more often than the rest.
    rnd = random.Random(4)
    rows = []
    for i in range(4000):
        channel = rnd.choice(["web", "mobile"])
        kind = rnd.choice(["ad", "component"])
        rate = 0.6 if (channel == "web" and kind == "ad") else 0.1
        action = "click" if rnd.random() < rate else "impression"
        d = {
            "sid": f"s{i // 4}",
            "channel": channel,
            "type": kind,
            "action": action,
            "culture": rnd.choice(["en_US", "tr_TR"]),
            "timestamp": f"2024-11-{8 + i % 20:02d}T{i % 24:02d}:00:00",
            "productId": str(rnd.randrange(50)),
        }
        rows.append(tuple(d.get(f) for f in EVENT_FIELDS))
    scored = models.predict_click(spark.createDataFrame(rows, EVENT_SCHEMA))
    assert scored.count() == len(rows)
    test = scored.where(F.col("split") == "test").withColumn("y", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="click_probability", labelCol="y").evaluate(test)
    assert auc > 0.75
