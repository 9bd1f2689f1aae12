import datetime as dt
import json
import math
import random
import time

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from linenkit.plans.moderation import fit_hide_model, hide_prediction, review_features, score

FEEDBACK = "id string, type string, data string, created_at timestamp, created_seq long"


def test_hide_model_ranks_held_out_reviews(spark):
    # Made-up reviews: hidden ones tend to have low stars and long complaints.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        hidden = rng.random() < 0.3
        star = rng.choice([1, 1, 2, 3]) if hidden else rng.choice([3, 4, 5, 5])
        doc = {"id": f"r{i}", "starRating": star, "q1": rng.randint(1, 5),
               "improvement": "x" * (rng.randint(200, 900) if hidden else rng.randint(0, 60))}
        if hidden:
            doc["hidden"] = True
        rows.append((f"r{i}", "satisfaction", json.dumps(doc), dt.datetime(2024, 1, 1), i))
    fb = spark.createDataFrame(rows, FEEDBACK)
    features = review_features(fb).withColumn("_fold", F.abs(F.hash("id")) % 4)
    train, test = features.filter("_fold != 0"), features.filter("_fold = 0")
    model = fit_hide_model(train)
    scored = score(model, test).withColumn("label", F.col("hidden").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc > 0.9
    assert scored.count() == test.count()


def test_features_read_values_as_the_site_does(spark):
    # A made-up review.
    doc = {"starRating": [["4"]], "q1": "0x10", "q2": None, "q3": {}, "q4": " 2.5 ", "title": [1, [2, None]], "body": 0, "name": "a😀",
           "photos": ["p", "q"], "hidden": "true"}
    row = review_features(spark.createDataFrame([("r", "satisfaction", json.dumps(doc), None, 1)], FEEDBACK)).first()
    assert [row[f"n_{f}"] for f in ("starRating", "q1", "q2", "q3", "q4")] == [4, 10, 0, 0, 2.5]
    assert [row[f"has_{f}"] for f in ("starRating", "q1", "q2", "q3", "q4")] == [1, 1, 1, 0, 1]
    assert [round(math.expm1(row[f"len_{f}"])) for f in ("title", "body", "positive", "name")] == [4, 0, 0, 3]
    assert (row.photos, row.label) == (2, 0)


def test_prediction_of_few_reviews_takes_little_time(spark, scratch):
    # Made-up reviews.
    rows = [(f"r{i}", "satisfaction", json.dumps({"starRating": i % 5 + 1, "hidden": i % 5 == 0}), None, i) for i in range(50)]
    spark.createDataFrame(rows, FEEDBACK).write.parquet(f"{scratch}/feedback.parquet")
    began = time.monotonic()
    scores = {r.id: r.score for r in hide_prediction(spark, scratch).collect()}
    assert time.monotonic() - began < 200
    assert len(scores) == 50 and scores["r0"] > scores["r4"]
