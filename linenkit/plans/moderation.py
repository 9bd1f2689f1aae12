"""Learned moderation aid: the chance that staff would hide a review.

Features come from the decoded review document (ratings read as JavaScript
numbers, text lengths, photo count, name presence); the label is the
document's current ``hidden`` flag (the JSON boolean true). A logistic
regression from Spark ML is fitted on the satisfaction reviews and scores
every one of them; fitting is a distributed aggregation over the rows. Its
passes read the stored features, never the documents again.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.functions.jsonval import as_array, is_finite, is_json_true, js_number, js_string, js_truthy, with_fields
from linenkit.functions.text import utf16_length
from linenkit.operators.documents import with_decoded
from linenkit.operators.reviews import SATISFACTION
from linenkit.sources.tables import read_table, stored

RATED = ["starRating", "q1", "q2", "q3", "q4"]
TEXTS = ["title", "body", "positive", "improvement", "name"]
FEATURES = ([f"n_{f}" for f in RATED] + [f"has_{f}" for f in RATED] + [f"len_{f}" for f in TEXTS]
            + ["photos"])


def review_features(feedback: DataFrame) -> DataFrame:
    """One row per decodable satisfaction review: ``id``, ``label`` and numeric features."""
    rows = with_decoded(feedback.filter(F.col("type") == SATISFACTION)).filter("decoded_ok")
    rows = with_fields(rows, "doc", RATED + TEXTS + ["hidden", "photos"])
    # One expression turns all fields into text: it is long, and the plan would repeat it wherever a field is read.
    values = F.array(*[F.struct(F.col(f"f_{f}").alias("v"), F.col(f"f_{f}_t").alias("t")) for f in RATED + TEXTS])
    rows = rows.select("*", F.transform(values, lambda x: js_string(x["v"], x["t"])).alias("strings"))
    string = {f: F.col("strings")[i] for i, f in enumerate(RATED + TEXTS)}
    rows = rows.select("*", *[js_number(f"f_{f}", f"f_{f}_t", string[f]).alias(f"number_{f}") for f in RATED])
    cols = [F.col("id"), is_json_true("f_hidden", "f_hidden_t").cast("double").alias("label")]
    for f in RATED:
        n = F.col(f"number_{f}")
        cols.append(F.when(is_finite(n), F.least(F.greatest(n, F.lit(-10.0)), F.lit(10.0))).otherwise(0.0)
                    .alias(f"n_{f}"))
        cols.append(is_finite(n).cast("double").alias(f"has_{f}"))
    for f in TEXTS:
        text = F.when(js_truthy(f"f_{f}", f"f_{f}_t"), string[f]).otherwise(F.lit(""))
        cols.append(F.log1p(utf16_length(text)).alias(f"len_{f}"))
    cols.append(F.coalesce(F.size(as_array("f_photos")), F.lit(0)).cast("double").alias("photos"))
    return rows.select(*cols)


def fit_hide_model(features: DataFrame):
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    return Pipeline(stages=[assembler, model]).fit(features)


def score(model, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select("id", F.col("label").cast("boolean").alias("hidden"),
                         vector_to_array("probability")[1].alias("score"))


def hide_prediction(spark: SparkSession, location: str) -> DataFrame:
    """Score every satisfaction review with the model fitted on current hidden flags."""
    features = stored(review_features(read_table(spark, location, "feedback")), "review-features")
    return score(fit_hide_model(features), features)
