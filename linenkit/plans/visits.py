"""Visits to the site: a client's requests without a long pause, and what they led to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.functions.http import client_address, query_param, url_path
from linenkit.operators import throttle as T
from linenkit.plans.logs import requests
from linenkit.plans.replay import order_intake

#: A request that comes later than this after the client's request before it opens a new visit.
PAUSE_MS = 1_800_000


def visits(hits: DataFrame, pause_ms: int = PAUSE_MS) -> DataFrame:
    """One row per visit from requests with seq, ts, client, ``review`` and ``created`` (whether one reads reviews or creates an order).

    ``read_reviews`` tells whether reviews were read before the visit's first order, or at all if it has none. Requests count at
    their own time, however late they were logged. A busy client's requests are compared slice by slice of time.
    """
    hits = hits.withColumn("t", F.unix_micros("ts")).withColumn("at", F.struct("t", "seq"))
    bounds = T.slice_bounds(hits, "t")
    hits = T.prefix_max_before(hits, ["client"], ["t", "seq"], "t", "_before", bounds)
    opens = F.col("_before").isNull() | (F.col("t") - F.col("_before") > pause_ms * 1000)
    hits = T.prefix_max_before(hits.withColumn("_opening", F.when(opens, F.col("at"))), ["client"], ["t", "seq"], "_opening", "visit", bounds, inclusive=True)
    found = hits.groupBy("client", "visit").agg(
        F.min("ts").alias("started"), F.max("ts").alias("ended"), F.count(F.lit(1)).alias("requests"), F.count_if("created").alias("orders"),
        F.min(F.when(F.col("review"), F.col("at"))).alias("read"), F.min(F.when(F.col("created"), F.col("at"))).alias("ordered"))
    read_first = F.col("read").isNotNull() & (F.col("ordered").isNull() | F.coalesce(F.col("read") < F.col("ordered"), F.lit(False)))
    return found.select("client", F.col("visit.seq").alias("first_seq"), "started", "ended", "requests", "orders", read_first.alias("read_reviews"))


def review_visits(spark: SparkSession, location: str) -> DataFrame:
    """Visits of all known clients with their orders, and whether they read reviews before ordering."""
    asks = lambda name: F.coalesce(query_param("url", name) == "1", F.lit(False))
    review = (F.col("method") == "GET") & F.coalesce(url_path("url") == "/api/feedback", F.lit(False)) & (asks("photo") | asks("public") | asks("summary"))
    hits = requests(spark, location).select("seq", "ts", client_address("client_ip", "forwarded_for").alias("client"), review.alias("review"))
    created = order_intake(spark, location).filter(F.col("outcome") == "created").select("seq", F.lit(True).alias("created"))
    hits = hits.filter(F.col("client") != "unknown").join(created, "seq", "left")
    return visits(hits.withColumn("created", F.coalesce("created", F.lit(False))))
