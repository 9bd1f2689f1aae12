"""The HTTP status and message the site's handlers return for each logged request.

Outcomes of the order, review and store handlers come from the log replays;
reads are decided by the access audit; anything a handler does not serve is
'method not allowed'. One row per distinct request to the three handlers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.functions.http import query_param
from linenkit.plans import logs as L
from linenkit.plans import replay as P

# Status codes of the handlers' outcome messages.
STATUS = {
    "ok": 200, "created": 200, "duplicate id": 409, "too many requests": 429, "payload too large": 413,
    "too many items": 413, "invalid json": 400, "invalid order": 400, "invalid body": 400, "too many fields": 400,
    "invalid id": 400, "id required": 400, "order too large": 400, "bad request": 400, "no valid keys": 400,
    "unauthorized": 401, "not found": 404, "method not allowed": 405, "admin auth not configured": 503,
    "malformed cookie": 500,
}


def _status(message):
    mapping = F.create_map(*[x for k, v in STATUS.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(mapping[message], F.when(message.startswith("invalid value for "), F.lit(400)))


def request_outcomes(spark: SparkSession, location: str) -> DataFrame:
    inp = P.replay_input(spark, location)
    orders = P.replay_orders(inp)
    reviews = P.replay_feedback(inp)
    handled = [
        orders.intake.select("seq", "outcome"),
        orders.bulk.select("seq", "outcome"),
        orders.deletion.select("seq", "outcome"),
        reviews.intake.select("seq", "outcome"),
        reviews.moderation.select("seq", "outcome"),
        reviews.deletion.select("seq", "outcome"),
        P.sync_store_writes(inp).select("seq", "outcome"),
        L.photo_lookup(spark, location).select("seq", "outcome"),
    ]
    decided = handled[0]
    for part in handled[1:]:
        decided = decided.unionByName(part)
    log = inp.enriched.select("seq", "method", "path", "route", "url", "read", "refusal").join(decided, "seq", "left")
    public_feed = (F.coalesce(query_param("url", "public") == "1", F.lit(False))
                   | F.coalesce(query_param("url", "summary") == "1", F.lit(False)))
    public_flags = F.coalesce(query_param("url", "public") == "1", F.lit(False))
    read_outcome = F.when(F.col("read"), F.lit("ok")).otherwise(F.col("refusal"))
    get_outcome = (F.when((F.col("path") == "/api/feedback") & public_feed, F.lit("ok"))
                   .when((F.col("path") == "/api/admin-store") & public_flags, F.lit("ok"))
                   .otherwise(read_outcome))
    served = {"/api/orders": ["GET", "POST", "DELETE"], "/api/feedback": ["GET", "POST", "PUT", "DELETE"],
              "/api/admin-store": ["GET", "PUT", "POST"]}
    allowed_method = None
    for path, methods in served.items():
        cond = (F.col("path") == path) & F.col("method").isin(methods)
        allowed_method = cond if allowed_method is None else (allowed_method | cond)
    message = (F.when(~allowed_method, F.lit("method not allowed"))
               # The handlers fail on a cookie they can't decode, wherever they ask for admin access.
               .when((F.col("outcome") == "unauthorized") & (F.col("refusal") == "malformed cookie"), F.col("refusal"))
               .when(F.col("outcome").isNotNull(), F.col("outcome"))
               .when(F.col("method") == "GET", get_outcome)
               .otherwise(F.lit("method not allowed")))
    out = log.withColumn("message", message)
    return out.select("seq", "route", "method", _status(F.col("message")).alias("status"), "message")
