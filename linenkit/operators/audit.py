"""Access audits over request logs.

These operators report what the site's access rules decide for logged
requests: which client sent them, which cookies they carried, whether the
admin session token was valid, whether the Origin matched and whether read
or write access would be granted. All per-request work is row-local (arrays
and higher-order functions inside one row), so the only shuffle is the one
that removes copies of a logged request.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linenkit.functions.http import client_address, origin_ok, query_param, route_of, url_path
from linenkit.functions.text import header_trim, js_trim, utf16_length

SESSION_COOKIE = "adm_session"
MAX_TOKEN_LEN = 512
NOT_CONFIGURED = "admin auth not configured"
TOKEN_STATES = ["valid", "expired", "bad signature", "malformed", "empty"]


@dataclass(frozen=True)
class AccessPolicy:
    """Admin access settings; ``configured`` false means no admin auth is set up."""

    configured: bool = True
    secret: str | None = None
    api_key: str | None = None
    cookie_name: str = SESSION_COOKIE


# Reference query for client attribution (DuckDB, over the raw request log); the
# character list is the JavaScript white-space set.
CLIENT_KEYS_SQL = """
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(5760)
                   || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
                   || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
                   || chr(8287) || chr(12288) || chr(65279) AS c),
r AS (SELECT DISTINCT ON (seq) seq, client_ip, forwarded_for FROM http_requests)
SELECT seq, coalesce(nullif(trim(coalesce(client_ip, ''), (SELECT c FROM ws)), ''),
                     nullif(trim(split_part(coalesce(forwarded_for, ''), ',', 1), (SELECT c FROM ws)), ''),
                     'unknown') AS client
FROM r
"""


def client_keys(log: DataFrame) -> DataFrame:
    """The client address each request is attributed to."""
    return log.select("seq", client_address("client_ip", "forwarded_for").alias("client"))


def parse_cookie_header(cookie: Column) -> Column:
    """A Cookie header as ``array<struct<name, value, bad>>``, last duplicate winning.

    Parts without '=' or with an empty name are skipped; values are trimmed and
    percent-decoded with '+' kept; a malformed escape gives a NULL value and
    ``bad`` true. Everything happens inside the row.
    """
    parts = F.split(F.coalesce(cookie, F.lit("")), ";")
    with_eq = F.filter(parts, lambda p: F.instr(p, "=") > 0)
    pairs = F.transform(with_eq, lambda p: F.struct(
        js_trim(F.substring_index(p, "=", 1)).alias("name"),
        js_trim(F.substring(p, F.instr(p, "=") + 1, 1 << 30)).alias("raw")))
    named = F.filter(pairs, lambda x: x["name"] != "")
    decoded = F.transform(named, lambda x: F.struct(
        x["name"].alias("name"),
        F.try_url_decode(F.regexp_replace(x["raw"], "\\+", "%2B")).alias("value")))
    checked = F.transform(decoded, lambda x: F.struct(
        x["name"].alias("name"), x["value"].alias("value"), x["value"].isNull().alias("bad")))
    return F.filter(checked, lambda x, i: ~F.exists(
        F.slice(checked, i + 2, 1 << 20), lambda y: y["name"] == x["name"]))


def cookie_extract(log: DataFrame) -> DataFrame:
    """One row per request and cookie name (see ``parse_cookie_header``)."""
    rows = log.select("seq", F.explode(parse_cookie_header(F.col("cookie"))).alias("c"))
    return rows.select("seq", F.col("c.name").alias("name"), F.col("c.value").alias("value"),
                       F.when(F.col("c.bad"), F.lit("malformed cookie")).alias("reject_reason"))


def _hmac_pads(secret: str) -> tuple[bytes, bytes]:
    """HMAC-SHA256 inner and outer key pads (RFC 2104) for a secret."""
    key = secret.encode("utf-8")
    if len(key) > 64:
        key = hashlib.sha256(key).digest()
    key = key.ljust(64, b"\0")
    return bytes(b ^ 0x36 for b in key), bytes(b ^ 0x5C for b in key)


TOKEN_VERSION = "v1"


def _pads_frame(spark: SparkSession, secret: str | None) -> DataFrame:
    """The signing pads per token version, joined in so they never appear in a plan's literals."""
    if secret is None:
        return spark.createDataFrame([(TOKEN_VERSION, None, None)], "_pad_version STRING, _ipad BINARY, _opad BINARY")
    ipad, opad = _hmac_pads(secret)
    return spark.createDataFrame([(TOKEN_VERSION, bytearray(ipad), bytearray(opad))],
                                 "_pad_version STRING, _ipad BINARY, _opad BINARY")


def _base64url(b: Column) -> Column:
    return F.regexp_replace(F.translate(F.base64(b), "+/", "-_"), "=+$", "")


def with_cookie_facts(log: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Add ``cookies``, ``has_session``, ``token``, ``cookie_bad`` and ``token_state``."""
    df = log.withColumn("cookies", parse_cookie_header(F.col("cookie")))
    session = F.filter(F.col("cookies"), lambda c: c["name"] == policy.cookie_name)
    df = (df.withColumn("has_session", F.size(session) > 0)
          .withColumn("token", F.get(session, 0)["value"])
          .withColumn("cookie_bad", F.exists(F.col("cookies"), lambda c: c["bad"])))
    spark = log.sparkSession
    # Tokens are signed per version; the one-row pads table joins on the token's version prefix.
    pads = F.broadcast(_pads_frame(spark, policy.secret))
    df = df.withColumn("_version", F.get(F.split(F.col("token"), "\\."), 0))
    df = df.join(pads, df["_version"] == pads["_pad_version"], "left").drop("_version", "_pad_version")
    token = F.col("token")
    parts = F.split(token, "\\.")
    shaped = ((utf16_length(token) <= MAX_TOKEN_LEN) & (F.size(parts) == 4)
              & (F.get(parts, 0) == TOKEN_VERSION) & F.get(parts, 1).rlike("^[0-9]{1,12}\\z")
              & (F.get(parts, 2) != ""))
    message = F.concat(F.lit(TOKEN_VERSION + "."), F.get(parts, 1), F.lit("."), F.get(parts, 2))
    inner = F.unhex(F.sha2(F.concat(F.col("_ipad"), F.encode(message, "UTF-8")), 256))
    signature = _base64url(F.unhex(F.sha2(F.concat(F.col("_opad"), inner), 256)))
    signed = F.coalesce(signature == F.get(parts, 3), F.lit(False))
    not_expired = F.get(parts, 1).cast("decimal(13,0)") > F.floor(F.unix_micros("ts") / 1_000_000)
    state = (F.when(token.isNull() | (token == ""), F.lit("empty"))
             .when(~F.coalesce(shaped, F.lit(False)), F.lit("malformed"))
             .when(~signed, F.lit("bad signature"))
             .when(~not_expired, F.lit("expired"))
             .otherwise(F.lit("valid")))
    return df.withColumn("token_state", F.when(F.col("has_session"), state)).drop("_ipad", "_opad")


def token_audit(log: DataFrame, policy: AccessPolicy) -> DataFrame:
    """State of the session token of each request whose cookies name it."""
    facts = with_cookie_facts(log.select("seq", "ts", "cookie"), policy)
    return facts.filter("has_session").select("seq", F.col("token_state").alias("state"))


def origin_audit(log: DataFrame) -> DataFrame:
    """Whether each request's Origin matches its own host."""
    return log.select("seq", origin_ok("origin", "url").alias("origin_ok"))


def with_access(log: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Add ``read``, ``write`` and ``reason`` (plus the cookie facts) to each request.

    Read needs a valid session token or the exact API key (header spaces and
    tabs removed). Write also needs a matching origin whenever a non-empty
    session cookie is present, valid or not. A malformed cookie escape denies both.
    """
    df = with_cookie_facts(log, policy)
    # Compared by hash, so that printed plans and event logs don't hold the key.
    key_ok = F.lit(False) if policy.api_key is None else F.coalesce(
        F.sha2(header_trim(F.col("api_key")).cast("binary"), 256)
        == F.lit(hashlib.sha256(policy.api_key.encode()).hexdigest()), F.lit(False))
    df = df.withColumn("key_ok", key_ok).withColumn("origin_ok", origin_ok("origin", "url"))
    read = ~F.col("cookie_bad") & (F.coalesce(F.col("token_state") == "valid", F.lit(False)) | F.col("key_ok"))
    session_present = F.coalesce(F.col("token") != "", F.lit(False))
    write = read & (~session_present | F.col("origin_ok"))
    if not policy.configured:
        return (df.withColumn("read", F.lit(False)).withColumn("write", F.lit(False))
                .withColumn("reason", F.lit(NOT_CONFIGURED)))
    df = df.withColumn("read", read).withColumn("write", write)
    return df.withColumn("reason", F.when(F.col("write"), F.lit(None).cast("string"))
                         .when(F.col("cookie_bad"), F.lit("malformed cookie"))
                         .otherwise(F.lit("unauthorized")))


def access_audit(log: DataFrame, policy: AccessPolicy) -> DataFrame:
    """Read and write decisions with the reason for a refusal."""
    cols = ["seq", "ts", "url", "origin", "cookie", "api_key"]
    return with_access(log.select(*cols), policy).select("seq", "read", "write", "reason")


def with_admin_need(log_with_parse: DataFrame) -> DataFrame:
    """Classify each request's admin need: ``write``, ``read`` or NULL (public).

    Expects ``json_type`` (the body's JSON type after the length and parse
    checks) for bulk order detection.
    """
    path = url_path("url")
    method = F.col("method")

    def first(name: str) -> Column:
        return query_param("url", name)

    write = (((method == "DELETE") & path.isin("/api/orders", "/api/feedback"))
             | ((method == "PUT") & (path == "/api/feedback"))
             | (method.isin("PUT", "POST") & (path == "/api/admin-store"))
             | ((method == "POST") & (path == "/api/orders") & (F.col("json_type") == "array")))
    read = (((method == "GET") & (path == "/api/orders"))
            | ((method == "GET") & (path == "/api/admin-store") & ~F.coalesce(first("public") == "1", F.lit(False)))
            | ((method == "GET") & (path == "/api/feedback")
               & ~F.coalesce(first("photo") == "1", F.lit(False))
               & ~F.coalesce(first("public") == "1", F.lit(False))
               & ~F.coalesce(first("summary") == "1", F.lit(False))))
    action = (F.when((method == "POST") & (path == "/api/orders"), F.lit("order bulk"))
              .when((method == "DELETE") & (path == "/api/orders"), F.lit("order delete"))
              .when((method == "PUT") & (path == "/api/feedback"), F.lit("feedback moderate"))
              .when((method == "DELETE") & (path == "/api/feedback"), F.lit("feedback delete"))
              .when(path == "/api/admin-store", F.lit("store write")))
    need = F.when(F.coalesce(write, F.lit(False)), F.lit("write")).when(F.coalesce(read, F.lit(False)), F.lit("read"))
    return log_with_parse.withColumn("need", need).withColumn("action", F.when(need == "write", action))


def session_token_health(tokens: DataFrame) -> DataFrame:
    """Daily counts of session tokens per state (input: seq, ts, state)."""
    return tokens.groupBy(F.to_date("ts").alias("day"), "state").agg(F.count(F.lit(1)).alias("requests"))


def unauthorized_admin_attempts(admin: DataFrame) -> DataFrame:
    """Per day and client, admin requests and how many were refused (input: ts, client, need, denied)."""
    per = admin.groupBy(F.to_date("ts").alias("day"), "client").agg(
        F.count(F.lit(1)).alias("admin_requests"), F.count_if("denied").alias("denied"))
    return per.filter(F.col("denied") > 0).select("day", "client", "admin_requests",
                                                 F.col("denied").cast("long").alias("denied"))


# Reference query for the daily top clients over the raw request log (DuckDB).
# The character list is the JavaScript white-space set that the client rule trims.
TOP_CLIENTS_DAILY_SQL = """
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(5760)
                   || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
                   || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
                   || chr(8287) || chr(12288) || chr(65279) AS c),
r AS (SELECT DISTINCT ON (seq) seq, ts, client_ip, forwarded_for FROM http_requests),
k AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
             coalesce(nullif(trim(coalesce(client_ip, ''), (SELECT c FROM ws)), ''),
                      nullif(trim(split_part(coalesce(forwarded_for, ''), ',', 1), (SELECT c FROM ws)), ''),
                      'unknown') AS client
      FROM r),
c AS (SELECT day, client, count(*) AS requests FROM k GROUP BY day, client)
SELECT day, CAST(rank AS INTEGER) AS rank, client, requests FROM (
  SELECT day, client, requests,
         row_number() OVER (PARTITION BY day ORDER BY requests DESC, client ASC) AS rank FROM c)
WHERE rank <= 10
"""


def top_clients_daily(log: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest clients per day; ties by client text ascending."""
    per = log.select(F.to_date("ts").alias("day"), client_address("client_ip", "forwarded_for").alias("client"))
    counts = per.groupBy("day", "client").agg(F.count(F.lit(1)).alias("requests"))
    w = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("client").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("day", "rank", "client", "requests")


def distinct_clients_daily_approx(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per UTC day and route (HyperLogLog++, ``rsd`` relative error)."""
    per = log.select(F.to_date("ts").alias("day"), route_of("url").alias("route"),
                     client_address("client_ip", "forwarded_for").alias("client"))
    return per.groupBy("day", "route").agg(F.approx_count_distinct("client", rsd).cast("double").alias("clients_est"))


def body_length_quantiles_approx(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate body-length percentiles per method and route, with exact count and maximum."""
    per = log.filter(F.col("body").isNotNull()).select(
        "method", route_of("url").alias("route"), utf16_length("body").alias("length"))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    out = per.groupBy("method", "route").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"),
                                             F.max("length").alias("max_len"))
    return out.select("method", "route", "rows", F.col("q")[0].cast("long").alias("p50"),
                      F.col("q")[1].cast("long").alias("p90"), F.col("q")[2].cast("long").alias("p99"),
                      F.col("max_len").cast("long").alias("max_len"))
