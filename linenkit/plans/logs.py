"""Jobs over the request log: audits, limiter labels and validation reports.

Each job reads the log once, applies row-local operators and removes copies of a
request (rows equal in ``seq``). Jobs that read bodies remove copies last, from
their narrow results: copies are exact, so they give equal rows, and no body is
shuffled. Only grouping reports and the limiter shuffle further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.functions.http import client_address, origin_ok, url_path
from linenkit.operators import audit as A
from linenkit.operators import intake as I
from linenkit.operators import throttle as T
from linenkit.sources.tables import distinct_requests, read_logins, read_requests, read_table

# Admin access settings of the logged deployment: the session-token secret,
# the admin API key and the session cookie's name.
SITE_POLICY = A.AccessPolicy(configured=True, secret="demo-session-secret-4417", api_key="adm-7d41c09e55b2f8a3",
                             cookie_name="adm_session")

# How long an admin session lasts after its login.
SESSION_SECONDS = 28_800


def log_bounds(spark: SparkSession, location: str) -> T.Slices:
    """Arrival-order slicing for the limiter, taken from the raw log's ``seq`` column."""
    return T.slice_bounds(read_table(spark, location, "http_requests").select("seq"), "seq")


def requests(spark: SparkSession, location: str) -> DataFrame:
    """Distinct requests of the log (copies of a seq removed)."""
    return read_requests(spark, location)


def logged_rows(spark: SparkSession, location: str) -> DataFrame:
    """The log as written, copies included."""
    return read_table(spark, location, "http_requests")


def client_keys(spark: SparkSession, location: str) -> DataFrame:
    """The client address each request is attributed to."""
    return A.client_keys(requests(spark, location))


def cookie_extract(spark: SparkSession, location: str) -> DataFrame:
    """One row per request and cookie name, last duplicate winning, values decoded."""
    return A.cookie_extract(requests(spark, location).select("seq", "cookie"))


def token_audit(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """State of the admin session token of each request that carries one."""
    return A.token_audit(requests(spark, location), policy)


def origin_audit(spark: SparkSession, location: str) -> DataFrame:
    """Whether each request's Origin matches its own host."""
    return A.origin_audit(requests(spark, location))


def access_audit(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """Read and write admin access decided for every request."""
    return A.access_audit(requests(spark, location), policy)


def admin_requests(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """Requests that need admin access, with their need, action, client and decision."""
    bulk_body = F.when((F.col("method") == "POST") & (url_path("url") == "/api/orders"), F.col("body"))
    df = I.with_payload(logged_rows(spark, location).withColumn("body", bulk_body))
    df = A.with_admin_need(df).filter(F.col("need").isNotNull())
    df = A.with_access(df, policy)
    granted = F.when(F.col("need") == "write", F.col("write")).otherwise(F.col("read"))
    df = df.select("seq", "ts", "need", "action", "write", "origin", "origin_ok", "token_state", "key_ok",
                   F.coalesce(F.col("token") != "", F.lit(False)).alias("session_present"),
                   client_address("client_ip", "forwarded_for").alias("client"), (~granted).alias("denied"))
    return distinct_requests(df)


def session_token_health(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """Daily counts of session tokens per state."""
    facts = A.with_cookie_facts(requests(spark, location).select("seq", "ts", "cookie"), policy)
    return A.session_token_health(facts.filter("has_session").select("ts", F.col("token_state").alias("state")))


def unauthorized_admin_attempts(spark: SparkSession, location: str,
                                policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """Per day and client, admin requests and how many were refused."""
    return A.unauthorized_admin_attempts(admin_requests(spark, location, policy))


def cross_origin_cookie_writes(spark: SparkSession, location: str,
                               policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """Admin writes carrying a session cookie from a foreign or unparseable origin."""
    df = admin_requests(spark, location, policy).filter(F.col("need") == "write")
    df = df.filter(F.col("session_present") & ~F.col("origin_ok"))
    return df.select("seq", "client", "origin", F.col("token_state").alias("token_state"), "key_ok")


def admin_action_trail(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """Every attempted admin change: action, client, credential and whether it was allowed."""
    df = admin_requests(spark, location, policy).filter(F.col("need") == "write")
    via = (F.when(F.coalesce(F.col("token_state") == "valid", F.lit(False)), F.lit("session"))
           .when(F.col("key_ok"), F.lit("api key")).otherwise(F.lit("none")))
    return df.select("seq", "ts", "action", "client", via.alias("via"), F.col("write").alias("allowed"))


# Reference query for the daily log-quality report (DuckDB, over the raw request log).
LOG_QUALITY_REPORT_SQL = """
WITH ws AS (SELECT chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(160) || chr(5760)
                   || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198)
                   || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239)
                   || chr(8287) || chr(12288) || chr(65279) AS c),
all_rows AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS rows FROM http_requests GROUP BY 1),
r AS (SELECT DISTINCT ON (seq) seq, ts, client_ip, forwarded_for FROM http_requests),
l AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, ts,
             max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before,
             coalesce(nullif(trim(coalesce(client_ip, ''), (SELECT c FROM ws)), ''),
                      nullif(trim(split_part(coalesce(forwarded_for, ''), ',', 1), (SELECT c FROM ws)), ''),
                      'unknown') AS client
      FROM r),
per AS (SELECT day, count(*) AS requests, count(*) FILTER (WHERE ts < before) AS late,
               count(*) FILTER (WHERE client = 'unknown') AS no_client FROM l GROUP BY day)
SELECT a.day, a.rows, coalesce(p.requests, 0) AS requests, a.rows - coalesce(p.requests, 0) AS copies,
       coalesce(p.late, 0) AS late, coalesce(p.no_client, 0) AS no_client
FROM all_rows a LEFT JOIN per p ON a.day = p.day
"""


def log_quality_report(spark: SparkSession, location: str) -> DataFrame:
    """Daily rows, distinct requests, copies, late requests and requests without a client.

    Counts rows before removing copies. A request is late when its time is
    earlier than the latest time of any request with a smaller ``seq``; that
    running maximum is computed per arrival slice, never in one task.
    """
    raw = read_table(spark, location, "http_requests")
    rows = raw.groupBy(F.to_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    reqs = read_requests(spark, location).select("seq", "ts", "client_ip", "forwarded_for")
    reqs = reqs.withColumn("_k", F.lit(0)).withColumn("_t", F.unix_micros("ts"))
    reqs = T.prefix_max_before(reqs, ["_k"], ["seq"], "_t", "_before", log_bounds(spark, location))
    per = reqs.groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("_t") < F.col("_before")).alias("late"),
        F.count_if(client_address("client_ip", "forwarded_for") == "unknown").alias("no_client"))
    out = rows.join(per, "day", "left")
    return out.select("day", "rows", F.coalesce("requests", F.lit(0)).alias("requests"),
                      (F.col("rows") - F.coalesce("requests", F.lit(0))).alias("copies"),
                      F.coalesce("late", F.lit(0)).cast("long").alias("late"),
                      F.coalesce("no_client", F.lit(0)).cast("long").alias("no_client"))


def top_clients_daily(spark: SparkSession, location: str) -> DataFrame:
    """The ten busiest clients per day."""
    return A.top_clients_daily(requests(spark, location))


def distinct_clients_daily_approx(spark: SparkSession, location: str) -> DataFrame:
    """Estimated distinct clients per day and route."""
    return A.distinct_clients_daily_approx(requests(spark, location))


def body_length_quantiles_approx(spark: SparkSession, location: str) -> DataFrame:
    """Approximate body-length percentiles per method and route."""
    return A.body_length_quantiles_approx(requests(spark, location))


def request_rate_limit(spark: SparkSession, location: str) -> DataFrame:
    """Limiter labels for every request, keyed by client, limit 20 per 10 minutes."""
    log = requests(spark, location).select("seq", "ts", "client_ip", "forwarded_for")
    log = log.withColumn("client", client_address("client_ip", "forwarded_for"))
    limit, window = T.REQUEST_LIMIT
    labelled = T.rate_limit(log.select("seq", "ts", "client"), F.col("client"), ["seq"], F.unix_millis("ts"),
                            limit, window, bounds=log_bounds(spark, location))
    return labelled.select("seq", "client", "ok", "remaining", "retry_after")


def login_key() -> Column:
    return F.concat(F.lit("login:"), F.col("client"))


def _logins(log: DataFrame) -> DataFrame:
    return log.withColumns({"client": client_address("client_ip", "forwarded_for"), "origin_ok": origin_ok("origin", "url")})


def login_hits(log: DataFrame) -> DataFrame:
    """Login attempts that use quota: those from the site's own origin, with ``success`` for a right password."""
    success = F.col("body_ok") & F.coalesce(F.col("password_ok"), F.lit(False))
    return _logins(log).filter("origin_ok").select("seq", "ts", "client", "body_ok", "password_ok", success.alias("success"))


def forbidden_logins(log: DataFrame) -> DataFrame:
    """The decisions on attempts from other origins."""
    return _logins(log).filter(~F.col("origin_ok")).select(
        "seq", "client", F.lit("forbidden origin").alias("outcome"), F.lit(None).cast("int").alias("attempts_left"),
        F.lit(0).cast("int").alias("retry_after"))


def login_decisions(labelled: DataFrame) -> DataFrame:
    """The decisions on attempts that the limiter has labelled."""
    outcome = (F.when(~F.col("ok"), F.lit("too many attempts"))
               .when(~F.col("body_ok"), F.lit("invalid body"))
               .when(~F.coalesce(F.col("password_ok"), F.lit(False)), F.lit("invalid password"))
               .otherwise(F.lit("ok")))
    return labelled.select(
        "seq", "client", outcome.alias("outcome"),
        F.when(outcome == "invalid password", F.col("remaining")).cast("int").alias("attempts_left"),
        F.when(~F.col("ok"), F.col("retry_after")).otherwise(F.lit(0)).cast("int").alias("retry_after"))


def login_throttle(spark: SparkSession, location: str) -> DataFrame:
    """Decide admin login attempts: origin check, then a 10-per-10-minutes limiter per client
    that a successful login clears."""
    log = read_logins(spark, location)
    bounds = T.slice_bounds(read_table(spark, location, "login_attempts").select("seq"), "seq")
    labelled = T.rate_limit(login_hits(log), login_key(), ["seq"], F.unix_millis("ts"), *T.LOGIN_LIMIT, clear=F.col("success"), bounds=bounds)
    return login_decisions(labelled).unionByName(forbidden_logins(log))


def admin_change_logins(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """The login behind each admin change made through a session, and whether that login explains it.

    It is the client's latest successful login before the change; it explains changes
    up to SESSION_SECONDS after it. Both logs number arrivals on one clock.
    """
    changes = admin_action_trail(spark, location, policy).filter((F.col("via") == "session") & F.col("allowed"))
    times = read_logins(spark, location).select("seq", "ts")
    logins = login_throttle(spark, location).filter(F.col("outcome") == "ok").select("seq", "client").join(times, "seq")
    events = changes.select("seq", "ts", "client", "action").unionByName(logins, allowMissingColumns=True)
    events = events.withColumn("_login", F.when(F.col("action").isNull(), F.struct("seq", "ts")))
    # A change can share its number with a login, which then isn't before it.
    order = ["seq", F.col("action").isNull()]
    traced = T.prefix_max_before(events, ["client"], order, "_login", "_last", log_bounds(spark, location)).filter(F.col("action").isNotNull())
    age = F.unix_micros("ts") - F.unix_micros("_last.ts")
    return traced.select("seq", "action", "client", F.col("_last.seq").alias("login_seq"),
                         F.coalesce(age <= SESSION_SECONDS * 1_000_000, F.lit(False)).alias("explained"))


def guessed_logins(spark: SparkSession, location: str) -> DataFrame:
    """Each successful admin login with the failed guesses that led to it and the admin changes it explains, to spot break-ins.

    Guesses are the client's attempts since its login before: ``failures`` with a wrong password, ``blocked`` ones beyond
    the attempt limit; ``guessing_since`` is the earliest time among both.
    """
    attempts = login_throttle(spark, location).select("seq", "client", "outcome").join(read_logins(spark, location).select("seq", "ts"), "seq")
    is_login, failed, blocked = (F.col("outcome") == outcome for outcome in ("ok", "invalid password", "too many attempts"))
    attempts = attempts.withColumn("_login", F.when(is_login, F.col("seq")))
    bounds = T.slice_bounds(read_table(spark, location, "login_attempts").select("seq"), "seq")
    # A client's attempts after one login, up to and with the next, share the login before them.
    led = T.prefix_max_before(attempts, ["client"], ["seq"], "_login", "_before", bounds).groupBy("client", "_before").agg(
        F.max("_login").alias("seq"), F.max(F.when(is_login, F.col("ts"))).alias("ts"), F.count_if(failed).alias("failures"),
        F.count_if(blocked).alias("blocked"), F.min(F.when(failed | blocked, F.col("ts"))).alias("guessing_since")).filter(F.col("seq").isNotNull())
    changes = admin_change_logins(spark, location).filter("explained").groupBy(F.col("login_seq").alias("seq")).agg(F.count(F.lit(1)).alias("changes"))
    return led.join(changes, "seq", "left").select("seq", "client", "ts", "failures", "blocked", "guessing_since",
                                                   F.coalesce("changes", F.lit(0)).cast("long").alias("changes"))


def _parsed_posts(spark: SparkSession, location: str, path: str) -> DataFrame:
    """Parsed POSTs of one route, copies included."""
    log = logged_rows(spark, location)
    return I.with_payload(log.filter((F.col("method") == "POST") & (url_path("url") == path)))


def payload_parse(spark: SparkSession, location: str) -> DataFrame:
    """Length cap and strict JSON parse of every write body."""
    return distinct_requests(I.payload_parse(logged_rows(spark, location)))


def bulk_explode(spark: SparkSession, location: str) -> DataFrame:
    """Bulk order bodies as one row per element."""
    bulk = _parsed_posts(spark, location, "/api/orders").filter(F.col("json_type") == "array")
    return I.bulk_explode(bulk).drop("element").dropDuplicates(["seq", "pos"])


def admin_order_validate(spark: SparkSession, location: str) -> DataFrame:
    """Minimal validation of bulk order elements."""
    bulk = _parsed_posts(spark, location, "/api/orders").filter(F.col("json_type") == "array")
    return I.admin_order_validate(I.bulk_explode(bulk)).drop("element").dropDuplicates(["seq", "pos"])


def document_flatten(spark: SparkSession, location: str) -> DataFrame:
    """Flattening counts of public order documents."""
    objects = _parsed_posts(spark, location, "/api/orders").filter(F.col("json_type") == "object")
    return distinct_requests(I.document_flatten(objects))


def id_validation(spark: SparkSession, location: str) -> DataFrame:
    """Id text and validity of public order and review submissions."""
    log = logged_rows(spark, location)
    posts = I.with_payload(log.filter((F.col("method") == "POST")
                                      & url_path("url").isin("/api/orders", "/api/feedback")))
    return distinct_requests(I.id_validation(posts.filter(F.col("json_type") == "object")))


def public_order_clean(spark: SparkSession, location: str) -> DataFrame:
    """Cleaning outcome of public single-order submissions."""
    singles = _parsed_posts(spark, location, "/api/orders").filter(
        F.col("json_type").isNotNull() & (F.col("json_type") != "array"))
    return distinct_requests(I.public_order_clean(singles).select("seq", "id", "channel", "fields", "reject_reason"))


def feedback_clean(spark: SparkSession, location: str) -> DataFrame:
    """Cleaning outcome of review submissions."""
    posts = _parsed_posts(spark, location, "/api/feedback").filter(F.col("json_type").isNotNull())
    return distinct_requests(I.feedback_clean(posts).select("seq", "id", "type", "photos", "fields", "reject_reason"))


def attachment_clean(spark: SparkSession, location: str) -> DataFrame:
    """Photos a review submission would keep."""
    objects = _parsed_posts(spark, location, "/api/feedback").filter(F.col("json_type") == "object")
    return I.attachment_clean(objects).dropDuplicates(["seq", "idx"])


def store_write_validate(spark: SparkSession, location: str) -> DataFrame:
    """Key-by-key validation of admin store writes."""
    log = logged_rows(spark, location)
    writes = I.with_payload(log.filter(F.col("method").isin("PUT", "POST")
                                       & (url_path("url") == "/api/admin-store")))
    writes = writes.filter(F.col("json_type").isNotNull())
    return distinct_requests(I.store_write_validate(writes).select("seq", "outcome", "accepted"))


def photo_lookup(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """Answer full-size photo requests against the stored feedback table.

    Non-admins only see photos of visible reviews; a missing row, a row they may
    not see and an invalid image all answer 'not found'.
    """
    from linenkit.functions.jsonval import as_array, is_json_true, js_number_of_text, with_fields
    from linenkit.functions.text import utf16_length
    from linenkit.operators.documents import with_decoded
    from linenkit.operators.reviews import MAX_PHOTO_LEN, SATISFACTION, full_image, is_data_url
    from linenkit.functions.http import query_param as qp

    log = requests(spark, location)
    gets = log.filter((F.col("method") == "GET") & (url_path("url") == "/api/feedback")
                      & F.coalesce(qp("url", "photo") == "1", F.lit(False)))
    gets = A.with_access(gets, policy)
    i_text = qp("url", "i")
    i_num = F.when(i_text.isNull(), F.lit(0.0)).otherwise(js_number_of_text(i_text))
    gets = gets.select("seq", F.coalesce(qp("url", "id"), F.lit("")).alias("id"), i_num.alias("_i"), "read")
    valid_i = (F.col("_i") == F.floor("_i")) & (F.col("_i") >= 0) & (F.col("_i") <= 2)
    bad = (F.col("id") == "") | (utf16_length("id") > 64) | ~F.coalesce(valid_i, F.lit(False))
    gets = gets.withColumn("bad", bad).withColumn("i", F.when(~F.col("bad"), F.col("_i").cast("int")))
    fb = with_fields(with_decoded(read_table(spark, location, "feedback")).filter("decoded_ok"), "doc",
                     ["hidden", "photos"])
    fb = fb.select("id", ((F.col("type") == SATISFACTION) & ~is_json_true("f_hidden", "f_hidden_t")).alias("visible"),
                   as_array("f_photos").alias("photos"), F.lit(True).alias("found"))
    joined = gets.join(fb, "id", "left")
    entry = F.get(F.col("photos"), F.col("i"))
    src = full_image(entry)
    allowed = F.col("found").isNotNull() & (F.col("read") | F.col("visible"))
    ok_src = is_data_url(src, MAX_PHOTO_LEN)
    outcome = (F.when(F.col("bad"), F.lit("bad request"))
               .when(~F.coalesce(allowed, F.lit(False)), F.lit("not found"))
               .when(~ok_src, F.lit("not found")).otherwise(F.lit("ok")))
    return joined.select("seq", "id", "i", outcome.alias("outcome"), F.when(outcome == "ok", src).alias("src"))


def feed_page_sizes(spark: SparkSession, location: str) -> DataFrame:
    """For each public review-page request: the limit text, the granted page size and the rows served."""
    from linenkit.functions.http import query_param as qp
    from linenkit.operators.reviews import page_size, visible_reviews

    log = requests(spark, location)
    pages = log.filter((F.col("method") == "GET") & (url_path("url") == "/api/feedback")
                       & ~F.coalesce(qp("url", "photo") == "1", F.lit(False))
                       & F.coalesce(qp("url", "public") == "1", F.lit(False))
                       & ~F.coalesce(qp("url", "summary") == "1", F.lit(False)))
    pages = pages.select("seq", qp("url", "limit").alias("limit_text"))
    # The number of visible reviews enters as a scalar subquery: one value, no join.
    visible = visible_reviews(read_table(spark, location, "feedback")).agg(F.count(F.lit(1))).scalar()
    sized = pages.withColumn("n", page_size(F.col("limit_text")))
    return sized.select("seq", "limit_text", "n", F.least(F.col("n"), visible).cast("int").alias("served"))
