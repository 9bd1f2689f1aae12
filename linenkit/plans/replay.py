"""Replaying the request log against the stored tables.

The site applies requests one at a time, so whether an order or review id is
present depends on every earlier request. Presence only changes at a few
event kinds (a stored row, a created row, a deletion), so the state before any
event is the kind of the latest presence-changing event of the same id. That
is a keyed running maximum, computed per arrival slice and then across
slices (no window ever spans a whole id), followed by per-id aggregations
with map-side partial aggregation for the final tables.

Each job returns DataFrames; ``write_*`` helpers persist new table snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linenkit.functions.http import client_address, query_param, url_path
from linenkit.functions.jsonval import as_array, as_map, compact_json, js_string, js_truthy, vfield, vtype, with_decoded_json
from linenkit.functions.text import utf16_length
from linenkit.operators import audit as A
from linenkit.operators import intake as I
from linenkit.operators import throttle as T
from linenkit.operators.documents import FLAGS_KEY
from linenkit.plans.logs import SITE_POLICY, log_bounds, requests
from linenkit.sources.tables import read_table, write_table

# created_seq of a row created by the log: the request's seq times this, plus
# the element's position in a bulk request.
CREATED_SEQ_STRIDE = 5_000
PRESENCE_KINDS = ["init", "insert", "upsert", "delete"]


def _with_client(df: DataFrame) -> DataFrame:
    return df.withColumn("client", client_address("client_ip", "forwarded_for"))


def enrich_requests(log: DataFrame, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """Distinct requests to the three handlers with client, path, write access and body checks."""
    log = _with_client(log).withColumn("path", url_path("url"))
    log = log.filter(F.col("path").isin("/api/orders", "/api/feedback", "/api/admin-store"))
    log = A.with_access(log, policy).withColumnsRenamed({"write": "allowed", "reason": "refusal"})
    writes = F.col("method").isin("POST", "PUT")
    log = I.with_payload(log.withColumn("body", F.when(writes, F.col("body"))))
    log = log.withColumn("parse_reason", F.when(writes, F.col("parse_reason"))).withColumn(
        "parsed", F.when(writes, F.col("parsed")))
    keep = ["seq", "ts", "method", "url", "path", "route", "client", "body", "read", "allowed", "refusal", "length", "parsed",
            "json_type", "parse_reason"]
    return log.select(*keep)


def enriched_log(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """The enriched distinct log of a table folder, checkpointed.

    A replay passes over the raw log once, and its plans stay small because they start from the
    checkpoint. Each call reads the log as it is then.
    """
    from linenkit.session import checkpoint_dir
    checkpoint_dir(spark)
    return enrich_requests(requests(spark, location), policy).checkpoint(eager=True)


@dataclass
class ReplayInput:
    """What a replay starts from: the enriched log, the stored tables and limiter state per scope."""

    enriched: DataFrame
    orders: DataFrame
    feedback: DataFrame
    store: DataFrame
    bounds: T.Slices
    limiter: dict = field(default_factory=dict)


def replay_input(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> ReplayInput:
    """The replay input of a table folder: enriched log, stored tables and slicing bounds."""
    return ReplayInput(enriched=enriched_log(spark, location, policy),
                       orders=read_table(spark, location, "rental_orders"),
                       feedback=read_table(spark, location, "feedback"),
                       store=read_table(spark, location, "admin_store"),
                       bounds=log_bounds(spark, location))


def _refused() -> Column:
    """The outcome of a request without the admin access it needs."""
    return F.when(F.col("refusal") == A.NOT_CONFIGURED, F.col("refusal")).otherwise("unauthorized")


def _route(inp: ReplayInput, path: str) -> DataFrame:
    return inp.enriched.filter(F.col("path") == path)


def _limited_intake(inp: ReplayInput, path: str, scope: str, limit: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    """Public POSTs of a route: size check and parsing, then the limiter over parsed ones.

    Returns one row per request with ``stage_reason`` (parse or limiter
    outcome, NULL when the request reaches cleaning), ``retry_after`` and, for
    requests that reach cleaning, the parsed body again.
    """
    parsed = _route(inp, path).filter(F.col("method") == "POST")
    if path == "/api/orders":
        parsed = parsed.filter(F.col("json_type").isNull() | (F.col("json_type") != "array"))
    failed = parsed.filter(F.col("parse_reason").isNotNull()).select(
        "seq", "ts", "client", F.col("parse_reason").alias("stage_reason"), F.lit(0).alias("retry_after"),
        F.lit(False).alias("hit"))
    hits = parsed.filter(F.col("parse_reason").isNull()).select("seq", "ts", "client")
    key = F.concat(F.lit(f"{scope}:"), F.col("client"))
    labelled = T.rate_limit_with_state(hits, key, ["seq"], F.unix_millis("ts"), limit[0], limit[1],
                                       bounds=inp.bounds, state=inp.limiter.get(scope)).checkpoint(eager=True)
    state = T.limiter_state(labelled, key, ["seq"], inp.limiter.get(scope))
    limited = labelled.select("seq", "ts", "client", F.when(~F.col("ok"), F.lit("too many requests")).alias(
        "stage_reason"), F.when(~F.col("ok"), F.col("retry_after")).otherwise(F.lit(0)).alias("retry_after"),
        F.lit(True).alias("hit"))
    return failed.unionByName(limited), state


def _presence(events: DataFrame, bounds: T.Slices, changes: Column) -> DataFrame:
    """Add ``present_before``: whether the id's row exists just before each event.

    ``changes`` marks events that set presence (true) or clear it (a delete).
    """
    value = F.when(changes, F.struct(F.col("seq"), F.col("pos"), (F.col("kind") == "delete").alias("gone")))
    ev = events.withColumn("_pv", value)
    ev = T.prefix_max_before(ev, ["id"], ["seq", "pos"], "_pv", "_prev", bounds)
    ev = ev.withColumn("present_before", F.coalesce(~F.col("_prev.gone"), F.lit(False))).drop("_pv", "_prev")
    return ev.checkpoint(eager=True)


# ---------------------------------------------------------------- orders

@dataclass
class OrderReplay:
    intake: DataFrame
    bulk: DataFrame
    deletion: DataFrame
    events: DataFrame
    table: DataFrame
    limiter: DataFrame


def _delete_requests(inp: ReplayInput, path: str) -> DataFrame:
    dels = _route(inp, path).filter(F.col("method") == "DELETE")
    dels = dels.withColumn("id", query_param("url", "id"))
    outcome = (F.when(~F.col("allowed"), _refused())
               .when(F.col("id").isNull() | (F.col("id") == "") | (utf16_length("id") > I.MAX_ID), F.lit("id required"))
               .otherwise(F.lit("ok")))
    return dels.withColumn("outcome", outcome)


def order_replay(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> OrderReplay:
    """Replay the whole log against the stored orders table."""
    return replay_orders(replay_input(spark, location, policy))


def replay_orders(inp: ReplayInput) -> OrderReplay:
    """Public intake, admin bulk sync and deletions applied in arrival order to the orders table."""
    bounds = inp.bounds
    lo = bounds[0]
    # Public single orders.
    staged, limiter = _limited_intake(inp, "/api/orders", "order", T.ORDER_LIMIT)
    passed = staged.filter(F.col("hit") & F.col("stage_reason").isNull()).select("seq")
    reach = I.public_order_clean(_route(inp, "/api/orders").join(passed, "seq"))
    cleaned = reach.select("seq", "ts", "client", "id", "channel", "reject_reason",
                           F.to_json("clean_doc").alias("doc")).checkpoint(eager=True)
    stopped = staged.filter(F.col("stage_reason").isNotNull()).select(
        "seq", "ts", "client", F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("channel"),
        F.col("stage_reason").alias("reject_reason"), F.lit(None).cast("string").alias("doc"), "retry_after")
    intake = cleaned.withColumn("retry_after", F.lit(0)).unionByName(stopped)
    # Admin bulk sync.
    bulk_req = _route(inp, "/api/orders").filter(F.col("method") == "POST")
    bulk_req = bulk_req.filter(F.col("json_type") == "array")
    bulk_req = bulk_req.withColumn("too_many", F.size(F.try_variant_get("parsed", "$", "array<variant>"))
                                   > I.MAX_BULK_ITEMS)
    bulk_outcome = (F.when(~F.col("allowed"), _refused())
                    .when(F.col("too_many"), F.lit("too many items")).otherwise(F.lit("ok")))
    bulk_req = bulk_req.withColumn("outcome", bulk_outcome)
    elements = I.admin_order_validate(I.bulk_explode(bulk_req.filter(F.col("outcome") == "ok").select(
        "seq", "parsed")))
    elements = elements.join(bulk_req.select("seq", "ts"), "seq").withColumn(
        "element", F.to_json("element")).checkpoint(eager=True)
    counts = elements.groupBy("seq").agg(F.count_if("valid").cast("int").alias("count"),
                                         F.count_if(~F.col("valid")).cast("int").alias("skipped"))
    bulk = bulk_req.select("seq", "ts", "client", "outcome").join(counts, "seq", "left").select(
        "seq", "ts", "client", "outcome", F.coalesce("count", F.lit(0)).alias("count"),
        F.coalesce("skipped", F.lit(0)).alias("skipped"))
    # Admin deletions.
    deletion_req = _delete_requests(inp, "/api/orders")
    # Presence events.
    init = inp.orders.select(
        "id", F.lit(lo - 1).cast("long").alias("seq"), F.lit(0).alias("pos"), F.lit("init").alias("kind"),
        F.col("created_at").alias("ts"), "data", "order_no", "status", "rent_status", "created_at", "updated_at",
        "created_seq")
    inserts = intake.filter(F.col("reject_reason").isNull() & F.col("id").isNotNull()).select(
        "id", "seq", F.lit(0).alias("pos"), F.lit("insert").alias("kind"), "ts", F.col("doc").alias("data"),
        F.lit(None).cast("string").alias("order_no"), F.lit("new").alias("status"),
        F.lit(None).cast("string").alias("rent_status"), F.col("ts").alias("created_at"),
        F.col("ts").alias("updated_at"), (F.col("seq") * CREATED_SEQ_STRIDE).alias("created_seq"))
    upserts = elements.filter("valid").select(
        "id", "seq", "pos", F.lit("upsert").alias("kind"), "ts", F.col("element").alias("data"), "order_no",
        "status", "rent_status", F.col("ts").alias("created_at"), F.col("ts").alias("updated_at"),
        (F.col("seq") * CREATED_SEQ_STRIDE + F.col("pos")).alias("created_seq"))
    deletes = deletion_req.filter(F.col("outcome") == "ok").select(
        "id", "seq", F.lit(0).alias("pos"), F.lit("delete").alias("kind"), "ts",
        *[F.lit(None).cast(t).alias(c) for c, t in [("data", "string"), ("order_no", "string"),
                                                   ("status", "string"), ("rent_status", "string"),
                                                   ("created_at", "timestamp"), ("updated_at", "timestamp"),
                                                   ("created_seq", "long")]])
    events = init.unionByName(inserts).unionByName(upserts).unionByName(deletes)
    events = _presence(events, bounds, F.col("kind").isin(PRESENCE_KINDS))
    events = events.withColumn("effect", F.when(F.col("kind") == "init", F.lit("init"))
                               .when((F.col("kind") == "insert") & F.col("present_before"), F.lit("duplicate"))
                               .when(F.col("kind") == "insert", F.lit("insert"))
                               .when(F.col("kind") == "upsert",
                                     F.when(F.col("present_before"), F.lit("update")).otherwise(F.lit("insert")))
                               .when(F.col("present_before"), F.lit("delete"))
                               .otherwise(F.lit("noop")))
    # Outcomes that depend on presence.
    insert_outcome = events.filter(F.col("kind") == "insert").select(
        "seq", F.when(F.col("effect") == "duplicate", F.lit("duplicate id")).otherwise(F.lit("created")).alias("_o"))
    intake = intake.join(insert_outcome, "seq", "left").withColumn(
        "outcome", F.coalesce(F.col("reject_reason"), F.col("_o"))).drop("_o")
    deleted = events.filter(F.col("kind") == "delete").select("seq", (F.col("effect") == "delete").alias("deleted"))
    deletion = deletion_req.select("seq", "ts", "client", "id", "outcome").join(deleted, "seq", "left").withColumn(
        "deleted", F.coalesce("deleted", F.lit(False)))
    table = _final_orders(events)
    return OrderReplay(intake=intake, bulk=bulk, deletion=deletion, events=events, table=table, limiter=limiter)


def _final_orders(events: DataFrame) -> DataFrame:
    """The orders table after the whole log: last change per id, creation time of the live row."""
    changes = events.filter(F.col("effect").isin("init", "insert", "update", "delete"))
    order = F.struct("seq", "pos")
    row = F.struct("effect", "data", "order_no", "status", "rent_status", "updated_at")
    start = F.when(F.col("effect").isin("init", "insert"), F.struct("created_at", "created_seq"))
    last = changes.groupBy("id").agg(F.max_by(row, order).alias("last"),
                                     F.max_by(start, F.when(start.isNotNull(), order)).alias("start"))
    live = last.filter(F.col("last.effect") != "delete")
    return live.select("id", F.col("last.order_no").alias("order_no"), F.col("last.status").alias("status"),
                       F.col("last.rent_status").alias("rent_status"), F.col("last.data").alias("data"),
                       F.col("start.created_at").alias("created_at"), F.col("last.updated_at").alias("updated_at"),
                       F.col("start.created_seq").alias("created_seq"))


def order_intake(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every public single-order submission."""
    r = order_replay(spark, location)
    return r.intake.select("seq", "id", "outcome", F.col("retry_after").cast("int").alias("retry_after"))


def order_bulk_sync(spark: SparkSession, location: str) -> DataFrame:
    """Outcome and accepted-element count of every admin bulk sync."""
    return order_replay(spark, location).bulk.select("seq", "outcome", F.col("count").cast("int").alias("count"))


def order_deletion(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every admin order deletion and whether a row was removed."""
    return order_replay(spark, location).deletion.select("seq", "id", "outcome", "deleted")


def order_change_log(spark: SparkSession, location: str) -> DataFrame:
    """One row per change the log applies to the orders table, in order."""
    ev = order_replay(spark, location).events
    ev = ev.filter(F.col("effect").isin("insert", "update", "delete"))
    gone = F.col("effect") == "delete"
    return ev.select("seq", F.col("pos").cast("int").alias("pos"), F.col("effect").alias("kind"), "id",
                     F.when(~gone, F.col("status")).alias("status_after"),
                     F.when(~gone, F.col("order_no")).alias("order_no_after"))


def versions_of(events: DataFrame) -> DataFrame:
    """The versions of every order that the changes in ``events`` make (see ``order_versions``).

    Which version follows which is found on narrow rows; documents join them at the end.
    """
    changes = events.filter(F.col("effect").isin("init", "insert", "update", "delete"))
    start = F.when(F.col("effect").isin("init", "insert"), F.struct("pos", "created_at"))
    last = changes.groupBy("id", "seq").agg(F.max(F.struct("pos", "effect")).alias("last"), F.max(start).alias("start"))
    order = Window.partitionBy("id").orderBy("seq")
    stands = F.col("last.effect") != "delete"
    rows = last.select(
        "id", "seq", "last.pos", "last.effect", F.count_if(stands).over(order).cast("int").alias("version"),
        F.last(F.when(F.col("start").isNotNull(), F.struct("start.created_at")), ignorenulls=True).over(order).alias("_created"),
        F.lead("seq").over(order).alias("to_seq"), F.lead("last.effect").over(order).alias("_next")).filter("effect <> 'delete'")
    documents = with_decoded_json(changes.filter("effect <> 'delete'").select("id", "seq", "pos", "data", "order_no", "status", "rent_status"))
    return rows.join(documents, ["id", "seq", "pos"]).select(
        "id", "version", F.when(F.col("effect") != "init", F.col("seq")).alias("from_seq"), "to_seq",
        F.when(F.col("to_seq").isNotNull(), F.when(F.col("_next") == "delete", "delete").otherwise("update")).alias("ended_by"),
        "order_no", "status", "rent_status", F.col("_created.created_at").alias("created_at"),
        F.when(F.col("decoded_ok"), F.to_json("doc")).alias("doc"))


def order_versions(spark: SparkSession, location: str) -> DataFrame:
    """Every version of every order, with the requests that began and ended it.

    ``from_seq`` is NULL for rows stored before the log, ``to_seq`` for versions that still stand. The
    versions that began at or before a request and ended after it are the orders table as that request left it.
    """
    return versions_of(order_replay(spark, location).events)


def daily_orders_by_channel(spark: SparkSession, location: str) -> DataFrame:
    """Created public orders per day and sales channel, with distinct clients."""
    created = order_replay(spark, location).intake.filter(F.col("outcome") == "created")
    return created.groupBy(F.to_date("ts").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("orders"), F.countDistinct("client").alias("clients"))


def write_orders(spark: SparkSession, location: str, out_location: str) -> str:
    """Replay the log and write the new orders table; returns the snapshot path."""
    return write_table(order_replay(spark, location).table, out_location, "rental_orders")


# ---------------------------------------------------------------- feedback

@dataclass
class FeedbackReplay:
    intake: DataFrame
    moderation: DataFrame
    deletion: DataFrame
    events: DataFrame
    table: DataFrame
    limiter: DataFrame


def feedback_replay(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> FeedbackReplay:
    """Replay the whole log against the stored feedback table."""
    return replay_feedback(replay_input(spark, location, policy))


def replay_feedback(inp: ReplayInput) -> FeedbackReplay:
    """Review intake, moderation and deletions applied in arrival order to the feedback table."""
    bounds = inp.bounds
    lo = bounds[0]
    staged, limiter = _limited_intake(inp, "/api/feedback", "feedback", T.FEEDBACK_LIMIT)
    passed = staged.filter(F.col("hit") & F.col("stage_reason").isNull()).select("seq")
    reach = I.feedback_clean(_route(inp, "/api/feedback").join(passed, "seq"))
    cleaned = reach.select("seq", "ts", "client", "id", "type", "reject_reason",
                           F.to_json("clean_doc").alias("doc")).checkpoint(eager=True)
    stopped = staged.filter(F.col("stage_reason").isNotNull()).select(
        "seq", "ts", "client", F.lit(None).cast("string").alias("id"), F.lit(None).cast("string").alias("type"),
        F.col("stage_reason").alias("reject_reason"), F.lit(None).cast("string").alias("doc"), "retry_after")
    intake = cleaned.withColumn("retry_after", F.lit(0)).unionByName(stopped)
    # Moderation.
    puts = _route(inp, "/api/feedback").filter(F.col("method") == "PUT")
    id_v = vfield("parsed", "id")
    puts = puts.withColumn("_id", F.when(F.col("json_type") == "object", id_v)).withColumn("_id_t", vtype("_id"))
    id_text = F.when(F.col("_id_t").isNull() | (F.col("_id_t") == "null"), F.lit("")).otherwise(
        js_string("_id", "_id_t"))
    puts = puts.withColumn("id_text", id_text)
    hid = F.when(F.col("json_type") == "object", vfield("parsed", "hidden"))
    puts = puts.withColumn("_h", hid).withColumn("_h_t", vtype("_h"))
    puts = puts.withColumn("hide", js_truthy("_h", "_h_t"))
    mod_reason = (F.when(~F.col("allowed"), _refused())
                  .when(F.col("parse_reason").isNotNull(), F.col("parse_reason"))
                  .when((F.col("id_text") == "") | (utf16_length("id_text") > I.MAX_ID), F.lit("id required")))
    puts = puts.withColumn("stage_reason", mod_reason)
    deletion_req = _delete_requests(inp, "/api/feedback")
    init = inp.feedback.select(
        "id", F.lit(lo - 1).cast("long").alias("seq"), F.lit(0).alias("pos"), F.lit("init").alias("kind"),
        F.col("created_at").alias("ts"), "data", "type", "created_at", "created_seq",
        F.lit(None).cast("boolean").alias("hide"))
    inserts = intake.filter(F.col("reject_reason").isNull() & F.col("id").isNotNull()).select(
        "id", "seq", F.lit(0).alias("pos"), F.lit("insert").alias("kind"), "ts", F.col("doc").alias("data"), "type",
        F.col("ts").alias("created_at"), (F.col("seq") * CREATED_SEQ_STRIDE).alias("created_seq"),
        F.lit(None).cast("boolean").alias("hide"))
    mods = puts.filter(F.col("stage_reason").isNull()).select(
        F.col("id_text").alias("id"), "seq", F.lit(0).alias("pos"), F.lit("moderate").alias("kind"), "ts",
        F.lit(None).cast("string").alias("data"), F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("long").alias("created_seq"), "hide")
    deletes = deletion_req.filter(F.col("outcome") == "ok").select(
        "id", "seq", F.lit(0).alias("pos"), F.lit("delete").alias("kind"), "ts",
        F.lit(None).cast("string").alias("data"), F.lit(None).cast("string").alias("type"),
        F.lit(None).cast("timestamp").alias("created_at"), F.lit(None).cast("long").alias("created_seq"),
        F.lit(None).cast("boolean").alias("hide"))
    events = init.unionByName(inserts).unionByName(mods).unionByName(deletes)
    events = _presence(events, bounds, F.col("kind").isin("init", "insert", "delete"))
    events = events.withColumn("effect", F.when(F.col("kind") == "init", F.lit("init"))
                               .when((F.col("kind") == "insert") & F.col("present_before"), F.lit("duplicate"))
                               .when(F.col("kind") == "insert", F.lit("insert"))
                               .when(F.col("kind") == "moderate",
                                     F.when(F.col("present_before"), F.lit("moderate")).otherwise(F.lit("not found")))
                               .when(F.col("present_before"), F.lit("delete"))
                               .otherwise(F.lit("noop")))
    insert_outcome = events.filter(F.col("kind") == "insert").select(
        "seq", F.when(F.col("effect") == "duplicate", F.lit("duplicate id")).otherwise(F.lit("created")).alias("_o"))
    intake = intake.join(insert_outcome, "seq", "left").withColumn(
        "outcome", F.coalesce(F.col("reject_reason"), F.col("_o"))).drop("_o")
    found = events.filter(F.col("kind") == "moderate").select("seq", (F.col("effect") == "moderate").alias("_found"))
    moderation = puts.select("seq", "ts", "client", "id_text", "hide", "stage_reason").join(found, "seq", "left")
    outcome = F.coalesce(F.col("stage_reason"), F.when(F.col("_found"), F.lit("ok")).otherwise(F.lit("not found")))
    moderation = moderation.select(
        "seq", "ts", "client",
        F.when(F.col("stage_reason").isNull() | (F.col("stage_reason") == "id required"),
               F.col("id_text")).alias("id"),
        F.when(outcome == "ok", F.col("hide")).alias("hidden"), outcome.alias("outcome"))
    deleted = events.filter(F.col("kind") == "delete").select("seq", (F.col("effect") == "delete").alias("deleted"))
    deletion = deletion_req.select("seq", "ts", "client", "id", "outcome").join(deleted, "seq", "left").withColumn(
        "deleted", F.coalesce("deleted", F.lit(False)))
    return FeedbackReplay(intake=intake, moderation=moderation, deletion=deletion, events=events,
                          table=_final_feedback(events), limiter=limiter)


def _final_feedback(events: DataFrame) -> DataFrame:
    """The feedback table after the log: live rows with the latest moderation applied."""
    order = F.struct("seq", "pos")
    changes = events.filter(F.col("effect").isin("init", "insert", "delete"))
    row = F.struct("effect", "seq", "data", "type", "created_at", "created_seq")
    last = changes.groupBy("id").agg(F.max_by(row, order).alias("last")).filter(F.col("last.effect") != "delete")
    mods = events.filter(F.col("effect") == "moderate").select("id", F.col("seq").alias("mseq"), "hide")
    latest_mod = mods.join(last.select("id", F.col("last.seq").alias("start")), "id").filter(
        F.col("mseq") > F.col("start")).groupBy("id").agg(F.max_by("hide", "mseq").alias("hide"))
    live = last.join(latest_mod, "id", "left")
    live = with_decoded_json(live.select("id", F.col("last.data").alias("data"), F.col("last.type").alias("type"),
                                         F.col("last.created_at").alias("created_at"),
                                         F.col("last.created_seq").alias("created_seq"), "hide"))
    members = F.when(F.col("doc_t") == "object", as_map("doc")).otherwise(F.create_map().cast("map<string,variant>"))
    patched = F.to_json(F.to_variant_object(F.map_concat(
        F.map_filter(members, lambda k, v: k != "hidden"),
        F.create_map(F.lit("hidden"), F.col("hide").cast("variant")))))
    data = F.when(F.col("hide").isNull(), F.col("data")).otherwise(patched)
    return live.select("id", "type", data.alias("data"), "created_at", "created_seq")


def feedback_intake(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every public review submission."""
    r = feedback_replay(spark, location)
    return r.intake.select("seq", "id", "type", "outcome", F.col("retry_after").cast("int").alias("retry_after"))


def feedback_moderation(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every hide or show request and the hidden value it set."""
    return feedback_replay(spark, location).moderation.select("seq", "id", "hidden", "outcome")


def feedback_deletion(spark: SparkSession, location: str) -> DataFrame:
    """Outcome of every admin review deletion and whether a row was removed."""
    return feedback_replay(spark, location).deletion.select("seq", "id", "outcome", "deleted")


def moderation_history(spark: SparkSession, location: str) -> DataFrame:
    """Per review, the moderation changes applied and whether it is still present."""
    r = feedback_replay(spark, location)
    ok = r.moderation.filter(F.col("outcome") == "ok")
    hist = ok.groupBy("id").agg(F.count(F.lit(1)).alias("changes"), F.max_by("hidden", "seq").alias("final_hidden"),
                                F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    present = r.table.select("id", F.lit(True).alias("still_present"))
    return hist.join(present, "id", "left").withColumn("still_present", F.coalesce("still_present", F.lit(False)))


def photo_inventory_daily(spark: SparkSession, location: str) -> DataFrame:
    """Photos stored with new reviews per day, thumbnails that are the full image, and the text they take."""
    inp = replay_input(spark, location)
    created = replay_feedback(inp).intake.filter(F.col("outcome") == "created").select("seq", "ts")
    photos = I.attachment_clean(_route(inp, "/api/feedback").filter(F.col("json_type") == "object").join(created.select("seq"), "seq"))
    per_review = photos.groupBy("seq").agg(F.count("*").alias("photos"), F.count_if("fallback").alias("fallbacks"),
                                           F.sum(F.col("full_len") + F.col("thumb_len")).alias("chars"))
    total = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("photos", "fallbacks", "chars")]
    return created.join(per_review, "seq", "left").groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("reviews"), F.count("photos").alias("with_photos"), *total)


def write_feedback(spark: SparkSession, location: str, out_location: str) -> str:
    """Replay the log and write the new feedback table, partitioned by type."""
    return write_table(feedback_replay(spark, location).table, out_location, "feedback", partition_by=["type"])


# ---------------------------------------------------------------- intake reports

def _intake_rows(spark: SparkSession, location: str) -> DataFrame:
    inp = replay_input(spark, location)
    o = replay_orders(inp).intake.select("seq", "ts", "client", "id", "outcome", F.lit("order").alias("scope"))
    f = replay_feedback(inp).intake.select("seq", "ts", "client", "id", "outcome", F.lit("feedback").alias("scope"))
    return o.unionByName(f)


def duplicate_submissions(spark: SparkSession, location: str) -> DataFrame:
    """Ids submitted more than once to public intake, with attempt counts."""
    rows = _intake_rows(spark, location).filter(F.col("outcome").isin("created", "duplicate id"))
    per = rows.groupBy("scope", "id").agg(F.count(F.lit(1)).alias("attempts"),
                                          F.count_if(F.col("outcome") == "duplicate id").alias("duplicates"),
                                          F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"))
    return per.filter((F.col("duplicates") > 0) | (F.col("attempts") >= 2)).select(
        "scope", "id", "attempts", F.col("duplicates").cast("long").alias("duplicates"), "first_seq", "last_seq")


def intake_rejections_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily public intake outcomes per scope."""
    rows = _intake_rows(spark, location)
    return rows.groupBy(F.to_date("ts").alias("day"), "scope", "outcome").agg(F.count(F.lit(1)).alias("requests"))


def limit_denials_daily(spark: SparkSession, location: str) -> DataFrame:
    """Daily limiter hits, denials and denied clients per intake scope."""
    rows = _intake_rows(spark, location).filter(~F.col("outcome").isin("payload too large", "invalid json"))
    limited = F.col("outcome") == "too many requests"
    return rows.groupBy(F.to_date("ts").alias("day"), "scope").agg(
        F.count(F.lit(1)).alias("hits"), F.count_if(limited).cast("long").alias("limited"),
        F.countDistinct(F.when(limited, F.col("client"))).alias("clients_limited"))


# ---------------------------------------------------------------- store

def store_sync_frame(spark: SparkSession, location: str, policy: A.AccessPolicy = SITE_POLICY) -> DataFrame:
    """Store writes of a table folder with their outcomes and saved keys."""
    return sync_store_writes(replay_input(spark, location, policy))


def sync_store_writes(inp: ReplayInput) -> DataFrame:
    """Store writes key by key: outcome, saved keys and the parsed body."""
    writes = _route(inp, "/api/admin-store").filter(F.col("method").isin("PUT", "POST"))
    checked = I.store_write_validate(writes)
    empty = F.array().cast("array<string>")
    outcome = (F.when(~F.col("allowed"), _refused())
               .when(F.col("parse_reason").isNotNull(), F.col("parse_reason")).otherwise(F.col("outcome")))
    saved = F.when(~F.col("allowed") | F.col("parse_reason").isNotNull(), empty).otherwise(F.col("accepted"))
    return checked.select("seq", "ts", "client", "parsed", outcome.alias("outcome"), saved.alias("saved"))


def store_sync(spark: SparkSession, location: str) -> DataFrame:
    """Outcome and saved keys of every admin store write."""
    return store_sync_frame(spark, location).select("seq", "outcome", "saved")


def _store_writes(inp: ReplayInput) -> DataFrame:
    written = sync_store_writes(inp).select("seq", "ts", "client", "parsed", F.explode("saved").alias("key"))
    return written.select("key", "seq", "ts", "client",
                          F.to_json(F.element_at(as_map("parsed"), F.col("key"))).alias("data"))


def store_value_sizes(spark: SparkSession, location: str) -> DataFrame:
    """Elements and compact JSON length of every value that the log wrote to the store."""
    written = store_sync_frame(spark, location).select("seq", "ts", "parsed", F.explode("saved").alias("key"))
    value = F.element_at(as_map("parsed"), F.col("key"))
    return written.select("seq", "key", "ts", F.when(F.col("key") == FLAGS_KEY, F.size(as_map(value))).otherwise(
        F.size(as_array(value))).alias("elements"), utf16_length(compact_json(F.to_json(value))).cast("long").alias("chars"))


def store_table(spark: SparkSession, location: str) -> DataFrame:
    """The store of a table folder after its log."""
    return replay_store(replay_input(spark, location))


def replay_store(inp: ReplayInput) -> DataFrame:
    """The store after the log: each written key holds its last written value."""
    stored = inp.store.select("key", "data", "updated_at", F.lit(None).cast("long").alias("seq"))
    writes = _store_writes(inp).select("key", "data", F.col("ts").alias("updated_at"), "seq")
    both = stored.unionByName(writes).withColumn("_o", F.coalesce("seq", F.lit(-1).cast("long")))
    last = both.groupBy("key").agg(F.max_by(F.struct("data", "updated_at"), "_o").alias("v"))
    return last.select("key", F.col("v.data").alias("data"), F.col("v.updated_at").alias("updated_at"))


def store_key_history(spark: SparkSession, location: str) -> DataFrame:
    """Per store key, how often the log rewrote it and who wrote it last."""
    w = _store_writes(replay_input(spark, location))
    return w.groupBy("key").agg(F.count(F.lit(1)).alias("writes"), F.min("seq").alias("first_seq"),
                                F.max("seq").alias("last_seq"), F.max_by("client", "seq").alias("last_client"))


def write_store(spark: SparkSession, location: str, out_location: str) -> str:
    """Replay the log and write the new store table; returns the snapshot path."""
    return write_table(store_table(spark, location), out_location, "admin_store")


# ---------------------------------------------------------------- whole log

def log_replay(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the three tables from the whole log and report their sizes before and after."""
    inp = replay_input(spark, location)
    parts = []
    for name, before, after in [("rental_orders", inp.orders, replay_orders(inp).table),
                                ("feedback", inp.feedback, replay_feedback(inp).table),
                                ("admin_store", inp.store, replay_store(inp))]:
        parts.append(before.select(F.lit(name).alias("table_name"), F.lit(True).alias("before")))
        parts.append(after.select(F.lit(name).alias("table_name"), F.lit(False).alias("before")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("table_name").agg(F.count_if("before").cast("long").alias("rows_before"),
                                          F.count_if(~F.col("before")).cast("long").alias("rows_after"))
