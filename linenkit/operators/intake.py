"""Validation of untrusted submissions: parsing, flattening, ids, photos and store writes.

Validating operators keep every input row and record the first failure in a
``reject_reason`` column instead of dropping the row. Everything here is a
per-row expression, so these operators never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linenkit.functions.http import route_of, url_path
from linenkit.functions.jsonval import (as_array, as_map, js_string, js_truthy, json_type_of_text, member_text,
                                        parse_strict, vfield, vtype)
from linenkit.functions.scan import fence
from linenkit.functions.text import js_trim, utf16_is_cut, utf16_left, utf16_length
from linenkit.operators.documents import COLLECTION_KEYS, FLAGS_KEY
from linenkit.operators.reviews import MAX_PHOTO_LEN, MAX_PHOTOS, MAX_THUMB_LEN, full_image, is_data_url

# Order fields only staff may set; public submissions lose them.
ADMIN_ONLY_FIELDS = ["orderNo", "rentStatus", "rentAuto", "payments", "paid", "paidAt", "settled", "refund",
                     "refundAt", "deposit", "memo", "adminMemo", "adminNote", "internalNote"]
MAX_ORDER_BODY = 1_000_000
MAX_FEEDBACK_BODY = 3_500_000
MAX_MODERATION_BODY = 10_000
MAX_STORE_BODY = 2_000_000
MAX_ORDER_DOC = 20_000
MAX_FEEDBACK_DOC = 3_000_000
MAX_ORDER_FIELDS = 80
MAX_FEEDBACK_FIELDS = 60
MAX_STRING = 2_000
MAX_ID = 64
MAX_BULK_ITEMS = 5_000
MAX_COLLECTION = 20_000
# Ids the site refuses: the texts of JavaScript's undefined and null.
BAD_ID_TEXTS = ["", "undefined", "null"]
ISO_MILLIS = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def body_cap(route: Column, method: Column) -> Column:
    """The length cap of a request body by route and method."""
    return (F.when(route == "orders", F.lit(MAX_ORDER_BODY))
            .when((route == "feedback") & (method == "PUT"), F.lit(MAX_MODERATION_BODY))
            .when(route == "feedback", F.lit(MAX_FEEDBACK_BODY))
            .when(route == "admin-store", F.lit(MAX_STORE_BODY)))


def with_payload(log: DataFrame) -> DataFrame:
    """Add ``route``, ``length``, ``parsed`` (VARIANT), ``json_type`` and ``parse_reason``.

    The body is checked against its route's cap before parsing; a NULL body is
    empty text. ``parse_reason`` is 'payload too large' or 'invalid json'.
    """
    body = F.coalesce(F.col("body"), F.lit(""))
    df = log.withColumn("route", route_of("url")).withColumn("length", utf16_length(body))
    cap = body_cap(F.col("route"), F.col("method"))
    df = df.withColumn("too_large", F.coalesce(F.col("length") > cap, F.lit(False)))
    df = df.withColumn("parsed", F.when(~F.col("too_large"), parse_strict(body)))
    df = (df.withColumn("parse_reason", F.when(F.col("too_large"), F.lit("payload too large"))
                        .when(F.col("parsed").isNull(), F.lit("invalid json")))
          .withColumn("json_type", F.when(F.col("parsed").isNotNull(), json_type_of_text(body)))
          .drop("too_large"))
    return fence(df, ["route", "length", "parsed", "parse_reason", "json_type"])


def payload_parse(log: DataFrame) -> DataFrame:
    """Length cap and strict parse of write bodies to the three handlers."""
    rows = log.filter(F.col("method").isin("POST", "PUT")
                      & url_path("url").isin("/api/orders", "/api/feedback", "/api/admin-store"))
    return with_payload(rows).select("seq", "route", "method", "length", F.col("parse_reason").alias("reject_reason"),
                                     "json_type")


def bulk_explode(parsed: DataFrame) -> DataFrame:
    """Bulk order bodies (JSON arrays) as one row per element, in array order.

    An array of more than 5,000 elements gives one row with ``pos`` NULL and
    ``too many items``. Empty arrays give no rows.
    """
    arr = as_array("parsed")
    rows = parsed.withColumn("_arr", arr).withColumn("_too_many", F.size("_arr") > MAX_BULK_ITEMS)
    rejected = rows.filter("_too_many").select(
        "seq", F.lit(None).cast("int").alias("pos"), F.lit(None).cast("string").alias("element_type"),
        F.lit(None).cast("string").alias("element_id"), F.lit("too many items").alias("reject_reason"),
        F.lit(None).cast("variant").alias("element"))
    elems = rows.filter(~F.col("_too_many")).select("seq", F.posexplode("_arr").alias("pos", "element"))
    elems = elems.withColumn("element_type", vtype("element")).withColumn("_id", vfield("element", "id"))
    elems = elems.withColumn("_id_t", vtype("_id"))
    element_id = F.when((F.col("element_type") == "object") & F.col("_id_t").isNotNull() & (F.col("_id_t") != "null"),
                        js_string("_id", "_id_t"))
    elems = elems.select("seq", F.col("pos").cast("int").alias("pos"), "element_type",
                         element_id.alias("element_id"), F.lit(None).cast("string").alias("reject_reason"), "element")
    return elems.unionByName(rejected)


def id_is_valid(id_text: Column) -> Column:
    """An id text the site accepts: not empty, undefined or null, at most 64 units."""
    return ~id_text.isin(BAD_ID_TEXTS) & (utf16_length(id_text) <= MAX_ID)


def admin_order_validate(elements: DataFrame) -> DataFrame:
    """Minimal validation of bulk order elements; copies orderNo, status and rentStatus.

    Valid elements are objects with an acceptable id whose compact JSON text is
    at most 20,000 units. The document itself is not changed.
    """
    rows = elements.filter(F.col("pos").isNotNull())
    rows = rows.withColumn("_json", F.to_json("element"))
    valid = ((F.col("element_type") == "object") & F.col("element_id").isNotNull() & id_is_valid(F.col("element_id"))
             & ~utf16_is_cut(F.col("_json"), MAX_ORDER_DOC))
    rows = rows.withColumn("valid", F.coalesce(valid, F.lit(False)))
    for field, name in [("orderNo", "order_no"), ("status", "status"), ("rentStatus", "rent_status")]:
        rows = rows.withColumn(f"_{name}", vfield("element", field)).withColumn(f"_{name}_t", vtype(f"_{name}"))
        text = F.when(js_truthy(f"_{name}", f"_{name}_t"), js_string(f"_{name}", f"_{name}_t"))
        rows = rows.withColumn(name, F.when(F.col("valid"), text))
    return rows.select("seq", "pos", "valid", F.when(F.col("valid"), F.col("element_id")).alias("id"),
                       "order_no", "status", "rent_status", "element")


NESTED = ("array", "object")


def flatten_value(v: Column, t: Column, nested_text: Column) -> Column:
    """A member value as the site stores it: strings cut to 2,000 units, scalars kept,
    arrays and objects turned into their compact JSON text (also cut)."""
    as_text = F.when(t == "string", F.try_variant_get(v, "$", "string")).when(t.isin(*NESTED), nested_text)
    return F.when(t.isin("string", *NESTED), utf16_left(as_text, MAX_STRING).cast("variant")).otherwise(v)


def with_flattened(df: DataFrame, drop: list[str], max_fields: int) -> DataFrame:
    """Flatten an object body (``body`` and ``parsed``): ``flat`` (map<string, variant>), ``kept``, ``dropped``,
    ``cut_strings``, ``nested`` and ``too_many``.

    A repeated key counts once with its last value. More than ``max_fields``
    remaining keys sets ``too_many``.
    """
    members = as_map("parsed")
    df = df.withColumn("_members", members)
    kept = F.map_filter("_members", lambda k, v: ~k.isin(drop))
    df = df.withColumn("_kept", kept).withColumn("_kept_t", F.transform_values("_kept", lambda k, v: vtype(v)))
    # Nested values keep the order of their members, which only the body's text has.
    df = df.withColumn("_texts", F.transform_values("_kept_t", lambda k, t: F.when(t.isin(*NESTED), member_text("body", k))))
    types = F.map_values("_kept_t")
    both = F.arrays_zip(F.map_values("_kept").alias("v"), types.alias("t"), F.map_values("_texts").alias("text"))
    df = df.withColumn("kept", F.size("_kept").cast("int"))
    df = df.withColumn("dropped", (F.size("_members") - F.size("_kept")).cast("int"))
    df = df.withColumn("nested", F.size(F.filter(types, lambda t: t.isin(*NESTED))).cast("int"))
    df = df.withColumn("cut_strings", F.size(F.filter(both, lambda x: (
        F.when(x["t"] == "string", utf16_is_cut(F.try_variant_get(x["v"], "$", "string"), MAX_STRING))
        .when(x["t"].isin(*NESTED), utf16_is_cut(x["text"], MAX_STRING))
        .otherwise(F.lit(False))))).cast("int"))
    df = df.withColumn("too_many", F.col("kept") > max_fields)
    flat = F.map_zip_with("_kept", "_texts", lambda k, v, text: flatten_value(v, vtype(v), text))
    return df.withColumn("flat", F.when(~F.col("too_many"), flat)).drop("_members", "_kept", "_kept_t", "_texts")


def id_text_of(flat: Column) -> Column:
    """The flattened id as JavaScript String; absent or null give ''."""
    v = F.element_at(flat, F.lit("id"))
    t = vtype(v)
    return F.when(t.isNull() | (t == "null"), F.lit("")).otherwise(js_string(v, t))


def document_flatten(orders_objects: DataFrame) -> DataFrame:
    """Flattening counts of public order documents (object bodies)."""
    rows = with_flattened(orders_objects, ADMIN_ONLY_FIELDS, MAX_ORDER_FIELDS)
    ok = ~F.col("too_many")
    return rows.select("seq", *[F.when(ok, F.col(c)).alias(c) for c in ["kept", "dropped", "cut_strings", "nested"]],
                       F.when(~ok, F.lit("too many fields")).alias("reject_reason"))


def id_validation(objects: DataFrame) -> DataFrame:
    """Id text and validity of public order and review bodies (objects only)."""
    members = as_map("parsed")
    raw = F.element_at(members, F.lit("id"))
    rows = objects.withColumn("_id", raw).withColumn("_id_t", vtype("_id"))
    flat_id = flatten_value(F.col("_id"), F.col("_id_t"), member_text("body", F.lit("id")))
    rows = rows.withColumn("_fid", flat_id).withColumn("_fid_t", vtype("_fid"))
    id_text = F.when(F.col("_fid_t").isNull() | (F.col("_fid_t") == "null"), F.lit("")).otherwise(
        js_string("_fid", "_fid_t"))
    return rows.select("seq", "route", id_text.alias("id_text")).withColumn("valid", id_is_valid(F.col("id_text")))


def _set_members(flat: Column, extra: dict[str, Column]) -> Column:
    """``flat`` with the given members set (replacing existing ones)."""
    base = F.map_filter(flat, lambda k, v: ~k.isin(list(extra)))
    added = F.create_map(*[x for name, value in extra.items() for x in (F.lit(name), value)])
    return F.map_concat(base, added)


def public_order_clean(orders: DataFrame) -> DataFrame:
    """Clean public single-order bodies (parsed, not arrays).

    Adds ``reject_reason``, ``id``, ``channel``, ``fields`` and ``clean_doc``
    (the cleaned document as VARIANT) for accepted rows.
    """
    rows = orders.withColumn("_is_obj", F.col("json_type") == "object")
    rows = with_flattened(rows, ADMIN_ONLY_FIELDS, MAX_ORDER_FIELDS)
    rows = rows.withColumn("_id_text", id_text_of(F.col("flat")))
    ch = F.element_at(F.col("flat"), F.lit("channel"))
    ch_t = vtype(ch)
    ch_text = F.when(js_truthy(ch, ch_t), js_string(ch, ch_t)).otherwise(F.lit(""))
    rows = rows.withColumn("_channel", F.when(F.upper(js_trim(ch_text)) == "B", F.lit("B")).otherwise(F.lit("W")))
    received = F.date_format("ts", ISO_MILLIS)
    doc = _set_members(F.col("flat"), {
        "id": F.col("_id_text").cast("variant"), "status": F.lit("new").cast("variant"),
        "channel": F.col("_channel").cast("variant"), "serverReceivedAt": received.cast("variant")})
    rows = rows.withColumn("_docmap", doc).withColumn("_doc", F.to_variant_object("_docmap"))
    rows = rows.withColumn("_doc_len", utf16_length(F.to_json("_doc")))
    reason = (F.when(~F.col("_is_obj"), F.lit("invalid order"))
              .when(F.col("too_many"), F.lit("too many fields"))
              .when(~id_is_valid(F.col("_id_text")), F.lit("invalid id"))
              .when(F.col("_doc_len") > MAX_ORDER_DOC, F.lit("order too large")))
    rows = rows.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return rows.select("*", F.when(ok, F.col("_id_text")).alias("id"), F.when(ok, F.col("_channel")).alias("channel"),
                       F.when(ok, F.size("_docmap")).cast("int").alias("fields"),
                       F.when(ok, F.col("_doc")).alias("clean_doc"))


def clean_attachments(photos_value: Column) -> Column:
    """Photos a submission may store: the first three entries with a valid full image.

    Each kept entry is ``struct(t, f)``: ``t`` is the thumbnail when valid and at
    most 160,000 units, else the full image.
    """
    photos = as_array(photos_value)
    valid = F.filter(photos, lambda p: is_data_url(full_image(p), MAX_PHOTO_LEN))
    first3 = F.slice(valid, 1, MAX_PHOTOS)

    def pair(p: Column) -> Column:
        full = full_image(p)
        t = vfield(p, "t")
        thumb = F.when((vtype(p) == "object") & (vtype(t) == "string"), F.try_variant_get(t, "$", "string"))
        ok_thumb = is_data_url(thumb, MAX_THUMB_LEN)
        return F.struct(F.when(ok_thumb, thumb).otherwise(full).alias("t"), full.alias("f"),
                        (~ok_thumb).alias("fallback"))

    return F.coalesce(F.transform(first3, pair),
                      F.array().cast("array<struct<t:string,f:string,fallback:boolean>>"))


def attachment_clean(feedback_objects: DataFrame) -> DataFrame:
    """One row per photo a review submission keeps (object bodies)."""
    photos = vfield("parsed", "photos")
    rows = feedback_objects.filter(vtype(photos) == "array")
    rows = rows.select("seq", F.posexplode(clean_attachments(photos)).alias("idx", "p"))
    return rows.select("seq", F.col("idx").cast("int").alias("idx"),
                       F.regexp_extract("p.f", "^data:image/([a-z]+);", 1).alias("media"),
                       F.octet_length("p.f").cast("long").alias("full_len"),
                       F.octet_length("p.t").cast("long").alias("thumb_len"), F.col("p.fallback").alias("fallback"))


def feedback_clean(feedback: DataFrame) -> DataFrame:
    """Clean review bodies (parsed). Adds ``reject_reason``, ``id``, ``type``, ``photos``,
    ``fields`` and ``clean_doc`` for accepted rows."""
    rows = feedback.withColumn("_is_obj", F.col("json_type") == "object")
    rows = with_flattened(rows, ["photos"], MAX_FEEDBACK_FIELDS)
    rows = rows.withColumn("_id_text", id_text_of(F.col("flat")))
    typ = vfield("parsed", "type")
    is_sat = F.coalesce((vtype(typ) == "string") & (F.try_variant_get(typ, "$", "string") == "satisfaction"),
                        F.lit(False))
    rows = rows.withColumn("_type", F.when(is_sat, F.lit("satisfaction")).otherwise(F.lit("issue")))
    rows = rows.withColumn("_photos", clean_attachments(vfield("parsed", "photos")))
    photo_objs = F.to_variant_object(F.transform("_photos", lambda p: F.struct(p["t"].alias("t"), p["f"].alias("f"))))
    received = F.date_format("ts", ISO_MILLIS)
    base = _set_members(F.col("flat"), {
        "id": F.col("_id_text").cast("variant"), "type": F.col("_type").cast("variant"),
        "serverReceivedAt": received.cast("variant")})
    with_photos = F.map_concat(base, F.create_map(F.lit("photos"), photo_objs))
    doc = F.when(F.size("_photos") > 0, with_photos).otherwise(base)
    rows = rows.withColumn("_docmap", doc).withColumn("_doc", F.to_variant_object("_docmap"))
    rows = rows.withColumn("_too_big", utf16_is_cut(F.to_json("_doc"), MAX_FEEDBACK_DOC))
    reason = (F.when(~F.col("_is_obj"), F.lit("invalid body"))
              .when(F.col("too_many"), F.lit("too many fields"))
              .when(~id_is_valid(F.col("_id_text")), F.lit("id required"))
              .when(F.col("_too_big"), F.lit("payload too large")))
    rows = rows.withColumn("reject_reason", reason)
    ok = F.col("reject_reason").isNull()
    return rows.select("*", F.when(ok, F.col("_id_text")).alias("id"), F.when(ok, F.col("_type")).alias("type"),
                       F.when(ok, F.size("_photos")).cast("int").alias("photos"),
                       F.when(ok, F.size("_docmap")).cast("int").alias("fields"),
                       F.when(ok, F.col("_doc")).alias("clean_doc"))


def store_write_validate(writes: DataFrame) -> DataFrame:
    """Validate store writes key by key in document order.

    Unknown keys are skipped; collections must be arrays of at most 20,000
    elements and flags an object. The first invalid value stops the walk, but
    keys accepted before it stay accepted. Adds ``outcome`` and ``accepted``.
    """
    known = COLLECTION_KEYS + [FLAGS_KEY]
    is_obj = F.col("json_type") == "object"
    keys = F.array_distinct(F.json_object_keys(F.coalesce(F.col("body"), F.lit("{}"))))
    walk = F.filter(keys, lambda k: k.isin(known))
    members = as_map("parsed")

    def valid(k: Column) -> Column:
        v = F.element_at(members, k)
        return F.when(k == FLAGS_KEY, vtype(v) == "object").otherwise(
            (vtype(v) == "array") & (F.size(as_array(v)) <= MAX_COLLECTION))

    rows = writes.withColumn("_walk", F.when(is_obj, walk))
    rows = rows.withColumn("_ok", F.transform("_walk", valid))
    first_bad = F.array_position("_ok", False)
    accepted = F.when(first_bad > 0, F.slice("_walk", 1, first_bad - 1)).otherwise(F.col("_walk"))
    rows = rows.withColumn("accepted", F.coalesce(
        F.when(first_bad == 1, F.array().cast("array<string>")).otherwise(accepted), F.array().cast("array<string>")))
    outcome = (F.when(~is_obj, F.lit("invalid body"))
               .when(first_bad > 0, F.concat(F.lit("invalid value for "), F.element_at("_walk", first_bad.cast("int"))))
               .when(F.size("accepted") == 0, F.lit("no valid keys"))
               .otherwise(F.lit("ok")))
    return rows.withColumn("outcome", outcome).drop("_walk", "_ok")
