"""Review analytics and privacy-safe review views.

The public sees only satisfaction reviews that staff have not hidden. Names
are masked, texts clipped and photos reduced to thumbnails before anything
leaves these operators. Ratings are read with JavaScript's ``Number()``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linenkit.functions.jsonval import (as_array, is_finite, is_json_true, js_number, js_number_of_text,
                                        js_round, js_string, js_truthy, vfield, vtype, with_fields,
                                        with_js_numbers)
from linenkit.functions.scan import global_positions
from linenkit.functions.text import js_split_words, js_trim, utf16_left, utf16_length
from linenkit.operators.documents import with_decoded

SATISFACTION = "satisfaction"
ISSUE = "issue"
# Rated fields of a review and the names of their means in the summary.
RATING_FIELDS = [("starRating", "avg_star"), ("q1", "q1"), ("q2", "q2"), ("q3", "q3"), ("q4", "q4")]
# A photo is a base64 data URL of a JPEG, PNG or WebP image.
DATA_URL_PATTERN = "^data:image/(jpeg|png|webp);base64,[A-Za-z0-9+/]+={0,2}\\z"
MAX_PHOTOS = 3
MAX_PHOTO_LEN = 900_000
MAX_THUMB_LEN = 160_000
# Display name for a review without a name ("anonymous").
ANONYMOUS = "익명"
DEFAULT_PAGE = 200
MAX_PAGE = 500


def is_data_url(s: Column, max_len: int) -> Column:
    """A valid image data URL of at most ``max_len`` units (valid URLs are ASCII)."""
    return F.coalesce(s.rlike(DATA_URL_PATTERN) & (F.octet_length(s) <= max_len), F.lit(False))


def visible_reviews(feedback: DataFrame) -> DataFrame:
    """Satisfaction rows whose decoded document is not hidden by the JSON boolean true.

    Keeps ``doc``; a document that is not an object counts as ``{}``.
    """
    rows = with_decoded(feedback.filter(F.col("type") == SATISFACTION)).filter("decoded_ok")
    rows = with_fields(rows, "doc", ["hidden"], prefix="_v_")
    return rows.filter(~is_json_true("_v_hidden", "_v_hidden_t")).drop("_v_hidden", "_v_hidden_t")


def with_ratings(df: DataFrame, keep: list[str]) -> DataFrame:
    """Add ``_n_<field>``: JavaScript Number() of each rated field."""
    fields = [f for f, _ in RATING_FIELDS]
    df = with_fields(df.select(*keep, "doc"), "doc", fields, prefix="_r_")
    df = with_js_numbers(df, {f"_n_{f}": (f"_r_{f}", f"_r_{f}_t") for f in fields})
    return df.select(*keep, *[f"_n_{f}" for f in fields])


def summary_aggs() -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("count")]
    for field, name in RATING_FIELDS:
        x = F.col(f"_n_{field}")
        mean = F.avg(F.when(is_finite(x) & (x > 0), x))
        rounded = F.when(F.abs(mean * 100) >= F.lit(float(2 ** 52)), mean).otherwise(
            F.floor(mean * 100 + F.lit(0.5)) / 100)
        aggs.append(F.coalesce(rounded, F.lit(0.0)).cast("double").alias(name))
    star = F.col("_n_starRating")
    rounded_star = js_round(star)
    for k in range(1, 6):
        aggs.append(F.count_if(is_finite(star) & (rounded_star == k)).cast("long").alias(f"bin{k}"))
    return aggs


SUMMARY_COLUMNS = ["count", "avg_star", "q1", "q2", "q3", "q4", "bin1", "bin2", "bin3", "bin4", "bin5"]


def review_summary(visible: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Count, mean ratings and star histogram over visible reviews (one partial+final aggregate).

    Each mean covers values that read as a finite number above 0 and is rounded
    to two decimals with halves upward; with no qualifying value it is 0. Empty
    input gives one row of zeros.
    """
    rated = with_ratings(visible, group_cols or [])
    if group_cols:
        return rated.groupBy(*group_cols).agg(*summary_aggs())
    return rated.agg(*summary_aggs())


def review_summary_monthly(visible: DataFrame) -> DataFrame:
    """The summary per UTC calendar month of creation (NULL month for unknown times)."""
    monthly = visible.withColumn("month", F.trunc(F.col("created_at"), "month"))
    return review_summary(monthly, ["month"]).select("month", *SUMMARY_COLUMNS)


def hidden_share_monthly(feedback: DataFrame) -> DataFrame:
    """Per month, satisfaction reviews, how many are hidden and the hidden share."""
    rows = with_decoded(feedback.filter(F.col("type") == SATISFACTION)).filter("decoded_ok")
    rows = with_fields(rows, "doc", ["hidden"], prefix="_v_")
    rows = rows.select(F.trunc(F.col("created_at"), "month").alias("month"),
                       is_json_true("_v_hidden", "_v_hidden_t").alias("h"))
    out = rows.groupBy("month").agg(F.count(F.lit(1)).alias("total"), F.count_if("h").alias("hidden"))
    return out.select("month", "total", F.col("hidden").cast("long").alias("hidden"),
                      (F.col("hidden") / F.col("total")).cast("double").alias("share"))


def mask_trimmed(s: Column) -> Column:
    """Mask an already trimmed name (see ``mask_name``); ``s`` should be a column reference."""
    words = js_split_words(s)
    n = utf16_length(s)
    last_word = F.element_at(words, -1)
    multi = F.concat(utf16_left(F.element_at(words, 1), 20), F.lit(" "),
                     F.upper(F.substring(last_word, 1, 1)), F.lit("."))
    first = utf16_left(s, 1)
    hangul = (F.when(n <= 2, F.concat(first, F.lit("*")))
              .otherwise(F.concat(F.substring(s, 1, 1), F.repeat(F.lit("*"), n - 2), F.substring(s, -1, 1))))
    other = (F.when(n <= 2, F.concat(first, F.lit("*")))
             .otherwise(F.concat(utf16_left(s, 2), F.repeat(F.lit("*"), F.least(F.lit(6), n - 2)))))
    return (F.when(s == "", F.lit(ANONYMOUS))
            .when(F.size(words) > 1, multi)
            .when(s.rlike("^[\\x{AC00}-\\x{D7A3}]+\\z"), hangul)
            .otherwise(other))


def mask_name(raw: Column) -> Column:
    """Mask a reviewer name for public display.

    After trimming: empty gives the anonymous label; two or more words give
    the first word (at most 20 units), a space, the last word's upper-cased
    initial and '.'; Hangul-only names keep first and last syllables; other
    names keep two units and up to six stars.
    """
    return mask_trimmed(js_trim(F.coalesce(raw, F.lit(""))))


def with_masked_name(df: DataFrame, raw: str, out: str) -> DataFrame:
    """Add ``out``, the masked form of column ``raw``, trimming once before masking."""
    df = df.withColumn("_trimmed_name", js_trim(F.coalesce(F.col(raw), F.lit(""))))
    return df.withColumn(out, mask_trimmed(F.col("_trimmed_name"))).drop("_trimmed_name")


def name_text(name: Column, name_t: Column) -> Column:
    """A name value as JavaScript String; absent or null give ''."""
    return F.when(name_t.isNull() | (name_t == "null"), F.lit("")).otherwise(js_string(name, name_t))


def name_masking(visible: DataFrame) -> DataFrame:
    """Raw and masked names of visible reviews."""
    rows = with_fields(visible, "doc", ["name"])
    rows = rows.select("id", name_text(F.col("f_name"), F.col("f_name_t")).alias("raw"))
    return with_masked_name(rows, "raw", "masked").select("id", "raw", "masked")


def thumbnails(photos_value: Column) -> Column:
    """First three stored photos mapped to their thumbnail, then invalid ones dropped.

    Cutting comes before filtering: a stored list starting with an invalid
    photo shows at most two thumbnails.
    """
    photos = as_array(photos_value)
    first3 = F.slice(photos, 1, MAX_PHOTOS)

    def thumb(p: Column) -> Column:
        t = vfield(p, "t")
        return (F.when(vtype(p) == "string", F.try_variant_get(p, "$", "string"))
                .when((vtype(t) == "string") & js_truthy(t), F.try_variant_get(t, "$", "string"))
                .otherwise(F.lit("")))

    mapped = F.transform(first3, thumb)
    kept = F.filter(mapped, lambda s: is_data_url(s, MAX_PHOTO_LEN))
    return F.coalesce(kept, F.array().cast("array<string>"))


def thumbnail_view(feedback: DataFrame) -> DataFrame:
    """Thumbnails per decodable feedback row."""
    rows = with_fields(with_decoded(feedback).filter("decoded_ok"), "doc", ["photos"])
    return rows.select("id", thumbnails(F.col("f_photos")).alias("thumbs"))


def full_image(p: Column) -> Column:
    """A photo entry's full image: the entry if text, else its ``f`` field if text."""
    f = vfield(p, "f")
    return (F.when(vtype(p) == "string", F.try_variant_get(p, "$", "string"))
            .when((vtype(p) == "object") & (vtype(f) == "string"), F.try_variant_get(f, "$", "string")))


def photo_inventory(feedback: DataFrame) -> DataFrame:
    """Per review with a photos array: entries, usable full images, thumbnails and text size."""
    rows = with_fields(with_decoded(feedback).filter("decoded_ok"), "doc", ["photos"])
    rows = rows.withColumn("_p", as_array("f_photos")).filter(F.col("_p").isNotNull())

    def text_len(x: Column) -> Column:
        return F.when(vtype(x) == "string", utf16_length(F.try_variant_get(x, "$", "string"))).otherwise(F.lit(0))

    chars = F.aggregate(
        F.col("_p"), F.lit(0).cast("long"),
        lambda acc, p: acc + text_len(p) + F.when(vtype(p) == "object",
                                                  text_len(vfield(p, "t")) + text_len(vfield(p, "f"))).otherwise(0))
    usable = F.size(F.filter(F.slice(F.col("_p"), 1, MAX_PHOTOS),
                             lambda p: is_data_url(full_image(p), MAX_PHOTO_LEN)))
    return rows.select("id", F.size("_p").cast("int").alias("entries"), usable.cast("int").alias("usable_full"),
                       F.size(thumbnails(F.col("f_photos"))).cast("int").alias("thumbs"), chars.alias("chars"))


def _falsy_text(field: str) -> Column:
    """JavaScript ``String(v || '')`` of an extracted field."""
    v, t = F.col(f"f_{field}"), F.col(f"f_{field}_t")
    return F.when(js_truthy(v, t), js_string(v, t)).otherwise(F.lit(""))


PUBLIC_FIELDS = ["id", "name", "starRating", "title", "body", "positive", "improvement", "recommend",
                 "submittedAt", "photos"]
PUBLIC_COLUMNS = ["id", "name", "star", "title", "body", "improvement", "recommend", "submitted_at", "photos"]


def public_projection(df: DataFrame, keep: list[str]) -> DataFrame:
    """The privacy-safe projection of reviews (``doc`` column), keeping ``keep`` columns.

    Texts are derived once, cut once and masked once in separate projections,
    which keeps every generated method small.
    """
    rows = with_fields(df.select(*keep, "doc"), "doc", PUBLIC_FIELDS)
    star = js_round(js_number("f_starRating", "f_starRating_t"))
    body, body_t = F.col("f_body"), F.col("f_body_t")
    positive, positive_t = F.col("f_positive"), F.col("f_positive_t")
    body_text = (F.when(js_truthy(body, body_t), js_string(body, body_t))
                 .when(js_truthy(positive, positive_t), js_string(positive, positive_t)).otherwise(F.lit("")))
    rows = rows.select(
        *keep,
        F.when(F.col("f_id_t").isNull(), F.lit("")).otherwise(js_string("f_id", "f_id_t")).alias("id"),
        name_text(F.col("f_name"), F.col("f_name_t")).alias("_name_raw"),
        star.alias("_star"),
        _falsy_text("title").alias("_title"), body_text.alias("_body"), _falsy_text("improvement").alias("_impr"),
        _falsy_text("recommend").alias("recommend"), _falsy_text("submittedAt").alias("submitted_at"),
        thumbnails(F.col("f_photos")).alias("photos"))
    rows = with_masked_name(rows, "_name_raw", "name")
    star_out = F.when(is_finite("_star") & (F.col("_star") != 0), F.col("_star").try_cast("long")).otherwise(
        F.lit(0).cast("long"))
    return rows.select(*keep, "id", "name", star_out.alias("star"), utf16_left("_title", 120).alias("title"),
                       utf16_left("_body", 2000).alias("body"), utf16_left("_impr", 2000).alias("improvement"),
                       "recommend", "submitted_at", "photos")


def public_review_export(visible: DataFrame) -> DataFrame:
    """The privacy-safe projection of every visible review, keyed by row id."""
    out = public_projection(visible.withColumnRenamed("id", "row_id"), ["row_id"])
    return out.select("row_id", *PUBLIC_COLUMNS)


def page_size(limit_text: Column) -> Column:
    """Page size granted for a ``limit`` parameter.

    ``Number(limit)``; 0, NaN or absent give 200; clamped to 1..500; the fraction
    is dropped.
    """
    n = F.when(limit_text.isNull(), F.lit(float("nan"))).otherwise(js_number_of_text(limit_text))
    n = F.when(F.isnan(n) | (n == 0), F.lit(float(DEFAULT_PAGE))).otherwise(n)
    return F.floor(F.least(F.greatest(n, F.lit(1.0)), F.lit(float(MAX_PAGE)))).cast("int")


def review_feed(visible: DataFrame, limit_text: str | None = None) -> DataFrame:
    """Newest visible reviews up to the granted page size, as privacy-safe rows.

    Newest first, with unknown creation times first as the source database
    sorts them. The page is chosen by its keys alone, so only its own documents, at most 500, are
    moved and projected.
    """
    n = visible.sparkSession.range(1).select(page_size(F.lit(limit_text).cast("string")).alias("n")).first()["n"]
    order = [F.col("created_at").desc_nulls_first(), F.col("created_seq").desc_nulls_first(), F.col("id").desc()]
    page = visible.select("id", "created_at", "created_seq").orderBy(*order).limit(n)
    page = page.select("id", F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"))
    ranked = visible.select("id", "doc").join(F.broadcast(page), "id")  # a page has at most MAX_PAGE rows
    return public_projection(ranked, ["rank"]).select("rank", *PUBLIC_COLUMNS).orderBy("rank")


def feedback_listing(feedback: DataFrame) -> DataFrame:
    """All feedback rows, hidden included, grouped by type and oldest first.

    An unknown type is listed under ``issue``. A photos array is replaced by
    ``{"t": thumb}`` objects for its thumbnails; the rest of the document is
    shown unmasked.
    """
    rows = with_fields(with_decoded(feedback).filter("decoded_ok"), "doc", ["photos"])
    grp = F.when(F.col("type").isin(SATISFACTION, ISSUE), F.col("type")).otherwise(F.lit(ISSUE))
    doc = F.col("doc")
    as_obj = F.try_variant_get(doc, "$", "map<string,variant>")
    is_obj = F.col("doc_t") == "object"
    obj_text = F.when(js_truthy(doc, F.col("doc_t")), F.to_json(doc)).otherwise(F.lit("{}"))
    thumb_objs = F.to_variant_object(F.transform(thumbnails(F.col("f_photos")), lambda t: F.struct(t.alias("t"))))
    with_thumbs = F.to_json(F.to_variant_object(F.map_concat(
        F.map_filter(as_obj, lambda k, v: k != "photos"), F.create_map(F.lit("photos"), thumb_objs))))
    has_photo_array = is_obj & (F.col("f_photos_t") == "array")
    out_doc = F.when(has_photo_array, with_thumbs).otherwise(obj_text)
    rows = rows.select(grp.alias("grp"), "id", out_doc.alias("doc"), "created_at", "created_seq")
    order = [F.col("created_at").asc_nulls_last(), F.col("created_seq").asc_nulls_last(), F.col("id").asc()]
    return global_positions(rows, order, "grp").select("grp", "position", "id", "doc")

