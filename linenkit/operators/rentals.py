"""Bedding that is out with customers: articles in orders, their rental periods, stock and ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linenkit.functions.jsonval import as_array, parse_strict, vfield, vtype, with_fields
from linenkit.functions.scan import fence
from linenkit.operators import throttle as T
from linenkit.operators.customers import customer_identities
from linenkit.operators.documents import with_decoded
from linenkit.operators.reviews import summary_aggs, visible_reviews, with_ratings

ARTICLE = ["sku", "size"]


def _text(v: Column) -> Column:
    return F.when(vtype(v) == "string", F.try_variant_get(v, "$", "string"))


def _pieces(v: Column) -> Column:
    """A whole number above 0, else NULL."""
    number = F.when(vtype(v) == "number", F.try_variant_get(v, "$", "double"))
    return F.when((number > 0) & (number == F.floor(number)), F.try_variant_get(v, "$", "bigint"))


def _article(element: Column) -> Column:
    """sku, size and qty of an item; the item counts if none of them is NULL."""
    return F.struct(_text(vfield(element, "sku")).alias("sku"), _text(vfield(element, "size")).alias("size"), _pieces(vfield(element, "qty")).alias("qty"))


def _day(v: Column) -> Column:
    text = _text(v)
    return F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def order_items(orders: DataFrame) -> DataFrame:
    """Every item of every order that isn't cancelled: id, pos, sku, size, qty, start, end, created_at, created_seq, reject_reason.

    Public intake stores items as text, staff as an array; both are read. Orders and items that can't be read
    are kept with a reason: 'invalid json', 'invalid order', 'invalid period' and 'no items' for an order, 'invalid item' for
    an item. An item of an order with an invalid period has its sku, size and qty all the same.
    """
    live = orders.filter(~F.col("status").eqNullSafe("cancelled")).select("id", "data", "created_at", "created_seq")
    rows = with_fields(with_decoded(live), "doc", ["items", "rentalStart", "rentalEnd"])
    items = F.when(F.col("f_items_t") == "string", parse_strict(F.try_variant_get("f_items", "$", "string"))).otherwise(F.col("f_items"))
    rows = rows.select("id", "created_at", "created_seq", "decoded_ok", "doc_t", _day(F.col("f_rentalStart")).alias("start"),
                       _day(F.col("f_rentalEnd")).alias("end"), as_array(items).alias("items"))
    rows = rows.select("*", F.posexplode_outer("items").alias("pos", "element"))
    rows = fence(rows.select("*", _article(F.col("element")).alias("item")), ["item"])
    reason = (F.when(~F.col("decoded_ok"), "invalid json").when(~F.col("doc_t").eqNullSafe("object"), "invalid order")
              .when(F.col("pos").isNull(), "no items")
              .when(F.col("item.sku").isNull() | F.col("item.size").isNull() | F.col("item.qty").isNull(), "invalid item")
              .when(F.col("start").isNull() | F.col("end").isNull() | (F.col("end") < F.col("start")), "invalid period"))
    return rows.select("id", "pos", "item.sku", "item.size", "item.qty", "start", "end", "created_at", "created_seq", reason.alias("reject_reason"))


def unreadable_items(orders: DataFrame) -> DataFrame:
    """What occupancy leaves out: orders and items that can't be read, with the reason, for staff to mend."""
    return order_items(orders).filter(F.col("reject_reason").isNotNull()).select("id", "pos", "reject_reason")


def article_stock(store: DataFrame) -> DataFrame:
    """Pieces of each article in the store's inventory."""
    rows = with_decoded(store.filter(F.col("key") == "inventory")).filter("decoded_ok")
    items = fence(rows.select(F.explode(as_array("doc")).alias("element")).select(_article(F.col("element")).alias("item")), ["item"])
    return items.select("item.*").dropna().groupBy(*ARTICLE).agg(F.sum("qty").alias("stock"))


def bedding_occupancy(orders: DataFrame, store: DataFrame) -> DataFrame:
    """Pieces of each article that are out, one row per longest run of days with the same number: from_day, to_day, pieces_out, stock, shortage.

    Orders add pieces on their first day and take them back after their last. These changes are summed by day first, so
    an article has at most one row per day however many orders it has.
    """
    out = order_items(orders).filter(F.col("reject_reason").isNull())
    changes = out.select(*ARTICLE, F.inline(F.array(F.struct(F.col("start").alias("day"), F.col("qty").alias("change")),
                                                    F.struct(F.date_add("end", 1).alias("day"), (-F.col("qty")).alias("change")))))
    days = changes.groupBy(*ARTICLE, "day").agg(F.sum("change").alias("change")).filter("change <> 0")
    onwards = Window.partitionBy(*ARTICLE).orderBy("day")
    runs = days.select(*ARTICLE, F.col("day").alias("from_day"), F.date_sub(F.lead("day").over(onwards), 1).alias("to_day"),
                       F.sum("change").over(onwards).alias("pieces_out")).filter("pieces_out > 0")
    stock = F.coalesce("stock", F.lit(0)).cast("long")
    return runs.join(article_stock(store), ARTICLE, "left").select(
        *ARTICLE, "from_day", "to_day", "pieces_out", stock.alias("stock"), F.greatest(F.col("pieces_out") - stock, F.lit(0)).alias("shortage"))


def article_ratings(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """Ratings of each article by customers who rented it: sku, size, reviews, avg_star, low (one or two stars).

    A visible review speaks of its customer's latest order before it, and counts once for each article
    in that order. Cancelled orders and orders without a readable item don't count, nor do rows without a creation time.
    """
    readable = F.coalesce(F.col("reject_reason"), F.lit("")).isin("", "invalid period")
    articles = order_items(orders).filter(readable).select(F.col("id").alias("order_id"), *ARTICLE).distinct()
    customers = customer_identities(orders, feedback)
    of = lambda source: customers.filter(F.col("source") == source).select("id", "customer")
    rented = orders.join(articles.select(F.col("order_id").alias("id")).distinct(), "id", "left_semi").join(of("order"), "id")
    rented = rented.select("customer", F.unix_micros("created_at").alias("t"), F.lit(0).alias("is_review"),
                           F.struct("created_at", "created_seq", "id").alias("order"))
    rated = with_ratings(visible_reviews(feedback), ["id", "created_at"]).join(of("review"), "id")
    reviews = rated.select("*", F.unix_micros("created_at").alias("t"), F.lit(1).alias("is_review"))
    events = rented.unionByName(reviews, allowMissingColumns=True).filter(F.col("t").isNotNull())
    latest = T.prefix_max_before(events, ["customer"], ["t", "is_review"], "order", "latest", T.slice_bounds(events, "t"))
    credited = latest.filter("is_review = 1").withColumn("order_id", F.col("latest.id")).join(articles, "order_id")
    summary = credited.groupBy(*ARTICLE).agg(*summary_aggs())
    return summary.select(*ARTICLE, F.col("count").alias("reviews"), "avg_star", (F.col("bin1") + F.col("bin2")).alias("low"))
