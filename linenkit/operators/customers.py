"""Recognising customers: records of orders and reviews that share a phone number or an email address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linenkit.functions.jsonval import with_fields
from linenkit.functions.text import js_trim
from linenkit.operators.components import components
from linenkit.operators.documents import with_decoded
from linenkit.sources.tables import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _contact(kind: str, text: Column) -> Column:
    return F.when(text != "", F.concat(F.lit(f"{kind}:"), text))


def contacts(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """The phone and email of every record whose document is an object, NULL where it has none.

    Phones count by their digits and emails without letter case, as people write both in many ways.
    """
    rows = orders.select(F.lit("order").alias("source"), "id", "data").unionByName(feedback.select(F.lit("review").alias("source"), "id", "data"))
    rows = with_fields(with_decoded(rows).filter(F.col("decoded_ok") & (F.col("doc_t") == "object")), "doc", ["phone", "email"])
    text = lambda name: F.when(F.col(f"f_{name}_t") == "string", F.try_variant_get(f"f_{name}", "$", "string"))
    return rows.select("source", "id", _contact("phone", F.regexp_replace(text("phone"), "[^0-9]", "")).alias("phone"),
                       _contact("email", F.translate(js_trim(text("email")), UPPER, LOWER)).alias("email"))


def customer_identities(orders: DataFrame, feedback: DataFrame) -> DataFrame:
    """One row per record: source, id, customer, and how many orders and reviews that customer has.

    Records belong to one customer when they share a phone or an email, directly or through
    others. The customer is named after the smallest of its records, as ``source:id``.
    """
    rows = stored(contacts(orders, feedback), "contacts")
    # Only a record with both ties a phone to an email; records of one phone or email meet there anyway.
    linked = components(rows.select("phone", "email").dropna())
    name = F.concat_ws(":", "source", "id")
    rows = rows.withColumns({"name": name, "contact": F.coalesce("phone", "email", name)}).join(linked, F.col("contact") == F.col("node"), "left").select(
        "source", "id", "name", F.coalesce("root", "contact").alias("group"))
    found = rows.groupBy("group").agg(F.min("name").alias("customer"), F.count_if(F.col("source") == "order").alias("orders"),
                                      F.count_if(F.col("source") == "review").alias("reviews"))
    return rows.join(found, "group").select("source", "id", "customer", "orders", "reviews")
