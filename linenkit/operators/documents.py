"""Stored documents: decoding, listing and the admin key-value store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linenkit.functions.jsonval import as_array, as_map, with_decoded_json
from linenkit.functions.scan import global_positions

# The staff store's known keys: four collections (JSON arrays) and one flags object.
COLLECTION_KEYS = ["customers", "schools", "emails", "inventory"]
FLAGS_KEY = "flags"
STORE_KEYS = COLLECTION_KEYS + [FLAGS_KEY]
# Flags the public site may read.
PUBLIC_FLAGS = ["event_popup", "fx"]


def with_decoded(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Add ``doc`` (VARIANT), ``doc_t``, ``was_string`` and ``decoded_ok`` for a stored JSON column."""
    return with_decoded_json(df, data_col)


def decoded_documents(df: DataFrame, data_col: str = "data") -> DataFrame:
    """Rows whose document decodes, with ``doc``; undecodable rows are left out."""
    return with_decoded(df, data_col).filter("decoded_ok")


def legacy_decode(orders: DataFrame, feedback: DataFrame, store: DataFrame) -> DataFrame:
    """Decode every stored document of the three tables and report how.

    Rows that fail to decode are quarantined with ``reject_reason`` instead of
    failing the job.
    """
    parts = [orders.select(F.lit("rental_orders").alias("table_name"), F.col("id").alias("row_key"), "data"),
             feedback.select(F.lit("feedback").alias("table_name"), F.col("id").alias("row_key"), "data"),
             store.select(F.lit("admin_store").alias("table_name"), F.col("key").alias("row_key"), "data")]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    rows = with_decoded(rows)
    return rows.select(
        "table_name", "row_key",
        F.when(F.col("data").isNotNull(), F.col("was_string")).otherwise(F.lit(False)).alias("was_string"),
        F.when(F.col("decoded_ok"), F.col("doc_t")).alias("decoded_type"),
        F.when(~F.col("decoded_ok"), F.lit("invalid json")).alias("reject_reason"))


def order_listing(orders: DataFrame) -> DataFrame:
    """Every decodable order document, oldest first.

    ``position`` follows ``created_at`` ascending with NULL last, ties broken by
    ``created_seq``.
    """
    docs = decoded_documents(orders.select("id", "data", "created_at", "created_seq"))
    ordered = docs.select(
        "id", F.to_json("doc").alias("doc"), "created_at", "created_seq")
    order = [F.col("created_at").asc_nulls_last(), F.col("created_seq").asc_nulls_last(), F.col("id").asc()]
    return global_positions(ordered, order).select("position", "id", "doc")


# Reference query for the status counts, over the stored orders table.
ORDER_STATUS_COUNTS_SQL = """
SELECT status, rent_status, COUNT(*) AS orders
FROM rental_orders
GROUP BY status, rent_status
"""


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Order counts per (status, rent_status) pair as stored."""
    return orders.groupBy("status", "rent_status").agg(F.count(F.lit(1)).alias("orders"))


def _store_values(store: DataFrame) -> DataFrame:
    """Decoded value of each known store key (unknown keys dropped)."""
    known = store.filter(F.col("key").isin(STORE_KEYS)).select("key", "data")
    return with_decoded(known)


def store_snapshot(spark: SparkSession, store: DataFrame) -> DataFrame:
    """Exactly the five known keys with their stored values, defaults for missing ones."""
    defaults = spark.createDataFrame(
        [(k, "[]") for k in COLLECTION_KEYS] + [(FLAGS_KEY, "{}")], "key STRING, default_value STRING")
    stored = _store_values(store).select(
        "key", F.when(F.col("decoded_ok"), F.to_json("doc")).alias("value"), F.lit(True).alias("present"))
    joined = defaults.join(stored, "key", "left")
    return joined.select(
        "key",
        F.when(F.col("present").isNull(), F.col("default_value")).otherwise(F.col("value")).alias("value"),
        F.col("present").isNull().alias("is_default"))


def public_flags(store: DataFrame, allow: list[str] | None = None) -> DataFrame:
    """Allow-listed keys of the flags object, with their JSON values."""
    allow = PUBLIC_FLAGS if allow is None else allow
    flags = with_decoded(store.filter(F.col("key") == FLAGS_KEY)).filter("decoded_ok")
    entries = flags.select(F.explode(as_map("doc")).alias("flag", "v"))
    return entries.filter(F.col("flag").isin(allow)).select("flag", F.to_json("v").alias("value"))


def store_collection_rows(store: DataFrame) -> DataFrame:
    """One row per element of each stored collection, in array order."""
    cols = with_decoded(store.filter(F.col("key").isin(COLLECTION_KEYS))).filter("decoded_ok")
    return cols.select(F.col("key").alias("collection"), F.posexplode(as_array("doc")).alias("pos", "e")).select(
        "collection", F.col("pos").cast("int").alias("pos"), F.to_json("e").alias("element"))
