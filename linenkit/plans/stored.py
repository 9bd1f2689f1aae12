"""Jobs over the stored tables: reviews, orders and the admin store.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linenkit.operators import customers, rentals
from linenkit.operators import documents as D
from linenkit.operators import reviews as R
from linenkit.sources.tables import read_table


def _feedback(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "feedback")


def visible_reviews(spark: SparkSession, location: str) -> DataFrame:
    """Reviews the public may see: satisfaction rows not hidden by the JSON boolean true."""
    return R.visible_reviews(_feedback(spark, location)).select("id", "created_at", "created_seq")


def review_summary(spark: SparkSession, location: str) -> DataFrame:
    """Public rating summary over visible reviews: count, mean ratings and star histogram."""
    return R.review_summary(R.visible_reviews(_feedback(spark, location)))


def review_summary_monthly(spark: SparkSession, location: str) -> DataFrame:
    """The rating summary per UTC calendar month of review creation."""
    return R.review_summary_monthly(R.visible_reviews(_feedback(spark, location)))


def hidden_share_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Per month, satisfaction reviews, how many staff hid and the hidden share."""
    return R.hidden_share_monthly(_feedback(spark, location))


def name_masking(spark: SparkSession, location: str) -> DataFrame:
    """Reviewer names of visible reviews with their masked public form."""
    return R.name_masking(R.visible_reviews(_feedback(spark, location)))


def thumbnail_view(spark: SparkSession, location: str) -> DataFrame:
    """Per stored review, the thumbnails the site would show."""
    return R.thumbnail_view(_feedback(spark, location))


def photo_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Per review with photos: entries, usable full images, thumbnails and text size."""
    return R.photo_inventory(_feedback(spark, location))


def public_review_export(spark: SparkSession, location: str) -> DataFrame:
    """Privacy-safe projection of every visible review."""
    return R.public_review_export(R.visible_reviews(_feedback(spark, location)))


def review_feed(spark: SparkSession, location: str, limit: str | None = None) -> DataFrame:
    """The public review page: newest visible reviews up to the granted page size."""
    return R.review_feed(R.visible_reviews(_feedback(spark, location)), limit)


def feedback_listing(spark: SparkSession, location: str) -> DataFrame:
    """Admin listing of all feedback, grouped by type, oldest first, photos as thumbnails."""
    return R.feedback_listing(_feedback(spark, location))


def legacy_decode(spark: SparkSession, location: str) -> DataFrame:
    """How each stored document decodes, with undecodable rows quarantined."""
    return D.legacy_decode(read_table(spark, location, "rental_orders"), _feedback(spark, location),
                           read_table(spark, location, "admin_store"))


def order_listing(spark: SparkSession, location: str) -> DataFrame:
    """Admin export of every decodable order document, oldest first."""
    return D.order_listing(read_table(spark, location, "rental_orders"))


def order_status_counts(spark: SparkSession, location: str) -> DataFrame:
    """Stored orders per (status, rent_status) pair."""
    return D.order_status_counts(read_table(spark, location, "rental_orders"))


def store_snapshot(spark: SparkSession, location: str) -> DataFrame:
    """The five known store keys with stored values or defaults."""
    return D.store_snapshot(spark, read_table(spark, location, "admin_store"))


def public_flags(spark: SparkSession, location: str) -> DataFrame:
    """Allow-listed keys of the store's flags object, for the public site."""
    return D.public_flags(read_table(spark, location, "admin_store"))


def store_collection_rows(spark: SparkSession, location: str) -> DataFrame:
    """One row per element of the store's four collections."""
    return D.store_collection_rows(read_table(spark, location, "admin_store"))


def customer_identities(spark: SparkSession, location: str) -> DataFrame:
    """The customer behind each order and review, found by shared phones and emails."""
    return customers.customer_identities(read_table(spark, location, "rental_orders"), _feedback(spark, location))


def bedding_occupancy(spark: SparkSession, location: str) -> DataFrame:
    """Pieces of each article that are rented out over time, against stock."""
    return rentals.bedding_occupancy(read_table(spark, location, "rental_orders"), read_table(spark, location, "admin_store"))


def unreadable_items(spark: SparkSession, location: str) -> DataFrame:
    """Orders and items that occupancy leaves out because they can't be read."""
    return rentals.unreadable_items(read_table(spark, location, "rental_orders"))


def article_ratings(spark: SparkSession, location: str) -> DataFrame:
    """Ratings of each article by the customers who rented it."""
    return rentals.article_ratings(read_table(spark, location, "rental_orders"), _feedback(spark, location))
