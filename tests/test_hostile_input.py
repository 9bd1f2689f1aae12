"""Input that a public form or a crawler may send neither stops a job nor drops out of it."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linenkit.functions.http import origin_ok, query_param, url_path
from linenkit.functions.jsonval import js_number_of_text
from linenkit.operators import reviews as R
from linenkit.plans import replay
from linenkit.sources.tables import SCHEMAS, read_table, write_table
from linenkit.streaming.audit import access_audit_stream_job

T0 = dt.datetime(2024, 7, 1)


def _requests(spark, rows):
    """Made-up requests; each row holds only what differs from an anonymous call."""
    full = [{"ts": T0, "method": "GET", "url": "https://shop.example/api/orders", **row} for row in rows]
    return spark.createDataFrame([tuple(r.get(c.split()[0]) for c in SCHEMAS["http_requests"].split(", ")) for r in full],
                                 SCHEMAS["http_requests"])


@pytest.mark.parametrize("query,value", [("?id=100%", "100%"), ("?id=a|b", "a|b"), ("?id", ""), ("?idx=1", None), ("?x=1&id=a+b&id=c", "a b"),
                                         ("?id=%C3%A9%zz", "é%zz"), ("", None), ("#?id=1", None)])
def test_query_values_survive_odd_urls(spark, query, value):
    row = spark.range(1).select(F.lit(f"https://shop.example/api/orders{query}").alias("url")).select(
        url_path("url").alias("path"), query_param("url", "id").alias("id")).first()
    assert tuple(row) == ("/api/orders", value)


@pytest.mark.parametrize("origin,ok", [(" https://shop.example ", True), ("https://shop.example:0443", True), ("https:shop.example", True),
                                       ("https://SHOP.example/", True), ("https://shop.example:444", False), ("null", False),
                                       ("https://other.example", False), ("http://shop.example:443", False), (None, True)])
def test_origins_are_read_as_browsers_do(spark, origin, ok):
    frame = spark.createDataFrame([(origin, "https://shop.example/api/orders?q=a|b")], "origin STRING, url STRING")
    assert frame.select(origin_ok("origin", "url")).first()[0] is ok


def test_long_numbers(spark):
    texts = {"0xFFFFFFFFFFFFFFFFFFFF": float(2 ** 80), "0x10": 16.0, "0b101": 5.0, "0o17": 15.0, "1e400": float("inf"), "0xF": 15.0}
    frame = spark.createDataFrame([(t,) for t in texts], "t STRING")
    assert {r.t: r.n for r in frame.select("t", js_number_of_text("t").alias("n")).collect()} == texts


@pytest.mark.parametrize("star", ['"0xFFFFFFFFFFFFFFFFFFFF"', "1e30", '"1e400"'])
def test_a_huge_rating_stops_neither_summary_nor_export(spark, star):
    rows = [("a", "satisfaction", f'{{"id": "a", "starRating": {star}}}', T0, 1), ("b", "satisfaction", '{"id": "b", "starRating": 4}', T0, 2)]
    visible = R.visible_reviews(spark.createDataFrame(rows, SCHEMAS["feedback"]))
    assert R.review_summary(visible).first()["count"] == 2
    assert {r.row_id for r in R.public_review_export(visible).collect()} == {"a", "b"}


def test_every_deletion_is_answered_also_after_the_log_grows(spark, scratch):
    path = f"file://{scratch}/http_requests.parquet"
    urls = [f"https://shop.example/api/orders?id={x}" for x in ("1", "100%", "a|b")]
    _requests(spark, [{"seq": i, "method": "DELETE", "url": u} for i, u in enumerate(urls)]).write.parquet(path)
    assert replay.order_deletion(spark, f"file://{scratch}").count() == 3
    _requests(spark, [{"seq": 9, "method": "DELETE", "url": urls[0]}]).write.mode("append").parquet(path)
    assert replay.order_deletion(spark, f"file://{scratch}").count() == 4


@pytest.mark.parametrize("job", [access_audit_stream_job])
def test_streams_keep_rows_that_come_months_late(spark, scratch, job):
    path = f"file://{scratch}/http_requests.parquet"
    days = [100, 100, 1, 101, 0, 102]
    for seq, day in enumerate(days):
        _requests(spark, [{"seq": seq, "ts": T0 + dt.timedelta(days=day)}]).coalesce(1).write.mode("append").parquet(path)
    assert sorted(r.seq for r in job(spark, f"file://{scratch}").collect()) == list(range(len(days)))


def test_tables_on_any_file_system(spark, scratch):
    frame = spark.createDataFrame([("k", "1", T0)], SCHEMAS["admin_store"])
    paths = {write_table(frame, f"file://{scratch}", "admin_store") for _ in range(2)}
    assert len(paths) == 2 and all(spark.read.parquet(p).count() == 1 for p in paths)
    assert read_table(spark, scratch, "feedback").count() == 0
    with pytest.raises(FileNotFoundError):
        read_table(spark, f"{scratch}/mistyped", "feedback")
