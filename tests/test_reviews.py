import datetime as dt
import json

from pyspark.sql import functions as F

from linenkit.operators.reviews import (page_size, public_review_export, review_feed, review_summary,
                                        thumbnail_view, visible_reviews)

A = "data:image/png;base64,QUFB"
B = "data:image/jpeg;base64,QkJC"
C = "data:image/webp;base64,Q0ND"
X = "data:image/gif;base64,QQ=="


def _feedback(spark, rows):
    out = []
    for i, (rid, typ, doc, double) in enumerate(rows):
        doc = dict(doc, id=rid)
        text = json.dumps(doc)
        if double:
            text = json.dumps(text)
        out.append((rid, typ, text, dt.datetime(2024, 1, 1) + dt.timedelta(hours=i), i))
    return spark.createDataFrame(out, "id string, type string, data string, created_at timestamp, created_seq long")


REVIEWS = [
    ("f1", "satisfaction", {"starRating": 5, "q1": 4, "body": "", "positive": "good", "photos": [A]}, False),
    ("f2", "satisfaction", {"starRating": "4.5", "q1": "x", "q2": True}, False),
    ("f3", "satisfaction", {"starRating": 0.4, "q1": 0}, False),
    ("f4", "satisfaction", {"starRating": 5.5, "q1": None, "hidden": "true"}, False),
    ("f5", "satisfaction", {"starRating": -2.5}, False),
    ("f6", "satisfaction", {"starRating": 1, "hidden": True}, False),
    ("f7", "issue", {"starRating": 1}, False),
    ("f8", "satisfaction", {"starRating": 3, "q1": 5}, True),
]


def test_summary_over_visible_reviews(spark):
    fb = _feedback(spark, REVIEWS)
    row = review_summary(visible_reviews(fb)).first()
    assert row["count"] == 6
    assert (row.avg_star, row.q1, row.q2, row.q3, row.q4) == (3.68, 4.5, 1.0, 0.0, 0.0)
    assert [row[f"bin{k}"] for k in range(1, 6)] == [0, 0, 1, 0, 2]


def test_summary_of_nothing_is_zeros(spark):
    fb = _feedback(spark, [("z", "issue", {"starRating": 4}, False)])
    row = review_summary(visible_reviews(fb)).first()
    assert tuple(row) == (0, 0.0, 0.0, 0.0, 0.0, 0.0, 0, 0, 0, 0, 0)


def test_rounding_uses_binary_product(spark):
    rows = [(f"r{i}", "satisfaction", {"starRating": 1}, False) for i in range(39)]
    rows.append(("r39", "satisfaction", {"starRating": 2}, False))
    assert review_summary(visible_reviews(_feedback(spark, rows))).first().avg_star == 1.02


def test_feed_order_and_projection(spark):
    fb = _feedback(spark, REVIEWS)
    feed = review_feed(visible_reviews(fb)).collect()
    assert [r.id for r in feed] == ["f8", "f5", "f4", "f3", "f2", "f1"]
    assert [r.star for r in feed] == [3, -2, 6, 0, 5, 5]
    assert feed[-1].body == "good" and feed[-1].photos == [A]
    assert [r["rank"] for r in feed] == [1, 2, 3, 4, 5, 6]
    export = {r.row_id: r for r in public_review_export(visible_reviews(fb)).collect()}
    assert set(export) == {"f1", "f2", "f3", "f4", "f5", "f8"}


def test_page_size_rule(spark):
    texts = ["0", "x", "-3", "2.9", "999", None, "", "1e2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(page_size(F.col("t"))).collect()]
    assert got == [200, 200, 1, 2, 500, 200, 200, 100]


def test_thumbnails_cut_before_filtering(spark):
    fb = _feedback(spark, [("p", "satisfaction", {"photos": [X, A, B, C]}, False),
                           ("q", "satisfaction", {"photos": [{"t": A, "f": B}, {"t": "", "f": C}, {"x": 1}]}, False),
                           ("r", "satisfaction", {"photos": "nope"}, False)])
    got = {r.id: r.thumbs for r in thumbnail_view(fb).collect()}
    assert got == {"p": [A, B], "q": [A], "r": []}
