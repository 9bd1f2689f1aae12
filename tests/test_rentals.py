"""Customers, articles on rent and their ratings against plain computations. All orders and reviews are made up for the tests."""

import datetime as dt
import json
import random
from collections import Counter

from linenkit.operators.customers import customer_identities
from linenkit.operators.rentals import article_ratings, bedding_occupancy, unreadable_items
from linenkit.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 1, 1)


def _orders(spark, docs, status="new"):
    rows = [(f"o{i}", None, status, None, d if isinstance(d, str) else json.dumps(d), T0 + dt.timedelta(days=i), None, i) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, SCHEMAS["rental_orders"])


def _reviews(spark, docs):
    rows = [(f"f{i}", "satisfaction", json.dumps(d), T0 + dt.timedelta(days=t), i) for i, (t, d) in enumerate(docs)]
    return spark.createDataFrame(rows, SCHEMAS["feedback"])


def test_long_chain_is_one_customer(spark):
    """Record i shares its phone with the one before and its email with the one after."""
    docs = [{"phone": f"010-{(i + 1) // 2:04}", "email": f" User{i // 2}@Mail.example"} for i in range(1000)]
    random.Random(1).shuffle(docs)
    found = customer_identities(_orders(spark, docs[:600]), _reviews(spark, [(0, d) for d in docs[600:]])).collect()
    assert len(found) == 1000 and {(r.customer, r.orders, r.reviews) for r in found} == {("order:o0", 600, 400)}


def test_customers_of_odd_records(spark):
    docs = [{"phone": "010-1"}, {"phone": "0101", "email": ""}, {"phone": "-"}, {"phone": 101}, {"phone": "x", "email": "İ@A"}, json.dumps({"email": "　İ@a\t"}),
            "no json", "[1]", {"email": "010-1"}]
    reviews = [(0, {"name": "x"}), (0, {"email": "İ@A", "phone": "０１０"})]
    found = {(r.source, r.id): (r.customer, r.orders, r.reviews) for r in customer_identities(_orders(spark, docs), _reviews(spark, reviews)).collect()}
    alone = lambda source, i: {(source, i): (f"{source}:{i}", int(source == "order"), int(source == "review"))}
    both = {("order", "o0"): ("order:o0", 2, 0), ("order", "o1"): ("order:o0", 2, 0)}
    same = dict.fromkeys([("order", "o4"), ("order", "o5"), ("review", "f1")], ("order:o4", 2, 1))
    assert found == both | same | alone("order", "o2") | alone("order", "o3") | alone("order", "o8") | alone("review", "f0")
    assert customer_identities(_orders(spark, docs).limit(0), _reviews(spark, reviews).limit(0)).count() == 0


def test_occupancy_equals_a_count_by_day(spark):
    rng, docs, days = random.Random(2), [], Counter()
    for i in range(120):
        start, length = dt.date(2024, 2, 20) + dt.timedelta(days=rng.randint(0, 30)), rng.randint(0, 12)
        items = [{"sku": rng.choice("AB"), "size": rng.choice("SQ"), "qty": rng.choice([1, 2, 2.0])} for _ in range(rng.randint(1, 3))]
        for item in items:
            for day in range(length + 1):
                days[item["sku"], item["size"], start + dt.timedelta(days=day)] += int(item["qty"])
        docs.append({"items": json.dumps(items) if i % 3 else items, "rentalStart": str(start), "rentalEnd": str(start + dt.timedelta(days=length))})
    item = {"sku": "A", "size": "S", "qty": 1}
    odd = [{"items": [item], "rentalStart": "2024-02-30", "rentalEnd": "2024-03-01"}, {"items": [item], "rentalStart": "2024-03-02", "rentalEnd": "2024-03-01"},
           {"items": [{**item, "qty": q} for q in (0, -1, 1.5, "1", None, 1e300)] + [7, {"sku": "A"}], "rentalStart": "2024-03-01", "rentalEnd": "2024-03-01"},
           {"items": "nothing"}, "no json", "[]"]
    stock = spark.createDataFrame([("inventory", json.dumps([{"sku": "A", "size": "S", "qty": 9}, {"sku": "A", "size": "S", "qty": 1}, {"sku": "C"}]), None)],
                                  SCHEMAS["admin_store"])
    orders = _orders(spark, docs + odd)
    cancelled = _orders(spark, docs[:5], "cancelled")
    found = bedding_occupancy(orders.unionByName(cancelled), stock).orderBy("sku", "size", "from_day").collect()
    by_day = {(r.sku, r.size, r.from_day + dt.timedelta(days=d)): r.pieces_out for r in found for d in range((r.to_day - r.from_day).days + 1)}
    assert by_day == days
    for a, b in zip(found, found[1:]):
        assert (a.sku, a.size, a.to_day + dt.timedelta(days=1), a.pieces_out) != (b.sku, b.size, b.from_day, b.pieces_out)
    assert all((r.stock, r.shortage) == ((10, max(0, r.pieces_out - 10)) if (r.sku, r.size) == ("A", "S") else (0, r.pieces_out)) for r in found)
    reasons = Counter((r.id, r.reject_reason) for r in unreadable_items(orders).collect())
    assert reasons == {("o120", "invalid period"): 1, ("o121", "invalid period"): 1, ("o122", "invalid item"): 8, ("o123", "no items"): 1,
                       ("o124", "invalid json"): 1, ("o125", "invalid order"): 1}


def test_ratings_go_to_the_latest_order_before(spark):
    item = lambda sku, n=1: {"sku": sku, "size": "S", "qty": n}
    orders = _orders(spark, [{"email": "a", "items": [item("A"), item("A", 2), item("B")]}, {"email": "a", "items": [item("C")]},
                             {"email": "a", "items": []}, {"email": "b", "items": [item("A")]}])
    reviews = _reviews(spark, [(0, {"email": "a", "starRating": 5}), (2.5, {"email": "a", "starRating": "1.5"}), (2.5, {"email": "b", "starRating": 3}),
                               (9, {"email": "b", "starRating": 2}), (9, {"email": "a", "starRating": 1, "hidden": True}), (9, {"email": "b"})])
    found = {tuple(r) for r in article_ratings(orders, reviews).collect()}
    assert found == {("A", "S", 3, 3.5, 1), ("B", "S", 1, 5.0, 0), ("C", "S", 1, 1.5, 1)}
