import datetime as dt
import json
import os

from pyspark.sql import functions as F

from linenkit.operators.audit import AccessPolicy
from linenkit.plans import replay as P
from linenkit.sources.tables import SCHEMAS

# A made-up admin key and site for the test.
KEY = "made-up-admin-key"
POLICY = AccessPolicy(secret="made-up-secret", api_key=KEY)
BASE = "https://shop.example"
T0 = dt.datetime(2024, 7, 1)


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _request(seq, method, path, body=None, admin=False, ip="10.0.0.1", query=""):
    return (seq, T0 + dt.timedelta(seconds=seq), method, f"{BASE}{path}{query}", None, None,
            KEY if admin else None, ip, None, body)


def _site(spark, scratch):
    _write(spark, scratch, "rental_orders", [
        ("a", "W-1", "new", None, json.dumps({"id": "a", "orderNo": "W-1"}), T0 - dt.timedelta(days=1),
         T0 - dt.timedelta(days=1), 1)])
    _write(spark, scratch, "feedback", [
        ("f1", "satisfaction", json.dumps({"id": "f1", "starRating": 4}), T0 - dt.timedelta(days=1), 1),
        ("f2", "issue", json.dumps(json.dumps({"id": "f2"})), T0 - dt.timedelta(days=1), 2)])
    _write(spark, scratch, "admin_store", [("flags", '{"fx":"snow"}', T0)])
    bulk = json.dumps([{"id": "a", "status": "done"}, {"id": "b", "status": "x"}, {"id": "b", "status": ""}, 5])
    log = [
        _request(10, "POST", "/api/orders", '{"id":"b","name":"x"}'),
        _request(11, "POST", "/api/orders", '{"id":"b"}'),
        _request(11, "POST", "/api/orders", '{"id":"b"}'),          # a logged copy of seq 11
        _request(12, "POST", "/api/orders", '{"id":"a"}'),
        _request(13, "POST", "/api/orders", bulk, admin=True),
        _request(14, "POST", "/api/orders", "[]", admin=True),
        _request(15, "POST", "/api/orders", "[1]"),                  # bulk without access
        _request(16, "DELETE", "/api/orders", admin=True, query="?id=a"),
        _request(17, "DELETE", "/api/orders", admin=True, query="?id=zz"),
        _request(18, "DELETE", "/api/orders", admin=True, query="?id="),
        _request(19, "POST", "/api/orders", '{"id":"a"}'),
        _request(20, "PUT", "/api/feedback", '{"id":"f1","hidden":"false"}', admin=True),
        _request(21, "PUT", "/api/feedback", '{"id":"f2","hidden":true}', admin=True),
        _request(22, "PUT", "/api/feedback", '{"id":"f2","hidden":0}', admin=True),
        _request(23, "PUT", "/api/feedback", '{"id":"zz","hidden":true}', admin=True),
        _request(24, "POST", "/api/feedback", '{"id":"f1","type":"satisfaction"}'),
        _request(25, "POST", "/api/feedback", '{"id":"f3","type":"satisfaction","starRating":5}'),
        _request(26, "DELETE", "/api/feedback", admin=True, query="?id=f1"),
        _request(27, "PUT", "/api/admin-store", '{"schools":[1],"flags":[],"customers":[2]}', admin=True),
        _request(28, "PUT", "/api/admin-store", '{"other":1,"emails":["e"]}', admin=True),
    ]
    log += [_request(100 + i, "POST", "/api/orders", json.dumps({"id": f"burst{i}"}), ip="10.9.9.9")
            for i in range(22)]
    _write(spark, scratch, "http_requests", log)
    return scratch


def test_order_replay(spark, scratch):
    site = _site(spark, scratch)
    r = P.replay_orders(P.replay_input(spark, site, POLICY))
    intake = {row.seq: (row.id, row.outcome) for row in r.intake.collect()}
    assert intake[10] == ("b", "created")
    assert intake[11] == ("b", "duplicate id")
    assert intake[12] == ("a", "duplicate id")
    assert intake[19] == ("a", "created")
    burst = [intake[100 + i][1] for i in range(22)]
    assert burst == ["created"] * 20 + ["too many requests"] * 2
    bulk = {row.seq: (row.outcome, row["count"]) for row in r.bulk.collect()}
    assert bulk == {13: ("ok", 3), 14: ("ok", 0), 15: ("unauthorized", 0)}
    dels = {row.seq: (row.outcome, row.deleted) for row in r.deletion.collect()}
    assert dels == {16: ("ok", True), 17: ("ok", False), 18: ("id required", False)}
    table = {row.id: row for row in r.table.collect()}
    assert table["b"].status is None and table["b"].order_no is None
    assert table["a"].status == "new" and table["a"].created_at == T0 + dt.timedelta(seconds=19)
    assert len(table) == 2 + 20


def test_feedback_replay(spark, scratch):
    site = _site(spark, scratch)
    r = P.replay_feedback(P.replay_input(spark, site, POLICY))
    mods = {row.seq: (row.id, row.hidden, row.outcome) for row in r.moderation.collect()}
    assert mods == {20: ("f1", True, "ok"), 21: ("f2", True, "ok"), 22: ("f2", False, "ok"),
                    23: ("zz", None, "not found")}
    intake = {row.seq: row.outcome for row in r.intake.collect()}
    assert intake == {24: "duplicate id", 25: "created"}
    table = {row.id: row for row in r.table.collect()}
    assert set(table) == {"f2", "f3"}
    assert json.loads(table["f2"].data) == {"id": "f2", "hidden": False}


def test_store_sync(spark, scratch):
    site = _site(spark, scratch)
    inp = P.replay_input(spark, site, POLICY)
    out = {row.seq: (row.outcome, row.saved) for row in P.sync_store_writes(inp).collect()}
    assert out == {27: ("invalid value for flags", ["schools"]), 28: ("ok", ["emails"])}


def test_keys_stay_unique_after_replay(spark, scratch):
    site = _site(spark, scratch)
    table = P.replay_orders(P.replay_input(spark, site, POLICY)).table
    assert table.groupBy("id").count().filter(F.col("count") > 1).count() == 0


def test_versions_give_the_orders_as_of_any_request(spark, scratch):
    """Order a is updated by request 13, deleted by 16 and made again by 19; b is made by 10 and updated by 13."""
    rows = P.versions_of(P.replay_orders(P.replay_input(spark, _site(spark, scratch), POLICY)).events).filter("id IN ('a', 'b')").collect()
    first, own = T0 - dt.timedelta(days=1), lambda seq: T0 + dt.timedelta(seconds=seq)
    at = {9: {"a": ("new", first)}, 10: {"a": ("new", first), "b": ("new", own(10))}, 13: {"a": ("done", first), "b": (None, own(10))},
          16: {"b": (None, own(10))}, 19: {"a": ("new", own(19)), "b": (None, own(10))}}
    for seq in range(9, 30):
        live = {r.id: (r.status, r.created_at) for r in rows if (r.from_seq or 0) <= seq and (r.to_seq is None or r.to_seq > seq)}
        assert live == at[max(s for s in at if s <= seq)]
    assert sorted((r.id, r.version, r.ended_by) for r in rows) == [("a", 1, "update"), ("a", 2, "delete"), ("a", 3, None), ("b", 1, "update"), ("b", 2, None)]
    assert {json.loads(r.doc)["status"] for r in rows if r.from_seq == 13} == {"done", ""}
