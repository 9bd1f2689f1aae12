import datetime as dt
import json

from pyspark.sql import functions as F

from linenkit.operators.intake import (ADMIN_ONLY_FIELDS, admin_order_validate, bulk_explode, feedback_clean,
                                       public_order_clean, store_write_validate, with_payload)

A = "data:image/png;base64,QUFB"
B = "data:image/jpeg;base64,QkJC"
C = "data:image/webp;base64,Q0ND"
D = "data:image/png;base64,RERE"
X = "data:image/gif;base64,QQ=="


def _posts(spark, bodies, path="/api/orders", method="POST"):
    rows = [(i, dt.datetime(2024, 7, 1, 0, 0, i), method, f"https://shop.example{path}", b)
            for i, b in enumerate(bodies)]
    df = spark.createDataFrame(rows, "seq long, ts timestamp, method string, url string, body string")
    return with_payload(df)


def test_payload_checks(spark):
    bodies = ['{"a":1}', "{bad", "", '{"id":"a"} x', None, "x" * 1_000_001]
    got = [(r.parse_reason, r.json_type) for r in _posts(spark, bodies).orderBy("seq").collect()]
    assert got == [(None, "object"), ("invalid json", None), ("invalid json", None), ("invalid json", None),
                   ("invalid json", None), ("payload too large", None)]


def test_public_order_cleaning(spark):
    many = {f"f{i}": i for i in range(79)}
    many.update({k: 1 for k in ADMIN_ONLY_FIELDS})
    many["id"] = "m"
    bodies = ['{"id":7,"status":"done","paid":true,"channel":" b "}', '{"id":0,"channel":"booth"}',
              '{"id":"a","id":"b"}', json.dumps(many), json.dumps({f"g{i}": i for i in range(81)}),
              "{}", '{"id":null}', '{"id":"undefined"}', json.dumps({"id": "z" * 65}),
              json.dumps({"id": "big", **{f"s{i}": "y" * 2000 for i in range(10)}}), "null", "5", '"x"']
    out = public_order_clean(_posts(spark, bodies)).orderBy("seq").collect()
    got = [(r.id, r.channel, r.reject_reason) for r in out]
    assert got[:4] == [("7", "B", None), ("0", "W", None), ("b", "W", None), ("m", "W", None)]
    assert [r for _, _, r in got[4:]] == ["too many fields", "invalid id", "invalid id", "invalid id",
                                          "invalid id", "order too large", "invalid order", "invalid order",
                                          "invalid order"]
    doc = json.loads(out[0].clean_doc.toJson())
    assert doc["status"] == "new" and "paid" not in doc and doc["id"] == "7"


def test_feedback_cleaning_and_photos(spark):
    bodies = [json.dumps({"id": "r1", "type": "satisfaction", "photos": [X, A, B, C, D]}),
              json.dumps({"id": "r2", "type": "Satisfaction", "photos": [X]}),
              json.dumps({"id": "r3", "photos": [{"t": A, "f": B}, {"t": X, "f": C}, {"t": A}, None]}),
              json.dumps({"id": "r4", "photos": [A + "\n"]}),
              json.dumps({"id": "r5", "photos": ["data:image/png;base64," + "Q" * 899_978] * 2}),
              json.dumps({"type": "satisfaction"}), "[]"]
    out = {r.seq: r for r in feedback_clean(_posts(spark, bodies, "/api/feedback")).collect()}
    assert (out[0].type, out[0].photos) == ("satisfaction", 3)
    photos = json.loads(out[0].clean_doc.toJson())["photos"]
    assert [(p["t"], p["f"]) for p in photos] == [(A, A), (B, B), (C, C)]
    assert (out[1].type, out[1].photos) == ("issue", 0)
    assert "photos" not in json.loads(out[1].clean_doc.toJson())
    photos = json.loads(out[2].clean_doc.toJson())["photos"]
    assert [(p["t"], p["f"]) for p in photos] == [(A, B), (C, C)]
    assert out[3].photos == 0
    assert out[4].reject_reason == "payload too large"
    assert out[5].reject_reason == "id required"
    assert out[6].reject_reason == "invalid body"


def test_bulk_elements(spark):
    body = '[{"id":"a","status":"done"},{"id":"b","status":"x"},{"id":"b","status":""},5,{"id":1.5,"orderNo":0}]'
    parsed = _posts(spark, [body, "[]", json.dumps([{}] * 5001)])
    elems = bulk_explode(parsed.filter(F.col("json_type") == "array"))
    rows = sorted(elems.collect(), key=lambda r: (r.seq, r.pos if r.pos is not None else -1))
    assert [(r.seq, r.pos, r.element_id, r.reject_reason) for r in rows] == [
        (0, 0, "a", None), (0, 1, "b", None), (0, 2, "b", None), (0, 3, None, None), (0, 4, "1.5", None),
        (2, None, None, "too many items")]
    valid = admin_order_validate(elems).orderBy("seq", "pos").collect()
    assert [(r.valid, r.id, r.status, r.order_no) for r in valid] == [
        (True, "a", "done", None), (True, "b", "x", None), (True, "b", None, None), (False, None, None, None),
        (True, "1.5", None, None)]


def test_store_write_walk(spark):
    bodies = ['{"schools":[1],"flags":[],"customers":[2]}', '{"other":1,"emails":[]}', '{"other":1}', "{}", "[]",
              '{"flags":{"a":1},"flags":[1]}']
    out = store_write_validate(_posts(spark, bodies, "/api/admin-store", "PUT")).orderBy("seq").collect()
    assert [(r.outcome, r.accepted) for r in out] == [
        ("invalid value for flags", ["schools"]), ("ok", ["emails"]), ("no valid keys", []), ("no valid keys", []),
        ("invalid body", []), ("invalid value for flags", [])]
