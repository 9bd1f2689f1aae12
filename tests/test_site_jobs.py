"""Every job on a small made-up site whose right answers can be read off its rows."""

import base64
import datetime as dt
import hashlib
import hmac
import json

import pytest

from linenkit.operators.audit import AccessPolicy, access_audit
from linenkit.plans import logs, outcomes, replay, stored
from linenkit.plans.logs import SITE_POLICY
from linenkit.sources.tables import SCHEMAS

T0 = dt.datetime(2024, 7, 1, 12)
DAY = T0.date()
HOST = "https://shop.example"
A, B, GIF = "data:image/png;base64,QUFB", "data:image/jpeg;base64,QkI=", "data:image/gif;base64,QQ=="
ADMIN = {"api_key": SITE_POLICY.api_key}


def token(expires: dt.datetime) -> str:
    message = f"v1.{int(expires.replace(tzinfo=dt.timezone.utc).timestamp())}.n"
    digest = hmac.new(SITE_POLICY.secret.encode(), message.encode(), hashlib.sha256).digest()
    return f"{message}.{base64.urlsafe_b64encode(digest).decode().rstrip('=')}"


SESSION = {"cookie": f"adm_session={token(T0 + dt.timedelta(hours=8))}"}
LOG = [
    {"method": "POST", "path": "orders", "body": '{"id": {"b": 1, "a": 1e3}, "memo": "x", "items": [1.0, "two"], "note": "' + "n" * 2001 + '"}'},
    {"method": "POST", "path": "orders", "body": '[{"id": "o1", "status": "done", "orderNo": 5}, {"id": "o9"}, {"id": "o9", "status": "x"}]', **ADMIN},
    {"method": "DELETE", "path": "orders?id=o1", **SESSION},
    {"method": "DELETE", "path": "orders?id=o2", "client_ip": "c2"},
    {"method": "POST", "path": "feedback", "body": json.dumps({"id": "f9", "type": "satisfaction", "photos": [GIF, A, {"t": A, "f": B}]})},
    {"method": "PUT", "path": "feedback", "body": '{"id": "f1", "hidden": true}', **ADMIN},
    {"method": "PUT", "path": "feedback", "body": '{"id": "f1", "hidden": false}', **SESSION},
    {"method": "PUT", "path": "admin-store", "body": '{"flags": {"a": 1.0, "b" : "\\u00e9"}, "schools": [1, 2e2], "emails": 3}', **ADMIN},
    {"method": "DELETE", "path": "feedback?id=f1", **SESSION, "origin": "https://other.example"},
    {"method": "GET", "path": "feedback?photo=1&id=f1&i=1"},
    {"method": "GET", "path": "feedback?photo=1&id=f2"},
    {"method": "GET", "path": "feedback?photo=1&id=f2", **ADMIN},
    {"method": "GET", "path": "feedback?photo=1&id=f1&i=0.5"},
    {"method": "GET", "path": "feedback?public=1&limit=2.9"},
    {"method": "GET", "path": "orders", "cookie": "a=%zz"},
    {"method": "GET", "path": "orders", "cookie": f"adm_session={token(T0 - dt.timedelta(hours=8))}"},
]
LOGINS = [(0, "c1", HOST, True, True), (1, "c1", HOST, True, False), (2, "c1", "https://other.example", True, True),
          (3, "c2", HOST, False, None), *[(4 + i, "c3", HOST, True, False) for i in range(11)]]
FEEDBACK = [("f1", "satisfaction", {"id": "f1", "starRating": 5, "photos": [GIF, {"t": A, "f": B}]}, T0, 1),
            ("f2", "satisfaction", {"id": "f2", "hidden": True, "photos": [A]}, T0 - dt.timedelta(days=40), 2),
            ("f3", "other", {"id": "f3"}, None, 3)]


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("site"))
    names = [c.split()[0] for c in SCHEMAS["http_requests"].split(", ")]
    rows = [{"seq": i, "ts": T0 + dt.timedelta(seconds=i), "client_ip": "c1", "origin": HOST, "url": f"{HOST}/api/{r['path']}", **r}
            for i, r in enumerate(LOG)]
    tables = {
        "http_requests": [tuple(r.get(n) for n in names) for r in [*rows, *rows[:9]]],  # the first nine are logged twice
        "login_attempts": [(seq, T0, f"{HOST}/login", origin, client, None, body, password) for seq, client, origin, body, password in LOGINS],
        "feedback": [(key, kind, json.dumps(doc), at, seq) for key, kind, doc, at, seq in FEEDBACK],
        "rental_orders": [("o2", None, "new", None, json.dumps('{"id": 2}'), T0, T0, 2), ("o1", None, "new", None, '{"id": "o1"}', T0, T0, 1),
                          ("o3", None, None, None, "{bad", None, T0, 3)],
        "admin_store": [("flags", '{"fx": 0, "secret": 1}', T0), ("schools", '"[1, null]"', T0), ("emails", "5", T0), ("old", "1", T0)],
    }
    for name, content in tables.items():
        spark.createDataFrame(content, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


EXPECTED = {
    logs.document_flatten: [(0, 3, 1, 1, 2, None)],
    logs.id_validation: [(0, "orders", '{"b":1,"a":1000}', True), (4, "feedback", "f9", True)],
    logs.public_order_clean: [(0, '{"b":1,"a":1000}', "W", 6, None)],
    logs.attachment_clean: [(4, 0, "png", len(A), len(A), True), (4, 1, "jpeg", len(B), len(A), False)],
    logs.session_token_health: [(DAY, "expired", 1), (DAY, "valid", 3)],
    logs.unauthorized_admin_attempts: [(DAY, "c1", 8, 3), (DAY, "c2", 1, 1)],
    logs.cross_origin_cookie_writes: [(8, "c1", "https://other.example", "valid", False)],
    logs.admin_change_logins: [(2, "order delete", "c1", 0, True), (6, "feedback moderate", "c1", 0, True)],
    logs.guessed_logins: [(0, "c1", T0, 0, 0, None, 2)],
    logs.photo_lookup: [(9, "f1", 1, "ok", B), (10, "f2", 0, "not found", None), (11, "f2", 0, "ok", A), (12, "f1", None, "bad request", None)],
    logs.feed_page_sizes: [(13, "2.9", 2, 1)],
    replay.order_change_log: [(1, 0, "update", "o1", "done", "5"), (1, 1, "insert", "o9", None, None), (1, 2, "update", "o9", "x", None),
                              (0, 0, "insert", '{"b":1,"a":1000}', "new", None), (2, 0, "delete", "o1", None, None)],
    replay.moderation_history: [("f1", 2, False, 5, 6, True)],
    replay.photo_inventory_daily: [(DAY, 1, 1, 2, 1, 3 * len(A) + len(B))],
    replay.store_value_sizes: [(7, "flags", T0 + dt.timedelta(seconds=7), 2, 15), (7, "schools", T0 + dt.timedelta(seconds=7), 2, 7)],
    replay.store_key_history: [("flags", 1, 7, 7, "c1"), ("schools", 1, 7, 7, "c1")],
    replay.daily_orders_by_channel: [(DAY, "W", 1, 1)],
    replay.duplicate_submissions: [],
    replay.intake_rejections_daily: [(DAY, "feedback", "created", 1), (DAY, "order", "created", 1)],
    replay.limit_denials_daily: [(DAY, "feedback", 1, 0, 0), (DAY, "order", 1, 0, 0)],
    stored.hidden_share_monthly: [(dt.date(2024, 5, 1), 1, 1, 1.0), (dt.date(2024, 7, 1), 1, 0, 0.0)],
    stored.photo_inventory: [("f1", 2, 1, 1, len(GIF) + len(A) + len(B)), ("f2", 1, 1, 1, len(A))],
    stored.public_flags: [("fx", "0")],
    stored.store_collection_rows: [("schools", 0, "1"), ("schools", 1, "null")],
    stored.store_snapshot: [("customers", "[]", True), ("emails", "5", False), ("flags", '{"fx":0,"secret":1}', False),
                            ("inventory", "[]", True), ("schools", "[1,null]", False)],
    stored.order_listing: [(1, "o1", '{"id":"o1"}'), (2, "o2", '{"id":2}')],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_job(spark, site, job):
    assert rows(job(spark, site)) == sorted(EXPECTED[job], key=repr)


def test_admin_action_trail(spark, site):
    found = rows(logs.admin_action_trail(spark, site), "seq", "action", "via", "allowed")
    assert found == [(1, "order bulk", "api key", True), (2, "order delete", "session", True), (3, "order delete", "none", False),
                     (5, "feedback moderate", "api key", True), (6, "feedback moderate", "session", True),
                     (7, "store write", "api key", True), (8, "feedback delete", "session", False)]


def test_login_throttle(spark, site):
    found = {r.seq: (r.outcome, r.attempts_left) for r in logs.login_throttle(spark, site).collect()}
    assert [found[i] for i in range(5)] == [("ok", None), ("invalid password", 9), ("forbidden origin", None), ("invalid body", None),
                                            ("invalid password", 9)]
    assert found[13] == ("invalid password", 0) and found[14] == ("too many attempts", None)


def test_feedback_listing(spark, site):
    found = {r.id: (r.grp, r.position, json.loads(r.doc).get("photos")) for r in stored.feedback_listing(spark, site).collect()}
    assert found == {"f2": ("satisfaction", 1, [{"t": A}]), "f1": ("satisfaction", 2, [{"t": A}]), "f3": ("issue", 1, None)}


def test_legacy_decode(spark, site):
    found = {r.row_key: (r.was_string, r.decoded_type, r.reject_reason) for r in stored.legacy_decode(spark, site).collect()}
    assert len(found) == 10 and found["o2"] == (True, "object", None) and found["schools"] == (True, "array", None)
    assert found["emails"] == (False, "number", None) and found["o3"][1:] == (None, "invalid json")


def test_request_outcomes(spark, site):
    found = {r.seq: (r.status, r.message) for r in outcomes.request_outcomes(spark, site).collect()}
    assert len(found) == len(LOG)
    assert [found[i][0] for i in range(9)] == [200, 200, 200, 401, 200, 200, 200, 400, 401]
    assert [found[i][0] for i in range(9, 16)] == [200, 404, 200, 400, 200, 500, 401]


def test_without_admin_settings_every_admin_request_says_so(spark, site):
    deletions = replay.order_replay(spark, site, AccessPolicy(configured=False)).deletion
    assert {r.outcome for r in deletions.collect()} == {"admin auth not configured"}


def test_plans_hold_no_key_and_shuffle_no_body(spark, site):
    plan = access_audit(logs.logged_rows(spark, site), SITE_POLICY)._jdf.queryExecution().toString()
    assert SITE_POLICY.api_key not in plan and SITE_POLICY.secret not in plan
    for job in (logs.payload_parse, logs.public_order_clean, logs.admin_action_trail):
        plan = job(spark, site)._jdf.queryExecution().sparkPlan().toString()
        steps = [line for line in plan.splitlines() if "Aggregate" in line]
        assert steps and not any("body" in line or "parsed" in line for line in steps), job.__name__


@pytest.mark.parametrize("job", [replay.intake_rejections_daily, replay.log_replay])
def test_reports_over_several_tables_prepare_the_log_once(spark, site, monkeypatch, job):
    prepare, read = replay.enriched_log, []
    monkeypatch.setattr(replay, "enriched_log", lambda *args: read.append(args) or prepare(*args))
    job(spark, site)
    assert len(read) == 1
