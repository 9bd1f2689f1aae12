import datetime as dt

from pyspark.sql import functions as F

from linenkit.functions.http import client_address, origin_ok
from linenkit.operators.audit import AccessPolicy, access_audit, cookie_extract, token_audit

# A made-up secret and token for the test (signed with Python's hmac module).
SECRET = "fixture-secret"
TOKEN = "v1.1704067200.n1.451zvTuWtrvxRck3UXhnCVkBY8VxYrjStuh2jOrhGxk"
KEY = "made-up-api-key"
URL = "https://shop.example/api/orders"
SCHEMA = "seq long, ts timestamp, url string, origin string, cookie string, api_key string"


def _ts(sec):
    return dt.datetime.fromtimestamp(sec, dt.timezone.utc).replace(tzinfo=None)


def test_client_address_rule(spark):
    df = spark.createDataFrame([(None, "192.0.2.1, 192.0.2.2"), (None, None), (" 10.0.0.1 ", "x"), ("", ", 1.2.3.4")],
                               "ip string, fwd string")
    got = [r[0] for r in df.select(client_address("ip", "fwd")).collect()]
    assert got == ["192.0.2.1", "unknown", "10.0.0.1", "unknown"]


def test_cookie_split_last_duplicate_wins(spark):
    df = spark.createDataFrame([(1, "a=1; junk; =x; b=p+q%20r=s; a=2"), (2, "c=%zz"), (3, None)],
                               "seq long, cookie string")
    got = {(r.seq, r.name): (r.value, r.reject_reason) for r in cookie_extract(df).collect()}
    assert got == {(1, "a"): ("2", None), (1, "b"): ("p+q r=s", None), (2, "c"): (None, "malformed cookie")}


def test_token_states(spark):
    policy = AccessPolicy(secret=SECRET)
    rows = [(1, _ts(1704067199), URL, None, f"adm_session={TOKEN}", None),
            (2, _ts(1704067200), URL, None, f"adm_session={TOKEN}", None),
            (3, _ts(1704067199), URL, None, f"adm_session={TOKEN[:-1]}A", None),
            (4, _ts(1704067199), URL, None, "adm_session=v2.1.n.s", None),
            (5, _ts(1704067199), URL, None, "adm_session=", None),
            (6, _ts(1704067199), URL, None, "other=1", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.seq: r.state for r in token_audit(df, policy).collect()}
    assert got == {1: "valid", 2: "expired", 3: "bad signature", 4: "malformed", 5: "empty"}


def test_origin_rule(spark):
    origins = [None, "", "http://shop.example", "https://SHOP.example:443", "https://shop.example:8443", "null",
               "http://shop.example:443", "https://shop.example:99999"]
    df = spark.createDataFrame([(o, "https://shop.example" + (":99999" if "99999" in str(o) else "") + "/x") for o in origins], "o string, u string")
    got = [r[0] for r in df.select(origin_ok("o", "u")).collect()]
    assert got == [True, True, True, True, False, False, False, False]


def test_access_table(spark):
    policy = AccessPolicy(secret=SECRET, api_key=KEY)
    valid = f"adm_session={TOKEN}"
    at = _ts(1704067100)
    rows = [(1, at, URL, None, valid, None),
            (2, at, URL, "https://evil.example", valid, None),
            (3, at, URL, "https://evil.example", None, KEY),
            (4, at, URL, "https://evil.example", "adm_session=junk", f" {KEY}\t"),
            (5, _ts(1704067300), URL, "https://shop.example", valid, "wrong"),
            (6, at, URL, None, "adm_session=%zz", KEY)]
    got = {r.seq: (r.read, r.write, r.reason) for r in access_audit(spark.createDataFrame(rows, SCHEMA), policy).collect()}
    assert got == {1: (True, True, None), 2: (True, False, "unauthorized"), 3: (True, True, None),
                   4: (True, False, "unauthorized"), 5: (False, False, "unauthorized"),
                   6: (False, False, "malformed cookie")}
    off = access_audit(spark.createDataFrame(rows, SCHEMA), AccessPolicy(configured=False))
    assert {r.reason for r in off.collect()} == {"admin auth not configured"}


def test_secret_stays_out_of_plans(spark):
    policy = AccessPolicy(secret=SECRET)
    df = spark.createDataFrame([(1, _ts(1), URL, None, f"adm_session={TOKEN}", None)], SCHEMA)
    plan = token_audit(df, policy)._jdf.queryExecution().toString()
    assert SECRET not in plan
    assert F is not None
