from linenkit.operators.changes import delete_by_key, insert_if_absent, upsert

SCHEMA = "id string, status string, created string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_insert_if_absent_first_write_wins(spark):
    table = spark.createDataFrame([("a", "new", "t0")], SCHEMA)
    incoming = spark.createDataFrame([("a", "x", "t1", 1), ("b", "y", "t2", 2), ("b", "z", "t3", 3)],
                                     SCHEMA + ", seq long")
    new, outcomes = insert_if_absent(table, incoming, "id", ["seq"])
    assert _rows(new) == [("a", "new", "t0"), ("b", "y", "t2")]
    assert {r.seq: r.outcome for r in outcomes.collect()} == {1: "duplicate id", 2: "created", 3: "duplicate id"}
    tied = spark.createDataFrame([("c", "x", "t1", 1), ("c", "y", "t2", 1)], incoming.schema)
    assert sorted(r.outcome for r in insert_if_absent(table, tied, "id", ["seq"])[1].collect()) == ["created", "duplicate id"]
    again, _ = insert_if_absent(new, incoming, "id", ["seq"])
    assert _rows(again) == _rows(new)


def test_upsert_last_write_wins_and_keeps_creation(spark):
    table = spark.createDataFrame([("a", "new", "t0")], SCHEMA)
    incoming = spark.createDataFrame([("a", "done", "t1", 1), ("b", "x", "t2", 2), ("b", None, "t3", 3)],
                                     SCHEMA + ", seq long")
    new = upsert(table, incoming, "id", ["seq"], keep=["created"])
    assert _rows(new) == [("a", "done", "t0"), ("b", None, "t2")]
    assert _rows(upsert(new, incoming, "id", ["seq"], keep=["created"])) == _rows(new)


def test_delete_is_idempotent(spark):
    table = spark.createDataFrame([("a", "new", "t0"), ("b", "new", "t1")], SCHEMA)
    keys = spark.createDataFrame([("a",), ("zz",)], "id string")
    once = delete_by_key(table, keys, "id")
    assert _rows(once) == [("b", "new", "t1")]
    assert _rows(delete_by_key(once, keys, "id")) == _rows(once)
