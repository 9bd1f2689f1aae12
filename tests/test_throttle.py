import math
import random

import numpy as np
from pyspark.sql import functions as F

from linenkit.operators import throttle
from linenkit.operators.throttle import end_states, limiter_state, rate_limit, rate_limit_with_state


def brute_force(hits, limit, window, clears=None):
    """Straightforward per-hit replay of the limiter rule, in arrival order."""
    state = {}
    latest = {}
    out = {}
    for seq, key, ts in sorted(hits):
        t = max(ts, latest.get(key, ts))
        latest[key] = t
        count, reset = state.get(key, (0, 0))
        if count == 0 or t > reset:
            count, reset = 1, t + window
        else:
            count += 1
        ok = count <= limit
        state[key] = (count, reset)
        if ok and clears and clears.get(seq):
            state[key] = (0, 0)
        out[seq] = (ok, limit - count if ok else 0, 0 if ok else max(1, math.ceil((reset - t) / 1000)))
    return out


def _frame(spark, hits, clears=None):
    rows = [(s, k, t, bool(clears and clears.get(s))) for s, k, t in hits]
    return spark.createDataFrame(rows, "seq long, key string, t long, c boolean")


def _label(spark, hits, limit, window, clears=None):
    out = rate_limit(_frame(spark, hits, clears), F.col("key"), ["seq"], F.col("t"), limit, window,
                     clear=F.col("c") if clears is not None else None)
    return {r.seq: (r.ok, r.remaining, r.retry_after) for r in out.collect()}


def test_window_anchored_at_first_hit(spark):
    hits = [(1, "k", 0), (2, "k", 1000), (3, "k", 2000), (4, "k", 600_000), (5, "k", 600_001)]
    got = _label(spark, hits, 2, 600_000)
    assert got == {1: (True, 1, 0), 2: (True, 0, 0), 3: (False, 0, 598), 4: (False, 0, 1), 5: (True, 1, 0)}


def test_successful_login_clears_the_key(spark):
    # Attempts: wrong, right, wrong, unparseable, right (limit 2).
    hits = [(1, "k", 0), (2, "k", 1000), (3, "k", 2000), (4, "k", 3000), (5, "k", 4000)]
    clears = {2: True, 5: True}
    got = _label(spark, hits, 2, 600_000, clears)
    assert got[1] == (True, 1, 0)
    assert got[2][0] is True
    assert got[3] == (True, 1, 0)
    assert got[4] == (True, 0, 0)
    assert got[5] == (False, 0, 598)


def test_matches_brute_force_on_random_hits_with_late_rows(spark):
    rng = random.Random(7)
    hits = []
    t = 0
    for seq in range(1, 1500):
        t += rng.choice([0, 10, 500, 20_000, 90_000, 700_000])
        key = rng.choice(["hot"] * 6 + ["a", "b", "c", None])
        ts = t - rng.choice([0] * 9 + [rng.randint(1, 2_000_000)])
        hits.append((seq, key, ts))
    clears = {s: rng.random() < 0.05 for s, _, _ in hits}
    expected = brute_force([(s, k if k is not None else "\0", ts) for s, k, ts in hits], 5, 600_000, clears)
    assert _label(spark, hits, 5, 600_000, clears) == expected


def test_tiny_arrow_batches_give_the_same_labels(spark):
    rng = random.Random(3)
    hits = [(s, rng.choice(["x", "y"]), s * rng.choice([1, 100, 50_000])) for s in range(1, 400)]
    expected = brute_force(hits, 3, 600_000)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert _label(spark, hits, 3, 600_000) == expected
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_end_states_equal_a_scan_from_each_hit():
    rng = random.Random(11)
    for _ in range(200):
        times = np.cumsum([rng.choice([0, 1, 3, 20]) for _ in range(rng.randint(1, 40))])
        clears = np.array([rng.random() < 0.3 for _ in times])
        counts, resets = end_states(times, clears, 3, 30)
        for start in range(len(times)):
            count = reset = 0
            for t, clear in zip(times[start:].tolist(), clears[start:].tolist()):
                count, reset = (1, t + 30) if count == 0 or t > reset else (count + 1, reset)
                count = 0 if clear and count <= 3 else count
            assert counts[start] == count and (count == 0 or resets[start] == reset)


def test_unbroken_traffic_is_cut_into_parts(spark, monkeypatch):
    """One client without a pause, with late rows, successes and state from before; parts of about 100 hits."""
    monkeypatch.setattr(throttle, "ROWS_PER_SLICE", 100)
    rng, t, hits = random.Random(13), 5_000_000, []
    for seq in range(1, 4000):
        t += rng.choice([0, 10, 1000, 30_000]) if seq % 900 > 300 else rng.choice([0, 1])
        hits.append((seq, rng.choice(["hot"] * 8 + ["b", "c"]), t - rng.choice([0] * 9 + [rng.randint(1, 2_000_000)])))
    clears = {s: rng.random() < 0.04 for s, _, _ in hits}
    assert _label(spark, hits, 5, 600_000, clears) == brute_force(hits, 5, 600_000, clears)
    assert _label(spark, hits, 20, 600_000) == brute_force(hits, 20, 600_000)
    first, rest = hits[:1500], hits[1500:]
    columns = (F.col("key"), ["seq"], F.col("t"), 5, 600_000, F.col("c"))
    begun = rate_limit_with_state(_frame(spark, first, clears), *columns)
    state = limiter_state(begun, F.col("key"), ["seq"], None)
    ended = rate_limit_with_state(_frame(spark, rest, clears), *columns, state=state)
    got = {r.seq: (r.ok, r.remaining, r.retry_after) for df in (begun, ended) for r in df.collect()}
    assert got == brute_force(hits, 5, 600_000, clears)


def test_parts_of_one_client_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(throttle, "ROWS_PER_SLICE", 1000)
    hits = [(s, "hot", s * 50) for s in range(20_000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so few rows would all go to one task
    try:
        labelled = rate_limit(_frame(spark, hits).repartition(8), F.col("key"), ["seq"], F.col("t"), 5, 600_000)
        tasks = labelled.groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(tasks) > 1 and max(r["count"] for r in tasks) < 20_000
