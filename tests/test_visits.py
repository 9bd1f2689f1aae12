import datetime as dt
import random

from linenkit.operators import throttle
from linenkit.plans.visits import visits

T0 = dt.datetime(2024, 7, 1, 23, 50)


def expected(hits, pause=1800):
    """Visits by walking through each client's requests in order of time."""
    out = []
    for client in {h[2] for h in hits}:
        before = None
        for seq, ts, _, review, created in sorted((h for h in hits if h[2] == client), key=lambda h: (h[1], h[0])):
            if before is None or (ts - before).total_seconds() > pause:
                out.append([client, seq, ts, ts, 0, 0, False])
            visit, before = out[-1], ts
            visit[3], visit[4] = ts, visit[4] + 1
            visit[6] |= review and not visit[5]
            visit[5] += created
    return sorted(map(tuple, out))


def test_visits_equal_a_walk_through_the_log(spark, monkeypatch):
    monkeypatch.setattr(throttle, "ROWS_PER_SLICE", 20)  # so that visits span slices
    rng = random.Random(3)
    # Made-up requests: ties in time, late rows, pauses of exactly the limit.
    hits = [(i, T0 + dt.timedelta(seconds=600 * rng.randint(0, 400)), rng.choice("aab"), *rng.choice([(True, False), (False, True), (False, False)]))
            for i in range(200)]
    frame = spark.createDataFrame(hits, "seq BIGINT, ts TIMESTAMP, client STRING, review BOOLEAN, created BOOLEAN")
    assert sorted(map(tuple, visits(frame).collect())) == expected(hits)
    assert visits(frame.limit(0)).count() == 0
