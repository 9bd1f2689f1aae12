import datetime as dt

from linenkit.plans.logs import guessed_logins
from linenkit.sources.tables import SCHEMAS

T0, HOST = dt.datetime(2024, 7, 1, 12), "https://shop.example"


def test_guesses_lead_to_the_next_login(spark, scratch):
    # Made-up attempts: two guesses, a login, one guess, a login, twelve guesses, a pause, a login, a guess; another client guesses between.
    worked = [False, False, True, False, True, *[False] * 12, True, False]
    times = [*range(17), 1000, 1001]
    rows = [(2 * i, T0 + dt.timedelta(seconds=t), HOST + "/login", HOST, "c1", None, True, ok) for i, (t, ok) in enumerate(zip(times, worked))]
    rows += [(5, T0, HOST + "/login", HOST, "c2", None, True, False), rows[0], rows[2]]  # and two rows are logged twice
    spark.createDataFrame(rows, SCHEMAS["login_attempts"]).write.parquet(f"{scratch}/login_attempts.parquet")
    spark.createDataFrame([], SCHEMAS["http_requests"]).write.parquet(f"{scratch}/http_requests.parquet")
    found = sorted((r.seq, r.client, r.failures, r.blocked, r.guessing_since, r.changes) for r in guessed_logins(spark, scratch).collect())
    assert found == [(4, "c1", 2, 0, T0, 0), (8, "c1", 1, 0, T0 + dt.timedelta(seconds=3), 0), (34, "c1", 10, 2, T0 + dt.timedelta(seconds=5), 0)]
