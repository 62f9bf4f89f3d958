"""The next success after a fruitless search, on small invented rows."""

import datetime as dt
import random

from dirsift.plans.usage import find_recoveries

START = dt.datetime(2026, 10, 1, 22)


def test_equals_a_search_through_all_events(spark):
    rng = random.Random(6)
    at = lambda: START + dt.timedelta(hours=rng.randrange(100))
    requests = [(i, rng.randrange(4), at(), *rng.choice([("ok", 0), ("ok", 3), ("ok", 9), ("invalid_pattern", None)]), rng.random() < 0.8) for i in range(150)]
    answers = [(i, rng.randrange(5), at(), rng.choice([None, "Pune"]), None, rng.choice([None, 0, 4])) for i in range(1000, 1060)]
    got = find_recoveries(
        spark.createDataFrame(requests, "request_id long, session_id long, at timestamp, status string, n_matches long, filtered boolean"),
        spark.createDataFrame(answers, "question_id long, session_id long, at timestamp, district string, state string, n_matches long"))
    successes = [(t, 0, i, s, "search") for i, s, t, _, n, on in requests if n and on] + [(t, 1, i, s, "chat") for i, s, t, d, _, n in answers if n and d]
    want = []
    for i, s, t, status, n, _ in requests:
        if status != "ok" or n == 0:
            later = min((x for x in successes if x[3] == s and x[0] > t), default=None)
            want.append((i, s, *((later[4], later[2], later[0]) if later else (None, None, None))))
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert {row[2] for row in want} == {"search", "chat", None}
