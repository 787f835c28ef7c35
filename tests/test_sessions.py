"""Sessionization against a brute-force walk over each key's sorted events."""

import datetime as dt
import random

from lexicard.operators.sessions import sessionize


def brute(rows, gap):
    out = {}
    by_key = {}
    for k, t, i in rows:
        by_key.setdefault(k, []).append((t, i))
    for k, evs in by_key.items():
        evs.sort()
        start, prev = None, None
        for t, i in evs:
            if prev is None or (t - prev).total_seconds() > gap:
                start = t
            out[i] = start
            prev = t
    return out


def test_sessionize_matches_brute_force(spark):
    # Events made up for the test: one busy key active for many hours with
    # gaps right at the limit, plus sparse keys and equal timestamps.
    rnd = random.Random(5)
    base = dt.datetime(2025, 6, 2, 0, 0, 0)
    rows, i = [], 0
    t = base
    for _ in range(400):
        t += dt.timedelta(seconds=rnd.choice([1, 60, 1799, 1800, 1801, 3600 * 3]))
        rows.append((1, t, i))
        i += 1
    for k in range(2, 40):
        t = base + dt.timedelta(minutes=rnd.randint(0, 5000))
        for _ in range(rnd.randint(1, 8)):
            t += dt.timedelta(seconds=rnd.choice([0, 30, 1800, 1801, 7200]))
            rows.append((k, t, i))
            i += 1
    df = spark.createDataFrame(rows, "k long, t timestamp, i long")
    got = {r["i"]: r["session_start"] for r in sessionize(df, "k", "t", "i").collect()}
    assert got == brute(rows, 1800)
