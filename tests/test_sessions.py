"""Sessions against a brute-force split, with repeated instants, exact gaps and day boundaries."""

import datetime
from collections import Counter

from accesslens.operators.sessions import visitor_sessions


def _brute(events, gap):
    out = Counter()
    by_visitor = {}
    for v, t in events:
        by_visitor.setdefault(v, []).append(t)
    for v, ts in by_visitor.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                out[(v, start, prev, n)] += 1
                start, n = t, 0
            prev = t
            n += 1
        out[(v, start, prev, n)] += 1
    return out


def test_sessions_match_brute_force(spark):
    base = datetime.datetime(2025, 6, 1, 23, 0, 0)
    s = datetime.timedelta(seconds=1)
    events = [("a", base + k * 600 * s) for k in range(20)]  # every 10 min across midnight: one session
    events += [("a", base + 20 * 600 * s + 1800 * s)]  # exactly the gap: same session
    events += [("a", base + 20 * 600 * s + 3601 * s)] * 3  # repeated instant after a long gap
    events += [("b", base), ("b", base + 1801 * s), ("b", base + 1801 * s), ("c", base + 86400 * 3 * s)]
    df = spark.createDataFrame(events, "visitor string, instant timestamp")
    got = Counter(tuple(r) for r in visitor_sessions(df, gap_seconds=1800, bucket_seconds=3600).collect())
    want = _brute([(v, t) for v, t in events], datetime.timedelta(seconds=1800))
    assert got == want
