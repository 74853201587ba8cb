"""Moves, peaks and related pages against brute force, with sessions and windows across bucket borders."""

import datetime
import random
from collections import Counter

from accesslens.operators import visits
from accesslens.session import SHUFFLE_PARTITIONS_CONF, materialize

START = datetime.datetime(2025, 6, 1, tzinfo=datetime.timezone.utc)


def _records(spark, seed, visitors=4, n=400, span=4000):
    random.seed(seed)
    rows = [(random.choice("abcdef"[:visitors]), f"/p{random.randrange(6)}?{i}", random.randrange(span), i % 3, i) for i in range(n)]
    made = [(v, u, START + datetime.timedelta(seconds=t), f, i) for v, u, t, f, i in rows]
    return rows, spark.createDataFrame(made, "visitor string, url string, instant timestamp, file_id long, line_no long")


def test_page_moves(spark):
    rows, records = _records(spark, 1, n=150)
    for gap, bucket in ((60, 7), (60, 600), (9, 100)):
        want, sessions = Counter(), 0
        for visitor in "abcd":
            last = None
            for t, _, _, url in sorted((t, f, i, u.split("?")[0]) for v, u, t, f, i in rows if v == visitor):
                if last and t - last[0] <= gap:
                    want[last[1], url] += 1
                else:
                    sessions += 1
                    want[None, url] += 1
                    if last:
                        want[last[1], None] += 1
                last = t, url
            want[last[1], None] += 1
        found = {(r["from_page"], r["to_page"]): r["moves"] for r in visits.page_moves(records, gap, bucket).collect()}
        assert found == want
        assert sessions == sum(n for (a, _), n in found.items() if a is None) == sum(n for (_, b), n in found.items() if b is None)


def test_peak_request_rate(spark):
    rows, records = _records(spark, 2)
    for window, bucket in ((60, 61), (60, 7), (1, 50), (90, 3600)):
        for r in visits.peak_request_rate(records, window, bucket).collect():
            own = sorted(t for v, _, t, *_ in rows if v == r["visitor"])
            loads = [(sum(t <= x < t + window for x in own), -t) for t in own]
            start = START + datetime.timedelta(seconds=-max(loads)[1])
            assert (r["peak_requests"], r["peak_start"].astimezone(datetime.timezone.utc)) == (max(loads)[0], start)


def test_related_pages_with_a_visitor_of_every_page(spark):
    random.seed(3)
    pages = [f"/{c}" for c in "abcdefghijklmnopqrstuvwxyzéß"]
    seen = {f"v{i}": set(random.sample(pages, random.randrange(1, 6))) for i in range(60)} | {"crawler": set(pages[:-1])}
    seen["alone"] = {"/only"}
    records = spark.createDataFrame([(v, f"{p}?{i}") for v, own in seen.items() for p in own for i in range(2)], "visitor string, url string")
    who = {p: {v for v, own in seen.items() if p in own} for p in [*pages, "/only"]}
    want = set()
    for p in who:
        near = sorted((-len(who[p] & who[q]) / len(who[p] | who[q]), q) for q in who if q != p and who[p] & who[q])[:4]
        want |= {(p, q, i + 1, len(who[p] & who[q]), -s) for i, (s, q) in enumerate(near)}
    for block in (512, 5):
        assert {tuple(r) for r in visits.related_pages(records, 4, block).collect()} == want


def test_related_pages_take_as_many_tasks_as_the_pairs_need(spark, monkeypatch):
    plans = []

    def written(df):
        plans.append((int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)), df._jdf.queryExecution().toString()))
        return materialize(df)

    monkeypatch.setattr(visits, "materialize", written)
    monkeypatch.setattr(visits, "PAIRS_IN_TASK", 10, raising=False)
    records = spark.createDataFrame([("crawler", f"/{i}") for i in range(40)], "visitor string, url string")
    assert visits.related_pages(records, 3).count() == 40 * 3
    tasks = 40 * 39 // 2 // 10 + 1
    assert any(n == tasks and f", {tasks}), REPARTITION_BY_NUM" in plan for n, plan in plans)
