"""Traffic and session reports on small made-up records with hand-worked results."""

import datetime

from accesslens.operators.sessions import visitor_sessions
from accesslens.operators.traffic import (
    active_visitors,
    broken_links,
    daily_request_totals,
    status_counts_by_day,
    top_urls_by_bytes_per_day,
    visitor_return_cohorts,
)

LARGEST = 9223372036854775807


def _records(spark):
    rows = [
        ("d1", "ann", "/a", 200, 10), ("d1", "ann", "/b", 404, 0), ("d1", "bob", "/a", 200, 5),
        ("d2", "bob", "/a", 200, LARGEST), ("d2", "bob", "/a", 200, LARGEST), ("d2", "cat", "/b", 500, 1),
    ]
    return spark.createDataFrame(rows, "day string, visitor string, url string, status_code int, bytes_sent bigint")


def test_daily_totals_and_a_sum_past_64_bits(spark):
    assert sorted(map(tuple, daily_request_totals(_records(spark)).collect())) == [("d1", 3, 2, 2, 15), ("d2", 3, 2, 2, None)]


def test_status_counts(spark):
    assert sorted(map(tuple, status_counts_by_day(_records(spark)).collect())) == [
        ("d1", 200, 2), ("d1", 404, 1), ("d2", 200, 2), ("d2", 500, 1)
    ]


def test_urls_by_bytes(spark):
    rows = {tuple(r) for r in top_urls_by_bytes_per_day(_records(spark).where("day = 'd1'"), 1).collect()}
    assert rows == {("d1", "/a", 15, 1)}


def test_sessions_with_a_gap_of_days(spark):
    at = lambda day, hour: datetime.datetime(2025, 6, day, hour, tzinfo=datetime.timezone.utc)
    rows = [("v", at(1, 5)), ("v", at(2, 20)), ("v", at(4, 21)), ("v", at(4, 22))]
    found = visitor_sessions(spark.createDataFrame(rows, "visitor string, instant timestamp"), gap_seconds=48 * 3600)
    assert sorted(r["requests"] for r in found.collect()) == [2, 2]


def test_broken_links(spark):
    """Made-up tails: a quote inside the referer, no referer, and a line of the common format."""
    rows = [
        ("/x", 404, "20250602", ' "http://a.example/"q"" "agent"'), ("/x", 404, "20250601", ' "http://a.example/"q"" "agent"'),
        ("/x", 200, "20250603", ' "http://a.example/"q"" "agent"'), ("/y", 200, "20250601", ' "/home" "agent"'),
        ("/x", 404, "20250601", ' "-" "agent"'), ("/x", 404, "20250601", ' "" "agent"'), ("/x", 404, "20250601", ""),
    ]
    found = broken_links(spark.createDataFrame(rows, "url string, status_code int, day string, tail string"))
    assert [tuple(r) for r in found.collect()] == [('http://a.example/"q"', "/x", 2, 3, "20250602")]


def test_return_cohorts(spark):
    rows = [("ann", 0), ("ann", 0), ("ann", 2), ("bob", 0), ("cat", 1), ("cat", 2)]
    found = visitor_return_cohorts(spark.createDataFrame(rows, "visitor string, epoch_day int"))
    assert {tuple(r) for r in found.collect()} == {
        ("19700101", 0, 2, 1.0), ("19700101", 2, 1, 0.5), ("19700102", 0, 1, 1.0), ("19700102", 1, 1, 1.0)
    }


def test_active_visitors_over_gaps(spark):
    """Days from year 25 to the last that there is, with visitors away for a week or a month, to the day."""
    last = datetime.date(9999, 12, 31).toordinal()
    start = datetime.date(25, 1, 1).toordinal()
    days = {"a": [0, 1, 7, 14, 44, 75], "b": [0, 6, 36], "c": [29, 30, 31, 60], "d": [last - start, last - start - 3]}
    epoch = datetime.date(1970, 1, 1).toordinal()
    rows = [(v, start + d - epoch) for v, own in days.items() for d in own for _ in range(2)]
    found = {r["day"]: tuple(r)[1:] for r in active_visitors(spark.createDataFrame(rows, "visitor string, epoch_day int")).collect()}
    want = {}
    for end in {d for own in days.values() for d in own}:
        name = datetime.date.fromordinal(start + end)
        want[f"{name.year:04d}{name:%m%d}"] = tuple(sum(any(end - n < d <= end for d in own) for own in days.values()) for n in (1, 7, 30))
    assert found == want
