"""Delivery checks on a hand-built manifest (server names and paths made up for the test)."""

import datetime

from accesslens.operators.delivery import late_lines, manifest_line_count_check, missing_hours_by_server

UTC = datetime.timezone.utc


def _servers(spark):
    rows = [(1, "a.example", "+0530", True), (2, "b.example", "-0400", False)]
    return spark.createDataFrame(rows, "server_id int, host_name string, utc_offset string, active boolean")


def _manifest(spark, rows):
    return spark.createDataFrame(
        rows, "file_id long, server_id int, path string, period_start timestamp, received_at timestamp, n_lines long"
    )


def test_missing_hours_half_hour_offsets_inactive_and_unknown_servers(spark):
    def t(h, m=0):
        return datetime.datetime(2025, 6, 1, h, m, tzinfo=UTC)

    manifest = _manifest(
        spark,
        [
            (10, 1, "/a/1", t(0, 30), t(2), 1),  # local 06:00
            (11, 1, "/a/2", t(2, 30), t(4), 1),  # local 08:00
            (12, 2, "/b/1", t(5), t(6), 1),  # local 01:00, inactive server: only widens the span
            (13, 9, "/c/1", t(0), t(1), 1),  # unknown server: ignored
        ],
    )
    got = sorted((r.server_id, r.local_hour.hour) for r in missing_hours_by_server(manifest, _servers(spark)).collect())
    assert got == [(1, h) for h in (1, 2, 3, 4, 5, 7)]


def test_late_lines_use_the_file_local_day(spark):
    manifest = _manifest(
        spark, [(20, 2, "/b/2", datetime.datetime(2025, 6, 2, 3, tzinfo=UTC), datetime.datetime(2025, 6, 2, 4, tzinfo=UTC), 3)]
    )
    records = spark.createDataFrame(
        [(20, "20250531"), (20, "20250531"), (20, "20250601"), (21, "20250101")], "file_id long, day string"
    )
    got = [tuple(r) for r in late_lines(records, manifest, _servers(spark)).collect()]
    assert got == [(20, 2, "20250601", "20250531", 2)]


def test_manifest_line_counts(spark):
    now = datetime.datetime(2025, 6, 1, tzinfo=UTC)
    manifest = _manifest(
        spark,
        [
            (1, 1, "/p1", now, now, None),  # undeclared
            (2, 1, "/p2", now, now, 3),  # two distinct lines, one repeated: short
            (3, 1, "/p3", now, now, 1),  # two lines: long
            (4, 1, "/p4", now, now, 2),  # matches
            (5, 1, "/p5", now, now, 0),  # no lines, none declared: matches
            (6, 1, "/p6", now, now, 2),  # no lines at all: short
        ],
    )
    lines = spark.createDataFrame(
        [(1, 1), (2, 1), (2, 1), (2, 2), (3, 1), (3, 2), (4, 1), (4, 2), (7, 1)], "file_id long, line_no long"
    )
    got = sorted(tuple(r) for r in manifest_line_count_check(manifest, lines).collect())
    assert got == [
        (1, "/p1", None, 1, "undeclared"),
        (2, "/p2", 3, 2, "short"),
        (3, "/p3", 1, 2, "long"),
        (6, "/p6", 2, 0, "short"),
    ]
