"""Line grammar, day derivation and bytes typing on hand-made lines.

All lines here are made up for the tests; hosts use reserved example names.
"""

import pytest

from accesslens.operators.parse import parse_access_log, parse_lines, valid_records

BASE = 'h1 - - [05/Mar/2021:10:00:00 -0400] "GET /a HTTP/1.0" 200 10'

# (changed line, expected day, url, status, bytes) for lines that stay valid
VALID = [
    (BASE, "20210305", "/a", 200, 10),
    (BASE.replace('"GET /a HTTP/1.0" 200 10', '"HEAD /a HTTP/1.1" 304 -'), "20210305", "/a", 304, 0),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a"'), "20210305", "/a", 200, 10),
    (BASE.replace('"GET /a HTTP/1.0"', '"GET /a b?q=1 HTTP/1.0"'), "20210305", "/a b?q=1", 200, 10),
    (BASE.replace("/a HTTP", "/a  HTTP"), "20210305", "/a ", 200, 10),
    (BASE.replace("HTTP/1.0", "HTTP/2.0"), "20210305", "/a HTTP/2.0", 200, 10),
    (BASE.replace("/a HTTP", "/aHTTP"), "20210305", "/a", 200, 10),
    (BASE.replace("/a HTTP", "HTTP"), "20210305", "HTTP/1.0", 200, 10),
    (BASE.replace("/a HTTP", '/a"b HTTP'), "20210305", '/a"b', 200, 10),
    (BASE.replace("200 10", '404 7 "http://r.example/" "UA 1"'), "20210305", "/a", 404, 7),
    (BASE.replace(" 10", " -5"), "20210305", "/a", 200, -5),
    (BASE.replace(" 10", " +7"), "20210305", "/a", 200, 7),
    (BASE.replace("05/Mar/2021:10:00:00 -0400", "05/Mar/2021:23:59:59 -1100"), "20210305", "/a", 200, 10),
    (BASE.replace("05/Mar", "32/Mar"), "20210401", "/a", 200, 10),
    (BASE.replace("10:00:00", "24:00:00"), "20210306", "/a", 200, 10),
    (BASE.replace("05/Mar/2021:10:00:00", "5/march/2021:1:2:3"), "20210305", "/a", 200, 10),
    (BASE.replace("2021:", "21:"), "00210305", "/a", 200, 10),
    (BASE.replace("10:00:00", "10:00:00xyz"), "20210305", "/a", 200, 10),
    (BASE.replace("10:00:00", "10:00:00Z"), "20210305", "/a", 200, 10),
    (BASE.replace("Mar", "MAR"), "20210305", "/a", 200, 10),
    (BASE.replace("10:00:00", "10:00:00123"), "20210305", "/a", 200, 10),
    (BASE.replace("10:00:00", "10:00:86400"), "20210306", "/a", 200, 10),
    (BASE.replace("2021", "0" * 30 + "2021"), "20210305", "/a", 200, 10),
    (BASE.replace("05/Mar/2021:10", "31/Dec/9999:23"), "99991231", "/a", 200, 10),
    (BASE.replace("05/Mar/2021", "29/Feb/2024"), "20240229", "/a", 200, 10),
    (BASE.replace("05/Mar/2021", "29/Feb/2023"), "20230301", "/a", 200, 10),
    (BASE.replace("h1 ", "Empty "), "20210305", "/a", 200, 10),
    (BASE.replace("/a", "/a\nb"), "20210305", "/a\nb", 200, 10),
    (BASE.replace("/a", "/wiki/東京_guide"), "20210305", "/wiki/東京_guide", 200, 10),
    (BASE.replace("/a", "/a\tb"), "20210305", "/a\tb", 200, 10),
]

# (changed line, expected reason)
REJECTED = [
    (BASE.replace("GET", "PUT"), "no_match"),
    (BASE.replace("GET", "get"), "no_match"),
    ("\x01\x02\x03", "no_match"),
    (BASE.replace("GET", "DELETE"), "no_match"),
    ("", "no_match"),
    (BASE.replace(" -0400", ""), "no_match"),
    (BASE.replace("200", "20"), "no_match"),
    (" " + BASE, "no_match"),
    (BASE.replace(" 10", ""), "no_match"),
    (BASE[:40], "no_match"),
    (BASE.replace("Mar", "Xxx"), "bad_timestamp"),
    (BASE.replace("Mar", "03"), "bad_timestamp"),
    (BASE.replace("Mar", "Sept"), "bad_timestamp"),
    (BASE.replace("10:00:00", "10:00:2147483648"), "bad_timestamp"),
    (BASE.replace("05/Mar", "99999999999999999999/Mar"), "bad_timestamp"),
    (BASE.replace("05/Mar/2021:10", "31/Dec/9999:24"), "bad_timestamp"),
    (BASE.replace("2021", "2147483647"), "bad_timestamp"),
    (BASE.replace("2021", "20211"), "bad_timestamp"),
    (BASE.replace(" 10", " 1.5"), "bad_bytes"),
    (BASE.replace(" 10", " n/a"), "bad_bytes"),
    (BASE.replace(" 10", " 12kB"), "bad_bytes"),
    (BASE.replace(" 10", " 0x1F"), "bad_bytes"),
    (BASE.replace(" 10", " 9223372036854775808"), "bad_bytes"),
    (BASE.replace(" 10", " 5\x01"), "bad_bytes"),
    (BASE.replace("Mar", "Xxx").replace(" 10", " n/a"), "bad_timestamp"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    rows = [(i, line) for i, (line, *_rest) in enumerate(VALID + REJECTED)]
    df = spark.createDataFrame(rows, "line_no long, value string")
    return {r.line_no: r for r in parse_lines(df).collect()}


@pytest.mark.parametrize("i", range(len(VALID)))
def test_valid_lines(parsed, i):
    line, day, url, status, size = VALID[i]
    row = parsed[i]
    assert row.reject_reason is None, line
    assert (row.day, row.url, row.status_code, row.bytes_sent) == (day, url, status, size)
    assert row.value == line


@pytest.mark.parametrize("i", range(len(REJECTED)))
def test_rejected_lines(parsed, i):
    line, reason = REJECTED[i]
    assert parsed[len(VALID) + i].reject_reason == reason, line


def test_full_record_of_one_line(spark):
    line = 'kiosk-7.library.example - anna [14/Feb/2022:16:20:09 +0100] "POST /loans/renew?item=88 HTTP/1.1" 302 451'
    rec = valid_records(spark.createDataFrame([(line,)], "value string")).collect()
    assert [tuple(r) for r in rec] == [
        ("kiosk-7.library.example", "-", "anna", "14/Feb/2022:16:20:09", "20220214", "POST", "/loans/renew?item=88", 302, 451)
    ]


def test_rejected_rows_have_null_fields_and_counts_add_up(spark):
    rows = [(line,) for line, *_ in VALID + REJECTED]
    out = parse_access_log(spark.createDataFrame(rows, "value string")).collect()
    assert len(out) == len(rows)
    for r in out:
        if r.reject_reason is not None:
            assert r.visitor is None and r.day is None and r.bytes_sent is None


def test_day_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(BASE.replace("10:00:00 -0400", "23:30:00 -1100"),)], "value string")
    days = set()
    for zone in ("UTC", "Pacific/Kiritimati", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        days.add(valid_records(df).first().day)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == {"20210305"}
