"""The log for sharing: pseudonyms as the standard library makes them, and nothing else passed on."""

import hashlib
import hmac
from collections import Counter
from pathlib import Path

import pytest

from accesslens import jobs
from accesslens.operators import sharing

SECRET = "made-up-for-this-test"


def test_shared_records(spark, data_dir, tmp_path):
    folder, path = f"{data_dir}/odd", tmp_path / "shared"
    shared = jobs.shareable_log(spark, folder, secret=SECRET, path=str(path))
    assert shared.columns == ["visitor_id", "date_time_str", "day", "method", "url", "status_code", "bytes_sent"]
    want = Counter(
        (
            hmac.new(SECRET.encode(), r["visitor"].encode(), hashlib.sha256).hexdigest(),
            r["date_time_str"], r["day"], r["method"], r["url"].split("?")[0], r["status_code"], r["bytes_sent"],
        )
        for r in jobs.valid_records(spark, folder).collect()
    )
    assert Counter(map(tuple, shared.collect())) == want
    assert {p.name for p in path.iterdir() if p.is_dir()} == {f"day={row[2]}" for row in want}
    assert not any(SECRET.encode() in p.read_bytes() for p in Path(path).rglob("*") if p.is_file())


def test_the_secret_stays_out_of_plans(spark, capsys):
    records = spark.createDataFrame(
        [("A.example", "", "", "GET", "/a?b?c", 200, 1), (None, "", "", "GET", "?q", 200, 1), ("é" * 100, "", "", "GET", "/", 200, 1)],
        "visitor string, date_time_str string, day string, method string, url string, status_code int, bytes_sent bigint",
    )
    shared = sharing.shareable_records(records, SECRET)
    shared.explain(True)
    plan = capsys.readouterr().out
    assert "visitor_id" in plan and SECRET not in plan and SECRET.encode().hex() not in plan.lower()
    rows = shared.collect()
    assert [r["url"] for r in rows] == ["/a", "", "/"]
    assert [r["visitor_id"] is None for r in rows] == [False, True, False]
    with pytest.raises(ValueError):
        sharing.shareable_records(records, "")
