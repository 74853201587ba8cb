"""The end-to-end job from raw files (made up for the test) to a report table."""

import gzip
import os

from accesslens.operators.parse import valid_records
from accesslens.plans.job import run_daily_top_n_job
from accesslens.plans.report import daily_top_n_report

LINES = [
    'a.example - - [01/Jun/2025:10:00:00 +0000] "GET /x HTTP/1.1" 200 5',
    'a.example - - [01/Jun/2025:10:00:01 +0000] "GET /y HTTP/1.1" 200 -',
    'b.example - - [01/Jun/2025:11:00:00 +0000] "GET /x HTTP/1.1" 404 7',
    'b.example - - [02/Jun/2025:11:00:00 +0000] "POST /z" 200 1',
    "not a log line",
    'c.example - - [02/Jun/2025:11:00:00 +0000] "PUT /z HTTP/1.1" 200 1',
]


def test_job_writes_report_and_quarantine(spark, scratch):
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.log"), "w") as f:
        f.write("\n".join(LINES[:3]) + "\n")
    with gzip.open(os.path.join(src, "b.log.gz"), "wt") as f:
        f.write("\n".join(LINES[3:]) + "\n")
    spark.conf.set("spark.accesslens.topN", "1")
    try:
        report = run_daily_top_n_job(spark, [src], os.path.join(scratch, "out"), fmt="csv")
    finally:
        spark.conf.unset("spark.accesslens.topN")
    assert list(map(tuple, report.collect())) == [
        ("20250601", 1, "/x", 2, "a.example", 2),
        ("20250602", 1, "/z", 1, "b.example", 1),
    ]
    parsed = os.path.join(scratch, "out", "parsed")
    rejected = spark.read.parquet(parsed).where("outcome = 'rejected'")
    assert sorted((r.value, r.reject_reason) for r in rejected.collect()) == [(LINES[5], "no_match"), (LINES[4], "no_match")]
    assert spark.read.parquet(parsed).where("outcome = 'record' AND value IS NOT NULL").count() == 0


def test_command_line(spark, scratch, capsys):
    from accesslens.__main__ import main
    from accesslens.sources.text import REPORT_SCHEMA, read_written_table

    src = os.path.join(scratch, "cli.log")
    with open(src, "w") as f:
        f.write("\n".join(LINES) + "\n")
    out = os.path.join(scratch, "cli-out")
    main(["--output", out, "--n", "2", "--show", src])
    report = read_written_table(spark, os.path.join(out, "report"), REPORT_SCHEMA)
    assert report.count() == daily_top_n_report(valid_records(spark.createDataFrame([(x,) for x in LINES], "value string")), 2).count()
    assert "daily_rank" in capsys.readouterr().out
