"""Every exact job agrees row for row with its independent DuckDB statement."""

import pytest

from accesslens import duckdb_sql, jobs

from .helpers import duck, rows

EXACT = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(duckdb_sql)
    if name.endswith("_SQL") and name != "PARSED_LINES_SQL"
)
# Jobs that write and re-read several tables are checked on the smallest folder only.
SLOW = {"daily_report_upsert", "merge_redelivered_files", "daily_top_n_after_merge", "incremental_ingest"}


def test_every_statement_has_a_job():
    missing = [name for name in EXACT if not hasattr(jobs, name)]
    assert missing == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_job_matches_sql(spark, data_dir, folder, name):
    if folder == "odd" and name in SLOW:
        pytest.skip("covered on sf0.001")
    path = f"{data_dir}/{folder}"
    got = rows(getattr(jobs, name)(spark, path).collect())
    want = rows(duck(path).execute(getattr(duckdb_sql, name.upper() + "_SQL")).fetchall())
    assert got == want


def test_report_order(spark, data_dir):
    report = jobs.daily_top_n_report(spark, f"{data_dir}/sf0.001", n=5).collect()
    keys = [(r.day, r.daily_rank) for r in report]
    assert keys == sorted(keys) and len(report) > 0


def test_rejected_plus_valid_equals_input(spark, data_dir):
    path = f"{data_dir}/odd"
    total = spark.read.parquet(f"{path}/access_lines.parquet").count()
    assert jobs.valid_records(spark, path).count() + jobs.rejected_lines(spark, path).count() == total
