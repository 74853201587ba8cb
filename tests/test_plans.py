"""Plan shapes that matter at scale: one scan, one regex match, no Python, pruned columns."""

from accesslens import jobs
from accesslens.operators.parse import valid_records
from accesslens.operators.ranking import rank_within, ranked_levels_plan
from accesslens.plans.report import url_and_visitor_counts
from accesslens.sources.tables import access_lines


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_counts_for_both_rankings_scan_and_parse_once(spark, data_dir):
    counts = url_and_visitor_counts(valid_records(access_lines(spark, f"{data_dir}/sf0.001")))
    plan = _plan(counts)
    assert plan.count("FileScan parquet") == 1
    assert plan.count("regexp_replace(") == 1
    assert "ReadSchema: struct<value:string>" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_top_n_cut_uses_window_group_limit(spark, data_dir):
    counts = url_and_visitor_counts(valid_records(access_lines(spark, f"{data_dir}/sf0.001")))
    levels = ranked_levels_plan(counts, ["day", "is_url"], "count", "daily_rank", 5)
    assert "WindowGroupLimit" in _plan(levels)
    assert rank_within(counts, ["day", "is_url"], "count", "daily_rank", 5).count() > 0


def test_manifest_join_reads_only_needed_columns(spark, data_dir):
    plan = _plan(jobs.late_lines(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<file_id:bigint,server_id:int,period_start:timestamp>" in plan


def test_scan_is_spread_only_when_asked(spark, data_dir):
    from accesslens.sources.tables import access_lines

    plain = access_lines(spark, f"{data_dir}/sf0.001").rdd.getNumPartitions()
    spark.conf.set("spark.accesslens.scanPartitions", plain + 2)
    try:
        assert access_lines(spark, f"{data_dir}/sf0.001").rdd.getNumPartitions() == plain + 2
    finally:
        spark.conf.unset("spark.accesslens.scanPartitions")


def test_staged_tables_can_be_removed(spark):
    import os

    from accesslens.session import materialize, remove_staged

    staged = materialize(spark.range(3))
    path = staged.inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    assert remove_staged(spark) >= 1 and not os.path.exists(os.path.dirname(path))
