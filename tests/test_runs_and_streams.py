"""Jobs that keep tables: restarts never lose or double-count, merges ignore order."""

import datetime
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import Window
from pyspark.sql import functions as F

from accesslens.operators.parse import valid_records
from accesslens.plans import ingest
from accesslens.plans.report import daily_top_n_report
from accesslens.sources.batches import append_batch, newest, read_batches
from accesslens.sources.tables import access_lines, log_files
from accesslens.streaming import jobs as streaming


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _listed(spark, path):
    return access_lines(spark, path).join(log_files(spark, path).select("file_id"), "file_id", "left_semi")


def test_incremental_ingest_survives_a_stop_before_commit(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    lines, manifest = access_lines(spark, path), log_files(spark, path)
    state = os.path.join(scratch, "state")
    assert ingest.incremental_ingest(spark, lines, manifest, state, files_per_run=3, max_runs=1) == 1
    # The next run writes its output and stops before recording progress.
    batch = ingest.next_files(manifest, ingest.read_progress(spark, state), 3)
    append_batch(ingest._parsed_with_server(lines, batch), os.path.join(state, "parsed"), ("outcome", "day"))
    ingest.incremental_ingest(spark, lines, manifest, state, files_per_run=3)
    batch_records, batch_rejects = ingest.ingest_access_log(spark, lines, manifest, os.path.join(scratch, "batch"))
    assert _rows(ingest.incremental_records(spark, state).select(*ingest.RECORD_COLUMNS)) == _rows(batch_records)
    assert _rows(ingest.incremental_quarantine(spark, state)) == _rows(batch_rejects)
    ids = [r.file_id for r in ingest.read_progress(spark, state).collect()]
    assert len(ids) == len(set(ids)) == manifest.count()


def test_ingest_deals_lines_by_day_before_it_writes_them(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    lines, manifest = access_lines(spark, path).repartition(6), log_files(spark, path)
    records, _ = ingest.ingest_access_log(spark, lines, manifest, os.path.join(scratch, "dealt"))
    assert _rows(records.select("file_id", "line_no")) == _rows(valid_records(_listed(spark, path)).select("file_id", "line_no"))
    written = [f for f in records.inputFiles() if "outcome=record" in f]
    assert len(written) == records.select("day").distinct().count()  # not one from each of six tasks


def test_report_upsert_after_a_stop(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.001"
    lines, manifest = access_lines(spark, path), log_files(spark, path)
    state = os.path.join(scratch, "upsert")
    ingest.ingest_run(spark, lines, manifest, state, 3)  # stopped before refreshing the report
    final = ingest.daily_report_upsert(spark, lines, manifest, state, n=4, files_per_run=3)
    want = daily_top_n_report(valid_records(_listed(spark, path)), 4)
    assert _rows(final) == _rows(want)


def test_merge_is_order_independent(spark, data_dir, scratch):
    path = f"{data_dir}/sf0.01"
    lines, manifest = access_lines(spark, path), log_files(spark, path)
    order = manifest.select("file_id", F.row_number().over(Window.orderBy("received_at", "file_id")).alias("i"))
    m = manifest.join(order, "file_id")
    forward, backward = os.path.join(scratch, "fwd"), os.path.join(scratch, "bwd")
    for lo, hi in ((1, 40), (41, 1000)):
        ingest.merge_into_table(spark, forward, lines, m.where(F.col("i").between(lo, hi)).drop("i"))
    for lo, hi in ((41, 1000), (1, 40)):
        ingest.merge_into_table(spark, backward, lines, m.where(F.col("i").between(lo, hi)).drop("i"))
    a, b = _rows(ingest.read_merged(spark, forward)), _rows(ingest.read_merged(spark, backward))
    assert a == b == _rows(ingest.merge_redelivered_files(lines, manifest))


def _split_lines(data_dir, target, parts=3):
    table = pq.read_table(f"{data_dir}/sf0.001/access_lines.parquet").select(["file_id", "line_no", "value"])
    ids = sorted(set(table.column("file_id").to_pylist()))
    os.makedirs(target, exist_ok=True)
    chunks = [ids[i::parts] for i in range(parts)]
    files = []
    for i, chunk in enumerate(chunks):
        mask = [fid in set(chunk) for fid in table.column("file_id").to_pylist()]
        out = os.path.join(target, f"part-{i}.parquet.pending")
        pq.write_table(table.filter(mask), out)
        files.append(out)
    return files


def _arrive(path):
    os.rename(path, path.removesuffix(".pending"))


def test_streaming_report_restarts_without_loss(spark, data_dir, scratch):
    src = os.path.join(scratch, "incoming")
    files = _split_lines(data_dir, src)
    folder, checkpoint = os.path.join(scratch, "top"), os.path.join(scratch, "ckpt")
    for f in files[:2]:
        _arrive(f)
    stream = streaming.read_line_stream(spark, src, file_glob="*.parquet", max_files_per_trigger=1)
    streaming.streaming_daily_top_n(spark, stream, folder, checkpoint, n=3)
    _arrive(files[2])  # arrives while the query is stopped
    stream = streaming.read_line_stream(spark, src, file_glob="*.parquet", max_files_per_trigger=1)
    streaming.streaming_daily_top_n(spark, stream, folder, checkpoint, n=3)
    all_lines = spark.read.parquet(f"{data_dir}/sf0.001/access_lines.parquet")
    want = daily_top_n_report(valid_records(all_lines), 3)
    assert _rows(ingest.read_report(spark, os.path.join(folder, "report"))) == _rows(want)


def test_streaming_ingest_and_hourly_counts_restart(spark, data_dir, scratch):
    src = os.path.join(scratch, "incoming")
    files = _split_lines(data_dir, src)
    manifest = log_files(spark, f"{data_dir}/sf0.001")
    sink, ck1 = os.path.join(scratch, "sink"), os.path.join(scratch, "ck1")
    counts, ck2 = os.path.join(scratch, "counts"), os.path.join(scratch, "ck2")
    _arrive(files[0])
    for f in [None, files[1], files[2]]:
        if f:
            _arrive(f)
        stream = streaming.read_line_stream(spark, src, file_glob="*.parquet", max_files_per_trigger=1)
        streaming.streaming_ingest(spark, stream, sink, ck1)
        stream = streaming.read_line_stream(spark, src, file_glob="*.parquet", max_files_per_trigger=1)
        streaming.streaming_hourly_url_counts(spark, stream, counts, ck2)
    lines = spark.read.parquet(f"{data_dir}/sf0.001/access_lines.parquet")
    records, _ = ingest.ingest_access_log(spark, lines, manifest, os.path.join(scratch, "batch"))
    assert _rows(streaming.streamed_records(spark, sink, manifest)) == _rows(records)
    from accesslens.operators.parse import valid_records_with_stamp

    want = valid_records_with_stamp(lines).groupBy("day", "hour", "url").count()
    assert _rows(streaming.read_hourly_url_counts(spark, counts)) == _rows(want)


def test_empty_redelivery_removes_the_old_lines_in_either_order(spark, scratch):
    at = lambda h: datetime.datetime(2025, 6, 1, h)
    lines = spark.createDataFrame([(1, 1, "x"), (1, 2, "y"), (3, 1, "z")], "file_id bigint, line_no bigint, value string")
    files = spark.createDataFrame([(1, "p", at(1)), (2, "p", at(2)), (3, "q", at(1))], "file_id bigint, path string, received_at timestamp")
    for name, order in (("forward", (1, 2, 3)), ("back", (3, 2, 1))):
        for file_id in order:
            ingest.merge_into_table(spark, f"{scratch}/{name}", lines, files.where(F.col("file_id") == file_id))
        assert [(r.path, r.value) for r in ingest.read_merged(spark, f"{scratch}/{name}").collect()] == [("q", "z")]


def test_newest_batch_of_each_key(spark, scratch):
    table = os.path.join(scratch, "t")
    one = spark.createDataFrame([("20250601", "a", 1), ("20250602", "b", 2)], "day string, k string, n long")
    assert read_batches(spark, table, one.schema).count() == 0
    append_batch(one, table, ("day",))
    append_batch(spark.createDataFrame([("20250602", "b", 5), ("20250603", "c", 7)], one.schema), table, ("day",))
    append_batch(one.where("false"), table, ("day",))
    rows = read_batches(spark, table, one.schema)
    assert _rows(newest(rows, "day")) == Counter([("20250601", "a", 1), ("20250602", "b", 5), ("20250603", "c", 7)])
    assert _rows(newest(rows)) == Counter([("20250602", "b", 5), ("20250603", "c", 7)])


def test_a_long_backlog_needs_few_runs(spark, scratch):
    at = datetime.datetime(2025, 6, 1)
    files = [(i * 7919 % 4001, 1, at + datetime.timedelta(minutes=i // 2)) for i in range(1, 4001)]
    manifest = spark.createDataFrame(files, "file_id bigint, server_id int, received_at timestamp")
    # Made-up lines, one a file.
    line = F.concat(F.lit("v"), "file_id", F.lit('.example - - [01/Jun/2025:10:00:00 +0000] "GET / HTTP/1.1" 200 5'))
    lines = manifest.select("file_id", F.lit(1).cast("bigint").alias("line_no"), line.alias("value"))
    state = os.path.join(scratch, "state")
    assert 1 < ingest.incremental_ingest(spark, lines, manifest, state) <= 6
    assert _rows(ingest.incremental_records(spark, state).select("file_id")) == Counter((f[0],) for f in files)
    # Runs follow the order of arrival.
    runs = ingest.read_progress(spark, state).join(manifest, "file_id").groupBy("run_id").agg(F.min("received_at"), F.max("received_at"))
    spans = sorted(tuple(r) for r in runs.collect())
    assert all(a[2] < b[1] for a, b in zip(spans, spans[1:]))


def test_lines_merged_twice_count_once(spark, scratch):
    lines = spark.createDataFrame([(1, 1, "x"), (1, 1, "x"), (1, 2, "x")], "file_id bigint, line_no bigint, value string")
    files = spark.createDataFrame([(1, "p", datetime.datetime(2025, 6, 1))], "file_id bigint, path string, received_at timestamp")
    for _ in range(2):
        ingest.merge_into_table(spark, f"{scratch}/t", lines, files)
    assert sorted((r.path, r.line_no) for r in ingest.read_merged(spark, f"{scratch}/t").collect()) == [("p", 1), ("p", 2)]
