"""Ingesting delivered log files into tables, once or run after run.

Tables are folders of Parquet files:

* **records**: one row per valid line with ``file_id, line_no``, the nine
  record fields and the file's ``server_id``; partitioned by ``day``.
* **quarantine**: one row per rejected line with ``file_id, line_no, value,
  reject_reason``.

A batch ingest parses every line once and writes both tables in one pass: the
parsed rows carry an ``outcome`` partition column, so records land under
``outcome=record`` (partitioned by day) and rejects under
``outcome=rejected``.

Tables only grow (see :mod:`accesslens.sources.batches`).  Incremental ingest
handles files in ``received_at`` order (ties by ``file_id``).  A run appends its
output as one batch, then adds its files and the batch's number to the progress
table: that is its commit.  Readers take the batches that the progress table
names, so a run stopped before its commit is simply done again with the same
files, and its first output is ignored.  No file is ingested twice or skipped.

Unless told a number, a run takes the oldest three quarters of the waiting files.  A
backlog ten times as long then needs one or two more runs, not ten times as
many, and the lines are scanned as few times.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.operators.parse import RECORD_FIELDS, parse_access_log, valid_records_with_stamp
from accesslens.plans.report import daily_top_n_report
from accesslens.session import ensure_checkpoint_dir, materialize
from accesslens.sources.batches import append_batch, newest, read_batches
from accesslens.sources.text import REPORT_SCHEMA

RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("visitor", T.StringType()),
        T.StructField("client_identity", T.StringType()),
        T.StructField("remote_user", T.StringType()),
        T.StructField("date_time_str", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("server_id", T.IntegerType()),
        T.StructField("day", T.StringType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reject_reason", T.StringType()),
    ]
)
RECORD_COLUMNS = ["file_id", "line_no", *RECORD_FIELDS, "server_id"]
PARSED_SCHEMA = T.StructType(
    [
        *RECORD_SCHEMA.fields[:-1],
        *QUARANTINE_SCHEMA.fields[2:],
        T.StructField("outcome", T.StringType()),
        RECORD_SCHEMA["day"],
    ]
)
SMALL_RUN = 250  # so few waiting files are taken at once


def _parsed_with_server(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Lines of listed files, parsed, with the file's server and an ``outcome`` column; records drop the line itself."""
    files = manifest.select("file_id", "server_id")
    listed = lines.select("file_id", "line_no", "value").join(files, on="file_id", how="inner")
    return split_outcomes(parse_access_log(listed)).select(*PARSED_SCHEMA.fieldNames())


def split_outcomes(parsed: DataFrame) -> DataFrame:
    """Parsed lines with ``outcome`` (record or rejected); only rejected ones keep the line in ``value``."""
    valid = F.col("reject_reason").isNull()
    outcome = F.when(valid, F.lit("record")).otherwise(F.lit("rejected"))
    return parsed.withColumn("value", F.when(~valid, F.col("value"))).withColumn("outcome", outcome)


def _dealt_by_day(parsed: DataFrame) -> DataFrame:
    """Parsed lines in tasks of even size before they are written by day.

    Every scan task has lines of many days.  It would sort all of them, however large
    its share of the input is, and write a file for each day.
    """
    return parsed.hint("rebalance", F.col("day"))


def _records(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("outcome") == "record")


def _quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("outcome") == "rejected").select(*QUARANTINE_SCHEMA.fieldNames())


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records table of an ingest folder (its last batch), columns in documented order."""
    return _records(newest(read_batches(spark, path, PARSED_SCHEMA))).select(*RECORD_COLUMNS)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine table of an ingest folder (its last batch)."""
    return _quarantine(newest(read_batches(spark, path, PARSED_SCHEMA)))


def ingest_access_log(spark: SparkSession, lines: DataFrame, manifest: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Parse every line of every listed file once; write records and quarantine under ``path``.

    Returns the two tables as read back.  Lines of files missing from the
    manifest are not ingested.  A bad line never fails the job.
    """
    append_batch(_dealt_by_day(_parsed_with_server(lines, manifest)), path, ("outcome", "day"))
    return read_records(spark, path), read_quarantine(spark, path)


# Incremental ingest --------------------------------------------------------------

_PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("run_id", T.IntegerType()),
        T.StructField("output", T.LongType()),
    ]
)


def read_progress(spark: SparkSession, state: str) -> DataFrame:
    """``file_id, run_id, output``: every ingested file, its run and the batch that holds its lines."""
    return read_batches(spark, os.path.join(state, "progress"), _PROGRESS_SCHEMA).drop("batch")


def next_files(manifest: DataFrame, progress: DataFrame, files_per_run: int | None = None, most: int | None = None) -> DataFrame:
    """The next ``files_per_run`` manifest rows not yet ingested, in arrival order.

    Without a number, about the oldest three quarters of them, or about ``most`` if that is less.  Files that
    arrived at the same time stay together.
    """
    pending = manifest.join(progress.select("file_id"), on="file_id", how="left_anti")
    if files_per_run is not None:
        return pending.orderBy("received_at", "file_id").limit(files_per_run)
    waiting = pending.count()
    if waiting <= SMALL_RUN:
        return pending
    share = min(0.75, (most or waiting) / waiting)
    arrival = F.unix_micros(F.col("received_at").cast("timestamp"))
    last = pending.agg(F.percentile_approx(arrival, share, 10_000)).first()[0]
    return pending.where(F.coalesce(arrival <= F.lit(last), F.lit(True)))


def run_next_files(
    spark: SparkSession,
    manifest: DataFrame,
    state: str,
    files_per_run: int | None,
    parse: Callable[[DataFrame], DataFrame],
    most: int | None = None,
) -> int | None:
    """Ingest the next files as one run; return its run number, or None when nothing is left.

    ``parse`` turns the run's manifest rows into rows with ``outcome`` and ``day``.  They are
    appended to ``<state>/parsed``; then the run's files and the number of that
    batch are added to ``<state>/progress``: the commit.  See :func:`next_files` for the
    size of a run.
    """
    ensure_checkpoint_dir(spark)
    progress = read_progress(spark, state)
    run = (progress.agg(F.max("run_id")).first()[0] or 0) + 1
    files = materialize(next_files(manifest, progress, files_per_run, most))  # a table, so that Spark knows its size
    if files.isEmpty():
        return None
    output = append_batch(_dealt_by_day(parse(files)), os.path.join(state, "parsed"), ("outcome", "day"))
    done = files.select("file_id", F.lit(run).alias("run_id"), F.lit(output).alias("output"))
    append_batch(done.coalesce(1), os.path.join(state, "progress"))
    return run


def ingest_run(spark: SparkSession, lines: DataFrame, manifest: DataFrame, state: str, files_per_run: int | None = None) -> int | None:
    """One run over a table of lines; see :func:`run_next_files`."""

    def parse(files: DataFrame) -> DataFrame:
        first, last = files.agg(F.min("file_id"), F.max("file_id")).first()
        # The bounds reach the scan, which skips row groups without the run's files if lines are stored by file.
        return _parsed_with_server(lines.where(F.col("file_id").between(first, last)), files)

    return run_next_files(spark, manifest, state, files_per_run, parse)


def read_ingested(spark: SparkSession, state: str, schema: T.StructType = PARSED_SCHEMA) -> DataFrame:
    """Parsed lines of all committed runs, with their ``run_id``."""
    runs = read_progress(spark, state).select("run_id", F.col("output").alias("batch")).distinct()  # one row for each run
    return read_batches(spark, os.path.join(state, "parsed"), schema).join(F.broadcast(runs), "batch").drop("batch")


def incremental_records(spark: SparkSession, state: str) -> DataFrame:
    """Records of all committed runs, with their ``run_id``."""
    return _records(read_ingested(spark, state)).select(*RECORD_COLUMNS, "run_id")


def incremental_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """Rejected lines of all committed runs."""
    return _quarantine(read_ingested(spark, state))


def incremental_ingest(
    spark: SparkSession, lines: DataFrame, manifest: DataFrame, state: str, files_per_run: int | None = None,
    max_runs: int | None = None,
) -> int:
    """Run :func:`ingest_run` until every listed file is ingested (or ``max_runs``); return runs done."""
    done = 0
    while max_runs is None or done < max_runs:
        if ingest_run(spark, lines, manifest, state, files_per_run) is None:
            break
        done += 1
    return done


# Daily report kept current ----------------------------------------------------------


def refresh_report(spark: SparkSession, state: str, n: int = 10) -> list[str]:
    """Recompute the report days touched by committed runs not yet reflected in the report.

    Touched days are recomputed from all committed records of those days and
    appended to ``<state>/report``; readers take each day from its newest
    batch, so other days stay as they were.  Returns the refreshed days.
    """
    ensure_checkpoint_dir(spark)
    reported = read_batches(spark, os.path.join(state, "report_progress"), T.StructType([T.StructField("run_id", T.IntegerType())]))
    pending = read_progress(spark, state).select("run_id", "output").distinct().join(reported, on="run_id", how="left_anti")
    runs = {r["run_id"]: r["output"] for r in pending.collect()}
    if not runs:
        return []
    added = _records(read_batches(spark, os.path.join(state, "parsed"), PARSED_SCHEMA)).where(F.col("batch").isin(list(runs.values())))
    days = sorted(r[0] for r in added.select("day").distinct().collect())
    if days:
        records = incremental_records(spark, state)
        append_batch(daily_top_n_report(records.where(F.col("day").isin(days)), n), os.path.join(state, "report"), ("day",))
    append_batch(spark.createDataFrame([(r,) for r in sorted(runs)], "run_id int").coalesce(1), os.path.join(state, "report_progress"))
    return days


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A report table kept by day: each day from its newest batch, in report column order."""
    return newest(read_batches(spark, path, REPORT_SCHEMA), "day").select(*REPORT_SCHEMA.fieldNames())


def daily_report_upsert(
    spark: SparkSession, lines: DataFrame, manifest: DataFrame, state: str, n: int = 10, files_per_run: int | None = None
) -> DataFrame:
    """Ingest files run by run, refreshing the touched report days after each run; return the report."""
    refresh_report(spark, state, n)
    while ingest_run(spark, lines, manifest, state, files_per_run) is not None:
        refresh_report(spark, state, n)
    return read_report(spark, os.path.join(state, "report")).orderBy("day", "daily_rank", "url", "visitor")


# Re-delivered files ------------------------------------------------------------------


def latest_deliveries(manifest: DataFrame) -> DataFrame:
    """``path, file_id, received_at`` of each path's latest delivery (largest received_at, then file_id).

    A single aggregation over the manifest: the result does not depend on the
    order in which deliveries arrive.
    """
    best = F.max(F.struct(F.col("received_at"), F.col("file_id")))
    return manifest.groupBy("path").agg(best.alias("b")).select(
        "path", F.col("b.file_id").alias("file_id"), F.col("b.received_at").alias("received_at")
    )


def _latest_lines(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parsed lines of each path's latest delivery, one for each line number.

    Repeated rows go before parsing, when only the line itself is there to shuffle.
    """
    files = latest_deliveries(manifest).select("file_id", "path")
    rows = lines.select("file_id", "line_no", "value").join(files.select("file_id"), on="file_id", how="left_semi")
    return parse_access_log(rows.dropDuplicates(["file_id", "line_no"]).join(files, on="file_id"))


def merge_redelivered_files(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``path, line_no, file_id, value, reject_reason``: one row per line of each path's latest delivery."""
    return _latest_lines(lines, manifest).select(*MERGED_COLUMNS)


def latest_records_with_stamp(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``file_id, line_no, visitor, url, instant`` of the valid lines that :func:`merge_redelivered_files` keeps.

    Repeated rows of a file go after parsing, when only these columns are left to shuffle.
    """
    files = latest_deliveries(manifest).select("file_id")
    rows = lines.select("file_id", "line_no", "value").join(files, on="file_id", how="left_semi")
    return valid_records_with_stamp(rows).select("file_id", "line_no", "visitor", "url", "instant").dropDuplicates(["file_id", "line_no"])


MERGED_COLUMNS = ["path", "line_no", "file_id", "value", "reject_reason"]
_MERGED_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        *QUARANTINE_SCHEMA.fields,
        *[RECORD_SCHEMA[c] for c in RECORD_FIELDS],
    ]
)
_DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("output", T.LongType()),
    ]
)


def merge_into_table(spark: SparkSession, table: str, lines: DataFrame, deliveries: DataFrame) -> None:
    """Merge the lines of ``deliveries`` into the table at ``table``, keyed by (path, line_no).

    The lines of each path's latest delivery are added once, parsed, and never
    rewritten.  The list of deliveries, added last, decides which lines count:
    a later delivery replaces an earlier one whatever the order of merging,
    also if it has no lines.  It names the batch that holds them, so lines merged
    twice count once.
    """
    output = append_batch(_latest_lines(lines, deliveries).select(*_MERGED_SCHEMA.fieldNames()), os.path.join(table, "lines"))
    append_batch(latest_deliveries(deliveries).withColumn("output", F.lit(output)), os.path.join(table, "deliveries"))


def _merged(spark: SparkSession, table: str) -> DataFrame:
    deliveries = read_batches(spark, os.path.join(table, "deliveries"), _DELIVERY_SCHEMA)
    latest = deliveries.groupBy("path").agg(F.max(F.struct("received_at", "file_id", "output")).alias("d"))
    stored = read_batches(spark, os.path.join(table, "lines"), _MERGED_SCHEMA).join(latest.select("path", "d.file_id", "d.output"), on=["path", "file_id"])
    # Deliveries merged before batches were named have no output: all their lines count.
    return stored.where(F.col("output").isNull() | (F.col("batch") == F.col("output"))).drop("output")


def read_merged(spark: SparkSession, table: str) -> DataFrame:
    """``path, line_no, file_id, value, reject_reason`` of every path's latest delivery merged so far."""
    return _merged(spark, table).select(*MERGED_COLUMNS)


def merged_valid_records(spark: SparkSession, table: str) -> DataFrame:
    """Valid records of the merged table."""
    return _merged(spark, table).where(F.col("reject_reason").isNull()).select("file_id", "line_no", *RECORD_FIELDS)
