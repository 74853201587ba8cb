"""Structured Streaming jobs over arriving log lines.

Lines arrive as Parquet files of ``file_id, line_no, value`` in a folder.  Each
job keeps its progress in a checkpoint folder, so a stopped query restarts
where it left off without losing or double-counting lines:

* **ingest** writes through Spark's file sink, whose commit log makes every
  micro-batch land exactly once; records and rejects share one sink folder,
  split by an ``outcome`` partition column, records further by ``day``.
* **counting jobs** keep their counts in Spark's state store (no watermark:
  a line is counted in its own day and hour however late it comes) and emit
  changed counts in ``update`` mode.  ``foreachBatch`` appends just those, as
  absolute values, to a table that only grows (:mod:`accesslens.sources.batches`).
  Counts never fall, so a key's largest value is its newest, and replaying a
  micro-batch changes nothing.  The daily report is recomputed for touched
  days from the counts table.

A table of counts holds every value that a key ever had.  To compact it, write
the counts as read to a new table while the query is stopped, and go on there
with the same checkpoint: the state keeps the counts.

For large state, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so state lives on local disk instead of the JVM heap.  The
number of state partitions is fixed by ``spark.sql.shuffle.partitions`` when a
query's checkpoint is first created, so size that setting for the state
expected at full volume before the first start.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.operators.parse import parse_access_log, parse_lines, valid_records_with_stamp
from accesslens.plans.ingest import PARSED_SCHEMA, QUARANTINE_SCHEMA, RECORD_COLUMNS, split_outcomes
from accesslens.plans.report import report_from_counts, url_and_visitor_rows
from accesslens.session import small_scans
from accesslens.sources.batches import append_batch, read_batches

LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)


def read_line_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of ``file_id, line_no, value`` from Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).select("file_id", "line_no", "value")


def _run(spark: SparkSession, writer, available_now: bool = True, timeout_seconds: float | None = None):
    with small_scans(spark):  # a query keeps the settings it starts with
        query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        query.awaitTermination(timeout_seconds)
    return query


# Ingest ------------------------------------------------------------------------------


def streaming_ingest(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str, available_now: bool = True):
    """Append parsed lines to ``sink`` (records and rejects) as they arrive.

    Lines meet the manifest when the sink is read, so those of files that are
    listed later are not lost.
    """
    writer = (
        split_outcomes(parse_access_log(lines))
        .select(*SINK_SCHEMA.fieldNames())
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .partitionBy("outcome", "day")
        .outputMode("append")
    )
    return _run(spark, writer, available_now)


SINK_SCHEMA = T.StructType([f for f in PARSED_SCHEMA.fields if f.name != "server_id"])
HOURLY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)
FILE_STATS_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("lines", T.LongType()),
        T.StructField("rejected", T.LongType()),
    ]
)
DAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("is_url", T.BooleanType()),
        T.StructField("item", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("day", T.StringType()),
    ]
)


def _streamed(spark: SparkSession, sink: str, manifest: DataFrame, outcome: str) -> DataFrame:
    rows = spark.read.schema(SINK_SCHEMA).parquet(sink).where(F.col("outcome") == outcome)
    return rows.join(manifest.select("file_id", "server_id"), on="file_id", how="inner")


def streamed_records(spark: SparkSession, sink: str, manifest: DataFrame) -> DataFrame:
    """Committed records of a streaming ingest sink (read through its commit log) whose files are listed."""
    return _streamed(spark, sink, manifest, "record").select(*RECORD_COLUMNS)


def streamed_quarantine(spark: SparkSession, sink: str, manifest: DataFrame) -> DataFrame:
    """Committed rejected lines of a streaming ingest sink whose files are listed."""
    return _streamed(spark, sink, manifest, "rejected").select(*QUARANTINE_SCHEMA.fieldNames())


# Counts ---------------------------------------------------------------------------------------


def _update_counts(
    counts: DataFrame, on_batch: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
):
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(on_batch)
    return _run(counts.sparkSession, writer, available_now)


# Hourly URL counts -------------------------------------------------------------------------


def streaming_hourly_url_counts(
    spark: SparkSession, lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
):
    """Keep ``day, hour, url, count`` current in ``table`` (partitioned by day) as lines arrive."""
    counts = (
        valid_records_with_stamp(lines)
        .groupBy("day", "hour", "url")
        .agg(F.count(F.lit(1)).alias("count"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table, ("day",))

    return _update_counts(counts, on_batch, checkpoint, available_now)


def read_hourly_url_counts(spark: SparkSession, table: str) -> DataFrame:
    """``day, hour, url, count`` as of the last micro-batch."""
    counts = read_batches(spark, table, HOURLY_COUNTS_SCHEMA)
    return counts.groupBy("day", "hour", "url").agg(F.max("count").alias("count"))


# Daily top-N report ---------------------------------------------------------------------------


def streaming_daily_top_n(
    spark: SparkSession, lines: DataFrame, folder: str, checkpoint: str, n: int = 10, available_now: bool = True
):
    """Keep per-day URL and visitor counts as state and the daily report current in ``folder``.

    ``<folder>/counts`` holds ``day, is_url, item, count``; ``<folder>/report``
    the report, both by batch and day.  After each micro-batch the touched
    days' report rows are recomputed from the counts table and appended.
    """
    from accesslens.operators.parse import valid_records

    counts = url_and_visitor_rows(valid_records(lines)).groupBy("day", "is_url", "item").agg(
        F.count(F.lit(1)).alias("count")
    )
    counts_table = os.path.join(folder, "counts")
    report_table = os.path.join(folder, "report")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        added = append_batch(batch, counts_table, ("day",))
        stored = read_batches(session, counts_table, DAY_COUNTS_SCHEMA)
        days = [r[0] for r in stored.where(F.col("batch") == added).select("day").distinct().collect()]
        if days:
            touched = stored.where(F.col("day").isin(days)).groupBy("day", "is_url", "item").agg(F.max("count").alias("count"))
            append_batch(report_from_counts(touched, n), report_table, ("day",))

    return _update_counts(counts, on_batch, checkpoint, available_now)


# Reject monitor ---------------------------------------------------------------------------------


def streaming_reject_monitor(
    spark: SparkSession, lines: DataFrame, table: str, checkpoint: str, available_now: bool = True
):
    """Keep ``file_id, lines, rejected`` per file current in ``table`` as lines arrive."""
    stats = (
        parse_lines(lines.select("file_id", "value"))
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"))
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, table)

    return _update_counts(stats, on_batch, checkpoint, available_now)


def flagged_files(spark: SparkSession, table: str, threshold: float = 0.05) -> DataFrame:
    """``file_id, lines, rejected, reject_share`` of files at or above ``threshold``."""
    stats = read_batches(spark, table, FILE_STATS_SCHEMA).groupBy("file_id").agg(
        F.max("lines").alias("lines"), F.max("rejected").alias("rejected")
    )
    share = F.col("rejected").cast("double") / F.col("lines")
    return stats.select("file_id", "lines", "rejected", share.alias("reject_share")).where(
        F.col("reject_share") >= threshold
    )
