"""Visitor sessions: runs of requests with no gap longer than a timeout.

A visitor's requests are first reduced to distinct instants with a request
count, so a hot visitor (a proxy sending a tenth of all traffic) holds at most
one row per second of the log's span, not one per request.  Sessions are then
cut inside fixed time buckets (one UTC day by default), each bucket a window
partition of at most ``bucket_seconds`` rows, and stitched across bucket
boundaries with a second window over the per-bucket session summaries.  No
task ever sorts a visitor's whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import materialize


def visitor_sessions(records_with_stamp: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 86400) -> DataFrame:
    """``visitor, session_start, session_end, requests``.

    A session starts at a visitor's first request and wherever the time since
    the previous request exceeds ``gap_seconds``; a gap of exactly
    ``gap_seconds`` continues the session.  Instants are UTC.
    """
    instants = (
        records_with_stamp.select("visitor", F.unix_seconds("instant").alias("t"))
        .groupBy("visitor", "t")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # Written once, so that no task that parses lines also has to hold a large share of the instants.
    instants = materialize(instants).withColumn("bucket", F.floor(F.col("t") / bucket_seconds))
    in_bucket = Window.partitionBy("visitor", "bucket").orderBy("t")
    flagged = instants.withColumn("prev", F.lag("t").over(in_bucket)).withColumn(
        "head", (F.col("prev").isNull() | (F.col("t") - F.col("prev") > gap_seconds)).cast("int")
    )
    local = (
        flagged.withColumn("local_id", F.sum("head").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("visitor", "bucket", "local_id")
        .agg(F.min("t").alias("start"), F.max("t").alias("end"), F.sum("n").alias("requests"))
    )
    across = Window.partitionBy("visitor").orderBy("bucket", "local_id")
    stitched = local.withColumn("prev_end", F.lag("end").over(across)).withColumn(
        "head", (F.col("prev_end").isNull() | (F.col("start") - F.col("prev_end") > gap_seconds)).cast("int")
    )
    sessions = (
        stitched.withColumn("session_id", F.sum("head").over(across.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("visitor", "session_id")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.sum("requests").alias("requests"))
    )
    return sessions.select(
        "visitor",
        F.timestamp_seconds("start").alias("session_start"),
        F.timestamp_seconds("end").alias("session_end"),
        F.col("requests").cast("bigint").alias("requests"),
    )
