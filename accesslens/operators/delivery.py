"""Checks on log deliveries: the manifest, repeated rows, rejects and gaps.

The manifest (``log_files``) has one row per delivered file; it grows with the
log, so it is joined by key (shuffle or runtime broadcast after AQE measures
it), never collected.  Line tables are aggregated per file before they meet
the manifest, so joins see one row per file instead of one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.grammar import day_string
from accesslens.operators.parse import parse_lines


def _offset_seconds(offset: str = "utc_offset"):
    o = F.col(offset)
    sign = F.when(F.substring(o, 1, 1) == "-", -1).otherwise(1)
    return sign * (F.substring(o, 2, 2).cast("int") * 3600 + F.substring(o, 4, 2).cast("int") * 60)


def files_with_local_time(manifest: DataFrame, servers: DataFrame) -> DataFrame:
    """Manifest rows of known servers with ``local_seconds``: period start in the server's local time.

    ``local_seconds`` counts seconds since 1970-01-01 00:00 of the local wall
    clock, so day and hour follow without any session time zone.
    """
    srv = servers.select("server_id", "utc_offset", "active")
    return manifest.join(srv, on="server_id", how="inner").withColumn(
        "local_seconds", F.unix_seconds("period_start") + _offset_seconds()
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """``file_id, line_no, copies``: (file, line number) pairs shipped more than once."""
    return (
        lines.groupBy("file_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def duplicate_deliveries(manifest: DataFrame) -> DataFrame:
    """``path, deliveries, first_received_at, last_received_at, file_ids`` for paths delivered twice or more."""
    return (
        manifest.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
            F.sort_array(F.collect_list("file_id")).alias("file_ids"),
        )
        .where(F.col("deliveries") > 1)
    )


def manifest_line_count_check(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """``file_id, path, declared_lines, delivered_lines, issue``: files whose line count is off.

    ``issue`` is ``undeclared`` (no count in the manifest), ``short`` or ``long``.
    Delivered lines are distinct line numbers, so repeated rows do not count twice.
    """
    delivered = (
        lines.select("file_id", "line_no")
        .distinct()
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("delivered_lines"))
    )
    joined = manifest.select("file_id", "path", F.col("n_lines").alias("declared_lines")).join(
        delivered, on="file_id", how="left"
    )
    delivered_lines = F.coalesce(F.col("delivered_lines"), F.lit(0)).cast("bigint")
    issue = (
        F.when(F.col("declared_lines").isNull(), F.lit("undeclared"))
        .when(delivered_lines < F.col("declared_lines"), F.lit("short"))
        .when(delivered_lines > F.col("declared_lines"), F.lit("long"))
    )
    return joined.select(
        "file_id", "path", "declared_lines", delivered_lines.alias("delivered_lines"), issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def _file_parse_summary(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines.select("file_id", "line_no", "value"))
    valid = F.col("reject_reason").isNull()
    per_line = parsed.groupBy("file_id", "line_no").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(valid).alias("valid"),
        F.min(F.when(valid, F.col("day"))).alias("first_day"),
        F.max(F.when(valid, F.col("day"))).alias("last_day"),
    )
    return per_line.groupBy("file_id").agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("distinct_lines"),
        F.sum("valid").alias("valid"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    )


def ingest_audit_by_file(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per manifest file: declared, delivered, distinct, valid and rejected lines and days covered."""
    summary = _file_parse_summary(lines)
    joined = manifest.select("file_id", "server_id", "path", F.col("n_lines").alias("declared_lines")).join(
        summary, on="file_id", how="left"
    )
    zero = F.lit(0).cast("bigint")
    rows = F.coalesce(F.col("rows"), zero)
    valid = F.coalesce(F.col("valid"), zero)
    return joined.select(
        "file_id",
        "server_id",
        "path",
        "declared_lines",
        rows.alias("rows"),
        F.coalesce(F.col("distinct_lines"), zero).alias("distinct_lines"),
        valid.alias("valid"),
        (rows - valid).alias("rejected"),
        "first_day",
        "last_day",
    )


def reject_rate_by_file(lines: DataFrame) -> DataFrame:
    """``file_id, lines, rejected, reject_share`` for every file present in the lines."""
    parsed = parse_lines(lines.select("file_id", "value"))
    agg = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
    )
    return agg.withColumn("reject_share", F.col("rejected").cast("double") / F.col("lines"))


def reject_summary(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """``server_id, reject_reason, lines``: rejected lines per server and reason.

    Lines of files missing from the manifest count under a null ``server_id``.
    """
    parsed = parse_lines(lines.select("file_id", "value"))
    per_file = (
        parsed.where(F.col("reject_reason").isNotNull())
        .groupBy("file_id", "reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        per_file.join(manifest.select("file_id", "server_id"), on="file_id", how="left")
        .groupBy("server_id", "reject_reason")
        .agg(F.sum("lines").alias("lines"))
    )


def late_lines(records: DataFrame, manifest: DataFrame, servers: DataFrame) -> DataFrame:
    """``file_id, server_id, file_day, day, lines``: valid lines recording a day before their file's day.

    A file's day is its period start in the server's local time.  Files not in
    the manifest, or of unknown servers, are left out.
    """
    per_file_day = records.groupBy("file_id", "day").agg(F.count(F.lit(1)).alias("lines"))
    files = files_with_local_time(manifest, servers).select(
        "file_id",
        "server_id",
        day_string(F.floor(F.col("local_seconds") / 86400)).alias("file_day"),
    )
    return (
        per_file_day.join(files, on="file_id", how="inner")
        .where(F.col("day") < F.col("file_day"))
        .select("file_id", "server_id", "file_day", "day", "lines")
    )


def missing_hours_by_server(manifest: DataFrame, servers: DataFrame) -> DataFrame:
    """``server_id, local_hour``: hours with no delivered file, for every active server.

    The span runs over whole local hours from the earliest to the latest file
    of any known server.  Each active server's hours are generated from the
    span and the delivered hours are removed with an anti join.
    """
    files = files_with_local_time(manifest, servers).select(
        "server_id", (F.floor(F.col("local_seconds") / 3600) * 3600).alias("hour_seconds")
    )
    bounds = files.agg(F.min("hour_seconds").alias("lo"), F.max("hour_seconds").alias("hi"))
    active = servers.where(F.col("active")).select(
        "server_id",
        bounds.select("lo").scalar().alias("lo"),
        bounds.select("hi").scalar().alias("hi"),
    )
    hours = active.where(F.col("lo").isNotNull()).select(
        "server_id", F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(3600))).alias("hour_seconds")
    )
    missing = hours.join(files.distinct(), on=["server_id", "hour_seconds"], how="left_anti")
    local = F.floor(F.col("hour_seconds") / 86400)
    date = F.date_from_unix_date(local.cast("int"))
    return missing.select(
        "server_id",
        F.make_timestamp_ntz(
            F.year(date),
            F.month(date),
            F.dayofmonth(date),
            (F.pmod(F.col("hour_seconds"), F.lit(86400)) / 3600).cast("int"),
            F.lit(0),
            F.lit(0),
        ).alias("local_hour"),
    )
