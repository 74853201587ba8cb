"""Ready-made jobs over a tables folder: ``job(spark, tables_dir, **parameters) -> DataFrame``.

Each job reads the tables it needs from ``tables_dir`` (see
:mod:`accesslens.sources.tables`), runs the library's operators and returns
the result as a DataFrame.  Many run Spark work when called: they stage
intermediate tables, and jobs that keep tables between runs (ingest, merges,
streaming) write them, under the session's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators import delivery, labels, linkgraph, parse, ranking, sessions, sharing, sketches, traffic, visits
from accesslens.plans import ingest, report
from accesslens.plans.job import run_daily_top_n_job
from accesslens.session import is_directory, materialize, scratch_dir
from accesslens.sources import tables, text
from accesslens.streaming import jobs as streaming


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.access_lines(spark, tables_dir)


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.valid_records(_lines(spark, tables_dir))


def _stamped(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.valid_records_with_stamp(_lines(spark, tables_dir))


# Parsing -------------------------------------------------------------------


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line with its nine typed fields, or null fields and the reason it was rejected."""
    return parse.parse_access_log(_lines(spark, tables_dir))


def valid_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed records only, repeats kept."""
    return _records(spark, tables_dir)


def rejected_lines(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Malformed lines with the line and the reason, written to a quarantine table and read back."""
    path = _folder(spark, path, "quarantine")
    text.write_table(parse.rejected_lines(_lines(spark, tables_dir)), path)
    return text.read_written_table(spark, path, ingest.QUARANTINE_SCHEMA)


def request_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Method and URL of every valid line."""
    return parse.request_parts(_lines(spark, tables_dir))


def log_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stamp text and day of every line that passes the grammar."""
    return parse.log_day(_lines(spark, tables_dir))


def status_and_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed status and response size of every line that passes the grammar."""
    return parse.status_and_bytes(_lines(spark, tables_dir))


def preview_records(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """A few valid records for a quick look."""
    return parse.preview_records(_lines(spark, tables_dir), k)


# Counting, ranking and the report -------------------------------------------


def count_by_day(spark: SparkSession, tables_dir: str, key: str = "url") -> DataFrame:
    """Valid requests per day and value of one record column."""
    return ranking.count_by_day(_records(spark, tables_dir), key)


def rank_urls_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's URLs ranked by requests, ties sharing a rank."""
    return ranking.rank_by_day(_records(spark, tables_dir), "url")


def rank_visitors_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every day's visitors ranked by requests, ties sharing a rank."""
    return ranking.rank_by_day(_records(spark, tables_dir), "visitor")


def join_rankings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uncut URL and visitor rankings paired on (day, rank)."""
    return report.paired_rankings(_records(spark, tables_dir))


def top_n_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Paired rankings cut to rank <= n, ordered by day and rank."""
    paired = report.paired_rankings(_records(spark, tables_dir), n)
    return ranking.top_n(paired, n, ("url", "visitor"))


def top_n_sql(spark: SparkSession, tables_dir: str, n: int = 10, view: str = "paired_daily_rankings") -> DataFrame:
    """The top-N cut written in SQL over a named temporary view of the paired rankings."""
    report.paired_rankings(_records(spark, tables_dir)).createOrReplaceTempView(view)
    return ranking.top_n_sql(spark, view, "url", "visitor", n)


def daily_top_n_report(spark: SparkSession, tables_dir: str, n: int | None = None) -> DataFrame:
    """The whole daily job over the raw lines: records, rejected lines and report written, the report returned.

    The report pairs each day's top N URLs and visitors by rank, N from the
    configuration unless given (default 10).
    """
    return run_daily_top_n_job(spark, _lines(spark, tables_dir), scratch_dir(spark, "daily-top-n"), n)


def top_urls_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each day's top n URLs, ties kept."""
    return traffic.top_urls_per_day(_records(spark, tables_dir), n)


def top_visitors_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each day's top n visitors, ties kept."""
    return traffic.top_visitors_per_day(_records(spark, tables_dir), n)


def top_urls_whole_log(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top n URLs over all days."""
    return traffic.top_whole_log(_records(spark, tables_dir), "url", n)


def top_visitors_whole_log(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top n visitors over all days."""
    return traffic.top_whole_log(_records(spark, tables_dir), "visitor", n)


def top_not_found_urls_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each day's most requested missing pages."""
    return traffic.top_not_found_urls_per_day(_records(spark, tables_dir), n)


def top_urls_per_day_by_server(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each server's top n URLs per day."""
    return traffic.top_urls_per_day_by_server(_records(spark, tables_dir), tables.log_files(spark, tables_dir), n)


def top_paths_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each day's top pages with query strings removed."""
    return traffic.top_paths_per_day(_records(spark, tables_dir), n)


def top_urls_by_bytes_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each day's top n URLs by bytes sent."""
    return traffic.top_urls_by_bytes_per_day(_records(spark, tables_dir), n)


def hourly_top_urls(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Top n URLs of every hour of every day."""
    return traffic.hourly_top_urls(_stamped(spark, tables_dir), n)


def daily_request_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, distinct visitors, distinct URLs and bytes per day."""
    return traffic.daily_request_totals(_records(spark, tables_dir))


def status_counts_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per day and status code."""
    return traffic.status_counts_by_day(_records(spark, tables_dir))


def rank_changes_day_over_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """How each day's top URLs moved against the previous calendar day."""
    return traffic.rank_changes_day_over_day(_stamped(spark, tables_dir), n)


def top_referrer_sites_per_day(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each day's top n referring sites of combined-format lines."""
    return traffic.top_referrer_sites_per_day(_stamped(spark, tables_dir), n)


def broken_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links, own or foreign, that led visitors to missing pages."""
    return traffic.broken_links(_stamped(spark, tables_dir))


def visitor_return_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the visitors first seen on a day, how many are back so many days later."""
    return traffic.visitor_return_cohorts(_stamped(spark, tables_dir))


def active_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many different visitors came within a day, a week and a month, followed day by day."""
    return traffic.active_visitors(_stamped(spark, tables_dir))


def agent_families_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combined-format requests and visitors per day and user-agent family."""
    return traffic.agent_families_per_day(_stamped(spark, tables_dir))


def error_rate_by_server_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of 5xx responses per server, day and hour."""
    return traffic.error_rate_by_server_hour(_stamped(spark, tables_dir), tables.log_files(spark, tables_dir))


def not_found_spikes(spark: SparkSession, tables_dir: str, min_count: int = 20, factor: float = 3.0) -> DataFrame:
    """URLs whose 404s jump against their previous week."""
    return traffic.not_found_spikes(_stamped(spark, tables_dir), min_count, factor)


def visitor_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day, active days and requests of every visitor."""
    return traffic.visitor_activity_span(_records(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str, gap: int = 30) -> DataFrame:
    """Each visitor's sessions, split at gaps longer than ``gap`` minutes."""
    return sessions.visitor_sessions(_stamped(spark, tables_dir), gap_seconds=gap * 60)


def _latest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.latest_records_with_stamp(_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def page_moves(spark: SparkSession, tables_dir: str, gap: int = 30) -> DataFrame:
    """Where sessions start, which page follows which, and where they end; re-delivered files count once."""
    return visits.page_moves(_latest_records(spark, tables_dir), gap_seconds=gap * 60)


def peak_request_rate(spark: SparkSession, tables_dir: str, window: int = 60) -> DataFrame:
    """Each visitor's largest number of requests within ``window`` seconds; re-delivered files count once."""
    return visits.peak_request_rate(_latest_records(spark, tables_dir), window)


def related_pages(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """For each page the n pages whose visitors are most alike."""
    return visits.related_pages(_records(spark, tables_dir), n)


# Approximate statistics ---------------------------------------------------------


def approx_distinct_visitors_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per day (HyperLogLog++)."""
    return sketches.approx_distinct_per_day(_records(spark, tables_dir), "visitor", "est_visitors")


def approx_distinct_urls_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct URLs per day (HyperLogLog++)."""
    return sketches.approx_distinct_per_day(_records(spark, tables_dir), "url", "est_urls")


def approx_heavy_hitter_urls_per_day(
    spark: SparkSession, tables_dir: str, phi: float = 0.01, eps: float = 0.001
) -> DataFrame:
    """URLs with at least a ``phi`` share of a day's requests (a sketch of frequent items)."""
    return sketches.approx_heavy_hitters_per_day(_records(spark, tables_dir), "url", phi, eps)


def approx_heavy_hitter_visitors_per_day(
    spark: SparkSession, tables_dir: str, phi: float = 0.01, eps: float = 0.001
) -> DataFrame:
    """Visitors with at least a ``phi`` share of a day's requests (a sketch of frequent items)."""
    return sketches.approx_heavy_hitters_per_day(_records(spark, tables_dir), "visitor", phi, eps)


def approx_bytes_quantiles_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of response size per day."""
    return sketches.approx_bytes_quantiles_per_day(_records(spark, tables_dir))


# Deliveries and data quality ------------------------------------------------------


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(file, line number) pairs shipped more than once."""
    return delivery.repeated_lines(_lines(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths delivered more than once."""
    return delivery.duplicate_deliveries(tables.log_files(spark, tables_dir))


def manifest_line_count_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files whose delivered line count disagrees with the manifest."""
    return delivery.manifest_line_count_check(tables.log_files(spark, tables_dir), _lines(spark, tables_dir))


def ingest_audit_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per manifest file: declared, delivered, valid and rejected lines and days covered."""
    return delivery.ingest_audit_by_file(tables.log_files(spark, tables_dir), _lines(spark, tables_dir))


def reject_rate_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rejected lines in each file."""
    return delivery.reject_rate_by_file(_lines(spark, tables_dir))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines per server and reason."""
    return delivery.reject_summary(_lines(spark, tables_dir), tables.log_files(spark, tables_dir))


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid lines that arrived in a file for a later day than they record."""
    return delivery.late_lines(
        _records(spark, tables_dir), tables.log_files(spark, tables_dir), tables.servers(spark, tables_dir)
    )


def missing_hours_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local hours for which an active server delivered no file."""
    return delivery.missing_hours_by_server(tables.log_files(spark, tables_dir), tables.servers(spark, tables_dir))


# Labels, classification and link analysis -----------------------------------------


def current_visitor_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest crawler label of each labelled visitor."""
    return labels.current_visitor_labels(tables.visitor_labels(spark, tables_dir))


def crawler_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A crawler score for every visitor, learnt from the labelled ones."""
    return labels.crawler_classifier(_stamped(spark, tables_dir), tables.visitor_labels(spark, tables_dir))


def crawler_classifier_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawler scores; prints their quality on the labels held out from training."""
    scores = materialize(labels.crawler_classifier_holdout(_stamped(spark, tables_dir), tables.visitor_labels(spark, tables_dir)))
    print("crawler scores on held-out visitors:", labels.holdout_quality(scores))
    return scores


def referer_page_rank(spark: SparkSession, tables_dir: str, damping: float = 0.85, tol: float = 1e-6) -> DataFrame:
    """PageRank of pages over the referer-to-URL graph."""
    edges = linkgraph.referer_edges(_stamped(spark, tables_dir), tables.servers(spark, tables_dir))
    return linkgraph.page_rank(edges, damping=damping, tol=tol).orderBy(F.col("rank").desc(), "page")


# Jobs that keep tables -------------------------------------------------------------------------


def _folder(spark: SparkSession, path: str | None, name: str) -> str:
    return path or scratch_dir(spark, name)


def ingest_access_log(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Batch ingest of all listed files; returns the records table (the quarantine sits beside it)."""
    records, _ = ingest.ingest_access_log(
        spark, _lines(spark, tables_dir), tables.log_files(spark, tables_dir), _folder(spark, path, "ingest")
    )
    return records


def incremental_ingest(
    spark: SparkSession, tables_dir: str, state: str | None = None, files_per_run: int | None = None
) -> DataFrame:
    """Ingest listed files run after run until all are in; returns the committed records."""
    state = _folder(spark, state, "incremental")
    ingest.incremental_ingest(spark, _lines(spark, tables_dir), tables.log_files(spark, tables_dir), state, files_per_run)
    return ingest.incremental_records(spark, state).select(*ingest.RECORD_COLUMNS)


def daily_report_upsert(
    spark: SparkSession, tables_dir: str, n: int = 10, state: str | None = None, files_per_run: int | None = None
) -> DataFrame:
    """Keep the daily report current as files arrive, replacing only touched days; returns the final report."""
    return ingest.daily_report_upsert(
        spark, _lines(spark, tables_dir), tables.log_files(spark, tables_dir), _folder(spark, state, "report-upsert"), n, files_per_run
    )


def _merge_all(spark: SparkSession, tables_dir: str, table: str, runs: int) -> None:
    manifest = tables.log_files(spark, tables_dir)
    lines = _lines(spark, tables_dir)
    dates = [r[0] for r in manifest.select(F.to_date("received_at").alias("d")).distinct().orderBy("d").collect()]
    step = max(1, -(-len(dates) // max(runs, 1)))
    for i in range(0, len(dates), step):
        chunk = dates[i : i + step]
        deliveries = manifest.where(F.to_date("received_at").isin(chunk))
        ingest.merge_into_table(spark, table, lines, deliveries)


def merge_redelivered_files(spark: SparkSession, tables_dir: str, table: str | None = None, runs: int = 4) -> DataFrame:
    """Merge deliveries into a table keyed by (path, line_no), later deliveries replacing earlier ones."""
    table = _folder(spark, table, "merged")
    _merge_all(spark, tables_dir, table, runs)
    return ingest.read_merged(spark, table)


def daily_top_n_after_merge(
    spark: SparkSession, tables_dir: str, n: int = 10, folder: str | None = None, runs: int = 4
) -> DataFrame:
    """The daily report over merged records, where a re-delivered file counts once; written as a table."""
    folder = _folder(spark, folder, "merged-report")
    table = f"{folder}/merged"
    _merge_all(spark, tables_dir, table, runs)
    rep = report.daily_top_n_report(ingest.merged_valid_records(spark, table), n)
    text.write_table(rep, f"{folder}/report")
    return text.read_written_table(spark, f"{folder}/report", text.REPORT_SCHEMA).orderBy(
        "day", "daily_rank", "url", "visitor"
    )


def write_report(
    spark: SparkSession, tables_dir: str, n: int = 10, format: str = "parquet", path: str | None = None
) -> DataFrame:
    """Write the daily report to a folder as Parquet or CSV, replacing any earlier one; returns it read back."""
    path = _folder(spark, path, "report")
    text.write_table(report.daily_top_n_report(_records(spark, tables_dir), n), path, format)
    return text.read_written_table(spark, path, text.REPORT_SCHEMA, format)


def shareable_log(spark: SparkSession, tables_dir: str, secret: str = "sample-secret", path: str | None = None) -> DataFrame:
    """Records without personal details, written to a new table partitioned by day; returns it read back."""
    path = _folder(spark, path, "shared-log")
    shared = sharing.shareable_records(_records(spark, tables_dir), secret)
    # Files of even size: small days are written by one task, large ones by several.
    shared.hint("rebalance", F.col("day")).write.partitionBy("day").parquet(path)
    return spark.read.schema(sharing.SHARED_SCHEMA).parquet(path).select(sharing.SHARED_SCHEMA.names)


# Streaming jobs -----------------------------------------------------------------------------------


def _line_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The table may be one Parquet file in the folder or a folder of part files.
    table = os.path.join(tables_dir, "access_lines.parquet")
    if is_directory(spark, table):
        return streaming.read_line_stream(spark, table)
    return streaming.read_line_stream(spark, tables_dir, file_glob="access_lines.parquet")


def streaming_ingest(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Stream the lines into records and quarantine; returns the records once the stream is drained."""
    folder = _folder(spark, folder, "stream-ingest")
    streaming.streaming_ingest(spark, _line_stream(spark, tables_dir), f"{folder}/sink", f"{folder}/checkpoint")
    return streaming.streamed_records(spark, f"{folder}/sink", tables.log_files(spark, tables_dir))


def streaming_daily_top_n(spark: SparkSession, tables_dir: str, n: int = 10, folder: str | None = None) -> DataFrame:
    """Maintain the daily report over the line stream; returns the report once the stream is drained."""
    folder = _folder(spark, folder, "stream-top-n")
    streaming.streaming_daily_top_n(spark, _line_stream(spark, tables_dir), folder, f"{folder}/checkpoint", n)
    return ingest.read_report(spark, f"{folder}/report").orderBy("day", "daily_rank", "url", "visitor")


def streaming_hourly_url_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Count requests per URL and hour over the line stream; returns the counts once drained."""
    folder = _folder(spark, folder, "stream-hourly")
    streaming.streaming_hourly_url_counts(spark, _line_stream(spark, tables_dir), f"{folder}/counts", f"{folder}/checkpoint")
    return streaming.read_hourly_url_counts(spark, f"{folder}/counts")


def streaming_reject_monitor(
    spark: SparkSession, tables_dir: str, threshold: float = 0.05, folder: str | None = None
) -> DataFrame:
    """Flag files whose share of rejected lines reaches ``threshold``, over the line stream."""
    folder = _folder(spark, folder, "stream-rejects")
    streaming.streaming_reject_monitor(spark, _line_stream(spark, tables_dir), f"{folder}/stats", f"{folder}/checkpoint")
    return streaming.flagged_files(spark, f"{folder}/stats", threshold)
