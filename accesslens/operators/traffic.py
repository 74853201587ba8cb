"""Traffic reports over valid records: volumes, status codes and top-N variants.

All functions take valid records (see :mod:`accesslens.operators.parse`) and
return DataFrames.  Counts are exact; repeated lines count each time.  Every
top-N keeps all ties at the cut and uses :func:`rank_within`, so no group is
ever sorted inside a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.functions.grammar import day_string
from accesslens.operators.ranking import LEVEL_KEYS, rank_by_day, rank_levels, rank_within
from accesslens.session import materialize


def total_bytes():
    """The sum of ``bytes_sent``; null if it does not fit 64 bits."""
    return F.sum(F.col("bytes_sent").cast("decimal(38,0)")).try_cast("bigint")


def daily_request_totals(records: DataFrame) -> DataFrame:
    """``day, requests, visitors, urls, bytes``: exact daily volume, strings compared exactly."""
    return records.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("visitor").alias("visitors"),
        F.countDistinct("url").alias("urls"),
        total_bytes().alias("bytes"),
    )


def status_counts_by_day(records: DataFrame) -> DataFrame:
    """``day, status_code, count``: requests per day and exact status code."""
    return records.groupBy("day", "status_code").agg(F.count(F.lit(1)).alias("count"))


def top_urls_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """``day, url, count, daily_rank`` with rank <= n, ties kept."""
    return rank_by_day(records, "url", n)


def top_visitors_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """``day, visitor, count, daily_rank`` with rank <= n, ties kept."""
    return rank_by_day(records, "visitor", n)


def top_whole_log(records: DataFrame, key: str, n: int = 10) -> DataFrame:
    """``<key>, count, overall_rank``: the top n keys over all days together."""
    counts = records.groupBy(key).agg(F.count(F.lit(1)).alias("count"))
    return rank_within(counts, [], "count", "overall_rank", n).select(key, "count", "overall_rank")


def hourly_top_urls(records_with_stamp: DataFrame, n: int = 10) -> DataFrame:
    """``day, hour, url, count, hourly_rank``: top n URLs of every hour of every day."""
    counts = records_with_stamp.groupBy("day", "hour", "url").agg(F.count(F.lit(1)).alias("count"))
    ranked = rank_within(counts, ["day", "hour"], "count", "hourly_rank", n)
    return ranked.select("day", "hour", "url", "count", "hourly_rank")


def top_paths_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """``day, path, count, daily_rank``: top pages with the query string (from the first ``?``) removed."""
    paths = records.select("day", F.substring_index("url", "?", 1).alias("path"))
    counts = paths.groupBy("day", "path").agg(F.count(F.lit(1)).alias("count"))
    return rank_within(counts, ["day"], "count", "daily_rank", n).select("day", "path", "count", "daily_rank")


def top_urls_by_bytes_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """``day, url, bytes, bytes_rank``: where each day's bandwidth goes; sums past 64 bits rank right but show as null."""
    sums = records.groupBy("day", "url").agg(F.sum(F.col("bytes_sent").cast("decimal(38,0)")).alias("bytes"))
    ranked = rank_within(sums, ["day"], "bytes", "bytes_rank", n)
    return ranked.select("day", "url", F.col("bytes").try_cast("bigint").alias("bytes"), "bytes_rank")


def top_not_found_urls_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """``day, url, not_found_count, daily_rank``: most requested missing pages (status 404)."""
    counts = (
        records.where(F.col("status_code") == 404)
        .groupBy("day", "url")
        .agg(F.count(F.lit(1)).alias("not_found_count"))
    )
    ranked = rank_within(counts, ["day"], "not_found_count", "daily_rank", n)
    return ranked.select("day", "url", "not_found_count", "daily_rank")


def top_urls_per_day_by_server(records: DataFrame, manifest: DataFrame, n: int = 10) -> DataFrame:
    """``server_id, day, url, count, daily_rank``: each server's top n URLs per day.

    Records of files missing from the manifest are left out.  Records are
    counted per (file, day, url) before meeting the manifest, so the join sees
    one row per distinct URL of a file rather than one per request.
    """
    per_file = records.groupBy("file_id", "day", "url").agg(F.count(F.lit(1)).alias("count"))
    files = manifest.select("file_id", "server_id")
    counts = (
        per_file.join(files, on="file_id", how="inner")
        .groupBy("server_id", "day", "url")
        .agg(F.sum("count").alias("count"))
    )
    ranked = rank_within(counts, ["server_id", "day"], "count", "daily_rank", n)
    return ranked.select("server_id", "day", "url", "count", "daily_rank")


def visitor_activity_span(records: DataFrame) -> DataFrame:
    """``visitor, first_day, last_day, active_days, requests`` for every visitor."""
    return records.groupBy("visitor").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.countDistinct("day").alias("active_days"),
        F.count(F.lit(1)).alias("requests"),
    )


def rank_changes_day_over_day(records_with_stamp: DataFrame, n: int = 10) -> DataFrame:
    """``day, url, daily_rank, prev_rank, rank_change`` for each day's top n URLs.

    ``prev_rank`` is the URL's rank on the previous calendar day among all of
    that day's URLs (null when it had no requests then); ``rank_change`` is
    ``prev_rank - daily_rank``, positive when the URL moved up.
    """
    by_day = materialize(records_with_stamp.groupBy("epoch_day", "url").agg(F.count(F.lit(1)).alias("count")))
    levels = rank_levels(by_day, ["epoch_day"], "count", "daily_rank").drop(LEVEL_KEYS)
    top = by_day.join(levels.where(F.col("daily_rank") <= n), ["epoch_day", "count"]).select("epoch_day", "url", "daily_rank")
    # Only the top URLs look up their count of the day before, and the count its rank.
    before = by_day.select((F.col("epoch_day") + 1).alias("epoch_day"), "url", F.col("count").alias("prev_count"))
    ranks = levels.select((F.col("epoch_day") + 1).alias("epoch_day"), F.col("count").alias("prev_count"), F.col("daily_rank").alias("prev_rank"))
    joined = top.join(before, ["epoch_day", "url"], "left").join(ranks, ["epoch_day", "prev_count"], "left")
    return joined.select(
        day_string(F.col("epoch_day")).alias("day"),
        "url",
        "daily_rank",
        "prev_rank",
        (F.col("prev_rank") - F.col("daily_rank")).alias("rank_change"),
    )


def not_found_spikes(records_with_stamp: DataFrame, min_count: int = 20, factor: float = 3.0) -> DataFrame:
    """``day, url, not_found_count, baseline``: 404 counts that jump against the previous week.

    ``baseline`` is the URL's 404 requests over the 7 calendar days before the
    day, divided by 7 (days without such requests count 0).  A row is kept when
    the day's count is at least ``min_count`` and at least ``factor * baseline``.
    The window runs over per-day counts, so one URL holds at most one row per day.
    """
    counts = (
        records_with_stamp.where(F.col("status_code") == 404)
        .groupBy("url", "epoch_day")
        .agg(F.count(F.lit(1)).alias("not_found_count"))
    )
    week = Window.partitionBy("url").orderBy("epoch_day").rangeBetween(-7, -1)
    with_base = counts.withColumn(
        "baseline", F.coalesce(F.sum("not_found_count").over(week), F.lit(0)).cast("double") / 7.0
    )
    return with_base.where(
        (F.col("not_found_count") >= min_count) & (F.col("not_found_count") >= F.col("baseline") * factor)
    ).select(day_string(F.col("epoch_day")).alias("day"), "url", "not_found_count", "baseline")


# The referer as written, quotes inside it included: up to the quote that ends it before the quoted agent.
WHOLE_REFERER_PATTERN = r'(?s)^ "(.*?)" "'


def broken_links(records_with_stamp: DataFrame) -> DataFrame:
    """``referer, url, not_found, requests, last_not_found_day``: links that led visitors to a missing page.

    One row per referer and URL with at least one 404 response; ``requests``
    counts responses of any status.  Both compare exactly as written.  Lines
    without a referer (none, empty or ``-``) are left out.
    """
    missing = F.col("status_code") == 404
    links = records_with_stamp.select(
        F.regexp_extract("tail", WHOLE_REFERER_PATTERN, 1).alias("referer"), "url", "status_code", "day"
    ).where(~F.col("referer").isin("", "-"))
    return (
        links.groupBy("referer", "url")
        .agg(
            F.count_if(missing).alias("not_found"),
            F.count(F.lit(1)).alias("requests"),
            F.max(F.when(missing, F.col("day"))).alias("last_not_found_day"),
        )
        .where("not_found > 0")
    )


def visitor_return_cohorts(records_with_stamp: DataFrame) -> DataFrame:
    """``first_day, days_later, visitors, share``: how many of a day's new visitors come back later.

    A visitor belongs to the day of its first record and counts once for each
    day with a record.  A visitor's days are collected as a set, so however
    many requests it makes, it is as large as the log has days.
    """
    days = records_with_stamp.groupBy("visitor").agg(F.collect_set("epoch_day").alias("days"))
    seen = days.select(F.array_min("days").alias("first"), F.explode("days").alias("seen"))
    counts = seen.groupBy("first", (F.col("seen") - F.col("first")).cast("int").alias("days_later")).agg(
        F.count(F.lit(1)).alias("visitors")
    )
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return counts.select(
        day_string(F.col("first")).alias("first_day"), "days_later", "visitors", (F.col("visitors") / cohort).alias("share")
    )


def active_visitors(records_with_stamp: DataFrame) -> DataFrame:
    """``day, visitors_1d, visitors_7d, visitors_30d``: distinct visitors of the 1, 7 and 30 days up to each day.

    A visitor counts from a day with a record until the period has passed or its
    next such day comes.  So every active day adds one to the count and later takes
    one off, and the counts are running sums over the days: no visitor is
    copied to each day that it counts for.
    """
    days = records_with_stamp.select("visitor", F.col("epoch_day").cast("bigint").alias("at")).distinct()
    following = F.lead("at").over(Window.partitionBy("visitor").orderBy("at"))
    periods = (1, 7, 30)
    step = lambda at, counts: F.struct(at.alias("at"), *[F.lit(c).alias(f"visitors_{n}d") for n, c in zip(periods, counts)])
    steps = [step(F.col("at"), [1] * len(periods))]
    for n in periods:
        steps.append(step(F.least(F.col("at") + n, "following"), [-(n == m) for m in periods]))
    changes = days.withColumn("following", following).select(F.inline(F.array(*steps)))
    names = [f"visitors_{n}d" for n in periods]
    by_day = changes.groupBy("at").agg(*[F.sum(c).alias(c) for c in names])
    so_far = Window.orderBy("at")  # one row for each day of the log
    running = by_day.select("at", *[F.sum(c).over(so_far).alias(c) for c in names])
    return running.where("visitors_1d > 0").select(day_string(F.col("at")).alias("day"), *names)


# The quoted referer right after the bytes token of a combined-format line.
REFERER_PATTERN = r'^\s+"([^"]*)"'
# Host of an absolute URL: after the scheme, up to a slash, query, fragment or port.
URL_HOST_PATTERN = r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#:]*)"


def top_referrer_sites_per_day(records_with_stamp: DataFrame, n: int = 10) -> DataFrame:
    """``day, site, requests, daily_rank``: the hosts whose pages refer the most requests each day.

    Only combined-format lines carry a referer; ``-``, empty and relative
    referers are left out.  Hosts are compared in lower case.
    """
    referer = F.regexp_extract("tail", REFERER_PATTERN, 1)
    site = F.lower(F.regexp_extract(referer, URL_HOST_PATTERN, 1))
    sites = records_with_stamp.select("day", site.alias("site")).where(F.col("site") != "")
    counts = sites.groupBy("day", "site").agg(F.count(F.lit(1)).alias("requests"))
    return rank_within(counts, ["day"], "requests", "daily_rank", n).select("day", "site", "requests", "daily_rank")


def error_rate_by_server_hour(records_with_stamp: DataFrame, manifest: DataFrame) -> DataFrame:
    """``server_id, day, hour, requests, errors, error_share``: 5xx responses per server and written hour.

    Records of files missing from the manifest are left out.  Counting happens
    per file first, so the manifest join sees one row per file, day and hour.
    """
    per_file = records_with_stamp.groupBy("file_id", "day", "hour").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code").between(500, 599)).alias("errors"),
    )
    joined = per_file.join(manifest.select("file_id", "server_id"), on="file_id", how="inner")
    agg = joined.groupBy("server_id", "day", "hour").agg(
        F.sum("requests").alias("requests"), F.sum("errors").alias("errors")
    )
    return agg.withColumn("error_share", F.col("errors").cast("double") / F.col("requests"))


# The quoted user agent: the second quoted field after the bytes token (combined format).
AGENT_PATTERN = r'^\s+"[^"]*"\s+"(.*)"\s*$'
# Family rules, tried in this order on the agent text (case-insensitive):
CRAWLER_PATTERN = r"(?i)(bot|spider|crawl|slurp|archive|\+https?://)"
TOOL_PATTERN = r"(?i)(^(curl|wget|python|java|go-http|fetchtool|httpie|okhttp)|libwww)"
BROWSER_PATTERN = r"(?i)^mozilla/"


def agent_families_per_day(records_with_stamp: DataFrame) -> DataFrame:
    """``day, family, requests, visitors``: combined-format requests by user-agent family.

    Families: ``none`` (agent empty or ``-``), ``crawler``, ``tool``, ``browser``
    and ``other``, tested in that order with the patterns above.  Lines of
    common-format servers carry no agent and are left out.
    """
    has_agent = F.col("tail").rlike(AGENT_PATTERN)
    agent = F.regexp_extract("tail", AGENT_PATTERN, 1)
    family = (
        F.when((agent == "") | (agent == "-"), F.lit("none"))
        .when(agent.rlike(CRAWLER_PATTERN), F.lit("crawler"))
        .when(agent.rlike(TOOL_PATTERN), F.lit("tool"))
        .when(agent.rlike(BROWSER_PATTERN), F.lit("browser"))
        .otherwise(F.lit("other"))
    )
    rows = records_with_stamp.where(has_agent).select("day", "visitor", family.alias("family"))
    return rows.groupBy("day", "family").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("visitor").alias("visitors")
    )
