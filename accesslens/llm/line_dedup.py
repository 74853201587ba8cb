"""Boilerplate lines of web sites, found by how many of a site's pages carry them.

Pages are grouped by host.  For every line the pages that contain it are
counted and divided by the host's pages; lines above a ratio are navigation,
notices and the like, and are dropped from all pages of that host.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.url_filter import url_host

HIDDEN = r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>"
BLOCK_TAG = r"(?i)</?(?:address|article|aside|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
OTHER_TAG = r"</?[A-Za-z!][^>]*>"


def html_lines(html):
    """The visible text of a page as an array of trimmed, non-empty lines, one for each block of the markup."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK_TAG, "\n"), OTHER_TAG, "")
    return F.filter(F.transform(F.split(text, r"\s*[\r\n]\s*"), lambda x: F.trim(x)), lambda x: x != "")


def drop_site_boilerplate(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    max_ratio: float = 0.2,
) -> DataFrame:
    """Each page's text without the lines that its host repeats.

    A line goes if more than ``max_ratio`` of the host's pages have it, and two
    pages at least: on a single page nothing is repeated.  A line counts once
    per page.  Columns: ``id_col``, ``host``, ``host_pages``,
    ``n_lines``, ``n_dropped`` and ``text`` (kept lines, joined by line feeds).
    Pages without a URL share the empty host; null markup has no lines;
    repeated rows count as pages of their own.
    """
    lines = pages.select(
        F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), html_lines(F.col(html_col)).alias("lines")
    )
    totals = pages.groupBy(url_host(F.col(url_col)).alias("host")).agg(F.count(F.lit(1)).alias("host_pages"))
    counts = (
        lines.select("host", F.explode(F.array_distinct("lines")).alias("line"))
        .groupBy("host", F.sha2("line", 256).alias("digest"))
        .agg(F.count(F.lit(1)).alias("with_line"))
        .where(F.col("with_line") >= 2)
    )
    # A host has at most (mean lines of its pages) / max_ratio such lines, so its set stays small.
    repeated = (
        counts.join(totals, "host")
        .where(F.col("with_line") > F.col("host_pages") * F.lit(max_ratio))
        .groupBy("host")
        .agg(F.collect_list("digest").alias("repeated"))
    )
    sites = totals.join(repeated, "host", "left")
    kept = F.filter(
        "lines", lambda x: F.coalesce(~F.array_contains(F.col("repeated"), F.sha2(x, 256)), F.lit(True))
    )
    return (
        lines.join(sites, "host")
        .withColumn("kept", kept)
        .select(
            F.col("id").alias(id_col),
            "host",
            "host_pages",
            F.size("lines").cast("bigint").alias("n_lines"),
            (F.size("lines") - F.size("kept")).cast("bigint").alias("n_dropped"),
            F.array_join("kept", "\n").alias("text"),
        )
    )
