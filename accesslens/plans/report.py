"""The daily top-N report: each day's most requested URLs and most active visitors.

From valid records, URLs and visitors are counted per day, ranked with ties
sharing a rank, cut to rank <= N and paired on (day, rank).  Both rankings come
from one pass over the records: each record is turned into a URL row and a
visitor row, and one aggregation counts both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.ranking import LEVEL_KEYS, pair_long, rank_levels
from accesslens.session import materialize

# Spark configuration key holding the report's N when the caller gives none.
TOP_N_CONF = "spark.accesslens.topN"
DEFAULT_TOP_N = 10


def configured_top_n(spark: SparkSession, n: int | None = None) -> int:
    """``n`` if given, else the session setting ``spark.accesslens.topN``, else 10."""
    if n is not None:
        return int(n)
    return int(spark.conf.get(TOP_N_CONF, str(DEFAULT_TOP_N)))


def daily_top_n_report(records: DataFrame, n: int = DEFAULT_TOP_N, block_rows: int = 2048) -> DataFrame:
    """``day, daily_rank, url, url_count, visitor, visitor_count``, ordered by day and rank.

    ``records`` needs ``day``, ``url`` and ``visitor``.  Each (day, rank) gives
    every URL and visitor pair sharing it, or rows with one side null when only
    one side has that rank.  Ties are never broken; ``n <= 0`` gives no rows.
    """
    return report_from_counts(url_and_visitor_counts(records), n, block_rows)


def url_and_visitor_rows(records: DataFrame) -> DataFrame:
    """``day, is_url, item``: each record once as a URL row and once as a visitor row."""
    return records.select(
        "day",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("is_url"), F.col("url").alias("item")),
                F.struct(F.lit(False).alias("is_url"), F.col("visitor").alias("item")),
            )
        ).alias("e"),
    ).select("day", "e.is_url", "e.item")


def url_and_visitor_counts(records: DataFrame) -> DataFrame:
    """``day, is_url, item, count``: requests per day and URL and per day and visitor, in one aggregation."""
    return url_and_visitor_rows(records).groupBy("day", "is_url", "item").agg(F.count(F.lit(1)).alias("count"))


def report_from_counts(counts: DataFrame, n: int = DEFAULT_TOP_N, block_rows: int = 2048) -> DataFrame:
    """The report from per-day URL and visitor counts (``day, is_url, item, count``)."""
    paired = paired_from_counts(counts, n, block_rows)
    return paired.orderBy("day", "daily_rank", F.col("url").asc_nulls_last(), F.col("visitor").asc_nulls_last())


def paired_rankings(records: DataFrame, n: int | None = None, block_rows: int = 2048) -> DataFrame:
    """URL and visitor rankings paired on (day, daily_rank), cut to rank <= n when given; unordered."""
    return paired_from_counts(url_and_visitor_counts(records), n, block_rows)


def paired_from_counts(counts: DataFrame, n: int | None = None, block_rows: int = 2048) -> DataFrame:
    """Pair the URL and visitor rankings of ``day, is_url, item, count`` rows, unordered.

    The ranked levels give each (day, rank)'s number of URLs and visitors, so
    the pairing needs no second pass over the ranked keys.
    """
    counts = materialize(counts)
    levels = rank_levels(counts, ["day", "is_url"], "count", "daily_rank", n)
    ranked = counts.join(levels.drop(LEVEL_KEYS), on=["day", "is_url", "count"], how="inner")
    keys = F.col(LEVEL_KEYS)
    sizes = levels.groupBy("day", "daily_rank").agg(
        F.sum(F.when(F.col("is_url"), keys).otherwise(0)).alias("__na"),
        F.sum(F.when(~F.col("is_url"), keys).otherwise(0)).alias("__nb"),
    )
    is_url = F.col("is_url")
    long = ranked.select(
        "day",
        "daily_rank",
        is_url.alias("__is_left"),
        F.when(is_url, F.struct(F.col("item").alias("url"), F.col("count").alias("url_count"))).alias("__left"),
        F.when(~is_url, F.struct(F.col("item").alias("visitor"), F.col("count").alias("visitor_count"))).alias(
            "__right"
        ),
    )
    return pair_long(long, "url", "visitor", block_rows, sizes=sizes)
