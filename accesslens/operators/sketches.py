"""Approximate daily statistics with bounded error and bounded memory.

* Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``); a
  relative standard deviation of 1% keeps every day well inside 5%.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
  an accuracy of 10,000 bounds the rank error by 0.01% of the day's rows.
* Heavy hitters use Spark's ``approx_top_k``, a sketch of frequent items.  For a day
  of N rows a sketch with room for M keys overrates a key by at most 3.5 * N / M and
  never underrates it.  With room for at least 10.5 / eps keys, reporting estimates
  of at least (phi - 2/3 * eps) * N returns every key with c >= phi*N and none with
  c < (phi - eps)*N.  Only sketches are shuffled, however skewed the keys are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_day(records: DataFrame, key: str, out: str, rsd: float = 0.01) -> DataFrame:
    """``day, <out>``: estimated number of distinct ``key`` values per day."""
    return records.groupBy("day").agg(F.approx_count_distinct(key, rsd).cast("bigint").alias(out))


def approx_bytes_quantiles_per_day(records: DataFrame, accuracy: int = 10000) -> DataFrame:
    """``day, p50, p90, p99`` of ``bytes_sent``; each value is one of the day's values."""
    q = F.percentile_approx("bytes_sent", [0.5, 0.9, 0.99], accuracy)
    return records.groupBy("day").agg(q.alias("q")).select(
        "day",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_heavy_hitters_per_day(records: DataFrame, key: str, phi: float = 0.01, eps: float = 0.001) -> DataFrame:
    """``day, <key>, est_count``: keys holding at least a ``phi`` share of a day's rows.

    Keys with a share below ``phi - eps`` never appear; ``est_count`` is within
    ``eps`` times the day's rows of the true count.  ``eps`` is 0.00002 at least.
    """
    if not 0.00002 <= eps <= phi:
        raise ValueError("need 0.00002 <= eps <= phi")
    room = 1 << math.ceil(math.log2(10.5 / eps))
    tracked = room * 3 // 4  # the sketch keeps a quarter of its room free
    top = F.call_function("approx_top_k", F.col(key), F.lit(tracked), F.lit(tracked))
    days = records.groupBy("day").agg(top.alias("top"), F.count(F.lit(1)).alias("n"))
    found = days.select("day", "n", F.inline("top").alias("item", "count"))
    likely = found.where(F.col("count") >= (F.lit(phi) - F.lit(2 * eps / 3)) * F.col("n"))
    return likely.select("day", F.col("item").alias(key), F.col("count").alias("est_count"))
