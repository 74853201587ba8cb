"""URL rules: a blocked Bloom filter lets possible hits through to an exact join.

A rule names a host and the start of a path.  A URL is looked up under every
parent domain of its host and every path length that occurs in the list.  Most
of these keys are in no rule; a Bloom filter, whose keys each touch one 256-bit
block, discards them inside the scan.  What passes meets the list in an exact
join, which removes the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import materialize

BLOCK_WORDS = 4
BITS_PER_KEY = 16
PROBES = 6
MAX_FILTER_BYTES = 64 << 20


def url_host(url):
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url):
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _mask(h):
    """Four 64-bit words with the bits that a key sets in its block, from six bytes of its hash."""
    words = [F.lit(0).cast("bigint")] * BLOCK_WORDS
    for i in range(PROBES):
        bit = F.shiftrightunsigned(h, 8 * i).bitwiseAND(F.lit(255))
        for w in range(BLOCK_WORDS):
            one = F.when(F.floor(bit / 64) == w, F.expr("1L")).otherwise(F.expr("0L"))
            words[w] = words[w].bitwiseOR(F.call_function("shiftleft", one, F.pmod(bit, F.lit(64)).cast("int")))
    return words


def build_filter(keys: DataFrame) -> np.ndarray:
    """The filter over column ``key`` (bigint hashes), as blocks of four 64-bit words.

    Its size follows the number of keys up to 64 MiB; beyond that more keys
    pass by mistake, which costs time in the join but changes no result.
    """
    wanted = keys.count() * BITS_PER_KEY // (64 * BLOCK_WORDS) + 1
    blocks = min(1 << (wanted - 1).bit_length(), MAX_FILTER_BYTES // (8 * BLOCK_WORDS))
    words = [w.alias(f"w{i}") for i, w in enumerate(_mask(F.xxhash64("key")))]
    rows = (
        keys.select(F.pmod("key", F.lit(blocks)).alias("block"), *words)
        .groupBy("block")
        .agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(BLOCK_WORDS)])
        .toPandas()
    )
    table = np.zeros((blocks, BLOCK_WORDS), dtype=np.int64)
    table[rows["block"].to_numpy(dtype=np.int64)] = rows[[f"w{i}" for i in range(BLOCK_WORDS)]].to_numpy(dtype=np.int64)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each key whether the filter may hold it; never False for a key that was put in."""
    block = keys % len(table)
    ok = np.ones(len(keys), dtype=bool)
    for i in range(PROBES):
        bit = (hashes.view(np.uint64) >> np.uint64(8 * i)) & np.uint64(255)
        word = table[block, (bit >> np.uint64(6)).astype(np.int64)].view(np.uint64)
        ok &= (word >> (bit & np.uint64(63))) & np.uint64(1) == 1
    return ok


def membership_test(keys: DataFrame):
    """A function that tells of a bigint column whether column ``key`` of ``keys`` may hold its value."""
    table = keys.sparkSession.sparkContext.broadcast(build_filter(keys))  # at most MAX_FILTER_BYTES

    @F.pandas_udf("boolean")
    def test(values: pd.Series, hashes: pd.Series) -> pd.Series:
        return pd.Series(may_contain(table.value, values.to_numpy(np.int64), hashes.to_numpy(np.int64)))

    return lambda column: test(column, F.xxhash64(column))


def without_ids(rows: DataFrame, dropped: DataFrame, id_col: str) -> DataFrame:
    """``rows`` whose identifier is not in ``dropped``; a null one stays.

    Most rows are kept by the filter where they are read; only those that it may
    hold are shuffled to an exact join.
    """
    dropped = materialize(dropped.select(F.col(id_col).cast("bigint").alias(id_col)).distinct())
    may_drop = membership_test(dropped.select(F.col(id_col).alias("key")))
    maybe = F.when(F.col(id_col).isNull(), False).otherwise(may_drop(F.coalesce(F.col(id_col).cast("bigint"), F.lit(0))))
    kept = rows.where(maybe).join(dropped, id_col, "left_anti").select(rows.columns)
    return rows.where(~maybe).unionByName(kept)


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """The rule that decides each URL.

    ``rules`` has ``rule_host``, ``rule_path`` and ``verdict``.  A rule fits its host
    and all subdomains if the URL's path starts with the rule's path.  The rule
    with the longest host plus path wins, then the longer host, then the
    smaller text.  Columns: ``id_col``, ``host``, ``path``, ``rule`` (null if none
    fits) and ``verdict`` (``default`` if none fits).  A null URL or one without
    ``://`` has an empty host and path and fits no rule.  Repeated rows stay.
    """
    spark = pages.sparkSession
    rules = rules.where("rule_host IS NOT NULL AND rule_path IS NOT NULL").groupBy("rule_host", "rule_path").agg(
        F.min("verdict").alias("verdict")
    )
    lengths = sorted(r[0] for r in rules.select(F.length("rule_path")).distinct().collect())
    key = F.xxhash64("rule_host", "rule_path")
    possible = membership_test(rules.select(key.alias("key")))

    urls = pages.select(F.col(id_col).alias("id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    paths = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]) if lengths else F.expr(
        "cast(array() as array<string>)"
    )
    candidates = (
        urls.where("host <> ''")
        .distinct()
        .withColumn("labels", F.split("host", r"\."))
        .withColumn("from_label", F.explode(F.sequence(F.lit(1), F.size("labels"))))
        .withColumn("rule_host", F.expr("array_join(slice(labels, from_label, size(labels)), '.')"))
        .withColumn("rule_path", F.explode(F.array_compact(paths)))
        .select("id", "host", "path", "rule_host", "rule_path", key.alias("key"))
    )

    hits = (
        candidates.where(possible(F.col("key")))
        .join(rules, ["rule_host", "rule_path"])
        .groupBy("id", "host", "path")
        .agg(
            F.min(
                F.struct(
                    (-F.length("rule_host") - F.length("rule_path")).alias("a"),
                    (-F.length("rule_host")).alias("b"),
                    F.concat("rule_host", "rule_path").alias("rule"),
                    "verdict",
                )
            ).alias("best")
        )
    )
    same = [F.col(f"u.{c}").eqNullSafe(F.col(f"h.{c}")) for c in ("id", "host", "path")]
    return urls.alias("u").join(hits.alias("h"), same, "left").select(
        F.col("u.id").alias(id_col),
        "u.host",
        "u.path",
        F.col("h.best.rule").alias("rule"),
        F.coalesce("h.best.verdict", F.lit(default)).alias("verdict"),
    )
