"""Page importance over the referer graph of combined-format lines.

Each valid line with a referer is an edge from the referring page to the
requested URL.  A referer on one of the estate's own sites (its host ends in
a domain of a server host name) becomes its path, so it joins the requested
URLs' name space; other referers stay whole, as outside pages.  PageRank is
iterated with DataFrame joins and aggregations until the ranks move less than
``tol`` in total; dangling pages spread their rank evenly.  Lineage is cut with
a reliable checkpoint every few iterations, so a lost executor only costs the
work since the last checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.session import materialize

# The quoted referer right after the bytes token of a combined-format line.
_REFERER = r'^\s+"([^"]*)"'
# Scheme, host and optional port of an absolute URL.
_URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)(:[0-9]+)?"


def referer_edges(records_with_stamp: DataFrame, servers: DataFrame) -> DataFrame:
    """``src, dst, weight``: referring page to requested URL, with the number of requests."""
    domains = servers.select(F.substring_index(F.lower("host_name"), ".", -2).alias("domain")).distinct()
    refs = records_with_stamp.select(
        F.regexp_extract("tail", _REFERER, 1).alias("referer"), F.col("url").alias("dst")
    ).where((F.col("referer") != "") & (F.col("referer") != "-"))
    per_pair = refs.groupBy("referer", "dst").agg(F.count(F.lit(1)).alias("weight"))
    host = F.lower(F.regexp_extract("referer", _URL_HOST, 1))
    with_host = per_pair.withColumn("host", host).withColumn("domain", F.substring_index("host", ".", -2))
    local = with_host.join(domains.withColumn("own", F.lit(True)), on="domain", how="left")
    path = F.regexp_replace("referer", _URL_HOST, "")
    src = F.when(F.col("own") & (F.col("host") != ""), F.when(path == "", F.lit("/")).otherwise(path)).otherwise(
        F.col("referer")
    )
    return local.select(src.alias("src"), "dst", "weight").groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tol: float = 1e-6, max_iter: int = 100, checkpoint_every: int = 5
) -> DataFrame:
    """``page, rank, in_links``: PageRank of every page of a weighted edge list, ranks summing to 1.

    Raises ``RuntimeError`` if ``max_iter`` iterations do not reach the tolerance.

    Each iteration is one distributed job: contributions flow along the edges
    (a join on the source page and a sum per target page), and a single
    aggregate returns both the change since the last iteration and the rank
    held by pages without out-links, which is spread evenly next time.
    """
    edges = materialize(edges)
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    nodes = (
        edges.select(F.col("src").alias("page"))
        .union(edges.select(F.col("dst").alias("page")))
        .distinct()
        .join(out_weight.select(F.col("src").alias("page"), F.lit(True).alias("has_out")), on="page", how="left")
        .select("page", F.coalesce("has_out", F.lit(False)).alias("has_out"))
    )
    nodes = materialize(nodes)
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("rank"), F.lit(0).cast("bigint").alias("in_links"))
    links = materialize(
        edges.join(out_weight, on="src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share"))
    )
    ranks = materialize(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    held = None  # the cached ranks that the next iteration reads
    for i in range(1, max_iter + 1):
        contrib = (
            links.join(ranks.select(F.col("page").alias("src"), "rank"), on="src")
            .groupBy(F.col("dst").alias("page"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("c"))
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = ranks.select("page", "has_out", F.col("rank").alias("old")).join(contrib, on="page", how="left").select(
            "page", "has_out", "old", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")
        )
        staged = i % checkpoint_every == 0
        new = materialize(new) if staged else new.cache()
        stats = new.agg(
            F.sum(F.abs(F.col("rank") - F.col("old"))).alias("delta"),
            F.sum(F.when(~F.col("has_out"), F.col("rank")).otherwise(0.0)).alias("dangling"),
        ).first()
        if held is not None:
            held.unpersist()
        held = None if staged else new
        ranks = new.drop("old")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] is not None and stats["delta"] < tol:
            break
    else:
        raise RuntimeError(f"ranks still moved by {stats['delta']} after {max_iter} iterations; raise max_iter or tol")
    in_links = edges.groupBy(F.col("dst").alias("page")).agg(F.sum("weight").alias("in_links"))
    return ranks.join(in_links, on="page", how="left").select(
        "page", "rank", F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links")
    )
