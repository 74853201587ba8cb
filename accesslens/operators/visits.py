"""What visitors do page by page: moves between pages, busiest minutes, pages seen by the same people.

A proxy or a crawler can make a large part of all requests.  Its records are
therefore dealt over tasks by time or by page, never handled as one group, and
what spans two shares is stitched from one row of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import enough_partitions, materialize

PAIRS_IN_TASK = 2_000_000


def page(url):
    """A URL up to its first question mark."""
    return F.substring_index(url, "?", 1)


def page_moves(records: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """``from_page, to_page, moves``: how often visitors went from one page to the next.

    ``records`` has ``visitor, url, instant, file_id, line_no``.  A visitor's
    records in order of instant, file and line form sessions, split where more than
    ``gap_seconds`` pass.  A session starts with a move from null and ends with one
    to null.

    Records are ordered within buckets of ``bucket_seconds``; the first and last of
    each bucket tell how it goes on from the one before.
    """
    t = F.unix_seconds("instant")
    rows = materialize(
        records.select("visitor", F.floor(t / bucket_seconds).alias("bucket"), F.struct(t.alias("t"), "file_id", "line_no", page(F.col("url")).alias("page")).alias("at"))
    )
    move = lambda a, b: F.struct(a.cast("string").alias("from_page"), b.cast("string").alias("to_page"))
    nowhere = F.lit(None)

    def moves(last, this):
        """From the record before to this one: one move, or the end of a session and the start of the next."""
        apart = F.array(move(last["page"], nowhere), move(nowhere, this["page"]))
        same = this["t"] - last["t"] <= gap_seconds
        return F.when(last.isNull(), F.array(move(nowhere, this["page"]))).when(same, F.array(move(last["page"], this["page"]))).otherwise(apart)

    within = Window.partitionBy("visitor", "bucket").orderBy("at")
    inside = rows.select("at", F.lag("at").over(within).alias("last")).where("last IS NOT NULL").select(moves(F.col("last"), F.col("at")).alias("m"))
    across = Window.partitionBy("visitor").orderBy("bucket")
    borders = rows.groupBy("visitor", "bucket").agg(F.min("at").alias("first"), F.max("at").alias("end"))
    borders = borders.select("first", "end", F.lag("end").over(across).alias("last"), F.lead("bucket").over(across).alias("next"))
    final = F.when(F.col("next").isNull(), F.array(move(F.col("end")["page"], nowhere))).otherwise(F.array().cast("array<struct<from_page:string,to_page:string>>"))
    between = borders.select(F.concat(moves(F.col("last"), F.col("first")), final).alias("m"))
    return inside.union(between).select(F.inline("m")).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves"))


def peak_request_rate(records: DataFrame, window_seconds: int = 60, bucket_seconds: int = 3600) -> DataFrame:
    """``visitor, peak_requests, peak_start``: the most requests of each visitor within ``window_seconds``.

    The window starts at one of the visitor's records and a record exactly
    ``window_seconds`` later is outside; of equal peaks the earliest counts.
    ``records`` has ``visitor, instant``.

    Requests are summed up by second first.  A second goes to its own bucket and,
    near the start of it, to those whose windows reach it, so that every bucket is
    complete by itself.
    """
    seconds = records.groupBy("visitor", F.unix_seconds("instant").alias("t")).agg(F.count(F.lit(1)).alias("n"))
    own = F.floor(F.col("t") / bucket_seconds)
    first = F.floor((F.col("t") - (window_seconds - 1)) / bucket_seconds)
    dealt = seconds.withColumn("own", own).withColumn("bucket", F.explode(F.sequence(first, own)))
    ahead = Window.partitionBy("visitor", "bucket").orderBy("t").rangeBetween(0, window_seconds - 1)
    loads = dealt.withColumn("load", F.sum("n").over(ahead)).where("bucket = own")
    best = loads.groupBy("visitor").agg(F.max(F.struct("load", (-F.col("t")).alias("t"))).alias("best"))
    return best.select("visitor", F.col("best.load").alias("peak_requests"), F.timestamp_seconds(-F.col("best.t")).alias("peak_start"))


def related_pages(records: DataFrame, n: int = 10, block_pages: int = 512) -> DataFrame:
    """``page, related_page, position, shared_visitors, similarity``: for each page the ``n`` most similar ones.

    Similarity is the number of visitors that two pages share, divided by that of
    visitors of either; ties go by name.  Pages without a common visitor are not
    related.  ``records`` has ``visitor, url``; repeats change nothing.

    A visitor's pages are dealt into blocks of about ``block_pages``, and every pair of
    blocks is a group of its own: a crawler that saw all pages is spread over many
    tasks, and no group has more than two blocks.  As few page views make many pairs,
    the number of tasks follows from the number of pairs.
    """
    visits = materialize(records.select("visitor", page(F.col("url")).alias("page")).distinct())
    # Numbers in order of the names: the sort is by range, and numbers grow with the partition.
    pages = visits.groupBy("page").agg(F.count(F.lit(1)).alias("visitors")).orderBy("page")
    pages = materialize(pages.withColumn("id", F.monotonically_increasing_id()))
    seen = visits.groupBy("visitor").agg(F.count(F.lit(1)).alias("n_pages"))
    n_pairs = seen.agg(F.sum(F.col("n_pages").cast("double") * (F.col("n_pages") - 1) / 2)).first()[0] or 0
    tasks = int(n_pairs // PAIRS_IN_TASK) + 1
    seen = seen.select("visitor", F.ceil(F.col("n_pages") / block_pages).cast("int").alias("blocks"))
    dealt = (
        visits.join(pages.select("page", "id"), "page")
        .join(seen, "visitor")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("visitor", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "id", "block")
        .repartition(tasks, "visitor", "i", "j")
        .groupBy("visitor", "i", "j")
        .agg(F.collect_list(F.struct("id", "block")).alias("own"))
    )
    later = F.filter("own", lambda x: (x["id"] > F.col("one.id")) & ((F.col("i") == F.col("j")) | (x["block"] != F.col("one.block"))))
    pairs = dealt.select("i", "j", "own", F.explode("own").alias("one")).select(F.col("one.id").alias("a"), F.explode(later).alias("b"))
    shared = pairs.groupBy("a", F.col("b.id").alias("b")).agg(F.count(F.lit(1)).alias("shared_visitors"))
    both = shared.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "shared_visitors")
    size = lambda c: pages.select(F.col("id").alias(c), F.col("visitors").alias(f"{c}_visitors"), F.col("page").alias(f"{c}_page"))
    sized = both.select("p.a", "p.b", "shared_visitors").join(size("a").drop("a_page"), "a").join(size("b").drop("b_page"), "b")
    similarity = F.col("shared_visitors") / (F.col("a_visitors") + F.col("b_visitors") - F.col("shared_visitors"))
    nearest = Window.partitionBy("a").orderBy(F.desc("similarity"), "b")
    top = sized.withColumn("similarity", similarity).withColumn("position", F.row_number().over(nearest)).where(F.col("position") <= n)
    with enough_partitions(records.sparkSession, tasks):
        top = materialize(top.select("a", "b", "position", "shared_visitors", "similarity"))
    top = top.join(size("a"), "a").join(size("b"), "b")
    return top.select(F.col("a_page").alias("page"), F.col("b_page").alias("related_page"), "position", "shared_visitors", "similarity")
