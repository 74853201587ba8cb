"""Mix overlapping sources to target weights by minimum-cost flow.

Documents are summed up by the set of sources they belong to.  On that small
table words flow from the sets to the sources' quotas; each further repetition
of a set costs more than the one before, so the flow repeats as little as the
quotas allow.  What a set sends out is then drawn from its documents in an order
given by a seed.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import materialize

DRAW_ROWS = 10_000


def water_fill(sizes: list[int], weights: list[float], total: float, max_repeats: float) -> list[float]:
    """Share ``total`` by weight; what exceeds ``max_repeats`` times a size is shared anew among the others."""
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    while open_ and total > 0:
        weight = sum(weights[i] for i in open_)
        full = {i for i in open_ if total * weights[i] / weight >= max_repeats * sizes[i]}
        if not full:
            for i in open_:
                targets[i] = total * weights[i] / weight
            break
        for i in full:
            targets[i] = float(max_repeats * sizes[i])
            total -= targets[i]
        open_ -= full
    return targets


def route_words(groups: list[tuple[frozenset, int]], quotas: dict, max_repeats: int) -> list[int]:
    """Words that each group sends, by minimum-cost flow.

    ``groups`` are (sources, size); the k-th time that a group is used costs k
    per word.  Successive cheapest paths fill the quotas as far as the groups
    allow.  The work depends on the numbers of groups and sources only.
    """
    heads: list[int] = []
    room: list[int] = []
    costs: list[int] = []
    nodes: dict = {}
    out: list[list[int]] = []

    def node(x) -> int:
        if x not in nodes:
            nodes[x] = len(out)
            out.append([])
        return nodes[x]

    def arc(a, b, capacity: int, cost: int) -> None:
        for x, y, c, k in ((node(a), node(b), capacity, cost), (node(b), node(a), 0, -cost)):
            out[x].append(len(heads))
            heads.append(y)
            room.append(c)
            costs.append(k)

    start, end = node("start"), node("end")
    for i, (members, size) in enumerate(groups):
        for k in range(max_repeats):
            arc("start", ("group", i), size, k + 1)
        for s in members:
            arc(("group", i), ("source", s), size * max_repeats, 0)
    for s, quota in quotas.items():
        arc(("source", s), "end", round(quota), 0)
    while True:
        best, came, queue, waiting = {start: 0}, {}, deque([start]), {start}
        while queue:
            x = queue.popleft()
            waiting.discard(x)
            for e in out[x]:
                y, d = heads[e], best[x] + costs[e]
                if room[e] > 0 and d < best.get(y, float("inf")):
                    best[y], came[y] = d, e
                    if y not in waiting:
                        waiting.add(y)
                        queue.append(y)
        if end not in best:
            break
        path, x = [], end
        while x != start:
            path.append(came[x])
            x = heads[came[x] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    sent = [0] * len(groups)
    for i in range(len(groups)):
        if ("group", i) in nodes:
            sent[i] = sum(room[e] for e in out[nodes["group", i]] if heads[e] == start)
    return sent


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    size_col: str = "size",
    sources_col: str = "sources",
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
    row_col: str | None = None,
) -> DataFrame:
    """How often each document is taken so that every source meets its target.

    ``sources_col`` is an array with the sources that the document belongs to
    (a null entry is a source of its own); ``size_col`` its words.  Sources, by
    code point with null last, take ``weights`` in turn and share
    ``total_share`` of all words, none above ``max_repeats`` times its own.
    Columns: ``id_col``, ``size``, ``sources``, ``group_size`` (words of the documents
    with the same sources), ``target`` (of the first source), ``copies`` and
    ``taken`` (words, repeats counted).  The same seed gives the same mix.  An
    empty table gives an empty result; documents of size 0 take no part.
    The sets of sources, not documents, are summed up on the driver, so there should be
    thousands of them at most: give topics or sites' kinds as sources, not host names.
    Identifiers may repeat or be null, as every row is taken on its own;
    ``row_col``, a number that no two rows share, is passed on to the result.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = materialize(docs.select(_entry(id_col, F.col(size_col), F.col(sources_col), row, seed).alias("e")).select("e.*"))
    plan = _draw(rows, weights, total_share, max_repeats)
    return (
        rows.join(F.broadcast(plan), "sources")  # one row per set
        .withColumn("copies", _copies())
        .select(
            F.col("id").alias(id_col),
            "size",
            "sources",
            "group_size",
            "target",
            "copies",
            (F.col("copies") * F.col("size")).alias("taken"),
            *([F.col("row").alias(row_col)] if row_col else []),
        )
    )


def _entry(id_col: str, size: Column, sources: Column, row: Column, seed: int) -> Column:
    """What the draw knows of a document: ``id``, ``size``, ``sources``, ``draw`` and ``row``."""
    return F.struct(
        F.col(id_col).alias("id"),
        F.coalesce(size, F.lit(0)).cast("bigint").alias("size"),
        F.array_sort(F.array_distinct(sources)).alias("sources"),
        F.xxhash64(F.lit(seed), id_col).alias("draw"),
        row.alias("row"),
    )


def _place(entry: str = "", plan: str = "") -> Column:
    """A document's place in the order in which its group is drawn; the arguments are prefixes of column names."""
    bucket = F.pmod(F.col(f"{entry}draw"), F.col(f"{plan}buckets")).alias("bucket")
    return F.struct(bucket, *[F.col(entry + c).alias(c) for c in ("draw", "id", "size", "row")])


def _copies(entry: str = "", plan: str = "") -> Column:
    """How often a document is taken, by the row of ``_draw`` for its sources."""
    drawn = F.coalesce(_place(entry, plan) <= F.col(f"{plan}upto"), F.lit(False))
    last = F.coalesce(F.col(f"{entry}row") == F.col(f"{plan}last_row"), F.lit(False))
    return F.when(F.col(f"{entry}size") > 0, F.col(f"{plan}whole") + (drawn | last).cast("bigint")).otherwise(F.lit(0))


def _draw(rows: DataFrame, weights: tuple[float, ...], total_share: float, max_repeats: int) -> DataFrame:
    """What each set of sources gives to the mix, one row per set.

    Columns: ``sources``, ``group_size``, ``target``, ``buckets``, ``whole`` (copies of every document),
    ``upto`` (the place of the last document drawn once more, null if none is) and ``last_row`` (one more document).
    So documents can be told their copies where they are.
    """
    spark = rows.sparkSession
    groups = rows.groupBy("sources").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()
    groups.sort(key=lambda g: [(s is None, s or "") for s in g["sources"]])
    members = [frozenset(g["sources"]) for g in groups]
    names = sorted({s for m in members for s in m}, key=lambda s: (s is None, s or ""))
    sizes = [sum(g["size"] for g, m in zip(groups, members) if s in m) for s in names]
    total = total_share * sum(g["size"] for g in groups)
    quotas = dict(zip(names, water_fill(sizes, [weights[i % len(weights)] for i in range(len(names))], total, max_repeats)))
    sent = route_words([(m, g["size"]) for m, g in zip(members, groups)], quotas, max_repeats)
    buckets = max(1, sum(g["n"] for g in groups) // DRAW_ROWS)
    plan = spark.createDataFrame(
        [
            (
                i,
                g["sources"],
                g["size"],
                float(quotas[g["sources"][0]]) if g["sources"] else 0.0,
                sent[i] // g["size"] if g["size"] else 0,
                sent[i] % g["size"] if g["size"] else 0,
                buckets,
            )
            for i, g in enumerate(groups)
        ],
        "g int, sources array<string>, group_size bigint, target double, whole bigint, more bigint, buckets bigint",
    )
    # The rest of a group is drawn in the order (bucket, draw): buckets are summed up first, so no task sorts a group.
    drawn = rows.join(F.broadcast(plan), "sources").withColumn("bucket", F.pmod("draw", "buckets"))  # one row per set
    before = Window.partitionBy("g").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        drawn.groupBy("g", "bucket")
        .agg(F.sum("size").alias("words"))
        .select("g", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    )
    within = Window.partitionBy("g", "bucket").orderBy("draw", "id", "size", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = drawn.join(sums, ["g", "bucket"]).withColumn("upto", F.col("before") + F.sum("size").over(within))
    placed = placed.select("g", "size", "more", "draw", "row", _place().alias("place"), (F.col("upto") <= F.col("more")).alias("extra"))
    placed = materialize(placed)
    # One more document, the one nearest in size, closes what is left of the quota.
    gap = placed.groupBy("g").agg(
        (F.first("more") - F.coalesce(F.sum(F.when(F.col("extra"), F.col("size"))), F.lit(0))).alias("gap"),
        F.max(F.when(F.col("extra"), F.col("place"))).alias("upto"),
    )
    gap = materialize(gap)
    last = (
        placed.where("NOT extra AND size > 0")
        .join(F.broadcast(gap.select("g", "gap")), "g")  # one row per set
        .groupBy("g", "gap")
        .agg(F.min(F.struct(F.abs(F.col("size") - F.col("gap")).alias("off"), "draw", "row")).alias("best"))
        .select("g", F.when(F.col("best.off") < F.col("gap"), F.col("best.row")).alias("last_row"))
    )
    plan = plan.select("g", "sources", "group_size", "target", "whole", "buckets")
    return materialize(plan.join(gap.select("g", "upto"), "g", "left").join(last, "g", "left").drop("g"))


def repeat_documents(
    docs: DataFrame,
    size: Column,
    sources: Column,
    id_col: str = "doc_id",
    weights: tuple[float, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with each row as many times as ``mix_sources`` takes it; rows that it leaves out are gone.

    ``size`` and ``sources`` are expressions over ``docs``.  Rows are told apart by a
    number that is written with them, so identifiers may repeat or be null.  Only what the
    draw needs is shuffled: texts stay where they are and are repeated there.
    """
    rows = materialize(docs.withColumn("__entry", _entry(id_col, size, sources, F.monotonically_increasing_id(), seed)))
    plan = _draw(rows.select("__entry.*"), weights, total_share, max_repeats)
    plan = plan.select(F.col("sources").alias("__sources"), F.struct(*plan.columns).alias("__plan"))
    planned = rows.join(F.broadcast(plan), F.col("__entry.sources") == F.col("__sources"))  # one row per set
    return planned.withColumn("__copy", F.explode(F.array_repeat(F.lit(1), _copies("__entry.", "__plan.").cast("int")))).select(docs.columns)
