"""Counting, ranking with ties, pairing of two rankings and top-N cuts.

Ranks follow SQL ``rank()``: 1 plus the number of rows of the same group with
a strictly larger value, so ties share a rank and leave gaps.

Scale notes
-----------
* A rank is computed from a table of *levels*: one row per (group, value)
  with the number of keys at that value.  For request counts a group of N
  requests has at most sqrt(2N) distinct count values, so the per-group
  running sum that turns levels into ranks touches a small table.  The keys
  themselves are never sorted inside one task, however many share a day.
* A top-N cut keeps only levels whose dense rank is at most N (Spark plans a
  ``WindowGroupLimit`` for that), then joins those few levels back to the
  keys; the join's build side holds at most N rows per group, so the runtime
  (AQE) turns it into a broadcast after measuring it.
* Pairing two rankings on (day, rank) multiplies tie groups: a URLs and b
  visitors at one rank give a*b rows.  Groups are split into hash blocks of
  at most ``block_rows`` keys per side, and each block pair is its own join
  key, so a huge tie group is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import materialize

LEVEL_KEYS = "__keys_at_level"


def count_by_day(records: DataFrame, key: str = "url", day: str = "day") -> DataFrame:
    """Valid rows per (day, key value); repeats counted, values compared exactly."""
    if key == day:
        raise ValueError("key must differ from the day column")
    return records.groupBy(day, key).agg(F.count(F.lit(1)).alias("count"))


def _levels(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    return df.groupBy(*group, value).agg(F.count(F.lit(1)).alias(LEVEL_KEYS))


def _ranked_levels(levels: DataFrame, group: Sequence[str], value: str, rank_col: str) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(F.col(value).desc()) if group else Window.orderBy(
        F.col(value).desc()
    )
    above = F.sum(LEVEL_KEYS).over(w.rowsBetween(Window.unboundedPreceding, -1))
    return levels.withColumn(rank_col, (F.coalesce(above, F.lit(0)) + 1).cast("int"))


def rank_levels(
    df: DataFrame, group: Sequence[str], value: str, rank_col: str = "daily_rank", n: int | None = None
) -> DataFrame:
    """Ranked levels of ``df``: ``*group, value, rank_col, __keys_at_level``, materialised.

    One row per distinct (group, value): its rank and how many rows share it.
    With ``n`` only levels ranked at most ``n`` are kept (``n <= 0`` keeps none).
    The result is small (see the module notes) and is written once, so the
    join back to the keys and any use of the tie-group sizes read it cheaply.
    """
    return materialize(ranked_levels_plan(df, group, value, rank_col, n))


def ranked_levels_plan(
    df: DataFrame, group: Sequence[str], value: str, rank_col: str = "daily_rank", n: int | None = None
) -> DataFrame:
    """The lazy plan behind :func:`rank_levels` (nothing is computed)."""
    group = list(group)
    levels = _levels(df, group, value)
    if n is not None:
        # Ranks are at least dense ranks, so levels ranked <= n lie within the top-n values.
        wd = (Window.partitionBy(*group) if group else Window.partitionBy()).orderBy(F.col(value).desc())
        levels = levels.withColumn("__dense", F.dense_rank().over(wd)).where(F.col("__dense") <= max(int(n), 0))
        levels = levels.drop("__dense")
    ranked = _ranked_levels(levels, group, value, rank_col)
    if n is not None:
        ranked = ranked.where(F.col(rank_col) <= int(n))
    return ranked


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    value: str,
    rank_col: str = "daily_rank",
    n: int | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Add ``rank_col``: 1 + number of rows in the same ``group`` with a larger ``value``.

    With ``n`` the result keeps only rows whose rank is at most ``n`` (all ties
    at the cut kept; ``n <= 0`` keeps nothing).  ``group`` may be empty for a
    rank over the whole table.  ``value`` must not be null.

    ``df`` is materialised once (see :func:`accesslens.session.materialize`)
    because both the levels and the final join read it; pass
    ``materialized=True`` when the caller already did so.
    """
    if not materialized:
        df = materialize(df)
    ranked = rank_levels(df, group, value, rank_col, n).drop(LEVEL_KEYS)
    return df.join(ranked, on=[*group, value], how="inner")


def rank_by_day(
    records: DataFrame, key: str, n: int | None = None, day: str = "day"
) -> DataFrame:
    """``day, key, count, daily_rank``: each day's keys ranked by request count."""
    counts = count_by_day(records, key, day)
    ranked = rank_within(counts, [day], "count", "daily_rank", n)
    return ranked.select(day, key, "count", "daily_rank")


def pair_long(
    long: DataFrame, left_key: str, right_key: str, block_rows: int = 2048, sizes: DataFrame | None = None
) -> DataFrame:
    """Pair the two sides of a long table on (day, daily_rank).

    ``long`` has ``day, daily_rank, __is_left`` and two struct columns: ``__left``
    (key and count of a left row, null on right rows) and ``__right``.  Rows of
    one (day, rank) are spread over hash blocks of at most about ``block_rows``
    keys per side; a left row is sent to every right block and the reverse, so
    each pair meets in exactly one (block, block) group.  Every group holds a
    bounded number of rows, and its pairs are produced by two ``explode`` calls.

    ``sizes`` (``day, daily_rank, __na, __nb``: left and right rows per rank)
    may be given when the caller already knows them; otherwise ``long`` is
    materialised and counted.
    """
    on = ["day", "daily_rank"]
    is_left = F.col("__is_left")
    if sizes is None:
        long = materialize(long)
        sizes = long.groupBy(*on).agg(F.count_if(is_left).alias("__na"), F.count_if(~is_left).alias("__nb"))
    sizes = (
        sizes.select(*on, "__na", "__nb")
        .withColumn("__sa", F.greatest(F.lit(1), F.ceil(F.col("__na") / block_rows)).cast("int"))
        .withColumn("__sb", F.greatest(F.lit(1), F.ceil(F.col("__nb") / block_rows)).cast("int"))
    )
    spread = long.join(sizes, on=on, how="inner").select(
        *on, "__is_left", "__left", "__right", "__na", "__nb", "__sa", "__sb",
        F.explode(
            F.sequence(F.lit(0), F.when(is_left, F.col("__sb")).otherwise(F.col("__sa")) - 1)
        ).alias("__copy"),
    )
    blocked = spread.select(
        *on, "__left", "__right", "__na", "__nb",
        F.when(is_left, F.pmod(F.xxhash64("__left"), F.col("__sa"))).otherwise(F.col("__copy")).alias("__ba"),
        F.when(is_left, F.col("__copy")).otherwise(F.pmod(F.xxhash64("__right"), F.col("__sb"))).alias("__bb"),
    )
    groups = blocked.groupBy(*on, "__ba", "__bb").agg(
        F.collect_list("__left").alias("__ls"),
        F.collect_list("__right").alias("__rs"),
        F.first("__na").alias("__na"),
        F.first("__nb").alias("__nb"),
    )
    left_type = long.schema["__left"].dataType.simpleString()
    right_type = long.schema["__right"].dataType.simpleString()
    no_left = F.array(F.lit(None).cast(left_type))
    no_right = F.array(F.lit(None).cast(right_type))
    step = groups.select(
        *on, "__rs", "__nb",
        F.explode(F.when(F.col("__na") > 0, F.col("__ls")).otherwise(no_left)).alias("__l"),
    )
    pairs = step.select(
        *on, "__l",
        F.explode(F.when(F.col("__nb") > 0, F.col("__rs")).otherwise(no_right)).alias("__r"),
    )
    return pairs.select(
        *on,
        F.col("__l")[left_key].alias(left_key),
        F.col("__l")[f"{left_key}_count"].alias(f"{left_key}_count"),
        F.col("__r")[right_key].alias(right_key),
        F.col("__r")[f"{right_key}_count"].alias(f"{right_key}_count"),
    )


def _check_names(left_key: str, right_key: str) -> None:
    names = [left_key, f"{left_key}_count", right_key, f"{right_key}_count"]
    if len({*names, "day", "daily_rank"}) != 6:
        raise ValueError(f"colliding column names: {names}")


def join_rankings(
    left: DataFrame,
    right: DataFrame,
    left_key: str = "url",
    right_key: str = "visitor",
    block_rows: int = 2048,
) -> DataFrame:
    """Pair two daily rankings on (day, daily_rank), keeping unmatched ranks of either side.

    Inputs have columns ``day, <key>, count, daily_rank``.  Output columns are
    ``day, daily_rank, <left_key>, <left_key>_count, <right_key>, <right_key>_count``;
    count types follow the inputs.  With a keys on the left and b on the right
    at one (day, rank) the result holds a*b rows, or a (b) rows with nulls on
    the empty side.  A URL and a visitor share a row only because they share a rank.
    """
    _check_names(left_key, right_key)
    left_struct = F.struct(F.col(left_key), F.col("count").alias(f"{left_key}_count"))
    right_struct = F.struct(F.col(right_key), F.col("count").alias(f"{right_key}_count"))
    left_type = left.select(left_struct.alias("s")).schema["s"].dataType.simpleString()
    right_type = right.select(right_struct.alias("s")).schema["s"].dataType.simpleString()
    a = left.select(
        "day", "daily_rank", F.lit(True).alias("__is_left"),
        left_struct.alias("__left"), F.lit(None).cast(right_type).alias("__right"),
    )
    b = right.select(
        "day", "daily_rank", F.lit(False).alias("__is_left"),
        F.lit(None).cast(left_type).alias("__left"), right_struct.alias("__right"),
    )
    return pair_long(a.unionByName(b), left_key, right_key, block_rows)


def top_n(paired: DataFrame, n: int = 10, order_keys: Sequence[str] = ()) -> DataFrame:
    """Rows with ``daily_rank <= n``, ordered by day then rank (then ``order_keys``)."""
    return paired.where(F.col("daily_rank") <= F.lit(int(n))).orderBy(
        "day", "daily_rank", *[F.col(k).asc_nulls_last() for k in order_keys]
    )


def top_n_sql(spark, view: str, key_a: str, key_b: str, n: int = 10) -> DataFrame:
    """The top-N cut as SQL over a registered view, with bound names and parameters.

    The view holds paired rankings (see :func:`join_rankings`).  Column and
    view names are passed through ``IDENTIFIER`` and ``n`` as a named
    parameter.  Column names are quoted here, so names with spaces, dots or
    back-quotes work; the view name is taken as written (it may be qualified).
    """
    _check_names(key_a, key_b)
    names = [key_a, f"{key_a}_count", key_b, f"{key_b}_count"]
    text = (
        "SELECT day, daily_rank, "
        "IDENTIFIER(:a) , IDENTIFIER(:ac), IDENTIFIER(:b), IDENTIFIER(:bc) "
        "FROM IDENTIFIER(:view) WHERE daily_rank <= :n ORDER BY day, daily_rank"
    )
    quoted = ["`" + name.replace("`", "``") + "`" for name in names]
    args = {"a": quoted[0], "ac": quoted[1], "b": quoted[2], "bc": quoted[3], "view": view, "n": int(n)}
    return spark.sql(text, args=args)

