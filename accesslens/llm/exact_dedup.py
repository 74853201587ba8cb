"""Exact duplicates by content sort.

Texts are compared without their white space.  Sampled splitters deal the
normalised texts over range partitions, an external sort puts equal ones next
to each other, and a window over neighbours with fully equal content finds the
copy that stays.  The sort key holds a digest after the leading bytes, so the
driver only ever samples short keys, and a hashed slice of the identifier after
that, so that a text that makes up a third of all rows is spread over many
partitions.  The few rows that sum up those slices are merged by digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import materialize

HEAD_CHARS = 32
SLICES = 4096


def without_white_space(text):
    """``text`` (null: empty) without space, tab, line feed, vertical tab, form feed and carriage return."""
    out = F.coalesce(text, F.lit(""))
    for char in " \t\n\x0b\x0c\r":
        out = F.replace(out, F.lit(char), F.lit(""))
    return out


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: which copy of its text stays.

    Columns: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text).  Of equal texts the one with the
    most characters before normalising stays, then the smallest identifier.
    Null and blank texts are equal to the empty text.  If the same identifier
    and text come in several rows, exactly one of them is kept.  Other columns
    are ignored; an empty table gives an empty result.
    """
    content = without_white_space(F.col(text_col))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("chars"),
        content.alias("content"),
    ).select(
        "*",
        F.substring("content", 1, HEAD_CHARS).alias("head"),
        F.sha2("content", 256).alias("digest"),
        F.pmod(F.xxhash64("id"), F.lit(SLICES)).alias("slice"),
    )
    equal = Window.partitionBy("head", "digest", "slice", "content").orderBy(F.desc("chars"), F.asc_nulls_last("id"))
    sorted_rows = rows.repartitionByRange("head", "digest", "slice").select(
        "id",
        "digest",
        "chars",
        F.row_number().over(equal).alias("place"),
        F.count(F.lit(1)).over(equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("n"),
    )
    sorted_rows = materialize(sorted_rows)
    groups = (
        sorted_rows.where("place = 1")
        .groupBy("digest")
        .agg(
            F.min(F.struct((-F.col("chars")).alias("c"), F.col("id").isNull().alias("u"), F.col("id"))).alias("best"),
            F.sum("n").alias("group_size"),
        )
    )
    return sorted_rows.join(groups, "digest").select(
        F.col("id").alias(id_col),
        F.col("best.id").alias("keep_id"),
        "group_size",
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("best.id"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with exactly one row of each group of equal texts, the one that ``exact_duplicates`` keeps.

    Identifiers may repeat or be null: rows are told apart by a number, ``__row``,
    that is written with them.
    """
    rows = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    key = F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), F.col("__row").alias("row"))
    dropped = exact_duplicates(rows.select(key.alias("key"), text_col), "key", text_col).where("NOT kept")
    # As a table its size is known: Spark sends it to the texts if it is small, and shuffles them only if not.
    dropped = materialize(dropped.select(F.col("key.row").alias("__row")))
    return rows.join(dropped, "__row", "left_anti").select(docs.columns)
