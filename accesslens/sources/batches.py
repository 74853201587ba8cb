"""Tables that grow by batches: Parquet folders partitioned by the number of the write that added the rows.

Nothing in such a table is ever rewritten or removed.  Rows that a later write
replaces stay, and readers choose: :func:`newest` keeps, for every key, the rows
of the last batch that holds it.  As ``batch`` is a partition column, Spark skips
the files of other batches.
"""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.session import is_directory, small_scans


def append_batch(df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> int:
    """Append ``df`` to ``table`` as a new batch; returns its number, larger than those before."""
    batch = time.time_ns() // 1000
    with small_scans(df.sparkSession):
        df.withColumn("batch", F.lit(batch)).write.mode("append").partitionBy("batch", *partition_by).parquet(table)
    return batch


def read_batches(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """All rows of ``table`` with their ``batch``; none if nothing was written yet."""
    full = T.StructType([*schema.fields, T.StructField("batch", T.LongType())])
    if not is_directory(spark, table):
        return spark.createDataFrame([], full)
    return spark.read.schema(full).parquet(table).select(*full.fieldNames())


def newest(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows of each key's last batch, without ``batch``; without keys those of the last batch of all."""
    last = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(last, [*keys, "batch"], "left_semi").drop("batch")
