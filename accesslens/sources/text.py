"""Raw log files as text lines, and the report sink.

Spark's text source decompresses ``.gz`` files by their extension and reads
plain files split into ranges, so plain and gzip files mix freely in one read.
Lines are split on line feeds only: a carriage return or other control
character inside a line stays part of that line.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.session import settings

# Spark looks up every path in a task of its own unless told a smaller number of tasks.
LISTING_TASKS_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("day", T.StringType()),
        T.StructField("daily_rank", T.IntegerType()),
        T.StructField("url", T.StringType()),
        T.StructField("url_count", T.LongType()),
        T.StructField("visitor", T.StringType()),
        T.StructField("visitor_count", T.LongType()),
    ]
)

# CSV options that make a written table read back exactly: quotes doubled and
# no whitespace trimmed.  A null is written as an unquoted empty field and an
# empty string as "".  On reading, the parser reports an unquoted empty field
# as the null marker below (a lone NUL character) and a quoted one as "", so
# only the former becomes null.
_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_CSV_WRITE = {**_CSV_OPTIONS, "nullValue": ""}
_CSV_READ = {**_CSV_OPTIONS, "nullValue": "\u0000", "emptyValue": "", "multiLine": "true"}


def read_log_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``value``: one row per line of the given files or folders, plain or gzip."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(list(paths)).select("value")


def read_log_files(spark: SparkSession, files: dict[int, str]) -> DataFrame:
    """``file_id, value``: one row per line of the given files, each with the number it is listed under.

    Only these files are opened.  Names are taken literally, also if they look like a pattern.
    """
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path  # looked up once, as that is slow
    path = lambda location: hadoop_path(location).toUri().getPath()
    named = [(i, path(location)) for i, location in files.items()]
    listed = sorted({re.sub(r"([\\{}\[\]*?,])", r"\\\1", location) for location in files.values()})
    # The path that Spark reports is a URL: without scheme and host, and decoded, it is the path given.
    shown = F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    with settings(spark, {LISTING_TASKS_CONF: str(4 * spark.sparkContext.defaultParallelism)}):
        text = spark.read.option("lineSep", "\n").text(listed)
    lines = text.select("value", F.url_decode(F.replace(shown, F.lit("+"), F.lit("%2B"))).alias("path"))
    return lines.join(F.broadcast(spark.createDataFrame(named, "file_id bigint, path string")), "path").select("file_id", "value")


def _options(fmt: str, csv: dict[str, str]) -> dict[str, str]:
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unsupported format {fmt!r}; use 'parquet' or 'csv'")
    return csv if fmt == "csv" else {}


def _holds_other_files(spark: SparkSession, path: str) -> bool:
    """Whether a folder has anything but the part files and markers of a written table."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(not f.getPath().getName().startswith(("part-", "_", ".")) for f in fs.listStatus(folder))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write ``df`` to the folder ``path`` as Parquet or CSV with a header, replacing the table that it holds.

    A folder with anything else in it is refused, so a mistaken path loses nothing.
    """
    options = _options(fmt, _CSV_WRITE)
    if _holds_other_files(df.sparkSession, path):
        raise ValueError(f"{path} holds files other than a table's; choose another folder")
    df.write.mode("overwrite").format(fmt).options(**options).save(path)


def read_written_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by :func:`write_table`, with its fixed schema."""
    return spark.read.schema(schema).format(fmt).options(**_options(fmt, _CSV_READ)).load(path)
