"""Readers for the log estate's tables.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``:
``access_lines`` (raw lines with ``file_id`` and ``line_no``), ``log_files``
(the delivery manifest), ``servers`` and ``visitor_labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from accesslens.session import spread_scan


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``file_id, line_no, value``: every delivered line, repeats included.

    ``spark.accesslens.scanPartitions`` spreads a table stored as few row groups.
    """
    lines = read_table(spark, tables_dir, "access_lines").select("file_id", "line_no", "value")
    return spread_scan(lines)


def log_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivery manifest: one row per delivered file."""
    return read_table(spark, tables_dir, "log_files")


def servers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The servers that write logs, with their UTC offset and log format."""
    return read_table(spark, tables_dir, "servers")


def visitor_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawler labels given to visitors over time."""
    return read_table(spark, tables_dir, "visitor_labels")
