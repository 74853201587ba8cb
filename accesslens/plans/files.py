"""Ingesting log files by path, run after run: every run opens its own files and no others.

``files`` lists what has landed: ``file_id``, ``location`` (the file's full path, plain
or gzip) and ``received_at``.  Progress, commits and restarts work as for a table
of lines (:func:`accesslens.plans.ingest.run_next_files`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.operators.parse import RECORD_FIELDS, parse_access_log
from accesslens.plans.ingest import PARSED_SCHEMA, read_ingested, run_next_files, split_outcomes
from accesslens.sources.text import read_log_files

MOST_FILES = 20_000  # in a run of no given size, as the driver lists a run's paths
FILE_SCHEMA = T.StructType([f for f in PARSED_SCHEMA.fields if f.name not in ("line_no", "server_id")])


def ingest_files_run(spark: SparkSession, files: DataFrame, state: str, files_per_run: int | None = None) -> int | None:
    """Read and parse the next files by path as one run; return its number, or None when nothing is left."""

    def parse(batch: DataFrame) -> DataFrame:
        own = {r["file_id"]: r["location"] for r in batch.select("file_id", "location").collect()}  # a run's files
        return split_outcomes(parse_access_log(read_log_files(spark, own))).select(*FILE_SCHEMA.fieldNames())

    return run_next_files(spark, files, state, files_per_run, parse, MOST_FILES)


def ingest_files(
    spark: SparkSession, files: DataFrame, state: str, files_per_run: int | None = None, max_runs: int | None = None
) -> int:
    """Ingest runs of files until all are in (or ``max_runs``); return the runs done."""
    done = 0
    while (max_runs is None or done < max_runs) and ingest_files_run(spark, files, state, files_per_run) is not None:
        done += 1
    return done


def file_records(spark: SparkSession, state: str) -> DataFrame:
    """``file_id`` and the record fields of all valid lines ingested so far."""
    return read_ingested(spark, state, FILE_SCHEMA).where(F.col("outcome") == "record").select("file_id", *RECORD_FIELDS)


def file_quarantine(spark: SparkSession, state: str) -> DataFrame:
    """``file_id, value, reject_reason`` of all rejected lines ingested so far."""
    return read_ingested(spark, state, FILE_SCHEMA).where(F.col("outcome") == "rejected").select("file_id", "value", "reject_reason")
