"""The end-to-end daily top-N job: raw log files in, report table out.

1. Read plain and gzip files as lines (one row per line, nothing trimmed).
2. Parse every line once; write valid records (partitioned by day) and the
   quarantine of rejected lines with their reason in a single pass.
3. Count, rank and pair from the records table, reading only the three
   columns the report needs, and write the report as Parquet or CSV.

N comes from the argument, else the session setting ``spark.accesslens.topN``,
else 10.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accesslens.operators.parse import RECORD_FIELDS, parse_access_log
from accesslens.plans.ingest import split_outcomes
from accesslens.plans.report import configured_top_n, daily_top_n_report
from accesslens.sources.batches import append_batch
from accesslens.sources.text import REPORT_SCHEMA, read_log_lines, read_written_table, write_table


def run_daily_top_n_job(
    spark: SparkSession,
    inputs: str | Sequence[str] | DataFrame,
    output: str,
    n: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Run the job; returns the written report as read back, in order of day and rank.

    ``inputs`` are files or folders of raw log files, or a DataFrame with their
    lines in a column ``value``.  Of a valid line only the typed fields are kept.
    ``output`` receives ``parsed/`` (records and quarantine, split by an
    ``outcome`` partition), as a new batch of a table that only grows (see
    :mod:`accesslens.sources.batches`), and ``report/``, which is replaced.
    """
    top = configured_top_n(spark, n)
    lines = inputs.select("value") if isinstance(inputs, DataFrame) else read_log_lines(spark, inputs)
    parsed = split_outcomes(parse_access_log(lines))
    fields = [c for c in RECORD_FIELDS if c != "day"]
    table = os.path.join(output, "parsed")
    batch = append_batch(parsed.select(*fields, "value", "reject_reason", "outcome", "day"), table, ("outcome", "day"))
    records = (
        spark.read.schema("url string, visitor string, batch bigint, outcome string, day string")
        .parquet(table)
        .where((F.col("batch") == batch) & (F.col("outcome") == "record"))
    )
    report_path = os.path.join(output, "report")
    write_table(daily_top_n_report(records, top), report_path, fmt)
    return read_written_table(spark, report_path, REPORT_SCHEMA, fmt).orderBy("day", "daily_rank", "url", "visitor")
