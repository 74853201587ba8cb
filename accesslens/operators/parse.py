"""Parsing raw access log lines into typed records, and the views built on it.

Every function takes a DataFrame with a string column of raw lines (``value``
by default) and returns a DataFrame; any other input columns (``file_id``,
``line_no``, ...) pass through unchanged.  Parsing is a narrow transformation:
no shuffle, one regex match per line, whole-stage generated code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.functions.grammar import final_columns, group_columns, line_parts, typed_columns

RECORD_FIELDS = (
    "visitor",
    "client_identity",
    "remote_user",
    "date_time_str",
    "day",
    "method",
    "url",
    "status_code",
    "bytes_sent",
)

# Helper columns kept by :func:`parse_lines` for time-of-day and instant work.
STAMP_FIELDS = ("epoch_day", "second_of_day", "offset_seconds", "tail", "bytes_ok", "matched")

_PARTS = "__line_parts"
_RECORD = "__record"


def parse_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """All parsed fields, stamp helpers, the raw line and ``reject_reason``.

    The regex result is produced by a generator (``explode`` of a one-element
    array).  Catalyst cannot push filters below a generator, so a later
    ``where`` on any field reuses the single match instead of repeating it;
    a second generator does the same for the typed fields.
    """
    keep = [F.col(c) for c in df.columns if c != value]
    names = [c for c in df.columns if c != value]
    stage0 = df.select(*keep, F.col(value).alias("value"),
                       F.explode(F.array(line_parts(F.col(value)))).alias(_PARTS))
    groups = group_columns(F.col(_PARTS))
    stage1 = stage0.select(*names, "value", *[c.alias(n) for n, c in groups.items()])
    typed = typed_columns()
    stage2 = stage1.select(
        *names, "value", "matched", "visitor", "client_identity", "remote_user",
        "date_time_str", "method", "url", "tail", *[c.alias(n) for n, c in typed.items()],
    )
    final = final_columns()
    fields = [
        F.col("visitor"), F.col("client_identity"), F.col("remote_user"), F.col("date_time_str"),
        final["day"].alias("day"),
        F.col("method"), F.col("url"), F.col("status_code"), F.col("bytes_sent"),
        F.col("epoch_day"), F.col("second_of_day"), F.col("offset_seconds"), F.col("tail"),
        final["bytes_ok"].alias("bytes_ok"),
        F.col("matched"),
        final["reject_reason"].alias("reject_reason"),
    ]
    # A second generator: later filters on any field read the finished struct
    # instead of re-deriving the day and reason from the regex groups.
    stage3 = stage2.select(*names, "value", F.explode(F.array(F.struct(*fields))).alias(_RECORD))
    out = [*RECORD_FIELDS, *STAMP_FIELDS]
    return stage3.select(
        *names,
        *[F.col(f"{_RECORD}.{name}").alias(name) for name in out],
        "value",
        F.col(f"{_RECORD}.reject_reason").alias("reject_reason"),
    )


def _keys(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c in ("file_id", "line_no")]


def parse_access_log(df: DataFrame, value: str = "value") -> DataFrame:
    """Every line with the nine record fields (null when rejected), the line and ``reject_reason``."""
    parsed = parse_lines(df, value)
    extra = [c for c in df.columns if c not in (value, "file_id", "line_no")]
    valid = F.col("reject_reason").isNull()
    fields = [F.when(valid, F.col(name)).alias(name) for name in RECORD_FIELDS]
    return parsed.select(*_keys(df), *extra, *fields, "value", "reject_reason")


def valid_records(df: DataFrame, value: str = "value") -> DataFrame:
    """Only the lines that parse, with the nine record fields; repeats are kept."""
    parsed = parse_lines(df, value)
    extra = [c for c in df.columns if c not in (value, "file_id", "line_no")]
    return parsed.where(F.col("reject_reason").isNull()).select(*_keys(df), *extra, *RECORD_FIELDS)


def valid_records_with_stamp(df: DataFrame, value: str = "value") -> DataFrame:
    """Valid records plus stamp helpers.

    Adds ``epoch_day`` (day number of ``day``), ``hour`` (0-23 of the written
    time, after roll-over), ``instant`` (the UTC timestamp: written date and
    time minus the offset) and ``tail`` (text after the bytes token).
    """
    parsed = parse_lines(df, value)
    extra = [c for c in df.columns if c not in (value, "file_id", "line_no")]
    instant = F.timestamp_seconds(
        F.col("epoch_day") * 86400 + F.col("second_of_day") - F.col("offset_seconds")
    )
    return parsed.where(F.col("reject_reason").isNull()).select(
        *_keys(df),
        *extra,
        *RECORD_FIELDS,
        "epoch_day",
        F.floor(F.col("second_of_day") / 3600).cast("int").alias("hour"),
        instant.alias("instant"),
        "tail",
    )


def rejected_lines(df: DataFrame, value: str = "value") -> DataFrame:
    """Lines the grammar, the stamp or the bytes token reject, with the line and the reason.

    Reasons are tested in order: ``no_match``, ``bad_timestamp``, ``bad_bytes``.
    Rejected plus valid rows always equal the input rows.
    """
    parsed = parse_lines(df, value)
    extra = [c for c in df.columns if c not in (value, "file_id", "line_no")]
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        *_keys(df), *extra, "value", "reject_reason"
    )


def request_parts(df: DataFrame, value: str = "value") -> DataFrame:
    """Method and URL of each valid line's request; the optional protocol is dropped."""
    return valid_records(df, value).select(*_keys(df), "method", "url")


def log_day(df: DataFrame, value: str = "value") -> DataFrame:
    """Stamp text and derived day of every line that passes the grammar.

    ``day`` is null when the stamp gives no date (unknown month, too many digits).
    """
    parsed = parse_lines(df, value)
    return parsed.where(F.col("matched")).select(*_keys(df), "date_time_str", "day")


def status_and_bytes(df: DataFrame, value: str = "value") -> DataFrame:
    """Status code and response size of every line that passes the grammar.

    ``-`` counts as zero bytes; any token that is not a signed 64-bit integer
    gives a null ``bytes_sent`` and ``bytes_ok`` false.
    """
    parsed = parse_lines(df, value)
    return parsed.where(F.col("matched")).select(
        *_keys(df), "status_code", "bytes_sent", "bytes_ok"
    )


def preview_records(df: DataFrame, k: int = 5, value: str = "value") -> DataFrame:
    """A quick look: at most ``k`` valid records, whichever are found first."""
    return valid_records(df, value).limit(max(int(k), 0))
