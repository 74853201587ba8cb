"""Column expressions for the Common Log Format line grammar.

A line is matched once by a single Java regular expression (Spark's regex
engine).  The match rewrites the line into its fields joined by a line feed,
which ``split`` turns into an array; all typed fields are then derived from
that array with cheap built-in expressions.  Everything stays inside Spark's
generated code: no Python runs per row.

Grammar of a valid line, read from its first character::

    host SP ident SP user SP [stamp WS offset] SP "METHOD WS target" SP status SP bytes (WS anything)?

* host, ident, user and bytes are maximal runs of non-whitespace;
* stamp is letters, digits, ``_``, ``:`` or ``/``; offset is a sign and 4 digits;
* METHOD is exactly GET, HEAD or POST; status is exactly three digits;
* the URL is the shortest non-empty start of the target after which at most one
  whitespace character, an optional protocol ``HTTP/[01|].[0-2]`` and the
  closing quote follow.

Whitespace means Java's ``\\s``: space, tab, line feed, vertical tab, form feed
and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The stamp is captured whole (group 4).  Its first alternative also splits a
# well-formed ``dd/Mon/yyyy:HH:mm:ss`` prefix into groups 5-10; when that fails
# the second alternative still accepts the stamp, and the day becomes null.
# Digit runs are read whole, however long.
# The bytes token is either a signed digit run (group 15) or anything else (16);
# group 17 is the rest of the line (the referer and agent of the combined format).
LINE_PATTERN = (
    r"(?s)^(\S+) (\S+) (\S+) "
    r"\[((\d++)/([A-Za-z]+)/(\d++):(\d++):(\d++):(\d++)[\w:/]*|[\w:/]+)"
    r"\s([+\-]\d{4})\] "
    r"\"(GET|HEAD|POST)\s(.+?)\s?(?:HTTP/[01|]\.[0-2])?\" "
    r"(\d{3}) (?:([+\-]?\d+)(?!\S)|(\S+))(.*)"
)

GROUPS = (
    "visitor",
    "client_identity",
    "remote_user",
    "date_time_str",
    "stamp_day",
    "stamp_month",
    "stamp_year",
    "stamp_hour",
    "stamp_minute",
    "stamp_second",
    "utc_offset",
    "method",
    "url",
    "status",
    "bytes_digits",
    "bytes_other",
    "tail",
)

_SEPARATOR = "\n"
_REPLACEMENT = _SEPARATOR.join(f"${i}" for i in range(1, len(GROUPS) + 1))

# English month names, abbreviated and full, matched case-insensitively.
MONTH_NUMBERS = {
    "jan": 1, "feb": 2, "mar": 3, "apr": 4, "may": 5, "jun": 6,
    "jul": 7, "aug": 8, "sep": 9, "oct": 10, "nov": 11, "dec": 12,
    "january": 1, "february": 2, "march": 3, "april": 4, "june": 6,
    "july": 7, "august": 8, "september": 9, "october": 10,
    "november": 11, "december": 12,
}

#: The day number of 9999-12-31.  Later days, and fields past 32 bits, give no date.
LAST_EPOCH_DAY = 2932896

REJECT_NO_MATCH = "no_match"
REJECT_BAD_TIMESTAMP = "bad_timestamp"
REJECT_BAD_BYTES = "bad_bytes"


def line_parts(line: Column) -> Column:
    """Array of the regex groups of ``line``; a single element when it does not match.

    The fast path matches once with ``regexp_replace`` and splits on a line
    feed.  A line that itself holds a line feed (never the case for text read
    line by line, possible for values from a table) takes a slower path that
    extracts each group on its own, so such lines are still parsed exactly.
    """
    fast = F.split(F.regexp_replace(line, LINE_PATTERN, _REPLACEMENT), _SEPARATOR, -1)
    first = F.regexp_extract(line, LINE_PATTERN, 1)
    slow = F.when(
        first != "",
        F.array(*[F.regexp_extract(line, LINE_PATTERN, i) for i in range(1, len(GROUPS) + 1)]),
    ).otherwise(F.array(line))
    return F.when(F.instr(line, _SEPARATOR) > 0, slow).otherwise(fast)


def day_string(epoch_day: Column) -> Column:
    """``yyyyMMdd`` text of a day number (days since 1970-01-01, up to the year 9999), year zero-padded to 4 digits.

    Works on a ``DATE`` built from the number, so the session time zone never matters.
    """
    date = F.date_from_unix_date(epoch_day.cast("int"))
    return F.concat(
        F.lpad(F.year(date).cast("string"), 4, "0"),
        F.lpad(F.month(date).cast("string"), 2, "0"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
    )


def _month_map() -> Column:
    pairs = []
    for name, number in MONTH_NUMBERS.items():
        pairs += [F.lit(name), F.lit(number)]
    return F.create_map(*pairs)


# The derivation runs in three projection stages.  Each stage refers to the
# previous one's columns by name, so no expression tree is copied into its
# consumers and the generated code stays small.


def group_columns(parts: Column) -> dict[str, Column]:
    """Stage 1: ``matched`` and every regex group as text (null when not matched)."""
    matched = F.size(parts) == len(GROUPS)
    out = {"matched": matched}
    for i, name in enumerate(GROUPS):
        out[name] = F.when(matched, F.element_at(parts, i + 1))
    return out


def typed_columns() -> dict[str, Column]:
    """Stage 2: numbers taken from the stage-1 text columns."""
    col = F.col
    month = F.try_element_at(_month_map(), F.lower(col("stamp_month")))
    number = lambda name: col(name).try_cast("int").cast("bigint")
    raw_seconds = number("stamp_hour") * 3600 + number("stamp_minute") * 60 + number("stamp_second")
    year = F.when(number("stamp_year") <= 9999, number("stamp_year").cast("int"))
    first_of_month = F.unix_date(F.make_date(year, month, F.lit(1)))
    epoch_day = first_of_month.cast("bigint") + number("stamp_day") - 1 + F.floor(raw_seconds / 86400).cast("bigint")
    bytes_sent = F.when(col("bytes_digits") != "", col("bytes_digits").try_cast("bigint")).when(
        col("bytes_other") == "-", F.lit(0).cast("bigint")
    )
    offset = col("utc_offset")
    offset_seconds = F.when(F.substring(offset, 1, 1) == "-", -1).otherwise(1) * (
        F.substring(offset, 2, 2).cast("int") * 3600 + F.substring(offset, 4, 2).cast("int") * 60
    )
    return {
        "epoch_day": F.when(epoch_day <= LAST_EPOCH_DAY, epoch_day),
        "second_of_day": F.pmod(raw_seconds, F.lit(86400)),
        "status_code": col("status").cast("int"),
        "bytes_sent": bytes_sent,
        "offset_seconds": offset_seconds,
    }


def final_columns() -> dict[str, Column]:
    """Stage 3: the written day, bytes check and ``reject_reason`` from stage-2 columns."""
    col = F.col
    stamp_ok = col("epoch_day").isNotNull()
    bytes_ok = col("bytes_sent").isNotNull()
    day = day_string(col("epoch_day"))
    reject = (
        F.when(~col("matched"), F.lit(REJECT_NO_MATCH))
        .when(~stamp_ok, F.lit(REJECT_BAD_TIMESTAMP))
        .when(~bytes_ok, F.lit(REJECT_BAD_BYTES))
    )
    return {
        "day": day,
        "bytes_ok": F.when(col("matched"), bytes_ok),
        "reject_reason": reject,
    }
