"""Text scan and report sink round trips (values made up for the tests)."""

import gzip
import os
from collections import Counter

import pytest

from accesslens.sources.text import REPORT_SCHEMA, read_log_lines, read_written_table, write_table

LINES = [
    'h1 - - [05/Mar/2021:10:00:00 -0400] "GET /a HTTP/1.0" 200 10',
    "",
    "  leading and trailing  ",
    "tab\tinside and a carriage\rreturn",
    '"quoted, with comma"',
    "unicode /wiki/東京_guide résumé",
    "\x16\x03\x01 handshake-like bytes",
    "x" * 6000,
]


def test_plain_and_gzip_files_in_one_read(spark, scratch):
    plain, packed = os.path.join(scratch, "a.log"), os.path.join(scratch, "sub", "b.log.gz")
    os.makedirs(os.path.dirname(packed))
    with open(plain, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in LINES))
    with gzip.open(packed, "wt", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in LINES[::-1]))
    got = Counter(r.value for r in read_log_lines(spark, [plain, os.path.dirname(packed)]).collect())
    assert got == Counter(LINES + LINES)


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_report_round_trip_and_replace(spark, scratch, fmt):
    rows = [
        ("20250601", 1, '/a,"b"', 5, "v1", 4),
        ("20250601", 2, None, None, "v2", 3),
        ("20250601", 3, "/東京 x ", 2, None, None),
        ("20250602", 1, "", 9, "RELAY01.EXAMPLE", 9),
        ("20250602", 1, "/" + "q" * 5000, 9, "back\\slash\"quote", 9),
    ]
    df = spark.createDataFrame(rows, REPORT_SCHEMA)
    path = os.path.join(scratch, "report")
    write_table(spark.createDataFrame([("x", 9, "y", 1, "z", 1)], REPORT_SCHEMA), path, fmt)
    write_table(df, path, fmt)
    back = read_written_table(spark, path, REPORT_SCHEMA, fmt)
    assert Counter(tuple(r) for r in back.collect()) == Counter(rows)
    plain = spark.read.format(fmt).options(header="true", escape='"').load(path)
    assert plain.count() == len(rows) and plain.columns == REPORT_SCHEMA.fieldNames()


def test_folder_with_other_files_is_refused(spark, scratch):
    with open(os.path.join(scratch, "notes.txt"), "w") as f:
        f.write("keep")
    with pytest.raises(ValueError):
        write_table(spark.range(1), scratch)
    assert os.listdir(scratch) == ["notes.txt"]
