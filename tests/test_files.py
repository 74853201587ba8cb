"""Ingest by path: lines are made up, files have odd names, and only a run's own files are opened."""

import datetime
import gzip
import os
import shutil

import pytest

from accesslens.plans import files
from accesslens.plans.ingest import next_files, read_progress
from accesslens.sources.batches import append_batch
from accesslens.sources.text import read_log_files

LINE = 'v{0}.example - - [0{0}/Jun/2025:10:00:00 +0000] "GET /x{0} HTTP/1.1" 200 5'


@pytest.fixture()
def landed(spark, scratch):
    """Four files in order of arrival; the last one is not gzip, whatever its name says."""
    names = ["plain a+b%20[1].log", "é {x,y}*.log.gz", "empty.log", "broken.log.gz"]
    paths = [os.path.join(scratch, n) for n in names]
    with open(paths[0], "w") as f:
        f.write("\n".join([LINE.format(1), LINE.format(1), "not a log line"]) + "\n")
    with gzip.open(paths[1], "wt") as f:
        f.write(LINE.format(2) + "\n")
    open(paths[2], "w").close()
    with open(paths[3], "w") as f:
        f.write("no gzip data")
    rows = [(10 - i, p, datetime.datetime(2025, 6, 1, i)) for i, p in enumerate(paths)]
    return spark.createDataFrame(rows, "file_id bigint, location string, received_at timestamp"), paths


def _records(spark, state):
    return sorted((r.file_id, r.visitor, r.day, r.url) for r in files.file_records(spark, state).collect())


def test_runs_open_only_their_own_files(spark, scratch, landed):
    listed, paths = landed
    state = os.path.join(scratch, "state")
    want = [(9, "v2.example", "20250602", "/x2"), *[(10, "v1.example", "20250601", "/x1")] * 2]
    assert files.ingest_files(spark, listed, state, files_per_run=2, max_runs=1) == 1
    assert _records(spark, state) == want
    # The first two files are gone, and the last can't be read: only the third may be opened.
    for path in paths[:2]:
        shutil.move(path, path + ".archived")
    assert files.ingest_files_run(spark, listed, state, files_per_run=1) == 2
    assert {r.file_id for r in read_progress(spark, state).collect()} == {10, 9, 8}
    with pytest.raises(Exception, match="gzip|GZIP|header|FAILED_READ_FILE"):
        files.ingest_files_run(spark, listed, state, files_per_run=1)
    with gzip.open(paths[3], "wt") as f:
        f.write(LINE.format(3) + "\n")
    assert files.ingest_files(spark, listed, state) == 1
    assert _records(spark, state) == [(7, "v3.example", "20250603", "/x3"), *want]
    assert [tuple(r) for r in files.file_quarantine(spark, state).collect()] == [(10, "not a log line", "no_match")]


def test_a_run_stopped_before_its_commit_is_repeated(spark, scratch, landed):
    listed, _ = landed
    listed, state = listed.where("file_id > 7"), os.path.join(scratch, "state")
    batch = next_files(listed, read_progress(spark, state), 2)
    lines = read_log_files(spark, {r.file_id: r.location for r in batch.collect()})
    append_batch(files.split_outcomes(files.parse_access_log(lines)).select(*files.FILE_SCHEMA.fieldNames()), f"{state}/parsed", ("outcome", "day"))
    assert _records(spark, state) == []
    files.ingest_files(spark, listed, state, files_per_run=2)
    assert len(_records(spark, state)) == 3 and files.file_quarantine(spark, state).count() == 1
