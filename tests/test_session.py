"""Tables that jobs stage for a while."""

import os
from urllib.parse import urlparse

from accesslens.session import SPLIT_CONF, settings, small_scans, staged


def test_staged_table_lasts_for_its_block(spark):
    with staged(spark.range(3)) as table:
        files = [urlparse(f).path for f in table.inputFiles()]
        assert table.count() == 3 and all(map(os.path.exists, files))
    assert files and not any(map(os.path.exists, files))


def test_small_scans_bound_a_task_and_leave_the_session_as_it_was(spark):
    before = spark.conf.get(SPLIT_CONF)
    with small_scans(spark):
        assert int(spark.conf.get(SPLIT_CONF)) == 32 << 20
        with small_scans(spark):
            pass
        assert int(spark.conf.get(SPLIT_CONF)) == 32 << 20
    assert spark.conf.get(SPLIT_CONF) == before
    with settings(spark, {SPLIT_CONF: "1m"}), small_scans(spark):
        assert spark.conf.get(SPLIT_CONF) == "1m"
