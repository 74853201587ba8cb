"""Session helpers: where jobs keep checkpoints and the tables they write.

Jobs never invent a machine-local folder on a cluster.  They use the shared
folder named by ``spark.checkpoint.dir``; only a local-mode session without
that setting gets a fresh temporary folder, as in tests and on a laptop.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager, nullcontext

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Folders that ``materialize`` made in this process.
_STAGED: list[str] = []


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, registering it with the context if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="accesslens-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one job's tables."""
    base = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not base:
        base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "accesslens", f"{name}-{uuid.uuid4().hex}")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a directory, on whatever file system Hadoop resolves it to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def remove_staged(spark: SparkSession) -> int:
    """Delete the intermediate tables staged by this process so far; returns how many.

    Results are lazy and may still read them: call this once results have been
    written or collected.
    """
    removed = 0
    while _STAGED:
        removed += _delete(spark, _STAGED.pop())
    return removed


def _delete(spark: SparkSession, folder: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def settings(spark, values: dict[str, str]):
    """Session settings for the ``with`` block only."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


SPLIT_CONF = "spark.sql.files.maxPartitionBytes"
FILE_COST_CONF = "spark.sql.files.openCostInBytes"
SPLIT_BYTES = 32 << 20


def small_scans(spark, most: int = SPLIT_BYTES):
    """For the ``with`` block, scan tasks read ``most`` bytes (32 MB), or less if the session says so.

    Compressed log lines grow fivefold and more in memory.  A task that sorts or groups
    what it scanned would hold all of a 128 MB split.
    """
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if to_bytes(spark.conf.get(SPLIT_CONF)) <= most:
        return nullcontext()
    # As many small files in a task as before.
    return settings(spark, {SPLIT_CONF: str(most), FILE_COST_CONF: str(min(to_bytes(spark.conf.get(FILE_COST_CONF)), most // 32))})


SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"


def enough_partitions(spark, least: int):
    """For the ``with`` block, shuffles have at least so many partitions; a larger setting of the session stays."""
    return settings(spark, {SHUFFLE_PARTITIONS_CONF: str(max(least, int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))))})


def _parquet_can_hold(data_type) -> bool:
    from pyspark.sql import types as T

    if isinstance(data_type, T.NullType):
        return False
    if isinstance(data_type, T.StructType):
        return all(_parquet_can_hold(f.dataType) for f in data_type.fields)
    if isinstance(data_type, T.ArrayType):
        return _parquet_can_hold(data_type.elementType)
    if isinstance(data_type, T.MapType):
        return _parquet_can_hold(data_type.keyType) and _parquet_can_hold(data_type.valueType)
    return True


def materialize(df):
    """Compute ``df`` once into the checkpoint folder and return a DataFrame reading it back.

    Used where one intermediate result feeds two branches of a plan (for
    example counts that are both summarised and joined back).  Spark would
    otherwise compute the branch twice, parsing the raw lines twice.  The
    result is written as a Parquet table in a new folder under
    ``spark.checkpoint.dir`` (shared, reliable storage), so later reads prune
    columns and a lost executor does not force a recomputation from the raw
    input.  Column types Parquet cannot hold fall back to a reliable checkpoint.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    if not _parquet_can_hold(df.schema):
        return df.checkpoint(eager=True)
    path = scratch_dir(spark, "stage")
    _STAGED.append(path)
    with settings(spark, {FREE_SHUFFLES_CONF: "true"}), small_scans(spark):  # nothing reads shuffles once the table is written
        df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def staged(df):
    """``df`` as ``materialize`` returns it, for the ``with`` block only: its table is deleted at the end.

    What is derived from it must be written before.
    """
    before = len(_STAGED)
    table = materialize(df)
    own = _STAGED[before:]
    try:
        yield table
    finally:
        for path in own:
            _STAGED.remove(path)
            _delete(df.sparkSession, path)


SCAN_PARTITIONS_CONF = "spark.accesslens.scanPartitions"


def spread_scan(df):
    """Deal the rows of a scan into as many partitions as ``spark.accesslens.scanPartitions`` says, if it is set.

    For tables stored as a few large row groups, which too few tasks would
    parse.  Without the setting the scan keeps its own partitions.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS_CONF, None)
    return df.repartition(int(wanted)) if wanted else df
