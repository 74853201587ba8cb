"""Document fingerprints by winnowing.

All runs of ``GRAM`` characters are hashed; of every ``WINDOW`` consecutive hashes
the smallest is kept, the rightmost on ties, with its position.  Any passage of
at least ``GRAM + WINDOW - 1`` characters that two texts share therefore leaves a
common hash in both fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.hashing import _POWERS, mix

GRAM = 24
WINDOW = 32


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The kept 32-bit hashes and their positions (code points, from 0).

    A text shorter than ``gram`` counts as one run; an empty text keeps nothing.
    """
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(chars):
        return np.zeros(0, np.uint32), np.zeros(0, np.uint32)
    gram = min(gram, len(chars))
    up, down = _POWERS.upto(len(chars) + 1)
    sums = np.zeros(len(chars) + 1, dtype=np.uint64)
    np.cumsum((chars.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    n = len(chars) - gram + 1
    hashes = mix((sums[gram:] - sums[:n]) * down[:n])
    # Hash above, inverted position below: the minimum is the smallest hash and, on ties, the rightmost.
    keys = (hashes & np.uint64(0xFFFFFFFF00000000)) | (np.uint64(0xFFFFFFFF) - np.arange(n, dtype=np.uint64))
    window, span = min(window, n), 1
    while span * 2 <= window:
        keys, span = np.minimum(keys[:-span], keys[span:]), span * 2
    if span < window:
        keys = np.minimum(keys[: len(keys) - (window - span)], keys[window - span :])
    keys = keys[np.append(True, keys[1:] != keys[:-1])]
    return (keys >> np.uint64(32)).astype(np.uint32), (np.uint64(0xFFFFFFFF) - (keys & np.uint64(0xFFFFFFFF))).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared share of two sets of kept hashes; 1 for two empty ones."""
    a, b = np.unique(a), np.unique(b)
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both) if len(a) + len(b) else 1.0


def digest(fingerprint: tuple[np.ndarray, np.ndarray]) -> str:
    """A fixed-length text for a fingerprint: equal for equal hashes at equal positions."""
    return hashlib.sha256(fingerprint[0].astype("<u4").tobytes() + fingerprint[1].astype("<u4").tobytes()).hexdigest()


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's kept ``hashes`` and ``positions``; null counts as empty, repeated rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [winnow(t.as_py() or "") for t in batch.column(1)]
            lists = [pa.array([k[i].astype(np.int64) for k in kept], pa.list_(pa.int64())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=[id_col, "hashes", "positions"])

    rows = docs.select(F.col(id_col), F.col(text_col))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(run, f"`{id_col}` {kind}, hashes array<bigint>, positions array<bigint>")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: int = 4) -> DataFrame:
    """How fingerprints hold up when a document's end is overwritten with its successor's start.

    The edited text replaces the last ``1 / share`` of the characters by the
    first as many (or all) of the next document by ascending identifier; the
    first follows the last.  Columns: ``id_col``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (digests), ``near_edited`` and
    ``near_next`` (likeness of the text's fingerprint to the edited text's and to
    the next document's).  Null texts count as empty.  Identifiers are integers;
    a null one comes first.

    Documents are dealt into ranges of identifiers.  The first document of each
    range is also sent to the range before it, so that every document meets its
    successor in its own task, which reads its range as a stream.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * tasks
    cuts = sorted(set(rows.select("id").approxQuantile("id", [i / ranges for i in range(1, ranges)], 0.1 / ranges)))
    cut_array = F.array(*[F.lit(int(c)) for c in cuts]) if cuts else F.expr("cast(array() as array<bigint>)")
    place = F.coalesce(F.size(F.filter(cut_array, lambda c: c <= F.col("id"))), F.lit(0))
    place = F.when(F.col("id").isNull(), 0).otherwise(place)
    # One row for each range: the identifiers that open them.
    opens = sorted((r["range"], r["id"]) for r in rows.groupBy(place.alias("range")).agg(F.min(F.coalesce("id", F.lit(-(1 << 63)))).alias("id")).collect())
    before = {i: opens[k - 1][0] for k, (_, i) in enumerate(opens)}
    also = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.expr("map(0L, 0)")
    sent = (
        rows.withColumn("range", place)
        .withColumn("also", also[F.coalesce("id", F.lit(-(1 << 63)))])
        .withColumn("to", F.explode(F.array_compact(F.array(F.struct("range", F.lit(0).alias("late")), F.when(F.col("also").isNotNull(), F.struct(F.col("also").alias("range"), F.lit(1).alias("late")))))))
        .select("to.range", "to.late", "id", "text")
        .repartition(tasks, "range")
        .sortWithinPartitions("range", "late", F.asc_nulls_first("id"))
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        held = None
        for batch in batches:
            out = []
            for where, late, key, text in zip(*(batch.column(i) for i in range(4))):
                where, late, key, text = where.as_py(), late.as_py(), key.as_py(), text.as_py()
                own = winnow(text)
                if held and held[0] == where:
                    _, old_key, old, old_print = held
                    tail = len(old) // share
                    edited = old[: len(old) - tail] + text[:tail]
                    new = winnow(edited)
                    out.append(
                        (
                            old_key,
                            len(old),
                            hashlib.sha256(edited.encode()).hexdigest(),
                            digest(old_print),
                            digest(new),
                            likeness(old_print[0], new[0]),
                            likeness(old_print[0], own[0]),
                        )
                    )
                held = None if late else (where, key, text, own)
            yield pa.RecordBatch.from_pydict(
                {n: pa.array([r[i] for r in out], t) for i, (n, t) in enumerate(zip(names, [pa.int64()] * 2 + [pa.string()] * 3 + [pa.float64()] * 2))}
            )

    return sent.mapInArrow(
        run,
        "id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    ).withColumnRenamed("id", id_col)
