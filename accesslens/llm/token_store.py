"""Token ids in files of directly addressable codes.

Each id is split into bytes, lowest first.  Level 0 holds one byte for every id;
a bitmap marks the ids that go on, whose next bytes form level 1, and so on.  A
directory with the number of marks before every 512th bit tells where an id goes
on in the next level, so any id is read from a few bytes without decoding a block.

A stored table has one row for each segment: whole documents in ascending order
of identifier, about ``SEGMENT_IDS`` ids.  It is written as uncompressed Parquet, which
gives atomic commits and works on any storage that Spark can reach.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from accesslens.llm.pieces import PieceEncoder, in_groups

SEGMENT_IDS = 1 << 18
RANK_STEP = 512

# What the byte-level pre-tokenizer's own pattern finds in texts of these characters.  The library
# needs several times as long to split a text as to merge it.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏЀ-ҁ"
KNOWN = re.compile(rf"[\x00-\x7F{_LETTERS}]*")
WORD = re.compile(rf"'(?:[stmd]|re|ve|ll)| ?[{_LETTERS}]+| ?[0-9]+| ?[^\s{_LETTERS}0-9]+|\s+(?!\S)|\s+", re.ASCII)


def pack(ids: np.ndarray) -> bytes:
    """Ids as directly addressable codes.

    Layout, in little-endian 32-bit numbers: the number of levels, then for each
    level its length, followed by the levels: directory, bitmap, bytes.
    """
    values, levels = ids.astype(np.uint32), []
    while True:
        on = values > 255
        marks = np.packbits(on, bitorder="little")
        marks = np.append(marks, np.zeros(-len(marks) % (RANK_STEP // 8), np.uint8))
        ones = np.bitwise_count(marks).reshape(-1, RANK_STEP // 8).sum(axis=1)
        levels.append((len(values), (np.cumsum(ones) - ones).astype("<u4").tobytes() + marks.tobytes() + (values & 255).astype(np.uint8).tobytes()))
        if not on.any():
            break
        values = values[on] >> np.uint32(8)
    head = np.array([len(levels), *[n for n, _ in levels]], dtype="<u4").tobytes()
    return head + b"".join(x for _, x in levels)


class Codes:
    """Reads what ``pack`` wrote."""

    def __init__(self, data: bytes) -> None:
        n = int(np.frombuffer(data, "<u4", 1)[0])
        at, self.levels = 4 * (n + 1), []
        for size in np.frombuffer(data, "<u4", n, 4).tolist():
            steps = -(-size // RANK_STEP)
            directory = np.frombuffer(data, "<u4", steps, at)
            marks = np.frombuffer(data, np.uint8, steps * RANK_STEP // 8, at + 4 * steps)
            at += 4 * steps + len(marks)
            self.levels.append((directory, marks, np.frombuffer(data, np.uint8, size, at)))
            at += size

    def __len__(self) -> int:
        return len(self.levels[0][2])

    def __getitem__(self, i: int) -> int:
        """The ``i``-th id, from one byte of each level that it reaches."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for k, (directory, marks, chunk) in enumerate(self.levels):
            value |= int(chunk[i]) << 8 * k
            if not marks[i >> 3] >> (i & 7) & 1:
                break
            step = i // RANK_STEP
            whole = marks[step * RANK_STEP // 8 : i >> 3]
            i = int(directory[step]) + int(np.bitwise_count(whole).sum()) + int(marks[i >> 3] & (1 << (i & 7)) - 1).bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id."""
        at, out = np.arange(len(self)), np.zeros(len(self), dtype=np.uint32)
        for k, (_, marks, chunk) in enumerate(self.levels):
            out[at] |= chunk.astype(np.uint32) << np.uint32(8 * k)
            at = at[np.unpackbits(marks, count=len(chunk), bitorder="little").astype(bool)]
        return out


@lru_cache(maxsize=2)
def added_tokens_encoder(definition: str) -> Callable[[str], list[int] | None]:
    """Encodes texts that contain an added token of the definition, such as ``<|endoftext|>``; None for other texts."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    added = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids if any(a in text for a in added) else None


@lru_cache(maxsize=2)
def plain_encoder(definition: str) -> PieceEncoder:
    """Encodes by the definition's own pre-tokenizer and model, without the library's per-text records.

    Added tokens are ordinary text to it.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    split, merge = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model.tokenize
    rule = json.loads(definition)["pre_tokenizer"]
    usual = rule["type"] == "ByteLevel" and rule.get("use_regex", True) and not rule.get("add_prefix_space", True)
    shown = {ord(c): split(c)[0][0] for c in map(chr, range(0x500)) if KNOWN.fullmatch(c)} if usual else {}
    known = lambda text: usual and (text.isascii() or KNOWN.fullmatch(text))

    def cut(piece: str) -> list[str]:
        return WORD.findall(piece) if known(piece) else [piece]

    def encode_words(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for word in words:
            if known(word):
                found = [t.id for t in merge(word.translate(shown))]
            else:
                found = [t.id for part, _ in split(word) for t in merge(part)]
            ids += found
            counts.append(len(found))
        return np.array(ids, np.uint32), np.array(counts, np.int64)

    # Few words make many pieces, with signs before and after them.
    encode_cut = PieceEncoder(encode_words, most=300_000, cut=cut, shown=str)

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = encode_cut(pieces)
        return ids, np.diff(ends, prepend=0)

    return PieceEncoder(encode)


def read_tokenizer(path: str | None = None) -> str:
    """A tokenizer definition; without a path ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0
) -> None:
    """Encode all documents and write their ids to the new folder ``path``.

    ``tokenizer`` is a definition with a byte-level pre-tokenizer.  Every document
    ends with ``end_id``; a null text has nothing else.  Identifiers are integers,
    a null one comes first; repeated rows are stored one after another.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)  # a vocabulary file, not data
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = plain_encoder(definition.value), TaskContext.get().partitionId(), 0
        encode_added = added_tokens_encoder(definition.value)
        keys, ends, held, count = [], [], [], 0

        def segment() -> pa.RecordBatch:
            nonlocal keys, ends, held, count, start
            row = {
                "part": pa.array([part], pa.int32()),
                "start": pa.array([start], pa.int64()),
                "ids": pa.array([keys], pa.list_(pa.int64())),
                "ends": pa.array([ends], pa.list_(pa.int64())),
                "codes": pa.array([pack(np.concatenate(held))], pa.binary()),
                "n_tokens": pa.array([count], pa.int64()),
            }
            start += count
            keys, ends, held, count = [], [], [], 0
            return pa.RecordBatch.from_pydict(row)

        for batch in batches:
            for group in in_groups(((k.as_py(), t.as_py()) for k, t in zip(batch.column(0), batch.column(1))), SEGMENT_IDS):
                ids, until = encode([t for _, t in group])
                for (key, text), own in zip(group, np.split(ids, until[:-1])):
                    if (whole := encode_added(text)) is not None:
                        own = np.array(whole, np.uint32)
                    held += [own, np.array([end_id], np.uint32)]
                    count += len(own) + 1
                    keys.append(key)
                    ends.append(count)
                    if count >= SEGMENT_IDS:
                        yield segment()
        if keys:
            yield segment()

    (
        rows.repartitionByRange(F.asc_nulls_first("id"))
        .sortWithinPartitions(F.asc_nulls_first("id"))
        .mapInArrow(run, "part int, start bigint, ids array<bigint>, ends array<bigint>, codes binary, n_tokens bigint")
        .write.option("compression", "none")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """What ``write_tokens`` stored, by document.

    Columns: ``id_col``, ``start`` (ids of all documents before it), ``n_tokens`` (with
    the end id) and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit integers).
    """
    stored = spark.read.parquet(path)
    # Segments know their place within the part that wrote them; parts are summed up here, a row for each.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("base")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, keys, ends, codes in zip(*(batch.column(i) for i in range(5))):
                ids, ends = Codes(codes.as_py()).all().astype("<u4"), np.array(ends.as_py(), dtype=np.int64)
                starts = np.append(0, ends[:-1])
                yield pa.RecordBatch.from_pydict(
                    {
                        "part": pa.array(np.full(len(ends), part.as_py(), np.int32)),
                        "id": pa.array(keys.as_py(), pa.int64()),
                        "start": pa.array(start.as_py() + starts),
                        "n_tokens": pa.array(ends - starts),
                        "ids_crc32": pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64()),
                    }
                )

    return (
        stored.select("part", "start", "ids", "ends", "codes")
        .mapInArrow(run, "part int, id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
        .join(F.broadcast(parts), "part")
        .select(F.col("id").alias(id_col), (F.col("base") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
    )
