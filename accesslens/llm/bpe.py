"""Byte-level BPE on padded matrices.

The parts to encode are sorted into matrices by length, one row of byte tokens
each.  In every round each row merges its leftmost pair of least rank; the row
closes up, only the two pairs beside the merge are looked up again, and rows
without a pair to merge leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from accesslens.llm.hashing import HashTable
from accesslens.llm.pieces import PieceEncoder, in_groups

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WIDTHS = (1, 2, 4, 6, 8, 12, 16, 24, 32, 64, 128)
NONE = np.int64(1 << 40)
MATRIX_CELLS = 250_000  # each round copies a matrix several times
GROUP_CHARS = 500_000


class BytePairCoder:
    """Encodes and decodes by a table of ranks (``base64 token, space, rank`` lines)."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines())}
        self.split = regex.compile(pattern)
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs, merged = [], []
        for token, rank in self.ranks.items():
            for i in range(1, len(token)):
                a, b = self.ranks.get(token[:i]), self.ranks.get(token[i:])
                if a is not None and b is not None:
                    pairs.append(a << 32 | b)
                    merged.append(rank)
        self.pairs = HashTable(np.array(pairs, dtype=np.uint64), np.array(merged, dtype=np.int64))
        tokens = {r: t for t, r in self.ranks.items()}
        self.token_lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), dtype=np.uint8)
        self.encode_texts = PieceEncoder(self.encode_pieces, most=300_000)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each pair merges to, or NONE; a negative id is padding."""
        out = np.full(left.shape, NONE)
        real = (left >= 0) & (right >= 0)
        out[real] = self.pairs.get((left[real] << 32 | right[real]).astype(np.uint64), NONE)
        return out

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the pieces, and how many each has."""
        found = [self.split.findall(p) for p in pieces]
        parts = [x.encode() for f in found for x in f]
        ids, counts = self.encode_parts(parts)
        ends = np.append(0, np.cumsum(counts))[np.append(0, np.cumsum([len(f) for f in found]))]
        return ids, np.diff(ends)

    def encode_parts(self, parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Merge each part by itself: all ids, and how many each part has."""
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        starts = np.cumsum(lengths) - lengths
        data = self.byte_ids[np.frombuffer(b"".join(parts), dtype=np.uint8)]
        out = np.full(len(data), -1, dtype=np.int64)
        least = 0
        for width in WIDTHS:
            rows = np.flatnonzero((lengths > least) & (lengths <= width))
            least = width
            for some in np.array_split(rows, len(rows) * width // MATRIX_CELLS + 1):
                if len(some):
                    self._merge_matrix(data, starts[some], lengths[some], width, out)
        for i in np.flatnonzero(lengths > least):
            ids = self._merge_long(data[starts[i] : starts[i] + lengths[i]].tolist())
            out[starts[i] : starts[i] + len(ids)] = ids
        used = np.append(0, np.cumsum(out >= 0))
        return out[out >= 0], used[starts + lengths] - used[starts]

    def _merge_matrix(self, data, starts, lengths, width: int, out: np.ndarray) -> None:
        """Merge rows of up to ``width`` bytes and write their ids to ``out`` at ``starts``."""
        columns = np.arange(width)
        inside = columns < lengths[:, None]
        ids = np.where(inside, data[np.minimum(starts[:, None] + columns, len(data) - 1)], -1)
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        while len(ids):
            width = ids.shape[1]
            if width > 1:
                at = ranks.argmin(axis=1)
                rank = ranks[np.arange(len(ids)), at]
                going = rank < NONE
            else:
                going = np.zeros(len(ids), dtype=bool)
            done = ~going
            if done.any():
                row, column = np.nonzero(ids[done] >= 0)
                out[starts[done][row] + column] = ids[done][row, column]
                ids, starts = ids[going], starts[going]
                if not len(ids):
                    return
                ranks, at, rank = ranks[going], at[going], rank[going]
            every = np.arange(len(ids))
            columns = np.arange(width - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            ids[every, at] = rank
            columns = np.arange(width - 2)
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            left = at > 0
            ranks[every[left], at[left] - 1] = self._rank(ids[every[left], at[left] - 1], rank[left])
            right = at < width - 2
            ranks[every[right], at[right]] = self._rank(rank[right], ids[every[right], at[right] + 1])

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long part: a heap of pairs over a linked list."""
        n = len(ids)
        after, before, alive = list(range(1, n + 1)), list(range(-1, n - 1)), [True] * n
        first = self._rank(np.array(ids[:-1]), np.array(ids[1:]))
        heap = [(int(r), i, ids[i], ids[i + 1]) for i, r in enumerate(first) if r < NONE]
        heapq.heapify(heap)
        look = {}

        def push(i: int, j: int) -> None:
            pair = (ids[i], ids[j])
            if pair not in look:
                look[pair] = int(self._rank(np.array([pair[0]]), np.array([pair[1]]))[0])
            if look[pair] < NONE:
                heapq.heappush(heap, (look[pair], i, *pair))

        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], alive[j], after[i] = rank, False, after[j]
            if after[j] < n:
                before[after[j]] = i
                push(i, after[j])
            if before[i] >= 0:
                push(before[i], i)
        return [x for x, a in zip(ids, alive) if a]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        lengths = self.token_lengths[ids]
        ends = np.cumsum(lengths)
        if not len(ids):
            return b""
        return self.token_bytes[np.repeat(self.token_starts[ids] - (ends - lengths), lengths) + np.arange(ends[-1])].tobytes()


@lru_cache(maxsize=2)
def _coder(rank_lines: bytes) -> BytePairCoder:
    return BytePairCoder(rank_lines)


def read_ranks(path: str | None = None) -> bytes:
    """The lines of a rank file; without a path ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _run(docs: DataFrame, id_col: str, text_col: str, ranks: bytes, names: str, row) -> DataFrame:
    """``row(coder, ids)`` for every text, beside its identifier."""
    lines = docs.sparkSession.sparkContext.broadcast(ranks)  # a vocabulary file, not data
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = rows.select("id", *[F.lit(None).cast(t).alias(n) for n, t in (x.split() for x in names.split(", "))]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(lines.value)
        for batch in batches:
            start = 0
            for group in in_groups(((t.as_py(),) for t in batch.column(1)), GROUP_CHARS):  # a group's ids leave before the next is read
                ids, ends = coder.encode_texts([t for (t,) in group])
                columns = zip(*[row(coder, x) for x in np.split(ids, ends[:-1])])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(group)), *map(pa.array, columns)], names=schema.names)
                start += len(group)
        coder.encode_texts.forget()  # the process stays and other jobs' tasks run beside it; the next texts bring mostly new pieces

    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``ids`` (array) by the ranks; null counts as empty and has no ids; repeated rows stay."""
    return _run(docs, id_col, text_col, ranks, "ids array<bigint>", lambda coder, ids: (ids.astype(np.int64),))


def check_round_trip(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every document, decode its ids and give digests of both.

    Columns: ``id_col``, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` (the decoded bytes).  Null counts as
    empty; repeated rows stay.
    """

    def row(coder: BytePairCoder, ids: np.ndarray) -> tuple:
        return len(ids), hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(), hashlib.sha256(coder.decode(ids)).hexdigest()

    return _run(docs, id_col, text_col, ranks, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", row)
