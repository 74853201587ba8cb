"""Alignment of the tokens that two tokenizers give the same text.

Wherever both tokenizers end a token at the same byte, everything before is
settled: such places cut a text into groups.  A range of a text is summed up as a
fragment: tokens up to the first common end (open, as the range can't see where
their group began), the closed groups after it, and the tokens behind the last
common end.  Fragments join associatively, so the ranges of a very long document
are encoded by different tasks and joined in a tree.

Texts are cut before spaces that follow a character other than white space:
neither vocabulary has a token across such a place.  What a tokenizer makes of
the piece between two cuts is therefore always the same and is worked out once.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from accesslens.llm.pieces import WHITE, in_groups
from accesslens.llm.token_store import plain_encoder
from accesslens.session import materialize

RANGE_CHARS = 1 << 18
FAN_IN = 16
MOST_PIECES = 300_000
BROADCAST_PAIRS = 1 << 20
_CUT = re.compile(f"(?<=[^{WHITE}]) ")
_NOT_SIMPLE = re.compile(f"[{WHITE}] |^ ")


@dataclass
class Groups:
    """Closed groups in order: how many tokens, groups and links, their text form (each ends in a semicolon), and a key for each link."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    texts: list[bytes] = field(default_factory=list)
    links: list[np.ndarray] = field(default_factory=list)

    def __add__(self, other: Groups) -> Groups:
        return Groups(
            self.n_a + other.n_a,
            self.n_b + other.n_b,
            self.n_groups + other.n_groups,
            self.texts + other.texts,
            self.links + other.links,
        )


@dataclass
class Fragment:
    """Open tokens of both tokenizers, and behind the first common end the closed groups and what follows the last.

    ``groups`` is None, and ``tail`` empty, if the range has no common end.
    """

    head: tuple[list[int], list[int]]
    groups: Groups | None = None
    tail: tuple[list[int], list[int]] = ((), ())


class Aligner:
    """Groups and links from token ids, given the length in bytes of every token."""

    def __init__(self, a_sizes: np.ndarray, b_sizes: np.ndarray) -> None:
        self.a_sizes, self.b_sizes = a_sizes, b_sizes
        # A token is shown with what stands behind it: a comma, or the mark that ends its side of the group.
        self.shown = [[f"{i}{mark}".encode() for i in range(len(sizes))] for sizes, marks in ((a_sizes, ",|"), (b_sizes, ",;")) for mark in marks]
        self.shown_sizes = [np.array(list(map(len, own)), np.int64) for own in self.shown]

    def close_all(self, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
        """Tokens of several texts that begin and end at the same bytes; ``ends`` are the texts' last bytes.

        Returns the number of groups of each text, a key for each link with the
        number of links of each text, and the groups' text forms, each group ending in a semicolon.
        """
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_starts, b_starts = a_ends - self.a_sizes[a], b_ends - self.b_sizes[b]
        common = a_ends[np.isin(a_ends, b_ends, assume_unique=True)]
        first, last = np.searchsorted(b_ends, a_starts, side="right"), np.searchsorted(b_starts, a_ends)
        n = last - first
        upto = np.cumsum(n)
        links = np.repeat(a * len(self.b_sizes), n) + b[np.repeat(first - (upto - n), n) + np.arange(upto[-1] if len(n) else 0)]
        n_links = np.diff(np.append(0, upto)[np.searchsorted(a_ends, ends, side="right")], prepend=0)
        n_groups = np.diff(np.searchsorted(common, ends, side="right"), prepend=0)
        # Tokens in the order of their groups, a's before b's.
        group = np.concatenate([np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(2 * group + side, kind="stable")
        closing = np.concatenate([np.isin(a_ends, common), np.isin(b_ends, common)])
        table, ids = (2 * side + closing)[order], np.concatenate([a, b])[order]
        data = b"".join([self.shown[t][i] for t, i in zip(table.tolist(), ids.tolist())])
        sizes = np.choose(table, [own[np.minimum(ids, len(own) - 1)] for own in self.shown_sizes])
        places = np.append(0, np.cumsum(sizes))[np.searchsorted(group[order], np.searchsorted(common, ends), side="right")].tolist()
        return n_groups, links, n_links, [data[x:y] for x, y in zip([0, *places], places)]

    def close(self, a: list[int], b: list[int]) -> Groups:
        """The groups of tokens that begin and end at the same bytes."""
        if not len(a):
            return Groups()
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        n_groups, links, _, texts = self.close_all(a, b, np.array([self.a_sizes[a].sum()]))
        return Groups(len(a), len(b), int(n_groups[0]), texts, [links])

    def fragment(self, a: np.ndarray, b: np.ndarray, a_from: int = 0, b_from: int = 0) -> Fragment:
        """Sum up a range whose first tokens begin at bytes ``a_from`` and ``b_from``."""
        a_ends, b_ends = a_from + np.cumsum(self.a_sizes[a]), b_from + np.cumsum(self.b_sizes[b])
        common = np.intersect1d(a_ends, b_ends)
        if not len(common):
            return Fragment((a, b))
        (i, last_i), (j, last_j) = (np.searchsorted(ends, common[[0, -1]]) + 1 for ends in (a_ends, b_ends))
        return Fragment((a[:i], b[:j]), self.close(a[i:last_i], b[j:last_j]), (a[last_i:], b[last_j:]))

    def join(self, left: Fragment, right: Fragment) -> Fragment:
        """The fragment of two neighbouring ranges."""
        both = lambda x, y: ([*x[0], *y[0]], [*x[1], *y[1]])
        if left.groups is None:
            return Fragment(both(left.head, right.head), right.groups, right.tail)
        between = both(left.tail, right.head)
        if right.groups is None:
            return Fragment(left.head, left.groups, between)
        return Fragment(left.head, left.groups + self.close(*between) + right.groups, right.tail)

    def whole(self, text: Fragment) -> Groups:
        """All groups of a text, which begins and ends for both tokenizers."""
        return self.close(*text.head) + (text.groups or Groups()) + self.close(*text.tail)


def byte_level_tokens(vocabulary: dict[str, int]) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, which shows each byte as a printable character."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    values = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    out = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        out[i] = bytes(values[c] for c in token) if all(c in values for c in token) else token.encode()
    return out


class TextAligner(Aligner):
    """Encodes texts with a byte-level definition (a) and a SentencePiece model (b), remembering pieces between calls."""

    def __init__(self, definition: str, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.encode_a, self.b = plain_encoder(definition).encode, SentencePieceProcessor(model_proto=model)
        self.a_bytes = byte_level_tokens(Tokenizer.from_str(definition).get_vocab())
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.space = self.b.piece_to_id("▁")
        super().__init__(*(np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes)))
        self.numbers: dict[str, int] = {}
        self._forget()

    def _forget(self) -> None:
        self.numbers.clear()
        self.texts: list[bytes] = []
        self.sizes = np.zeros((0, 4), np.int64)  # tokens of both, groups, links; links are -1 if bytes are lost
        self.links, self.starts = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def tokens(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for pieces given without the space before them, and how many each piece has.

        Pieces of which either loses bytes have none.
        """
        a, n_a = self.encode_a([" " + p for p in pieces])
        found = [ids if piece else [self.space] for piece, ids in zip(pieces, self.b.encode(pieces, num_threads=1))]
        b, n_b = np.array([i for ids in found for i in ids], np.int64), np.array(list(map(len, found)))
        data = [b" " + p.encode() for p in pieces]
        owner = [np.repeat(np.arange(len(pieces)), n) for n in (n_a, n_b)]
        size = np.array(list(map(len, data)))
        good = np.ones(len(pieces), bool)
        for own, ids, sizes in zip(owner, (a, b), (self.a_sizes, self.b_sizes)):
            good &= np.bincount(own, weights=sizes[ids], minlength=len(pieces)) == size
        for own, ids, names in zip(owner, (a, b), (self.a_bytes, self.b_bytes)):
            given = np.frombuffer(b"".join([names[i] for i in ids[good[own]].tolist()]), np.uint8)
            wanted = np.frombuffer(b"".join([d for d, g in zip(data, good.tolist()) if g]), np.uint8)
            kept = np.flatnonzero(good)
            good[kept[np.searchsorted(np.cumsum(size[kept]), np.flatnonzero(given != wanted), side="right")]] = False
        return a[good[owner[0]]].astype(np.int64), n_a * good, b[good[owner[1]]], n_b * good

    def _learn(self, pieces: list[str]) -> None:
        a, n_a, b, n_b = self.tokens(pieces)
        good = n_a > 0
        ends = np.cumsum(self.a_sizes[a])[np.cumsum(n_a[good]) - 1]
        n_groups, links, n_links, texts = self.close_all(a, b, ends)
        sizes = np.stack([n_a, n_b, n_a, np.full(len(pieces), -1)], axis=1)
        sizes[good, 2], sizes[good, 3] = n_groups, n_links
        self.numbers.update(zip(pieces, range(len(self.texts), len(self.texts) + len(pieces))))
        shown = iter(texts)
        self.texts += [next(shown) if g else b"" for g in good.tolist()]
        n = np.maximum(sizes[:, 3], 0)
        self.starts = np.append(self.starts, len(self.links) + np.cumsum(n) - n)
        self.links, self.sizes = np.append(self.links, links), np.concatenate([self.sizes, sizes])

    def align(self, texts: list[list[str]]) -> Iterator[Groups | None]:
        """The groups of each text, given as pieces; None if bytes are lost."""
        if len(self.numbers) > MOST_PIECES:
            self._forget()
        if new := [p for p in dict.fromkeys(p for t in texts for p in t) if p not in self.numbers]:
            self._learn(new)
        for pieces in texts:
            places = list(map(self.numbers.__getitem__, pieces))
            at = np.array(places, np.int64)
            sizes = self.sizes[at]
            n = sizes[:, 3]
            if len(n) and n.min() < 0:
                yield None
                continue
            ends = np.cumsum(n)
            found = self.links[np.repeat(self.starts[at] - (ends - n), n) + np.arange(ends[-1] if len(ends) else 0)]
            yield Groups(*sizes[:, :3].sum(axis=0).tolist(), [self.texts[i] for i in places], [found])


def pieces_of(text: str) -> list[str]:
    """What stands between the places where a text may be cut, without the spaces there."""
    return _CUT.split(text) if _NOT_SIMPLE.search(text) else text.split(" ")


@lru_cache(maxsize=1)
def _aligner(definition: str, model: bytes) -> TextAligner:
    return TextAligner(definition, model)


def read_piece_model(path: str | None = None) -> bytes:
    """A SentencePiece model; without a path ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def vocabulary_size(model: bytes) -> int:
    """How many ids a SentencePiece model has."""
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_proto=model).get_piece_size()


_COUNTS = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, links array<bigint>, times array<int>"
_FRAGMENT = "whole boolean, head_a array<int>, head_b array<int>, n_a bigint, n_b bigint, n_groups bigint, groups binary, links array<bigint>"


def _summary(groups: Groups | None) -> tuple:
    """A document's columns of ``_COUNTS``."""
    if groups is None or not groups.n_a:
        return 0, 0, 0, 0, "", [], []
    links, times = np.unique(np.concatenate(groups.links), return_counts=True)
    digest = hashlib.sha256(b"".join(groups.texts)[:-1]).hexdigest()
    return groups.n_a, groups.n_b, groups.n_groups, int(times.sum()), digest, links, times


def _batch(first: list[pa.Array], rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    from pyspark.sql.pandas.types import to_arrow_schema

    types = to_arrow_schema(schema)
    columns = [pa.array(c, types.field(len(first) + i).type) for i, c in enumerate(zip(*rows))]
    return pa.RecordBatch.from_arrays([*first, *columns], schema=types)


def align_documents(docs: DataFrame, definition: str, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's groups and links between the tokens of two tokenizers.

    Both encode a space and the text, without special tokens.  Columns: ``row``
    (a number that no two rows share), ``id_col``, ``n_a``, ``n_b``, ``n_groups``,
    ``n_links`` (pairs of tokens with a byte in common), ``groups_sha256`` (of
    ``a1,a2|b1;a3|b2`` with the ids of every group), ``links`` (distinct pairs,
    a's id times b's vocabulary plus b's id) and ``times`` (how often each occurs).
    Null and empty texts, and those of which a tokenizer loses a byte, have zeros and
    empty values.  Repeated rows and missing identifiers stay.

    Documents of more than ``RANGE_CHARS`` characters are cut into ranges for several tasks;
    one without a space that follows other characters stays in one range.
    """
    sent = docs.sparkSession.sparkContext.broadcast((definition, model))  # vocabulary files, not data
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    is_long = F.length("text") > RANGE_CHARS
    key = T.StructType(rows.schema.fields[:2])
    counted = T.StructType(key.fields + T._parse_datatype_string(_COUNTS).fields)

    def align_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        for batch in batches:
            done = 0
            for group in in_groups(zip(batch.column(2).to_pylist())):
                found = [_summary(g) for g in aligner.align([pieces_of(t) if t else [] for (t,) in group])]
                part = batch.slice(done, len(group))
                yield _batch(part.columns[:2], found, counted)
                done += len(group)

    short = rows.where(~is_long).mapInArrow(align_short, counted)

    # A range ends before a space that follows a character other than white space.
    cut = f"(?s).{{{RANGE_CHARS}}}.*?(?<=[^{WHITE}])(?= )|.+"
    ranges = rows.where(is_long).select("row", "id", F.posexplode(F.regexp_extract_all("text", F.lit(cut), F.lit(0))).alias("number", "part"))
    named = T.StructType([*key.fields, T.StructField("number", T.IntegerType())])
    fragments = T.StructType(named.fields + T._parse_datatype_string(_FRAGMENT).fields)

    def packed(aligner: TextAligner, fragment: Fragment | None) -> tuple:
        """A range's columns of ``_FRAGMENT``; cuts suit both tokenizers, so nothing is left open at its end."""
        if fragment is None:
            return False, [], [], 0, 0, 0, b"", []
        own = fragment.groups + aligner.close(*fragment.tail)
        return True, *fragment.head, own.n_a, own.n_b, own.n_groups, b"".join(own.texts), np.concatenate([np.zeros(0, np.int64), *own.links])

    def align_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        for batch in batches:
            for i, (number, text) in enumerate(zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())):
                first, *rest = pieces_of(text[1:] if number else text)  # the space at a cut belongs to the next piece
                (a, _, b, _), (groups,) = aligner.tokens([first]), aligner.align([rest])
                found = None
                if len(a) and groups:
                    found = aligner.fragment(a, b)
                    found.groups = found.groups + groups
                yield _batch(batch.slice(i, 1).columns[:3], [packed(aligner, found)], fragments)

    def join_ranges(table: pa.Table) -> pa.Table:
        aligner, table = _aligner(*sent.value), table.sort_by("number")
        parts = []
        for r in table.drop_columns(["row", "id", "number"]).to_pylist():
            groups = Groups(r["n_a"], r["n_b"], r["n_groups"], [r["groups"]], [np.array(r["links"], np.int64)])
            parts.append(Fragment((r["head_a"], r["head_b"]), groups) if r["whole"] else None)
        joined = None if None in parts else reduce(aligner.join, parts)
        first = table.slice(0, 1).combine_chunks()
        number = pa.array([first.column("number")[0].as_py() // FAN_IN], pa.int32())
        keys = [first.column(c).chunk(0) for c in ("row", "id")]
        return pa.Table.from_batches([_batch([*keys, number], [packed(aligner, joined)], fragments)])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*sent.value)
        for batch in batches:
            found = []
            for r in batch.select(batch.schema.names[3:]).to_pylist():
                own = Groups(r["n_a"], r["n_b"], r["n_groups"], [r["groups"]], [np.array(r["links"], np.int64)])
                found.append(_summary(aligner.whole(Fragment((r["head_a"], r["head_b"]), own)) if r["whole"] else None))
            yield _batch(batch.columns[:2], found, counted)

    parts = materialize(ranges.repartition("row", "number").mapInArrow(align_ranges, fragments))
    most = parts.agg(F.max("number")).first()[0] or 0
    while most:
        parts = parts.groupBy("row", F.floor(F.col("number") / FAN_IN).alias("above")).applyInArrow(join_ranges, fragments)
        most //= FAN_IN
    return short.union(parts.mapInArrow(finish, counted)).withColumnRenamed("id", id_col)


def count_links(aligned: DataFrame) -> DataFrame:
    """``link`` and ``docs``: how many documents hold each pair of ids linked."""
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count(F.lit(1)).alias("docs"))


def rate_links(aligned: DataFrame, n_b: int, id_col: str = "doc_id") -> DataFrame:
    """How usual each document's links are in the whole table.

    ``aligned`` is written by ``align_documents`` and ``n_b`` the size of b's
    vocabulary.  Adds ``n_best``, the links whose pair is the most frequent of its
    first id, ties included, and ``count_sum``, over all links the number of
    documents that hold the pair.

    The most frequent pairs, at most ``BROADCAST_PAIRS``, go to every task; they make up
    nearly all links.  Only links of rarer pairs are shuffled to their counts, so no key is hot.
    """
    spark = aligned.sparkSession
    counts = materialize(count_links(aligned))
    levels = counts.groupBy("docs").count().orderBy(F.desc("docs")).collect()  # one row for each distinct number
    total = np.cumsum([r["count"] for r in levels])
    held = int(np.searchsorted(total, BROADCAST_PAIRS, side="right"))
    fewest = levels[held - 1]["docs"] if held else float("inf")
    often = counts.where(F.col("docs") >= F.lit(fewest)).orderBy("link").toPandas()  # at most BROADCAST_PAIRS
    best = counts.groupBy(F.expr(f"link div {n_b}").alias("a")).agg(F.max("docs").alias("best"))
    most = best.toPandas()  # one row for each id of a's vocabulary
    table = np.zeros(int(most["a"].max()) + 1 if len(most) else 1, np.int64)
    table[most["a"].to_numpy(np.int64)] = most["best"]
    sent = spark.sparkContext.broadcast((often["link"].to_numpy(np.int64), often["docs"].to_numpy(np.int64), table))

    schema = T.StructType([aligned.schema["row"], *T._parse_datatype_string("n_best bigint, count_sum bigint, rare array<struct<link:bigint,times:int>>").fields])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, docs, best = sent.value
        for batch in batches:
            own, times = batch.column("links"), batch.column("times").flatten().to_numpy()
            keys, ends = own.flatten().to_numpy(), np.cumsum(own.value_lengths().to_numpy())
            at = np.minimum(np.searchsorted(links, keys), max(len(links) - 1, 0))
            known = links[at] == keys if len(links) else np.zeros(len(keys), bool)
            count = np.where(known, docs[at], 0) if len(links) else np.zeros(len(keys), np.int64)
            sums = [np.append(0, np.cumsum(x)) for x in (times * (known & (count == best[keys // n_b])), times * count, ~known)]
            starts = np.append(0, ends[:-1])
            n_best, count_sum, n_rare = (s[ends] - s[starts] for s in sums)
            rare = pa.StructArray.from_arrays([pa.array(keys[~known]), pa.array(times[~known], pa.int32())], names=["link", "times"])
            offsets = pa.array(np.append(0, np.cumsum(n_rare)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(n_best), pa.array(count_sum), pa.ListArray.from_arrays(offsets, rare)], names=schema.names
            )

    rated = materialize(aligned.select("row", "links", "times").mapInArrow(rate, schema))
    ids = spark.createDataFrame([(i, int(n)) for i, n in enumerate(table)], "a bigint, best bigint")  # a's vocabulary
    rare = (
        rated.select("row", F.inline("rare"))
        .join(counts.where(F.col("docs") < F.lit(fewest)), "link")
        .join(F.broadcast(ids), F.expr(f"link div {n_b}") == F.col("a"))
        .select("row", F.when(F.col("docs") == F.col("best"), F.col("times")).otherwise(0).alias("n_best"), (F.col("docs") * F.col("times")).alias("count_sum"))
    )
    sums = rated.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("links", "times").join(sums, "row").drop("row")
