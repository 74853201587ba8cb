"""Token ids of whole texts from the ids of their space-delimited pieces.

Byte-level vocabularies split a text by a pattern before merging, and no match
of that pattern crosses from a character into the white space after it.  A text
can therefore be cut there, and each distinct piece needs encoding only once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np

WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_RUNS = [c + " " for c in re.findall(f"[{WHITE}]", "".join(map(chr, range(0x3001))))]
_PIECE = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")


def piece_keys(text: str) -> list[str]:
    """The pieces of a text; a leading space is left out, and stands where there was none."""
    if any(run in text for run in _RUNS):
        return [p[1:] if p[0] == " " and p[1:2] != " " else " " + p for p in _PIECE.findall(text)]
    keys = text.split(" ")
    keys[0] = " " + keys[0]
    return keys


def piece_text(key: str) -> str:
    """The piece that a key of ``piece_keys`` stands for."""
    return key[1:] if key[:1] == " " else " " + key


class _Numbers(dict):
    """Numbers keys as they are first looked up."""

    def __init__(self) -> None:
        self.new: list[str] = []

    def __missing__(self, key: str) -> int:
        self[key] = n = len(self)
        self.new.append(key)
        return n


def _put(array: np.ndarray, used: int, new: np.ndarray) -> np.ndarray:
    """``array`` with ``new`` after its first ``used`` values; copied only when it has no room, and then to a larger one."""
    if used + len(new) > len(array):
        array = np.append(array[:used], np.zeros(len(new) + used // 2, array.dtype))
    array[used : used + len(new)] = new
    return array


class PieceEncoder:
    """Encodes texts, remembering up to ``most`` distinct pieces between calls.

    ``encode`` takes a list of pieces and returns all their ids in one array and
    the number of ids of each.  ``cut`` gives the keys of a text's pieces, and
    ``shown`` the piece that a key stands for.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        most: int = 1_000_000,
        cut: Callable[[str], list[str]] = piece_keys,
        shown: Callable[[str], str] = piece_text,
    ) -> None:
        self.encode, self.most, self.cut, self.shown = encode, most, cut, shown
        self.forget()

    def forget(self) -> None:
        """Let go of all pieces remembered so far."""
        self.numbers = _Numbers()
        self.n_ids = 0
        self.flat = np.zeros(0, np.uint32)
        self.counts = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text's ids end."""
        if len(self.numbers) > self.most:
            self.forget()
        parts = [self.cut(t) for t in texts]
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(parts)), np.int64)
        if new := self.numbers.new:
            self.numbers.new = []
            ids, counts = self.encode([self.shown(k) for k in new])
            known = len(self.numbers) - len(new)
            self.starts = _put(self.starts, known, self.n_ids + np.cumsum(counts) - counts)
            self.counts = _put(self.counts, known, counts)
            self.flat = _put(self.flat, self.n_ids, ids)
            self.n_ids += len(ids)
        counts = self.counts[at]
        ends = np.cumsum(counts)
        ids = self.flat[np.repeat(self.starts[at] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)]
        return ids, np.append(0, ends)[np.cumsum([len(p) for p in parts], dtype=np.int64)]


def in_groups(rows: Iterable[tuple], most_chars: int = 2_000_000) -> Iterator[list[tuple]]:
    """Rows whose last field is a text, in lists of about ``most_chars`` characters or one longer text."""
    group, chars = [], 0
    for row in rows:
        group.append(row)
        chars += len(row[-1])
        if chars >= most_chars:
            yield group
            group, chars = [], 0
    if group:
        yield group
