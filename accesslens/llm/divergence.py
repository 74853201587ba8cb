"""How far the sources of each language differ in their terms.

For every language the counts of terms by source form a matrix, mostly of
zeros.  It is cut into blocks of columns, and each block becomes a K-squared
tree with K = 2: a quadrant is either all zero or points to its four quarters.
Two sources are compared by going down the tree for both at once.  Where both
have nothing, every column adds the same difference, so the whole quadrant is
priced with one product; only what is not zero is followed to its leaves.  The
language's own counts are one more row, so the same descent finds the terms
that a source uses more than its language.

Shares are whole billionths after additive smoothing, so results are exact and
don't depend on how Spark dealt the rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from accesslens.session import materialize

BLOCK_CELLS = 1 << 18
FRONTIER = 1 << 16
HELD_TERMS = 300_000
SMOOTHING = 5
#: A-Z to lower case, everything else in ASCII but a-z to a space.
LETTERS = bytes(c if c >= 128 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def shares(counts: np.ndarray, total) -> np.ndarray:
    """``1 + floor(10**9 * counts / total)`` without overflow for totals below 9 * 10**15."""
    out, rest = np.zeros_like(counts), counts
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        out = out * 1000 + digits
    return out + 1


class Quadtree:
    """The non-zero cells of a matrix with at most ``2**depth`` rows and columns.

    ``children[level]`` has four numbers for each non-zero quadrant of that level,
    its quarters' places in the next level or -1; the last level's are places in ``order``.
    """

    def __init__(self, rows: np.ndarray, cols: np.ndarray, depth: int) -> None:
        code = np.zeros(len(rows), np.int64)
        for bit in range(depth):
            code |= (rows >> bit & 1) << 2 * bit + 1 | (cols >> bit & 1) << 2 * bit
        self.order = np.argsort(code)
        levels = [code[self.order]]
        for _ in range(depth):
            levels.append(np.unique(levels[-1] >> 2))
        self.children = []
        for above, below in zip(levels[:0:-1], levels[-2::-1]):
            quarters = np.full((len(above), 4), -1)
            quarters[np.searchsorted(above, below >> 2), below & 3] = np.arange(len(below))
            self.children.append(quarters)


def compare_rows(rows: np.ndarray, cols: np.ndarray, values: np.ndarray, empty: np.ndarray, n_cols: int):
    """Summed differences of all pairs of rows, and the leaves that row 0 shares with another.

    ``values`` are the cells' shares and ``empty`` each row's share of a zero cell.
    Returns a matrix (upper triangle) and arrays of rows, columns and how much
    the row's cell exceeds that of row 0.
    """
    n = len(empty)
    sums, more = np.zeros((n, n), np.int64), []
    depth = max(n - 1, n_cols - 1, 1).bit_length()
    tree = Quadtree(rows, cols, depth)
    values = values[tree.order]
    zeros = [np.zeros((-(-n // (1 << depth - k)),) * 2, np.int64) for k in range(depth + 1)]
    root = 0 if len(rows) else -1
    if root < 0:
        zeros[0][0, 0] = n_cols
    # Each entry: quadrant rows of either side, quadrant column, and both nodes.
    stack = [(0, np.array([[0], [0], [0], [root], [root]]))] if len(rows) else []
    while stack:
        level, (a, b, c, own, other) = stack.pop()
        if level == depth:
            p = np.where(own >= 0, values[own], empty[a])
            q = np.where(other >= 0, values[other], empty[b])
            np.add.at(sums, (a, b), np.abs(p - q))
            hit = (a == 0) & (b > 0) & (other >= 0) & (q > p)
            more.append(np.stack([b[hit], c[hit], (q - p)[hit]]))
            continue
        size, quarters = 1 << depth - level - 1, tree.children[level]
        for at in range(0, len(a), FRONTIER):
            cut, found = slice(at, at + FRONTIER), []
            for i, j, k in np.ndindex(2, 2, 2):
                x, y, z = 2 * a[cut] + i, 2 * b[cut] + j, 2 * c[cut] + k
                left = np.where(own[cut] >= 0, quarters[own[cut], 2 * i + k], -1)
                right = np.where(other[cut] >= 0, quarters[other[cut], 2 * j + k], -1)
                inside = (x <= y) & (y * size < n) & (z * size < n_cols)
                blank = inside & (left < 0) & (right < 0)
                np.add.at(zeros[level + 1], (x[blank], y[blank]), np.minimum(n_cols - z[blank] * size, size))
                found.append(np.stack([x, y, z, left, right])[:, inside & ~blank])
            stack.append((level + 1, np.concatenate(found, axis=1)))
    blank_cols = np.zeros((n, n), np.int64)
    for level, own in enumerate(zeros):
        at = np.arange(n) >> depth - level
        blank_cols += own[np.ix_(at, at)]
    sums += blank_cols * np.abs(empty[:, None] - empty[None, :])
    return np.triu(sums, 1), np.concatenate(more, axis=1) if more else np.zeros((3, 0), np.int64)


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs`` of a table with lang, source and text; an empty term stands for the group itself."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, texts, held = defaultdict(Counter), defaultdict(Counter), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for (lang, source), own in terms.items():
                names = list(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * len(own), pa.string()),
                        pa.array([source] * len(own), pa.string()),
                        pa.array([t.decode() for t in names], pa.string()),
                        pa.array(own.values(), pa.int64()),
                        pa.array([texts[lang, source][t] for t in names], pa.int64()),
                    ],
                    names=["lang", "source", "term", "n", "docs"],
                )
            terms.clear()
            texts.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                found, own = text.encode().translate(LETTERS).split(), terms[lang, source]
                held -= len(own)
                own.update(found)
                own[b""] += 0
                held += len(own)
                texts[lang, source].update(set(found))
                if held > HELD_TERMS:
                    yield from flush()
                    held = 0
        yield from flush()

    parts = docs.mapInArrow(run, "lang string, source string, term string, n bigint, docs bigint")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def audit_sources(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = 30,
    top_terms: int = 50,
) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark each source.

    Terms are runs of letters and non-ASCII characters, A-Z lower-cased; a
    language keeps those in ``min_docs`` of its documents.  A source's share of a
    term is smoothed by 5 and counted in billionths.  Columns: ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank`` (from 1, largest value first, then item).
    In part ``pair``, ``item`` is each other source of the language and ``value`` the
    summed difference of their shares over all kept terms.  In part ``term``, ``item``
    is a term that the source uses more than its language and ``value`` by how much;
    the first ``top_terms`` are given.

    Null languages, sources and texts are read as empty ones; repeated rows count
    each time; an empty table gives an empty result.  A task gets one row for
    each pair of a language's sources, as the result has, so sources are expected
    by the thousand at most.
    """
    spark = docs.sparkSession
    plain = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))])
    counts = materialize(count_terms(plain))
    kept = counts.where("term <> ''").groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all_n"))
    kept = materialize(kept.where(F.col("docs") >= min_docs).select("lang", "term", "all_n"))
    cells = materialize(counts.join(kept.select("lang", "term"), ["lang", "term"]).select("lang", "source", "term", "n"))

    # The language itself is the row without a source.
    whole = kept.select("lang", F.lit(None).cast("string").alias("source"), "term", F.col("all_n").alias("n"))
    cells = cells.union(whole)
    named = counts.where("term = ''").select("lang", "source")
    rows = named.union(named.select("lang", F.lit(None).cast("string")).distinct()).withColumn("n", F.lit(0).cast("bigint"))
    totals = cells.select("lang", "source", "n").union(rows).groupBy("lang", "source").agg(F.sum("n").alias("n"))
    langs = totals.groupBy("lang").agg(F.count(F.lit(1)).alias("n_rows")).join(
        kept.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms")), "lang", "left"
    )
    langs = materialize(
        langs.select(
            "lang",
            F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
            F.ceil((F.coalesce("n_terms", F.lit(0)) * F.col("n_rows") + 1) / BLOCK_CELLS).cast("int").alias("n_blocks"),
        )
    )
    block = F.pmod(F.xxhash64("term"), F.col("n_blocks")).cast("int")
    heads = totals.join(langs, "lang").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    dealt = cells.join(langs, "lang").select("lang", block.alias("block"), "source", "term", "n", "n_terms")
    dealt = dealt.union(heads.select("lang", "block", "source", F.lit(None).cast("string"), "n", "n_terms"))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        cell = table.column("term").is_valid()
        head, table = table.filter(table.column("term").is_null()), table.filter(cell)
        n_terms = head.column("n_terms")[0].as_py()
        names = sorted(head.column("source").to_pylist(), key=lambda s: (s is not None, s or ""))
        places = {name: i for i, name in enumerate(names)}
        total = np.zeros(len(names), np.int64)
        total[[places[s] for s in head.column("source").to_pylist()]] = head.column("n").to_numpy()
        total += SMOOTHING * n_terms
        terms = sorted(set(table.column("term").to_pylist()))  # by code point, as UTF-8 bytes are
        columns = {term: i for i, term in enumerate(terms)}
        rows = np.array([places[s] for s in table.column("source").to_pylist()], np.int64)
        cols = np.array([columns[t] for t in table.column("term").to_pylist()], np.int64)
        sums, more = np.zeros((len(names),) * 2, np.int64), np.zeros((3, 0), np.int64)
        if terms:
            values = shares(table.column("n").to_numpy() + SMOOTHING, total[rows])
            sums, more = compare_rows(rows, cols, values, shares(np.full(len(names), SMOOTHING), total), len(terms))
        row, col, value = more
        order = np.lexsort((col, -value, row))
        row, col, value = row[order], col[order], value[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < top_terms
        a, b = np.triu_indices(len(names) - 1, 1)
        a, b = np.append(a, b) + 1, np.append(b, a) + 1
        source, n_first = np.append(a, row[first]), int(first.sum())
        return pa.table(
            {
                "lang": pa.array([key[0].as_py()] * len(source), pa.string()),
                "source": pa.array([names[i] for i in source], pa.string()),
                "part": pa.array(["pair"] * len(a) + ["term"] * n_first, pa.string()),
                "item": pa.array([names[i] for i in b] + [terms[i] for i in col[first]], pa.string()),
                "value": pa.array(np.append((sums + sums.T)[a, b], value[first]), pa.int64()),
            }
        )

    # A fixed number of partitions: blocks are small in bytes, and would otherwise be put into one task.
    n_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = dealt.repartition(n_tasks, "lang", "block").groupBy("lang", "block")
    found = found.applyInArrow(compare, "lang string, source string, part string, item string, value bigint")
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (
        found.groupBy("lang", "source", "part", "item")
        .agg(F.sum("value").alias("value"))
        .withColumn("rank", F.row_number().over(ranked))
        .where((F.col("part") == "pair") | (F.col("rank") <= top_terms))
    )
